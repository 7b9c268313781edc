"""Approximate reports meet their error bounds against exact answers (sf0.01)."""

from __future__ import annotations

import math

import numpy as np

from clickrank.plans import pages

from .conftest import tables_dir

TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def test_distinct_referrer_estimates(spark):
    folder = tables_dir("sf0.01")
    exact = {(r.month, r.page): r.referrers for r in pages.distinct_referrers_per_page(spark, folder).collect()}
    est = {(r.month, r.page): r.referrers_estimate for r in pages.approx_distinct_referrers(spark, folder).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.2
    assert all(est[k] == v for k, v in exact.items() if v <= 100)
