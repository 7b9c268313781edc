"""Changes of level against every possible split."""

import math
from itertools import combinations

import numpy as np
import pytest

from clickrank.operators.levels import best_splits
from clickrank.plans import learn
from clickrank.plans.loads import CURRENT_MONTHLY_TAG_TOTALS_SQL

from .conftest import duck_for, tables_dir


def _split(y):
    """The changes of the cheapest of all splits into runs of three or more."""
    m = len(y)
    v = sum((a - b) ** 2 for a, b in zip(y, y[1:])) / (2 * (m - 1))
    options = []
    for n in range(m // 3):
        for cuts in combinations(range(3, m - 2), n):
            runs = [y[a:b] for a, b in zip((0, *cuts), (*cuts, m))]
            if min(map(len, runs)) >= 3:
                spread = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
                options.append((spread + 3 * math.log(m) * v * n, n, cuts))
    least = min(options)[0]
    return min((n, cuts) for cost, n, cuts in options if cost <= least + 1e-9)[1]


@pytest.mark.parametrize("months", [1, 5, 6, 7, 12, 14])
def test_splits(months):
    rng = np.random.default_rng(months)
    jumps = np.repeat(rng.normal(0, 4, (200, 5)), 3, axis=1)[:, :months]
    series = jumps + rng.normal(0, 0.3, jumps.shape)
    series[:5] = 2.0
    series[5:40] = np.round(series[5:40])
    assert best_splits(series) == [list(_split(list(y))) if months > 5 else [] for y in series]


def test_changes_of_the_monthly_totals(spark):
    folder = tables_dir("sf0.001")
    rows = duck_for(folder).execute(CURRENT_MONTHLY_TAG_TOTALS_SQL).fetchall()
    months = sorted({m for m, *_ in rows})
    assert len(months) == 12
    series = {}
    for month, tag, total in rows:
        series.setdefault(tag, [0.0] * 12)[months.index(month)] = math.log1p(max(total, 0))
    want = {}
    for tag, y in series.items():
        cuts = _split(y)
        levels = [math.expm1(sum(y[a:b]) / (b - a)) for a, b in zip((0, *cuts), (*cuts, 12))]
        want |= {(tag, months[at]): pair for at, pair in zip(cuts, zip(levels, levels[1:]))}
    got = {(r[0], r[1]): (r[2], r[3]) for r in learn.traffic_change_points(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k]) for k in want)
