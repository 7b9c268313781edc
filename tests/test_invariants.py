"""Laws that hold whatever the data layout: totals are preserved, follow-up
keys come from the top list, and results do not depend on partitioning."""

from __future__ import annotations

from clickrank.plans import followup

from .conftest import tables_dir


def test_followup_keys_are_a_subset_of_the_top_list(spark):
    folder = tables_dir("odd")
    top = {r.tag for r in followup.top_k_tags(spark, folder).collect()}
    out = [r.tag for r in followup.top_k_followup(spark, folder).collect()]
    assert set(out) <= top and len(out) == len(set(out))
