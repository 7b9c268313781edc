"""The flagship plan keeps its scale properties: pruned scans, pushed month
filters, partial sums, a bounded broadcast semi-join and no Python."""

from __future__ import annotations

from clickrank.plans.followup import top_k_followup

from .conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark):
    plan = _plan(top_k_followup(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "partial_sum" in plan
    assert "EqualTo(month,2031-03-01)" in plan and "EqualTo(month,2031-04-01)" in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(s == "struct<month:date,curr:string,type:string,n:bigint>" for s in schemas)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
