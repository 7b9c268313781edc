"""Tables that streams keep up to date: folding, replays and runs that stop midway."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.streaming.loads import MonthlyTable
from clickrank.streaming.sinks import AdditiveTable, VersionedTable

COUNTS = "tag string, clicks long"


def test_folding_keeps_the_answer(spark, tmp_path):
    latest = VersionedTable(str(tmp_path / "latest"), ["tag"], fold_every=2)
    added = AdditiveTable(str(tmp_path / "added"), ["tag"], fold_every=2)
    for batch in (0, 1, 2, 3, 4, 4):  # the last batch is replayed
        rows = spark.createDataFrame([("every", batch), (f"only {batch}", 1)], COUNTS)
        latest.write_batch(rows, batch)
        added.write_batch(rows, batch)
    once = {f"only {b}": 1 for b in range(5)}
    for table, clicks in ((latest, 4), (added, 10)):
        assert (tmp_path / table.path / "_folded" / "3").exists()
        assert {r.tag: r.clicks for r in table.current(spark).collect()} == {"every": clicks, **once}
        reopened = type(table)(table.path, ["tag"])
        assert {r.tag: r.clicks for r in reopened.current(spark).collect()} == {"every": clicks, **once}
        with pytest.raises(ValueError):
            table.write_batch(rows, 3)


def _load(spark, day: int, n: int):
    month, at = date(2031, 3, 1), datetime(2031, 4, 1) + timedelta(days=day)
    schema = "month date, prev string, curr string, type string, n long, loaded_at timestamp"
    return spark.createDataFrame([(month, None, "c", "link", n, at), (month, f"p{day}", "c", "link", n, at)], schema)


def _counts(table, spark):
    return {r.prev: r.n for r in table.current(spark).collect()}


def test_a_load_applied_twice_counts_once(spark, tmp_path):
    table = MonthlyTable(str(tmp_path / "t"))
    for batch, load in enumerate([_load(spark, 5, 50), _load(spark, 1, 10), _load(spark, 5, 50)]):
        table.merge_load(load, batch)
    assert _counts(table, spark) == {None: 50, "p5": 50, "p1": 10}
    history = MonthlyTable(str(tmp_path / "h"))
    for _ in range(2):
        history.merge_history(_load(spark, 5, 50).unionByName(_load(spark, 40, 400)))
    assert _counts(history, spark) == {None: 400, "p5": 50, "p40": 400}


def test_a_load_that_fails_midway_loses_nothing(spark, tmp_path):
    table = MonthlyTable(str(tmp_path / "t"), fold_every=2)
    table.merge_load(_load(spark, 1, 10), 0)
    table.merge_load(_load(spark, 2, 20), 1)
    broken = _load(spark, 3, 30).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(PySparkException):
        table.merge_load(broken, 2)
    assert _counts(table, spark) == {None: 20, "p1": 10, "p2": 20}
    table.merge_load(_load(spark, 3, 30), 2)
    assert _counts(table, spark) == {None: 30, "p1": 10, "p2": 20, "p3": 30}
