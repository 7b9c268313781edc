"""Months of a table are replaced whole, all at once, or not at all."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickrank.plans.restore import monthly_rows_of_dumps
from clickrank.sources.months import MonthFolders

MARCH, APRIL = datetime.date(2031, 3, 1), datetime.date(2031, 4, 1)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "month date, curr string, n long")


def _current(spark, table):
    return sorted(map(tuple, table.current(spark).select("month", "curr", "n").collect()))


def test_only_named_months_change_and_a_repeat_changes_nothing(spark, tmp_path):
    table = MonthFolders(f"{tmp_path}/table")
    table.replace(_rows(spark, (MARCH, "a", 1), (MARCH, "b", 2), (APRIL, " a", 3)))
    for _ in range(2):
        table.replace(_rows(spark, (MARCH, "c", 9)))
        assert _current(spark, table) == [(MARCH, "c", 9), (APRIL, " a", 3)]


def test_a_stop_midway_keeps_the_old_table(spark, tmp_path):
    table = MonthFolders(f"{tmp_path}/table")
    table.replace(_rows(spark, (MARCH, "a", 1)))
    broken = _rows(spark, (MARCH, "b", 2)).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    assert _current(spark, table) == [(MARCH, "a", 1)]


def test_an_unwritten_table_with_a_schema_is_empty(spark, tmp_path):
    table = MonthFolders(f"{tmp_path}/none", _rows(spark, (MARCH, "a", 1)).schema)
    assert _current(spark, table) == []


def test_dump_lines_count_once_per_place_and_add_up_by_pair(spark):
    def day(d):
        return datetime.datetime(2031, 4, d)

    name = "clicks-2031-03.tsv"
    lines = spark.createDataFrame(
        [
            (name, 1, "x\ty \tlink\t5", day(1)),
            (name, 1, "x\ty \tlink\t5", day(1)),
            (name, 2, "x\ty\tlink\t5", day(3)),
            (name, 3, "x\ty\tlink\tmany", day(9)),
            ("no-month.tsv", 1, "x\ty\tlink\t5", day(1)),
        ],
        "source_file string, line_no long, line string, delivered_at timestamp",
    )
    assert [tuple(r) for r in monthly_rows_of_dumps(lines).collect()] == [(MARCH, "x", "y", "link", 10, day(3))]
