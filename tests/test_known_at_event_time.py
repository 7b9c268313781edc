"""Totals as they were known at each click, over small tables written for the test."""

from __future__ import annotations

import datetime

from clickrank.operators.asof import totals_as_of
from clickrank.plans.loads import clicks_known_at_event_time

LOADS = "month date, prev string, curr string, type string, n long, loaded_at timestamp"
FEED = "event_id long, event_time timestamp, ingest_time timestamp, session_id long, prev string, curr string, type string"


def day(month, date):
    return datetime.datetime(2031, month, date)


def tables(spark, folder, events):
    january, february, march = (datetime.date(2031, m, 1) for m in (1, 2, 3))
    loads = [
        (january, "p", "a", "link", 1, day(2, 3)),
        (february, "p", "a", "link", 10, day(3, 3)),
        (february, "q", "a ", "link", 5, day(3, 3)),
        (february, "q", "a ", "link", 5, day(3, 3)),
        (february, "p", "a", "link", 7, day(3, 10)),
        (february, None, "a", "link", None, day(3, 10)),
        (march, "p", "b", "link", 100, day(4, 3)),
    ]
    feed = [(i, at, at, 1, "p", page, "link") for i, at, page in events]
    spark.createDataFrame(loads, LOADS).write.parquet(f"{folder}/clickstream.parquet")
    spark.createDataFrame(feed, FEED).write.parquet(f"{folder}/click_feed.parquet")
    return str(folder)


def known(df):
    return {r.event_id: (r.tag, r.known_month and r.known_month.month, r.known_total) for r in df.collect()}


def test_only_months_that_events_ask_for_are_compared(spark, tmp_path):
    events = [(1, day(3, 5), "a"), (1, day(3, 5), "a"), (2, day(3, 12), "a"), (3, day(3, 12), "b"), (4, day(3, 12), None)]
    got = clicks_known_at_event_time(spark, tables(spark, tmp_path, events))
    assert known(got) == {1: ("a#link", 2, 15), 2: ("a#link", 2, 12), 3: ("b#link", 2, 0), 4: (None, 2, None)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "loaded_at" in line]
    assert scans and all("EqualTo(month,2031-02-01)" in line for line in scans)


def test_events_of_several_months_and_before_any_load(spark, tmp_path):
    events = [(1, day(1, 5), "a"), (2, day(2, 5), "a"), (3, day(4, 5), "b"), (4, day(4, 5), "a")]
    got = clicks_known_at_event_time(spark, tables(spark, tmp_path, events))
    assert known(got) == {1: ("a#link", None, None), 2: ("a#link", 1, 1), 3: ("b#link", 3, 100), 4: ("a#link", 3, 0)}


def test_events_before_any_load_know_nothing(spark, tmp_path):
    got = clicks_known_at_event_time(spark, tables(spark, tmp_path, [(1, day(1, 5), "a")]))
    assert known(got) == {1: ("a#link", None, None)}


def test_events_are_sorted_once_for_their_totals(spark):
    events = [(1, day(3, 5), "a"), (2, day(3, 5), "a"), (3, day(3, 4), "b"), (4, day(3, 9), "a")]
    changes = [(day(3, 1), "a", 5), (day(3, 5), "a", 2), (day(3, 6), "a", -1), (day(3, 5), "b", 9)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = totals_as_of(
            spark.createDataFrame(events, "event_id long, at timestamp, tag string"),
            spark.createDataFrame(changes, "at timestamp, tag string, amount long"),
            ["tag"],
        )
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert {r.event_id: r.total for r in got.collect()} == {1: 7, 2: 7, 3: 0, 4: 6}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One sort of the events with the changes, and two of the sums by hour.
    assert plan.count("SortMergeJoin") == 1 and plan.count("Sort [") == 3
