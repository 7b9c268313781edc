"""Visit ends and co-read pages against small answers worked out by hand."""

from __future__ import annotations

import datetime
from math import ceil

from clickrank.operators import sessions as sessions_module
from clickrank.operators.sessions import co_read_pages, each_page, read_later, visit_ends

START = datetime.datetime(2031, 4, 1, 10, 50)


def test_visit_ends_across_hours_and_gaps(spark):
    def event(i, minutes, page, session=1):
        return (i, START + datetime.timedelta(minutes=minutes), session, page)

    events = [
        event(1, 0, "a"),
        event(2, 20, "b"),  # in the next hour, same visit
        event(3, 50, None),  # exactly 30 minutes later: still the same visit
        event(4, 81, "a"),  # 31 minutes later: a visit of one event
        event(5, 300, "c"),
        event(6, 300, "d"),  # same time, later event id
        event(7, 0, "c", session=2),
    ]
    df = spark.createDataFrame(events, "event_id long, event_time timestamp, session_id long, curr string")
    got = sorted((r.page or "", r.landing, r.exit) for r in visit_ends(df).collect())
    assert got == [
        ("", False, True),
        ("a", True, False),
        ("a", True, True),
        ("b", False, False),
        ("c", True, False),
        ("c", True, True),
        ("d", False, True),
    ]


def test_co_read_pages_count_sessions_not_reads(spark):
    trails = [(["b", "a ", "a", None, "b"],), (["a", "b", "c"],), (["c"],), ([],), (None,)]
    got = co_read_pages(spark.createDataFrame(trails, "pages array<string>")).collect()
    assert {(r.page, r.related): (r.together, r.score) for r in got} == {
        ("a", "b"): (2, 1.0),
        ("b", "a"): (2, 1.0),
        ("a", "c"): (1, 1 / 3),
        ("c", "a"): (1, 1 / 3),
        ("b", "c"): (1, 1 / 3),
        ("c", "b"): (1, 1 / 3),
    }
    assert len(got) == 6


def test_best_co_read_pages_are_ranked_by_score_then_sessions_then_title(spark):
    trails = [(["hub", "a", "b"],), (["hub", "a", "b"],), (["hub", "c"],), (["hub", "d"],), (["hub"],)]
    got = co_read_pages(spark.createDataFrame(trails, "pages array<string>"), most=3).collect()
    assert sorted((r.page, r.rank, r.related, r.together) for r in got) == [
        ("a", 1, "b", 2),
        ("a", 2, "hub", 2),
        ("b", 1, "a", 2),
        ("b", 2, "hub", 2),
        ("c", 1, "hub", 1),
        ("d", 1, "hub", 1),
        ("hub", 1, "a", 2),
        ("hub", 2, "b", 2),
        ("hub", 3, "c", 1),
    ]


def test_read_later_counts_each_direction_once_per_session(spark):
    sessions = [(["a", "b", "a", "a"],), (["b", "c", "a"],), (["a"],), ([],)]
    got = read_later(spark.createDataFrame(sessions, "titles array<string>")).collect()
    assert {(r.from_page, r.to_page): (r.sessions, r.share) for r in got} == {
        ("a", "b"): (1, 1 / 3),
        ("b", "a"): (2, 1.0),
        ("b", "c"): (1, 1 / 2),
        ("c", "a"): (1, 1.0),
    }
    assert len(got) == 4


def test_read_later_leaves_out_rare_pairs_and_pages(spark):
    sessions = [(["a", "rare", "b", "c"],), (["a", "b"],), (["c", "a"],), (["c", "b", "c"],)]
    got = read_later(spark.createDataFrame(sessions, "titles array<string>"), least=2).collect()
    assert {(r.from_page, r.to_page): (r.sessions, r.share) for r in got} == {("a", "b"): (2, 2 / 3), ("b", "c"): (2, 2 / 3)}
    assert len(got) == 2
    assert read_later(spark.createDataFrame([([],)], "titles array<string>"), least=2).collect() == []


def test_pairs_read_later_are_counted_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(sessions_module, "PART_PAIRS", 5)
    for copies in (1, 4):
        sessions = spark.createDataFrame([(list("abcde"),)] * copies, "titles array<string>")
        df = read_later(sessions)
        # Five titles in a session are taken as 5 * 5 / 2 pairs, five to a task.
        tasks = ceil(copies * 12.5 / 5)
        plan = df._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if f", {tasks}), REPARTITION_BY_NUM" in line]
        assert any("hashpartitioning(session#" in line for line in dealt)
        assert any("hashpartitioning(a#" in line for line in dealt)
        assert {r.sessions for r in df.collect()} == {copies}


def test_long_sessions_are_cut_without_losing_a_page(spark):
    sessions = [(list("abcdefg"), 1), (list("abc"), 2), (list("abcd"), 3), ([], 4)]
    df = spark.createDataFrame(sessions, "pages array<string>, id int")
    got = sorted((len(r.pages), r.place, r.page) for r in each_page(df, "pages", block=3).collect())
    assert got == sorted((len(pages), i, page) for pages, _ in sessions for i, page in enumerate(pages))
