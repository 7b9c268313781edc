"""Reading paths, expected clicks and core numbers against plain Python."""

from collections import Counter

import numpy as np
import pytest

from clickrank.operators import chains
from clickrank.operators.density import core_numbers
from clickrank.operators.graph import link_edges
from clickrank.plans import trails
from clickrank.plans.followup import MONTH_B
from clickrank.plans.graph import link_core_numbers
from clickrank.sources.tables import clickstream

from .conftest import tables_dir

EDGE = "".join(map(chr, range(33)))


def _titles(spark, folder):
    rows = spark.read.parquet(f"{folder}/session_trails.parquet").select("pages").collect()
    return [[t.strip(EDGE) for t in r["pages"] or [] if t is not None] for r in rows]


def _holds(session, path):
    rest = iter(session)
    return all(t in rest for t in path)


def _frequent(sessions, needed):
    """All paths held by enough sessions, grown from the shorter ones."""
    single = [(t,) for t, n in Counter(t for s in sessions for t in set(s)).items() if n >= needed]
    found, grown = {}, single
    while grown:
        longer = {p + t for p in grown for t in single}
        counts = {p: sum(_holds(s, p) for s in sessions) for p in longer}
        grown = [p for p, n in counts.items() if n >= needed]
        found |= {p: counts[p] for p in grown}
    return found


def test_paths_of_any_length(spark, tmp_path):
    long = [f"p{i}" for i in range(12)]
    sessions = [["a", "b", "a"], ["a", "x", "b", "b", "a"], ["b", " a ", None, "a"], [], None, long, ["q", *long], ["a"]]
    spark.createDataFrame([(s,) for s in sessions], "pages array<string>").write.parquet(f"{tmp_path}/session_trails.parquet")
    got = {tuple(r["path"]): r["sessions"] for r in trails.frequent_reading_paths(spark, str(tmp_path)).collect()}
    short = {p: n for p, n in got.items() if p[0] in "abqx"}
    assert short == {("a", "b"): 2, ("b", "a"): 3, ("a", "a"): 2, ("a", "b", "a"): 2}
    assert len(got) - len(short) == 2**12 - 1 - 12  # every choice of two or more of the twelve pages
    assert got[tuple(long)] == 2


def test_paths_of_the_sessions(spark):
    folder = tables_dir("sf0.001")
    sessions = [[t for i, t in enumerate(s) if not i or t != s[i - 1]] for s in _titles(spark, folder)]
    share = 1 / 20
    got = {tuple(r["path"]): r["sessions"] for r in trails.frequent_reading_paths(spark, folder, share).collect()}
    assert got == _frequent(sessions, len(sessions) * share)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_expected_clicks_solve_their_equations(spark, dataset):
    folder = tables_dir(dataset)
    sessions = _titles(spark, folder)
    steps = Counter(step for s in sessions if s for step in zip(s, [*s[1:], None], strict=True))
    read = Counter(t for s in sessions for t in s)
    place = {t: i for i, t in enumerate(read)}
    chain = np.eye(len(read))
    for (a, b), n in steps.items():
        if b is not None:
            chain[place[a], place[b]] -= n / read[a]
    want = np.linalg.solve(chain, np.array([1 - steps[t, None] / n for t, n in read.items()]))
    got = {r["page"]: tuple(r)[1:] for r in trails.clicks_until_exit(spark, folder).collect()}
    assert got.keys() == read.keys()
    for page, (readings, exits, expected) in got.items():
        assert (readings, exits) == (read[page], steps[page, None])
        assert expected == pytest.approx(want[place[page]], abs=1e-7)


def test_a_move_along_the_chain_shuffles_only_the_sums_it_sends(spark, monkeypatch):
    shuffles, moved = [], chains._moved

    def watched(*args):
        df = moved(*args)
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return df

    monkeypatch.setattr(chains, "_moved", watched)
    moves = [("a", "b", 0.5), ("b", "a", 0.5), ("b", "b", 0.25), ("c", None, None)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = chains.steps_until_end(spark.createDataFrame(moves, "page string, next string, share double")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.page: round(r.steps, 9) for r in got} == {"a": 1.5, "b": 2.0, "c": 0.0}
    assert set(shuffles) == {1}


def _cores(edges):
    near = {p: set() for e in edges for p in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want, left, k = {}, {p: set(n) for p, n in near.items()}, 0
    while left:
        page = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[page]))
        want[page] = (len(near[page]), k)
        for other in left.pop(page):
            left[other].discard(page)
    return want


def test_core_numbers_by_peeling(spark):
    folder = tables_dir("sf0.001")
    edges = [(r["src"], r["dst"]) for r in link_edges(clickstream(spark, folder), MONTH_B).collect()]
    got = {r["page"]: (r["neighbours"], r["core"]) for r in link_core_numbers(spark, folder).collect()}
    assert got == _cores(edges)


def test_core_numbers_of_a_clique_with_a_tail(spark):
    edges = [(a, b) for a in "abcde" for b in "abcde" if a < b] + [("e", "f"), ("f", "g"), ("g", "h"), ("i", "i"), ("b", "a")]
    got = {r["page"]: r["core"] for r in core_numbers(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == dict.fromkeys("abcde", 4) | dict.fromkeys("fgh", 1) | {"i": 0}
