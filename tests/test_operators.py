"""Operators against brute-force answers on small generated inputs with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from clickrank.operators.aggregate import merge_totals, sum_by_key
from clickrank.operators.graph import (
    connected_components,
    count_paths_at_least,
    hits,
    hops_from,
    pagerank,
    strongest_two_hop_paths,
)
from clickrank.operators.loads import latest_per_key
from clickrank.operators.ranking import global_rank, order_by_total, ranks_of, top_k, top_k_per_group
from clickrank.operators.sessions import step_counts, visits
from clickrank.operators.sketches import approx_distinct, heavy_keys


def _skewed_totals(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        rows.append((group, f"k{i:05d}", rng.randrange(50)))  # many ties
    return rows, spark.createDataFrame(rows, "grp string, tag string, total long")


def test_top_k_breaks_ties_by_key(spark):
    rows, df = _skewed_totals(spark)
    got = [(r.tag, r.rank) for r in top_k(df, 25, order_by_total()).collect()]
    want = sorted(rows, key=lambda r: (-r[2], r[1]))[:25]
    assert [t for t, _ in sorted(got, key=lambda x: x[1])] == [r[1] for r in want]


def test_top_k_per_group_with_hot_group(spark):
    rows, df = _skewed_totals(spark)
    got = top_k_per_group(df, ["grp"], order_by_total(), 7, salt_on=["tag"], salt_buckets=5).collect()
    by = defaultdict(list)
    for g, t, v in rows:
        by[g].append((-v, t))
    want = {(g, t, i + 1) for g, lst in by.items() for i, (_, t) in enumerate(sorted(lst)[:7])}
    assert {(r.grp, r.tag, r.rank) for r in got} == want


def test_global_rank_matches_sort_for_any_partitioning(spark):
    rows, df = _skewed_totals(spark)
    want = {t: i + 1 for i, (_, t, _) in enumerate(sorted(rows, key=lambda r: (-r[2], r[1])))}
    for parts in (1, 3, 11):
        got = global_rank(df.repartition(parts), order_by_total()).collect()
        assert {r.tag: r.rank for r in got} == want


def test_ranks_of_chosen_rows_match_a_full_sort(spark):
    rng = random.Random(3)
    rows = [(f"k{i}", rng.choice([-5, 0, 7, 7, 2**63 - 1, -(2**63), rng.randrange(100)])) for i in range(500)]
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    totals = spark.createDataFrame(rows, "tag string, total long").repartition(7)
    for chosen in (order[:1], order[-1:], rng.sample(rows, 33), rows, []):
        some = spark.createDataFrame(chosen, "tag string, total long")
        got = {(r.tag, r.total, r["rank"]) for r in ranks_of(totals, some, max_chosen=max(len(chosen), 1)).collect()}
        assert got == {(tag, total, order.index((tag, total)) + 1) for tag, total in chosen}


def test_global_rank_per_group_with_running_sum(spark):
    rows, df = _skewed_totals(spark)
    got = global_rank(df, order_by_total(), group=["grp"], running_sum=("total", "cum")).collect()
    by = defaultdict(list)
    for g, t, v in rows:
        by[g].append((-v, t, v))
    want = {}
    for g, lst in by.items():
        run = 0
        for i, (_, t, v) in enumerate(sorted(lst)):
            run += v
            want[(g, t)] = (i + 1, run)
    assert {(r.grp, r.tag): (r.rank, r.cum) for r in got} == want


def test_sum_and_merge_preserve_grand_total(spark):
    rows = [("a", 3), ("a", None), ("b", 2**31 - 1), ("b", 1), ("c", 0), ("a", 3)]
    df = spark.createDataFrame(rows, "tag string, n long")
    totals = {r.tag: r.total for r in sum_by_key(df, rows="rows").collect()}
    assert totals == {"a": 6, "b": 2**31, "c": 0}
    parts = [sum_by_key(df.where(F.col("tag") == t)) for t in ("a", "b", "c")]
    assert {r.tag: r.total for r in merge_totals(parts).collect()} == totals


def test_heavy_keys_bounds(spark):
    rng = random.Random(3)
    rows = [(f"t{int(rng.paretovariate(1.2)) % 5000}", rng.randrange(1, 1000)) for _ in range(40000)]
    df = spark.createDataFrame(rows, "tag string, n long").repartition(6)
    truth = Counter()
    for t, n in rows:
        truth[t] += n
    grand = sum(truth.values())
    k, counters = 50, 200
    got = {r.tag: r.estimate for r in heavy_keys(df, k, counters=counters).collect()}
    err = grand / (counters + 1)
    kth = sorted(truth.values(), reverse=True)[k - 1]
    assert len(got) == k
    for t, est in got.items():
        assert truth[t] <= est <= truth[t] + err
    for t, v in truth.items():
        if v > kth + err:
            assert t in got


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(g, f"r{i}") for g in range(30) for i in range(g * 4 + 1)] + [(99, f"r{i}") for i in range(5000)]
    df = spark.createDataFrame(rows + rows[:50], "g int, r string")
    got = {r.g: r.est for r in approx_distinct(df, ["g"], "r", "est").collect()}
    for g in range(30):
        assert got[g] == g * 4 + 1
    assert abs(got[99] - 5000) / 5000 < 0.05


def test_latest_load_wins_and_merge_is_idempotent(spark):
    t0 = datetime(2031, 4, 1)
    rows = [
        ("2031-03-01", "p", "c", "link", 5, t0),
        ("2031-03-01", "p", "c", "link", 7, t0 + timedelta(days=3)),
        ("2031-03-01", "p", "c", "link", None, t0 + timedelta(days=3)),
        ("2031-03-01", None, "c", "link", 1, t0),
        ("2031-03-01", None, "c", "link", 2, t0),
    ]
    schema = "month string, prev string, curr string, type string, n long, loaded_at timestamp"
    df = spark.createDataFrame(rows, schema).withColumn("month", F.to_date("month"))
    current = {(r.prev, r.n) for r in latest_per_key(df).collect()}
    assert current == {("p", 7), (None, 2)}
    once = latest_per_key(df)
    twice = latest_per_key(once.unionByName(df))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_latest_load_is_found_in_one_shuffle(spark):
    t0 = datetime(2031, 4, 1)
    rows = [
        (None, None, None, None, 3, t0),
        (None, None, None, None, -4, t0 + timedelta(days=1)),
        (None, None, None, None, None, t0 + timedelta(days=1)),
        (None, None, None, None, 9, None),
        (None, "only null", None, None, None, t0),
        (None, "no load time", None, None, 9, None),
    ]
    schema = "month date, prev string, curr string, type string, n long, loaded_at timestamp"
    got = latest_per_key(spark.createDataFrame(rows + rows, schema))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert got.columns == ["month", "prev", "curr", "type", "n", "loaded_at"]
    assert sorted((r.prev or "", r.n, r.loaded_at) for r in got.collect()) == [
        ("", -4, t0 + timedelta(days=1)),
        ("no load time", None, None),
        ("only null", None, t0),
    ]


def _events(spark):
    # Made-up reader sessions: one very busy session crossing many hour
    # buckets, one with a gap, ties in time, and a null page.
    base = datetime(2031, 4, 21, 0, 50)
    rows, eid = [], 0
    for i in range(400):
        rows.append((eid, 1, base + timedelta(minutes=i * 0.7), f"P{i % 13}"))
        eid += 1
    for m in (0, 10, 45, 80, 81, 200):
        rows.append((eid, 2, base + timedelta(minutes=m), "Q" if m != 81 else None))
        eid += 1
    rows.append((eid, 3, base, "A"))
    rows.append((eid + 1, 3, base, "B"))
    return rows, spark.createDataFrame(rows, "event_id long, session_id long, event_time timestamp, curr string")


def _brute_sessions(rows):
    by = defaultdict(list)
    for e, s, t, p in rows:
        by[s].append((t, e, p))
    out, steps = [], Counter()
    for s, lst in by.items():
        lst.sort()
        cur = [lst[0]]
        for prev, nxt in zip(lst, lst[1:]):
            gap = (nxt[0] - prev[0]).total_seconds()
            if gap <= 1800 and prev[2] is not None and nxt[2] is not None:
                steps[(prev[2], nxt[2])] += 1
            if gap > 1800:
                out.append(cur)
                cur = []
            cur.append(nxt)
        out.append(cur)
    visits_ = {(s_v[0][0], len(s_v), len({p for _, _, p in s_v if p is not None})) for s_v in out}
    return visits_, steps


def test_visits_and_steps_match_brute_force(spark):
    rows, df = _events(spark)
    want_visits, want_steps = _brute_sessions(rows)
    got = {(r.visit_start, r.clicks, r.pages) for r in visits(df).collect()}
    assert got == want_visits
    got_steps = {(r.from_page, r.to_page): r.steps for r in step_counts(df).collect()}
    assert got_steps == dict(want_steps)


def _graph(spark):
    rng = random.Random(5)
    pages = [f"p{i}" for i in range(40)]
    edges = {}
    for _ in range(160):
        a, b = rng.choice(pages), rng.choice(pages[:25])
        edges[(a, b)] = edges.get((a, b), 0) + rng.randrange(1, 60)
    edges[("hub", "p1")] = 500
    edges[("p2", "p2")] = 9  # self-loop
    rows = [(a, b, w) for (a, b), w in edges.items()]
    return rows, spark.createDataFrame(rows, "src string, dst string, weight long")


def test_pagerank_and_hits_match_dense_solution(spark):
    rows, df = _graph(spark)
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in rows:
        w[ix[a], ix[b]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    got = {x.page: x.rank for x in pagerank(df).collect()}
    assert max(abs(got[q] - r[ix[q]]) / r[ix[q]] for q in nodes) < 1e-6
    a, h = np.ones(n), np.ones(n)
    for _ in range(5000):
        a = w.T @ h
        a /= np.linalg.norm(a)
        h = w @ a
        h /= np.linalg.norm(h)
    got = {x.page: (x.hub, x.authority) for x in hits(df).collect()}
    for q in nodes:
        gh, ga = got[q]
        assert math.isclose(gh, h[ix[q]], rel_tol=1e-5, abs_tol=1e-9)
        assert math.isclose(ga, a[ix[q]], rel_tol=1e-5, abs_tol=1e-9)


def test_components_hops_and_paths(spark):
    rows, df = _graph(spark)
    rows = rows + [("x", "y", 1), ("y", "z", 2)]
    df = spark.createDataFrame(rows, "src string, dst string, weight long")
    comp = {r.page: (r.component, r.size) for r in connected_components(df).collect()}
    assert comp["z"] == ("x", 3) and comp["x"] == ("x", 3)
    adj = defaultdict(set)
    for a, b, _ in rows:
        adj[a].add(b)
    dist, frontier = {"hub": 0}, ["hub"]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert {r.page: r.hops for r in hops_from(df, "hub").collect()} == dist
    paths = [
        (min(w1, w2), a, b, c)
        for a, b, w1 in rows
        for b2, c, w2 in rows
        if b == b2 and len({a, b, c}) == 3
    ]
    want = sorted(paths, key=lambda x: (-x[0], x[1], x[2], x[3]))[:30]
    got = strongest_two_hop_paths(df, 30).orderBy("rank").collect()
    assert [(r.strength, r.page_a, r.page_b, r.page_c) for r in got] == want
    assert count_paths_at_least(df, 1) == len(paths)


def test_two_hop_paths_with_many_ties_at_the_cut(spark):
    # A made-up graph where every edge weighs the same: a hub with many
    # in- and out-links, so nearly all paths tie at the cut-off strength.
    rows = [(f"in{i:02d}", "hub", 5) for i in range(30)] + [("hub", f"out{j:02d}", 5) for j in range(30)]
    rows += [("in00", "hub2", 7), ("hub2", "out05", 9), ("out05", "in00", 5), ("hub", "in03", 5)]
    df = spark.createDataFrame(rows, "src string, dst string, weight long")
    paths = [
        (min(w1, w2), a, b, c)
        for a, b, w1 in rows
        for b2, c, w2 in rows
        if b == b2 and len({a, b, c}) == 3
    ]
    for k in (1, 7, 40, 200):
        want = sorted(paths, key=lambda x: (-x[0], x[1], x[2], x[3]))[:k]
        got = strongest_two_hop_paths(df, k).orderBy("rank").collect()
        assert [(r.strength, r.page_a, r.page_b, r.page_c) for r in got] == want
