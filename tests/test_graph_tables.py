"""Graph jobs on the small tables against dense solutions built from the same edges."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from clickrank.operators.graph import communities, likeliest_paths, link_edges, pagerank_step
from clickrank.plans import graph
from clickrank.sources.tables import clickstream
from clickrank.workspace import cut_lineage, fixed_partitions

from .conftest import tables_dir


def _dense(spark, folder):
    rows = link_edges(clickstream(spark, folder), "2031-04-01").collect()
    nodes = sorted({r.src for r in rows} | {r.dst for r in rows})
    ix = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        w[ix[r.src], ix[r.dst]] += r.weight
    return nodes, ix, w


def test_pagerank_and_hits_on_the_monthly_graph(spark):
    folder = tables_dir("sf0.01")
    nodes, ix, w = _dense(spark, folder)
    n = len(nodes)
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    got = {x.page: x.rank for x in graph.click_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[q] - r[ix[q]]) / r[ix[q]] for q in nodes) < 1e-6
    a, h = np.ones(n), np.ones(n)
    for _ in range(20000):
        a = w.T @ h
        a /= np.linalg.norm(a)
        h = w @ a
        h /= np.linalg.norm(h)
    got = {x.page: (x.hub, x.authority) for x in graph.hub_authority_scores(spark, folder).collect()}
    for q in nodes:
        gh, ga = got[q]
        assert abs(gh - h[ix[q]]) <= 1e-6 * h[ix[q]] + 1e-9
        assert abs(ga - a[ix[q]]) <= 1e-6 * a[ix[q]] + 1e-9


def test_communities_cover_every_page_within_its_component(spark):
    folder = tables_dir("sf0.001")
    comm = {r.page: (r.community, r.size) for r in graph.link_communities(spark, folder).collect()}
    comp = {r.page: r.component for r in graph.link_components(spark, folder).collect()}
    assert set(comm) == set(comp)
    sizes = {}
    for page, (label, size) in comm.items():
        assert comp[label] == comp[page]
        sizes.setdefault(label, set()).add(size)
    counts = {label: sum(1 for v in comm.values() if v[0] == label) for label in sizes}
    assert all(sizes[label] == {counts[label]} for label in sizes)


def test_scores_with_close_leading_eigenvalues(spark):
    # On this graph plain score updates need well over a thousand steps.
    folder = tables_dir("sf0.001")
    nodes, ix, w = _dense(spark, folder)
    values, vectors = np.linalg.eigh(w @ w.T)
    assert values[-2] > 0.9 * values[-1]
    top = np.abs(vectors[:, -1])
    got = {x.page: x.hub for x in graph.hub_authority_scores(spark, folder).collect()}
    assert max(abs(got[q] - top[ix[q]]) for q in nodes) < 1e-8


def test_communities_of_two_dense_groups_with_a_weak_link(spark):
    ring = [("a", "b", 9), ("b", "c", 9), ("c", "a", 9), ("x", "y", 9), ("y", "z", 9), ("z", "x", 9)]
    edges = spark.createDataFrame([*ring, ("c", "x", 1), ("lone", "a", 0)], "src string, dst string, weight long")
    got = {r.page: (r.community, r.size) for r in communities(edges).collect()}
    assert got == {**dict.fromkeys("abc", ("a", 3)), **dict.fromkeys("xyz", ("x", 3)), "lone": ("lone", 1)}
    assert communities(edges.limit(0)).count() == 0


def test_communities_are_denser_than_chance(spark):
    folder = tables_dir("sf0.01")
    nodes, _, w = _dense(spark, folder)
    of = {r.page: r.community for r in graph.link_communities(spark, folder).collect()}
    labels = np.array([of[q] for q in nodes])
    both = (w + w.T) / (2 * w.sum())
    share = both.sum(1)
    parts = [labels == x for x in set(labels)]
    assert sum(both[np.ix_(p, p)].sum() - share[p].sum() ** 2 for p in parts) > 0.6


def test_likeliest_paths(spark):
    folder = tables_dir("sf0.001")
    nodes, ix, w = _dense(spark, folder)
    np.fill_diagonal(w, 0)
    chance = np.divide(w, w.sum(1, keepdims=True), out=np.zeros_like(w), where=w > 0)
    best = np.zeros(len(nodes))
    best[ix["Front_Page"]] = 1
    for _ in nodes:
        best = np.maximum(best, (best[:, None] * chance).max(axis=0))
    got = {r.page: r for r in graph.likeliest_path_from_front_page(spark, folder).collect()}
    assert got.keys() == {p for p in nodes if best[ix[p]] > 0}
    for page, row in got.items():
        steps = [chance[ix[a], ix[b]] for a, b in zip(row.path, row.path[1:])]
        assert (row.path[0], row.path[-1], len(set(row.path))) == ("Front_Page", page, len(row.path))
        assert row.probability == pytest.approx(best[ix[page]]) == pytest.approx(np.prod(steps))


def test_no_paths_from_a_page_without_links(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "b", 4), ("b", "c", 0)], "src string, dst string, weight long")
    assert likeliest_paths(edges, "b").collect() == []
    assert sorted(r.page for r in likeliest_paths(edges, "a").collect()) == ["a", "b"]


def test_no_two_communities_around_a_hub_would_gain_by_merging(spark):
    links = [("hub", f"s{i}", 10 + i % 3) for i in range(20)] + [(f"s{i}", f"t{i}", 8) for i in range(20)]
    edges = spark.createDataFrame(links, "src string, dst string, weight long")
    of = {r.page: r.community for r in communities(edges).collect()}
    assert len(of) == 41 and len(set(of.values())) > 1
    total = 2 * sum(w for _, _, w in links)
    degree, between = Counter(), Counter()
    for a, b, w in links:
        for x, y in ((a, b), (b, a)):
            degree[of[x]] += w
            between[of[x], of[y]] += w
    for a in degree:
        for b in degree:
            assert a == b or between[a, b] * total <= degree[a] * degree[b]


def test_a_pagerank_step_shuffles_only_the_sums_it_sends(spark):
    with fixed_partitions(spark, 3):
        trans = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 0.5), ("b", "b", 0.5)], "src string, dst string, p double")
        values = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "page string, y double")
        step = pagerank_step(cut_lineage(trans.repartition(3, "src")), cut_lineage(values.repartition(3, "page")), 0.5, 0.8)
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert {r.page: round(r.y, 9) for r in step.collect()} == {"a": 0.7, "b": 1.1}
    assert plan.count("Exchange") == 1
