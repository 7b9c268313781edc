"""Exact search and clustering of vectors against plain Python, over rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from clickrank.llm import centroids, top_k_search
from clickrank.llm.vectors import LARGEST

NAN = float("nan")


def _rows(n, width=64, spread=0.2):
    """Some groups of near vectors, many copies of one, ties, and vectors that are not whole."""
    rng = np.random.default_rng(n)
    middles = rng.normal(0, 0.3, (7, width))
    rows = [(i, [float(x) for x in middles[i % 7] + rng.normal(0, spread, width)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(n // 2)]
    odd = [None, [], [NAN] * width, [None] + [0.1] * (width - 1), [float("inf")] * width, [0.5, -0.25], [0.0] * width]
    return rows + [(10 * n + 25 * i, v) for i, v in enumerate([*odd, [1e30] * 3, [-2.5] * width])]


def _tables(spark, folder, rows):
    extra = "label int, score double, vector string, shard string, cluster string"
    schema = f"vec_id long, embedding array<float>, {extra}"
    spark.createDataFrame([(*r, *[None] * 5) for r in rows], schema).repartition(3).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


def _whole(rows):
    scaled = []
    for vec_id, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            clipped = [max(-LARGEST, min(LARGEST, 256 * float(np.float32(x)))) for x in v]
            scaled.append((vec_id, [math.floor(x) for x in clipped]))
    return scaled


@pytest.mark.parametrize("n", [0, 3, 90, 2500])
def test_search_finds_what_a_full_comparison_finds(spark, tmp_path, n):
    rows = _rows(n) if n else []
    got = top_k_search.most_alike_vectors(spark, _tables(spark, tmp_path, rows)).collect()
    whole, want = _whole(rows), []
    for q, a in whole:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in whole if i != q)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_with_other_queries_and_repeated_rows(spark):
    vectors = spark.createDataFrame([(1, [1, 0]), (1, [3, 0]), (2, [2, 0]), (None, [9, 9])], "vec_id long, vector array<int>")
    queries = spark.createDataFrame([(2, [1, 1]), (7, [1])], "vec_id long, vector array<int>")
    got = top_k_search.largest_products(vectors, queries, 5).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 1, 3), (7, 1, 1, 3), (7, 2, 2, 2)]


def test_tree_leaves_out_far_nodes():
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-5, 5, (2000, 8)) + 300 * (i + 1) for i in range(4)])
    tree = top_k_search.BallTree(np.arange(len(vectors)), vectors)
    asked = []
    bounds = tree.bounds
    tree.bounds = lambda node, *rest: asked.append(node) or bounds(node, *rest)
    place, scores, ids = tree.search(np.array([-1]), np.ones((1, 8), np.int64), np.array([top_k_search.NO_SCORE]), 5)
    sums = vectors.sum(axis=1)
    assert scores.tolist() == sorted(sums.tolist())[:-6:-1]
    assert len(set(asked)) < len(tree.nodes) / 2


def _clusters(rows, k=40, steps=5):
    kept = [(i, v) for i, v in _whole(rows) if len(v) == 64]
    firsts = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centres = [v for _, v in firsts]

    def assign():
        far = [[sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centres] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(steps):
        own = assign()
        for c in range(len(centres)):
            members = [v for (_, v), (o, _) in zip(kept, own, strict=True) if o == c]
            if members:
                centres[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    own = assign()
    each = [sum(d for o, d in own if o == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, o, d, each[o], sum(each), digest[o]) for (i, _), (o, d) in zip(kept, own, strict=True)]


@pytest.mark.parametrize("n", [0, 20, 700])
def test_clusters_are_those_of_plain_steps(spark, tmp_path, n):
    rows = _rows(n, spread=0.05) if n else []
    rows += rows[:3]  # repeated rows
    got = centroids.embedding_clusters(spark, _tables(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(_clusters(rows))


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours_in_turn(dimensions, bits):
    axes = np.meshgrid(*[np.arange(1 << bits)] * dimensions)
    points = np.stack([a.ravel() for a in axes], axis=1)
    place = centroids.hilbert_place(points, bits)
    assert sorted(place.tolist()) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1)
    assert set(steps.tolist()) == {1}


def test_boxes_rule_out_far_centroids():
    centres = np.array([[0, 0], [10, 10], [100, 100], [11, 9]])
    assert centroids.candidates(np.array([8, 8]), np.array([12, 12]), centres).tolist() == [1, 3]
