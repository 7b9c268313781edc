"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards of equal size by a hash. Each shard is
searched with a ball tree: a node's ball bounds the inner product of any query
with the vectors inside, so nodes are visited in the order of their bounds and
left out once the bound is below the k-th best score found so far.

Every query first searches its home shard. Its k-th score from there goes with
it to the other shards, which then only return what reaches it. So most shards
return next to nothing, and the results of all shards are those of a full
comparison.

With n vectors there are about sqrt(n / 1000) shards: both their size and the
number of visits per query grow with the root of n.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.vectors import integer_vectors, matrix, products
from clickrank.workspace import cut_lineage

TOP = 5
QUERY_STEP = 50
LEAF = 256  # vectors in a leaf at most
QUERY_BLOCK = 1024  # queries that go down a tree together
NO_SCORE = -(1 << 62)


class BallTree:
    """Vectors of one shard; nodes as (start, end, centre, radius) over `ids` and `vectors`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.nodes, self.children = [], {}
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            own = vectors[order[start:end]].astype(np.float64)
            centre = own.mean(axis=0)
            radius = sqrt(((own - centre) ** 2).sum(axis=1).max())
            radius += 1e-9 * (radius + sqrt((centre**2).sum()))  # more than rounding may take from a bound
            if parent is not None:
                self.children.setdefault(parent, []).append(len(self.nodes))
            if end - start > LEAF:
                half = (end - start) // 2
                widest = own[:, np.ptp(own, axis=0).argmax()]
                order[start:end] = order[start:end][np.argpartition(widest, half)]
                todo += [(start, start + half, len(self.nodes)), (start + half, end, len(self.nodes))]
            self.nodes.append((start, end, centre, radius))
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, node: int, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What the inner product of each query with a vector in the node is at most."""
        _, _, centre, radius = self.nodes[node]
        return queries @ centre + lengths * radius

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> np.ndarray:
        """Rows (query's place, score, vec_id): each query's k best here that reach its floor.

        Nodes come in the order of how far their bound is above some query's k-th score.
        """
        kth, last = floors.copy(), np.full(len(ids), np.iinfo(np.int64).max)
        found = np.empty((3, 0), np.int64)
        points = queries.astype(np.float64)
        lengths = np.sqrt((points**2).sum(axis=1))
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            near = np.flatnonzero(self.bounds(node, points, lengths) >= kth)
            if not len(near):
                continue
            if node in self.children:
                for child in self.children[node]:
                    above = (self.bounds(child, points[near], lengths[near]) - kth[near]).max()
                    heapq.heappush(heap, (-above, child))
                continue
            start, end, _, _ = self.nodes[node]
            scores = products(queries[near], self.vectors[start:end])
            own, floor = self.ids[start:end], kth[near, None]
            better = (scores > floor) | (scores == floor) & (own < last[near, None])
            who, what = np.nonzero(better & (own != ids[near, None]))
            found, full = best(np.hstack([found, [near[who], scores[who, what], own[what]]]), k)
            kth[full[0]], last[full[0]] = full[1:]
        return found


def best(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of (place, score, vec_id), the k best for each place, and the k-th of those that have k."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    firsts = np.flatnonzero(np.diff(rows[0], prepend=-1))
    rank = np.arange(rows.shape[1]) - np.repeat(firsts, np.diff(firsts, append=rows.shape[1]))
    return rows[:, rank < k], rows[:, rank == k - 1]


def _searched(batches: Iterable[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Results of whole shards. Rows are sorted by shard, a shard's vectors before its queries."""
    shard, tree, parts = None, None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        vectors = matrix(batch["vector"], width)
        ids, floors = batch["vec_id"].to_numpy(), batch["floor"]
        cuts = np.flatnonzero(np.diff(shards * 2 + floors.is_valid().to_numpy(zero_copy_only=False))) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shards)], strict=True):
            if start == end:
                continue
            if shards[start] != shard:
                shard, tree, parts = shards[start], None, []
            if not floors[start].is_valid:
                parts.append((ids[start:end], vectors[start:end]))
                continue
            if parts:
                tree, parts = BallTree(*map(np.concatenate, zip(*parts, strict=True))), []
            for at in range(start, end if tree else start, QUERY_BLOCK):
                block = slice(at, min(at + QUERY_BLOCK, end))
                floor = floors[block].to_numpy()
                place, scores, near = tree.search(ids[block], vectors[block], floor, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[block][place], near, scores)], ["query_id", "vec_id", "score"]
                )


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k vectors with the largest inner products.

    Both tables have integer vectors as (vec_id, vector). Ties go to the smaller
    vec_id, and a vector is never a result of a query with its own vec_id. If
    vectors differ in length, missing components count as 0. Rows that repeat a
    vec_id count once, with the largest vector; rows without one are left out.
    """
    both = vectors.select("vec_id", "vector", F.lit(False).alias("asks")).unionByName(
        queries.select("vec_id", "vector", F.lit(True).alias("asks"))
    )
    rows = cut_lineage(both.where(F.col("vec_id").isNotNull()).groupBy("vec_id", "asks").agg(F.max("vector").alias("vector")))
    n, width = rows.agg(F.count_if(~F.col("asks")), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    shards = max(1, ceil(sqrt(n / 1000)))
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    rows = rows.select("vec_id", padded.alias("vector"), home.alias("shard"), "asks")
    none = F.lit(None).cast("long")
    held = rows.where(~F.col("asks")).select("shard", none.alias("floor"), "vec_id", "vector")
    asking = rows.where("asks").drop("asks")

    def visit(visitors: DataFrame) -> DataFrame:
        return (
            held.unionByName(visitors)
            .repartitionById(shards, F.col("shard").cast("int"))
            .sortWithinPartitions("shard", F.col("floor").isNotNull())
            .mapInArrow(lambda batches: _searched(batches, width, k), "query_id bigint, vec_id bigint, score bigint")
        )

    at_home = cut_lineage(visit(asking.withColumn("floor", F.lit(NO_SCORE))))
    known = at_home.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("shard"))
    away = (
        asking.join(known, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("floor", F.when(F.col("n") == k, F.col("least")).otherwise(NO_SCORE))
        .select(F.explode(others).alias("shard"), "floor", "vec_id", "vector")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(visit(away))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def most_alike_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every QUERY_STEP-th vec_id, the TOP other vectors with the largest inner products."""
    vectors = integer_vectors(spark, tables_dir)
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
