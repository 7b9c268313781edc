"""Group vectors around centroids, exactly, comparing each with few of them.

The vectors are put in the order of a Hilbert curve and cut into blocks, so a
block holds vectors that lie close together. Each block keeps the least and
greatest value of every component, its box. The least and greatest distance
from a centroid to the box rule out centroids that cannot be nearest to any
vector inside; only the others are compared with the block's vectors.

The curve runs through PROJECTIONS sums of all components with fixed random
signs. It decides how tight the boxes are, never what the result is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.vectors import integer_vectors, matrix, products
from clickrank.workspace import cut_lineage

WIDTH = 64
CLUSTERS = 40
STEPS = 5
SEED = 2
BLOCK = 512  # vectors in a box
PROJECTIONS = 8
CURVE_BITS = 8
TYPICAL_SUM = 256  # about how large the sums of unit vectors in 256ths are
MOST = (1 << 63) - 1


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through a cube; (n, dimensions) of `bits`-bit numbers.

    Going down from the top bit, each halving of the cube turns or mirrors what
    is below; what is left are the digits of the place in Gray code.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        top, below = one << np.uint64(bit), (one << np.uint64(bit)) - one
        for axis in range(len(x)):
            high = x[axis] & top != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    digits = [x[axis] >> np.uint64(bit) & one for bit in range(bits - 1, -1, -1) for axis in range(len(x))]
    place, digit = np.zeros(len(points), np.uint64), np.zeros(len(points), np.uint64)
    for gray in digits:
        digit ^= gray
        place = place << one | digit
    return place


def _curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Sort keys along the curve; sums are squeezed into 0..255, so any range of values will do."""
    signs = np.random.default_rng(SEED).choice([-1, 1], (vectors.shape[1], PROJECTIONS))
    sums = vectors.astype(np.float64) @ signs
    half = 1 << CURVE_BITS - 1
    squeezed = half + np.floor((half - 1) * sums / (np.abs(sums) + TYPICAL_SUM))
    return (hilbert_place(squeezed, CURVE_BITS) ^ np.uint64(1 << 63)).view(np.int64)


def in_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """`vectors(vec_id, vector)` along the curve; the first row of each block has its box in `low` and `high`."""

    @F.arrow_udf("bigint")
    def place(rows: pa.Array) -> pa.Array:
        return pa.array(_curve_keys(matrix(rows, width)))

    def boxes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            low, high = [None] * len(rows), [None] * len(rows)
            for at in range(0, len(rows), BLOCK):
                low[at], high[at] = rows[at : at + BLOCK].min(axis=0), rows[at : at + BLOCK].max(axis=0)
            kind = pa.list_(pa.int32())
            columns = [batch["vec_id"], batch["vector"], pa.array(low, kind), pa.array(high, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "low", "high"])

    placed = vectors.withColumn("place", place("vector"))
    # Equal vectors share a place; the vec_id keeps many of them from meeting in one task.
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(
        boxes, "vec_id bigint, vector array<int>, low array<int>, high array<int>"
    )


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Places of the centroids that may be nearest to a vector inside the box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def nearest(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(batch, vectors, cluster, squared distance) for the batches of `in_blocks`.

    A block may go on in the next batch; its box then holds there too.
    """
    chosen = np.arange(len(centroids))
    norms = (centroids**2).sum(axis=1)
    for batch in batches:
        rows = matrix(batch["vector"], centroids.shape[1]).astype(np.int64)
        cluster, distance = np.empty(len(rows), np.int32), np.empty(len(rows), np.int64)
        starts = np.flatnonzero(batch["low"].is_valid().to_numpy(zero_copy_only=False)).tolist()
        boxes = [matrix(batch[side].drop_null(), centroids.shape[1]).astype(np.int64) for side in ("low", "high")]
        parts = [(0, None), *zip(starts, zip(*boxes, strict=True), strict=True)]
        for (start, box), end in zip(parts, [*starts, len(rows)], strict=True):
            if box:
                chosen = candidates(*box, centroids)
            own = slice(start, end)
            away = norms[chosen] - 2 * products(rows[own], centroids[chosen])
            best = away.argmin(axis=1)
            cluster[own] = chosen[best]
            distance[own] = np.take_along_axis(away, best[:, None], axis=1)[:, 0] + (rows[own] ** 2).sum(axis=1)
        yield batch, rows, cluster, distance


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple]:
    """By cluster: number of vectors, sums of their components, sum of their distances.

    Each task adds up its own vectors, so a row per cluster and task is shuffled
    and a row per cluster reaches the driver.
    """
    width = centroids.shape[1]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, far = np.zeros(len(centroids), np.int64), defaultdict(int)
        sums = np.zeros((len(centroids), width), np.int64)
        for _, rows, cluster, distance in nearest(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster).tolist():
                sums[c] += rows[cluster == c].sum(axis=0)
                far[c] += sum(distance[cluster == c].tolist())
        used = np.flatnonzero(count)
        columns = [
            pa.array(used),
            pa.array(count[used]),
            pa.array(list(sums[used]), pa.list_(pa.int64())),
            pa.array([Decimal(far[c]) for c in used.tolist()], pa.decimal128(38, 0)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums", "far"])

    totals = (
        blocks.mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>, far decimal(38, 0)")
        .groupBy("cluster")
        .agg(F.sum("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]), F.sum("far"))
    )
    return {row[0]: (row[1], row[2], int(row[3])) for row in totals.collect()}


def cluster(vectors: DataFrame, k: int = CLUSTERS, steps: int = STEPS, seed: int = SEED, width: int = WIDTH) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every row of `vectors(vec_id, vector)`.

    The vectors hold integers and have `width` components each. The first
    centroids are the k vectors whose vec_ids have the smallest hashes (fewer if
    there are fewer vectors). In each step vectors go to the nearest centroid,
    the first of equals, and a centroid moves to the mean of its vectors,
    rounded down; one without vectors stays. Rows that repeat count as often as
    they stand there. Rows without a vec_id are grouped, but start no cluster
    while others can. Inertia is the sum of the squared distances.
    """
    blocks = cut_lineage(in_blocks(vectors, width))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    firsts = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in firsts], np.int64).reshape(-1, width)
    for _ in range(steps if len(centroids) else 0):
        for c, (n, sums, _) in cluster_sums(blocks, centroids).items():
            centroids[c] = [x // n for x in sums]
    found = cluster_sums(blocks, centroids) if len(centroids) else {}
    inertia = min(MOST, sum(far for _, _, far in found.values()))
    rows = [(c, min(MOST, far), inertia, centroids[c].tolist()) for c, (_, _, far) in found.items()]
    named = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    )

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, own, distance in nearest(batches, centroids):
            columns = [batch["vec_id"], pa.array(own), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return assigned.join(F.broadcast(named), "cluster")  # a row for each of k clusters at most


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of WIDTH components: its cluster, how far it is from the centre, and how tight the clusters are."""
    vectors = integer_vectors(spark, tables_dir).where(F.size("vector") == WIDTH)
    return cluster(vectors).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
