"""Expected numbers of steps until a random walk ends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil, sqrt

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickrank.workspace import cut_lineage, drop_scratch, fixed_partitions, rewritten, scratch_path

TOLERANCE = 1e-10
CYCLE = 20  # search directions kept at once
PART_MOVES = 1_000_000


def _observed(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    seen = Observation()
    return cut_lineage(df.observe(seen, *metrics)), seen.get


def _moved(moves: DataFrame, values: DataFrame, value) -> DataFrame:
    """(page, moved): the mean of `value` over where the walk goes next, 0 at the end."""
    there = values.select(F.col("page").alias("next"), value.alias("x"))
    return moves.join(there, "next").groupBy("page").agg(F.sum(F.col("share") * F.col("x")).alias("moved"))


@contextmanager
def _with_moved(moves: DataFrame, values: DataFrame, value) -> Iterator[DataFrame]:
    """`values` with what `_moved` gives, which is kept in files meanwhile, as they have a measured size."""
    spark = values.sparkSession
    path = scratch_path(spark, "moved")
    try:
        moved = rewritten(_moved(moves, values, value), path)
        yield values.join(moved, "page", "left").fillna(0.0, ["moved"])
    finally:
        drop_scratch(spark, path)


def steps_until_end(moves: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(page, steps) from `moves(page, next, share)`: expected further steps of a walk at each page.

    `share` is the chance of going from page to next; what is missing to 1 is the
    chance of ending there. `next` is null in a row that only names a page. An end
    must be within reach of every page.

    Pages are numbered first. Moves stay partitioned by where they lead and values by
    page, so that a step shuffles nothing but the sums it sends back along the moves.
    """
    spark = moves.sparkSession
    pages = moves.groupBy("page").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("goes_on"))
    pages = cut_lineage(pages.withColumn("number", F.monotonically_increasing_id()))
    ends = pages.select("page", "number"), pages.select(F.col("page").alias("next"), F.col("number").alias("to"))
    numbered = moves.join(ends[0], "page").join(ends[1], "next")
    links = cut_lineage(numbered.select(F.col("number").alias("page"), F.col("to").alias("next"), "share"))
    parts = max(spark.sparkContext.defaultParallelism, ceil(links.count() / PART_MOVES))
    with fixed_partitions(spark, parts):
        links = cut_lineage(links.repartition(parts, "next").sortWithinPartitions("next")).persist()
        start = pages.select(F.col("number").alias("page"), "goes_on").repartition(parts, "page")
        try:
            steps = _solved(links, start.sortWithinPartitions("page"), tolerance)
        finally:
            links.unpersist()
    return pages.select("page", "number").join(steps.withColumnRenamed("page", "number"), "number").select("page", "steps")


def _solved(moves: DataFrame, pages: DataFrame, tolerance: float) -> DataFrame:
    """(page, steps) from `moves(page, next, share)` and `pages(page, goes_on)`.

    The steps e solve e = c + P e, with c the chance to go on. They are found by
    minimal residuals: from what is still missing, directions are made by moving
    along the chain, and the best mix of them is taken, in cycles of CYCLE moves.
    A move is one join and one sum over the table; only sums of products reach the
    Spark driver. Ends when no page's equation is off by more than `tolerance`.
    """
    sizes = F.max(F.abs("missing")).alias("most"), F.sum(F.col("missing") ** 2).alias("square")
    state, left = _observed(pages.withColumns({"steps": F.lit(0.0), "missing": F.col("goes_on")}), *sizes)
    while (left["most"] or 0) > tolerance:
        length = sqrt(left["square"])
        basis = state.withColumn("v", F.array(F.col("missing") / length))
        table = np.zeros((CYCLE + 1, CYCLE))
        for n in range(1, CYCLE + 1):
            products = [F.sum(F.col("moved") * F.get("v", F.lit(i))).alias(f"v{i}") for i in range(n)]
            with _with_moved(moves, basis, F.element_at("v", -1)) as joined:
                basis, found = _observed(joined, F.sum(F.col("moved") ** 2).alias("square"), *products)
            along = np.array([found[f"v{i}"] for i in range(n)])
            rest = sqrt(max(found["square"] - float(along @ along), 0.0))
            table[:n, n - 1], table[n, n - 1] = along, rest
            goal = np.zeros(n + 1)
            goal[0] = length
            system = np.eye(n + 1, n) - table[: n + 1, :n]
            mix = np.linalg.lstsq(system, goal)[0]
            off = float(np.linalg.norm(goal - system @ mix))
            if rest < 1e-7 or off < tolerance / 2 or n == CYCLE:
                break
            known = sum((F.get("v", F.lit(i)) * float(a) for i, a in enumerate(along)), F.lit(0.0))
            basis = basis.withColumn("v", F.concat("v", F.array((F.col("moved") - known) / rest))).drop("moved")
        added = sum((F.get("v", F.lit(i)) * float(m) for i, m in enumerate(mix)), F.lit(0.0))
        better = basis.select("page", "goes_on", (F.col("steps") + added).alias("steps"))
        missing = F.col("goes_on") + F.col("moved") - F.col("steps")
        with _with_moved(moves, better, F.col("steps")) as after:
            state, left = _observed(after.withColumn("missing", missing).drop("moved"), *sizes)
    return state.select("page", "steps")
