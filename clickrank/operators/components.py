"""Connected components of a link table, by alternating star steps.

Each step hangs nodes directly under the smallest neighbour they know of, so
long chains fold up in a number of rounds that grows with the logarithm of
their length. A round is two aggregations and two joins over the links; no
component is ever gathered in one task or on the Spark driver, and a node with
very many links only contributes partial minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.workspace import cut_lineage


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of all links: equal only if nothing changed."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # The larger neighbours of u are the first ends of the links whose second end is u.
    return links.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(
        F.col("w").alias("u"), F.col("m").alias("v")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where(F.col("v") != F.col("m"))
    return least.select("u", F.col("m").alias("v")).unionByName(
        moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`.

    Direction, repeated links and links with a null end do not matter. The
    component is its smallest node. A node linked only to itself is its own
    component. An empty table gives an empty result.
    """
    ends = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    current = cut_lineage(
        ends.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    loops = ends.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    state = _state(current)
    while state[0]:
        current = cut_lineage(_small_star(_large_star(current).distinct()).distinct())
        before, state = state, _state(current)
        if state == before:
            break
    labelled = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = current.select(F.col("v").alias("node")).unionByName(loops).distinct()
    return labelled.unionByName(
        alone.join(labelled, "node", "left_anti").select("node", F.col("node").alias("component"))
    )
