"""How densely pages link to each other: core numbers and triangles.

Both look at neighbours only: two different pages joined by a link in either
direction, however often it was clicked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickrank.operators.graph import nodes_of
from clickrank.workspace import cut_lineage


def neighbours(edges: DataFrame) -> DataFrame:
    """(u, v) for every page u and each of its neighbours v, from `edges(src, dst)`."""
    there = edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return there.unionByName(there.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.count(F.lit(1)).alias("neighbours"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """(page, neighbours, core) of every page of `edges(src, dst)`.

    core is the largest k for which the page is in a set of pages that each have k
    neighbours in the set. Every page starts with its number of neighbours. In each
    round it drops to the largest k such that k of its neighbours are at k or more,
    until none drops. Neighbours are counted by their value before they meet, so a
    page with very many is no heavy group. The rounds are as many as the longest
    way by which one page's drop pulls down others, few in a link graph.
    """
    links = cut_lineage(neighbours(edges))
    state = cut_lineage(_degrees(links).withColumn("core", F.col("neighbours")))
    higher = Window.partitionBy("u").orderBy(F.desc("at"))
    moving = True
    while moving:
        theirs = state.select(F.col("u").alias("v"), F.col("core").alias("core_v"))
        counts = (
            links.join(theirs, "v")
            .join(state.select("u", "core"), "u")
            .groupBy("u", F.least("core", "core_v").alias("at"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("reached", F.sum("n").over(higher))
        )
        lower = counts.groupBy("u").agg(F.max(F.least("at", "reached")).alias("lower"))
        seen = Observation()
        dropped = F.count_if(F.col("lower") < F.col("core")).alias("dropped")
        state = cut_lineage(state.join(lower, "u").observe(seen, dropped).select("u", "neighbours", F.col("lower").alias("core")))
        moving = seen.get["dropped"] > 0
    return _for_all_pages(edges, state, "neighbours", "core")


def _for_all_pages(edges: DataFrame, counts: DataFrame, *columns: str) -> DataFrame:
    """`counts(u, columns...)` by page, with 0 for pages that have no neighbours."""
    found = nodes_of(edges).join(counts.withColumnRenamed("u", "page"), "page", "left")
    return found.select("page", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])


def triangles(edges: DataFrame) -> DataFrame:
    """(page, neighbours, triangles) of every page of `edges(src, dst)`.

    triangles = pairs of the page's neighbours that are neighbours of each other.
    Each pair of neighbours is kept once, at the page with fewer neighbours. No page
    then keeps more than the root of twice the number of pairs, not even one that all
    others link to. A triangle is found once, as a page that both ends of a pair keep.
    """
    links = cut_lineage(neighbours(edges))
    degrees = cut_lineage(_degrees(links))
    theirs = degrees.select(F.col("u").alias("v"), F.col("neighbours").alias("neighbours_v"))
    once = F.struct("neighbours", "u") < F.struct("neighbours_v", "v")
    kept = cut_lineage(links.join(degrees, "u").join(theirs, "v").where(once).select("u", "v"))
    lists = kept.groupBy("u").agg(F.collect_list("v").alias("kept_u"))
    lists_v = lists.select(F.col("u").alias("v"), F.col("kept_u").alias("kept_v"))
    found = kept.join(lists, "u").join(lists_v, "v").select("u", "v", F.explode(F.array_intersect("kept_u", "kept_v")).alias("w"))
    each = found.select(F.explode(F.array("u", "v", "w")).alias("u")).groupBy("u").agg(F.count(F.lit(1)).alias("triangles"))
    return _for_all_pages(edges, degrees.join(each, "u", "left"), "neighbours", "triangles")
