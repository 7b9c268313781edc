"""The nearest known key for a key that is misspelt.

Two keys at most MAX_EDITS insertions, deletions and replacements apart have a
common text that is left after deleting at most that many characters from the
start (the first START characters) of each. So keys are matched by hashes of
all texts their start can be cut to, and only the matches are measured. That
compares a key with those that begin alike, not with all.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.operators.matching import maybe_broadcast
from clickrank.workspace import cut_lineage

MAX_EDITS = 2
START = 16


def cut_starts(key: Column) -> Column:
    """Hashes of the start of a key with every choice of up to MAX_EDITS characters deleted.

    Places from START on lie behind the start; deleting there changes nothing.
    """
    places = combinations(range(START + MAX_EDITS), MAX_EDITS)
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in places])
    start = F.substring(key, 1, START)

    def cut(p: Column) -> Column:
        middle = F.substring(start, p["i"] + 2, p["j"] - p["i"] - 1)
        return F.xxhash64(F.concat(F.substring(start, F.lit(1), p["i"]), middle, F.substring(start, p["j"] + 2, F.lit(START))))

    return F.array_distinct(F.transform(pairs, cut))


def nearest_keys(lost: DataFrame, known: DataFrame, key: str = "tag", total: str = "total") -> DataFrame:
    """(lost_key, suggestion, distance, total): for each key of `lost(key)` the nearest of `known(key, total)`.

    Only known keys at distance 1 to MAX_EDITS count; ties go to the larger total, then
    to the first key by code point. A lost key without any has no row.
    """
    starts = cut_lineage(lost.select(F.col(key).alias("lost_key")).distinct().withColumn("cut", F.explode(cut_starts(F.col("lost_key")))))
    pairs = (
        known.select(F.col(key).alias("suggestion"), total)
        .withColumn("cut", F.explode(cut_starts(F.col("suggestion"))))
        .join(maybe_broadcast(starts, starts.count()), "cut")
        .where(F.abs(F.length("lost_key") - F.length("suggestion")) <= MAX_EDITS)
        .withColumn("distance", F.levenshtein("lost_key", "suggestion", MAX_EDITS))
        .where(F.col("distance") > 0)
    )
    best = F.min(F.struct("distance", (-F.col(total)).alias("less"), "suggestion"))
    return pairs.groupBy("lost_key").agg(best.alias("best")).select(
        "lost_key", "best.suggestion", "best.distance", (-F.col("best.less")).alias(total)
    )
