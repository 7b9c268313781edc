"""Monthly loads: exact repeats, restatements and the latest-load-wins table.

A monthly pair row is keyed by (month, prev, curr, type) exactly as stored,
nulls equal to nulls. A later load of the same key restates its count. The
current table keeps, per key, the row with the greatest loaded_at and, among
rows loaded at that same time, the largest n (null lowest). That rule is a
`max` over (loaded_at, n) per key, so merging loads is associative,
commutative and idempotent: applying loads in any order, in any batches, or
twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR_KEY = ["month", "prev", "curr", "type"]
ROW_COLUMNS = ["month", "prev", "curr", "type", "n", "loaded_at"]


def _max_n_per_load(rows: DataFrame) -> DataFrame:
    """(pair key, loaded_at, n): the largest n of each key at each load time.

    `max` skips nulls, so a null n only survives when every row of that load
    time is null -- "null lowest". After this step a key has one row per
    load time, and picking by loaded_at alone has no ties.
    """
    return rows.groupBy(*PAIR_KEY, "loaded_at").agg(F.max("n").alias("n"))


def latest_per_key(rows: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """One row per pair key: latest loaded_at wins, then the largest n.

    One aggregation over (loaded_at, n), compared in this order, so every row is
    shuffled at most once. With named columns in `by`, there is one row per key for
    each of their values.
    """
    best = rows.groupBy(*by, *PAIR_KEY).agg(F.max(F.struct("loaded_at", "n")).alias("_latest"))
    extra = [c for c in best.columns if c not in (*PAIR_KEY, "_latest")]
    loaded_at, n = F.col("_latest.loaded_at"), F.col("_latest.n")
    # A row without a load time has no place among the loads, so its count is unknown.
    return best.select(*PAIR_KEY, F.when(loaded_at.isNotNull(), n).alias("n"), loaded_at.alias("loaded_at"), *extra)


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once with `copies` = how often it occurs (nulls equal)."""
    return rows.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def restatements(rows: DataFrame) -> DataFrame:
    """Keys loaded at two or more distinct times, with first and latest counts.

    first_n / latest_n are the counts at the first / latest load time (the
    largest if several rows share that time, null lowest).
    """
    per_load = _max_n_per_load(rows).where(F.col("loaded_at").isNotNull())
    agg = per_load.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("latest_loaded"),
        F.min_by("n", "loaded_at").alias("first_n"),
        F.max_by("n", "loaded_at").alias("latest_n"),
    )
    return agg.where(F.col("loads") >= 2).select(
        *PAIR_KEY,
        "first_loaded",
        "latest_loaded",
        "first_n",
        "latest_n",
        F.col("loads").cast("long").alias("loads"),
    )


def count_changes(rows: DataFrame) -> DataFrame:
    """(month, prev, curr, type, loaded_at, change): how each load moved a pair's current count.

    Up to any time, a pair's changes add up to its count in the table as it was
    then; a null count counts as 0.
    """
    n = F.coalesce("n", F.lit(0))
    before = F.lag(n, 1, 0).over(Window.partitionBy(*PAIR_KEY).orderBy("loaded_at"))
    return _max_n_per_load(rows).withColumn("change", n - before).select(*PAIR_KEY, "loaded_at", "change")
