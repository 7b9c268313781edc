"""Approximate answers from bounded-memory, mergeable summaries.

* Heavy keys by weight: a Misra-Gries summary per task (pandas over Arrow
  batches, at most `counters` keys kept), merged across tasks by a Spark
  aggregation. Each task's undercount is bounded by its mass over
  `counters + 1`; adding the summed bound back gives an estimate that is never
  below the truth and at most `total / (counters + 1)` above it.
* Distinct counts: DataSketches Theta (`theta_sketch_agg`), exact as long as a
  group's distinct values all fit its sketch.
* Quantiles: `percentile_approx` (Greenwald-Khanna summaries, partial
  aggregation before the shuffle).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.workspace import cut_lineage

_SUMMARY_SCHEMA = "key string, weight long, slack long"


def _misra_gries(counters: int, key: str, weight: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        slack = 0
        for batch in batches:
            if batch.empty:
                continue
            sums = batch.groupby(key, sort=False)[weight].sum().astype("int64")
            kept = kept.add(sums, fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = int(kept.nlargest(counters + 1).iloc[-1])
                kept = kept - cut
                # Keys tied at the cut have no weight left but fill free places.
                tied = kept[kept == 0].sort_index()
                kept = kept[kept > 0]
                kept = pd.concat([kept, tied.iloc[: counters - len(kept)]])
                slack += cut
        out = pd.DataFrame({"key": kept.index.astype(object), "weight": kept.values, "slack": 0})
        # One extra row per task carries the task's undercount bound.
        tail = pd.DataFrame({"key": [None], "weight": [0], "slack": [slack]})
        yield pd.concat([out, tail], ignore_index=True).astype({"weight": "int64", "slack": "int64"})

    return summarize


def heavy_keys(
    df: DataFrame, k: int, key: str = "tag", weight: str = "n", counters: int = 2000
) -> DataFrame:
    """Approximate top k keys by summed non-negative `weight`, in one pass.

    Returns (key, estimate) for up to k keys with estimate in
    [true, true + total / (counters + 1)]. Every key whose true total exceeds
    the k-th largest true total by more than that bound is returned.
    """
    rows = df.select(F.col(key).alias(key), F.col(weight).cast("long").alias(weight)).where(
        F.col(key).isNotNull() & F.col(weight).isNotNull()
    )
    summaries = rows.mapInPandas(_misra_gries(counters, key, weight), _SUMMARY_SCHEMA)
    # The input is read exactly once: the merged summaries (at most
    # `counters` rows per task plus one slack row each) are materialised in
    # the shared checkpoint folder, and both the summed undercount bound and
    # the top k are read from that small table.
    merged = cut_lineage(
        summaries.groupBy("key").agg(F.sum("weight").alias("weight"), F.sum("slack").alias("slack"))
    )
    slack_total = merged.where(F.col("key").isNull()).agg(F.sum("slack")).first()[0] or 0
    best = (
        merged.where(F.col("key").isNotNull())
        .orderBy(F.col("weight").desc(), F.col("key").asc())
        .limit(k)
    )
    return best.select(
        F.col("key").alias(key), (F.col("weight") + F.lit(int(slack_total))).alias("estimate")
    )


def approx_distinct(
    df: DataFrame, group: Sequence[str], value: str, out: str, lg_k: int = 12
) -> DataFrame:
    """Approximate distinct count of `value` per group: exact below 2^lg_k, ~1.6% error beyond at lg_k=12."""
    return df.groupBy(*group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_k)).alias(out)
    )


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    qs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Rows (group..., q, value) with approximate quantiles of `value`.

    The returned value's rank is within len/accuracy of q * len.
    """
    arr = df.groupBy(*group).agg(
        F.percentile_approx(F.col(value), list(qs), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return arr.select(*group, F.explode(pairs).alias("_p")).select(
        *group, F.col("_p.q").alias("q"), F.col("_p.v").alias(value)
    )
