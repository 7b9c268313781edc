"""Orderings, top-k selections and ranks.

Four shapes of ranking, each planned so no task ever holds an unbounded
group:

* `top_k` -- one global top k. Planned as `TakeOrderedAndProject`: every
  task keeps its own k best rows and only those reach the final merge.
* `top_k_per_group` -- top k inside each group. A hot group is first split
  into salted sub-groups that each keep k rows; the final ranking of a group
  then sees at most `salt_buckets * k` candidates.
* `ranks_of` -- the positions of a few chosen rows among all, by counting
  the rows ahead of each; nothing is sorted.
* `global_rank` -- the 1-based position of every row in a total order (per
  group if asked), computed like a distributed zip-with-index: a range
  exchange sorts the rows into ordered partitions, a tiny table of
  per-partition counts gives each partition its offset, and each row's rank
  is its offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.workspace import cut_lineage

# Default tie-break of every ranking: total descending, then key ascending
# by code point (Spark compares strings as UTF-8 bytes, i.e. by code point).


def order_by_total(total: str = "total", key: str | Sequence[str] = "tag") -> list[Column]:
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(total).desc(), *[F.col(k).asc() for k in keys]]


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], rank: str | None = "rank"
) -> DataFrame:
    """The first k rows of `order` (all rows if fewer), with a 1-based rank.

    `order` must be a total order (end it with a unique key) for the result
    to be repeatable.
    """
    limited = df.orderBy(*order).limit(k)
    if rank is None:
        return limited
    # At most k rows reach this single-partition window.
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_on: Sequence[str],
    rank: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """Top k rows of every group, ranked 1..k, safe for very hot groups.

    Stage one ranks within (group, salt), salt being a hash of `salt_on`
    (the unique key inside a group), and keeps k rows per sub-group; Spark
    also applies the row limit on the map side before the shuffle. Stage two
    ranks the surviving candidates of each group. The union of the sub-group
    winners always contains the group winners, so the result is exact.
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)


_PART_SHIFT = 33  # monotonically_increasing_id(): partition index << 33 | row index


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    rank: str = "rank",
    running_sum: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in `order` (within `group`).

    `order` must be a total order. `running_sum=(value, out)` also adds the
    sum of `value` over all rows up to and including this one.

    The rows are range-partitioned and sorted once and written to the shared
    checkpoint folder; the numbering and the per-partition counts both read that
    copy, so they always agree. The only data brought together is one row per
    (partition, group) -- at most the number of partitions plus groups --
    which is joined back.
    """
    group = list(group)
    ordered = cut_lineage(df.orderBy(*[F.col(g).asc() for g in group], *order))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _PART_SHIFT)
    )
    stats = [F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")]
    if running_sum:
        stats.append(F.sum(running_sum[0]).alias("_s"))
    per_part = tagged.groupBy("_part", *group).agg(*stats)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        "_part",
        *group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_offset")]
            if running_sum
            else []
        ),
    )
    cond = [tagged["_part"] == offsets["_part"]] + [
        tagged[g].eqNullSafe(offsets[g]) for g in group
    ]
    # Without groups the offsets table has one row per partition: a proven
    # bound, so it is broadcast. With groups its size also depends on the
    # number of groups, so adaptive execution decides from its real size.
    small = F.broadcast(offsets) if not group else offsets
    joined = tagged.join(small, cond, "inner").drop(offsets["_part"])
    for g in group:
        joined = joined.drop(offsets[g])
    out = joined.withColumn(
        rank, F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    )
    if running_sum:
        value, name = running_sum
        within = Window.partitionBy("_part", *group).orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(name, F.col("_s_offset") + F.sum(value).over(within)).drop(
            "_s_offset"
        )
    return out.drop("_mid", "_part", "_first", "_offset")


def ranks_of(
    totals: DataFrame, chosen: DataFrame, max_chosen: int, total: str = "total", key: str = "tag"
) -> DataFrame:
    """(key, total, rank) of the `chosen` rows of `totals`: their place by total descending, then key.

    `max_chosen` is a proven upper bound on the rows of `chosen`, which every task
    gets as one sorted list. A row looks up by halving how many chosen rows are
    ahead of it, and rows are counted by that number before the shuffle. The last
    row of each count is the chosen row itself, and the counts up to it add up to
    its rank. No chosen rows give no rows.
    """
    place = F.struct(F.bitwise_not(total).alias("_down"), F.col(key).alias("_key"))
    listed = chosen.agg(F.array_sort(F.collect_list(place)).alias("_listed"))
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(max_chosen.bit_length()))])
    ahead = F.aggregate(
        strides,
        F.lit(0),
        lambda at, stride: F.when(F.get("_listed", at + stride - 1) < F.col("_place"), at + stride).otherwise(at),
    )
    counts = (
        totals.select(place.alias("_place"), listed.scalar().alias("_listed"))
        .select("_place", ahead.alias("_ahead"), F.size("_listed").alias("_size"))
        .where(F.col("_ahead") < F.col("_size"))
        .groupBy("_ahead")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_place").alias("_last"))
    )
    # At most `max_chosen` rows reach this single-partition window.
    return counts.select(
        F.col("_last._key").alias(key),
        F.bitwise_not("_last._down").alias(total),
        F.sum("_n").over(Window.orderBy("_ahead")).alias("rank"),
    )


def bucket_by_total(df: DataFrame, buckets: int, total: str = "total") -> DataFrame:
    """Add `bucket = total mod buckets` (0..buckets-1, also for negative totals).

    This is how a sort with several reducers and hash partitioning on the
    total lays rows out: each bucket sorted on its own.
    """
    return df.withColumn("bucket", F.pmod(F.col(total), F.lit(buckets)).cast("int"))


def first_rows_of_buckets(
    df: DataFrame, buckets: int, k: int, total: str = "total", key: str = "tag"
) -> DataFrame:
    """First k rows when bucketed runs are read one after another.

    Order: bucket ascending, then total descending, then key ascending.
    """
    b = bucket_by_total(df, buckets, total)
    return b.orderBy(F.col("bucket").asc(), *order_by_total(total, key)).limit(k)
