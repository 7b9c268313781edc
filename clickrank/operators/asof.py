"""What a total was at the time of each event.

A total that changes over time is kept as changes (time, amount). Its value at
an event is the sum of all changes up to then. The sums are taken per hour
first, then within the hour of each event, so a key holding a large share of
all events or changes is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(events: DataFrame, changes: DataFrame, key: Sequence[str], out: str = "total") -> DataFrame:
    """`events(event_id, at, key...)` with the sum of `changes(at, amount, key...)` up to and including `at`.

    The sum is 0 where there are no changes yet. Rows with a null key or time must be left out before.
    """
    key = list(key)
    both = events.select("event_id", "at", *key, F.lit(0).cast("long").alias("amount"), F.lit(True).alias("asks"))
    both = both.unionByName(
        changes.select(F.lit(None).cast("long").alias("event_id"), "at", *key, "amount", F.lit(False).alias("asks"))
    ).withColumn("_hour", F.floor(F.unix_seconds("at") / 3600))
    hours = both.groupBy(*key, "_hour").agg(F.sum("amount").alias("_sum"), F.max("asks").alias("_asked"))
    earlier = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).where("_asked")
    inside = Window.partitionBy(*key, "_hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Summed before the join, rows are in the order that the join needs and are sorted only once.
    asked = both.withColumn("_inside", F.sum("amount").over(inside)).where("asks")
    return asked.join(starts.select(*key, "_hour", "_start"), [*key, "_hour"]).select(
        "event_id", "at", *key, (F.col("_start") + F.col("_inside")).alias(out)
    )
