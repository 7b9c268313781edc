"""Pages that were busy and then fell silent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUSY_CLICKS = 5
BUSY = "1 hour"
SILENT = "2 hours"


def silences(clicks: DataFrame, until: datetime | None, busy_clicks: int = BUSY_CLICKS) -> DataFrame:
    """(page, last_click, clicks) from `clicks(page, event_time, n)`, known up to the time `until`.

    A page fell silent at last_click if nothing follows for SILENT, and counts as
    busy with at least `busy_clicks` in the BUSY hour up to then. As a silence is
    longer than an hour, it can only begin at the last click of an hour: hours are
    compared with the next ones, then only the clicks around a silence are counted.
    A page with very many clicks is thus spread over its hours.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    known = clicks.where(F.col("page").isNotNull()).withColumn("hour", hour)
    hours = known.groupBy("page", "hour").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last_click"))
    following = F.lead("first").over(Window.partitionBy("page").orderBy("hour"))
    over = F.col("last_click") + F.expr(f"INTERVAL {SILENT}")
    quiet = hours.withColumn("next", following).where(
        F.when(F.col("next").isNotNull(), F.col("next") > over).otherwise(over <= F.lit(until))
    )
    around = quiet.select("page", "last_click", F.explode(F.array("hour", F.col("hour") - 1)).alias("hour"))
    recent = F.col("event_time") > F.col("last_click") - F.expr(f"INTERVAL {BUSY}")
    counts = known.join(around, ["page", "hour"]).where(recent).groupBy("page", "last_click").agg(F.sum("n").alias("clicks"))
    return counts.where(F.col("clicks") >= busy_clicks)
