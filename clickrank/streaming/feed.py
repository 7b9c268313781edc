"""Structured Streaming jobs over the click feed.

The feed arrives roughly in ingest_time order (INGEST_DELAY says how roughly); a
replayed event is an identical copy of the original (same event_id, same
ingest_time). Every job first drops
replays with `dropDuplicatesWithinWatermark` keyed by event_id, under a
watermark on ingest_time, so the de-duplication state only keeps the recent
past while events that are late in *event* time (hours or days) are still
counted once.

Each job takes a streaming DataFrame of the feed plus output and checkpoint
paths, runs with the available-now trigger (all data present, in as many
micro-batches as the source allows, then stop) and can be restarted from
its checkpoint at any time: progress and state live in the checkpoint,
sinks are either Spark's exactly-once file sink or `VersionedTable`.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import make_tag, trim_edges
from clickrank.sources.sinks import one_field
from clickrank.streaming.sinks import AdditiveTable, VersionedTable, run_to_end, start_with_state_partitions
from clickrank.workspace import date_files_in_order

INGEST_DELAY = "1 day"  # how far the feed may be out of order; event ids are remembered as long
EVENT_DELAY = "1 hour"
DAY_FILES = 8
FILE_EVENTS = 250_000


def utc_day(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts if not isinstance(ts, str) else F.col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def feed_stream(
    spark: SparkSession, folder: str, glob: str = "click_feed*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """The feed files of a folder as a stream, `files_per_batch` files per micro-batch."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replayed_feed(events: DataFrame, folder: str, file_events: int = FILE_EVENTS) -> DataFrame:
    """A stored feed as a stream of files in ingest order, written to the new folder `folder`.

    The files of a table may hold events in any order, and a stream would take those
    far behind for replays. Each micro-batch has one file of about `file_events` events
    per core, so the state grows with the busiest day of the feed, not with its length.
    """
    spark = events.sparkSession
    files = max(1, ceil(events.count() / file_events))
    events.repartitionByRange(files, "ingest_time").write.parquet(folder)
    date_files_in_order(spark, folder)
    return feed_stream(spark, folder, "part-*.parquet", spark.sparkContext.defaultParallelism)


def deduplicated(feed: DataFrame, time_col: str = "ingest_time", delay: str = INGEST_DELAY) -> DataFrame:
    """Each event_id once, its state kept until the watermark on `time_col` passes.

    A replay is an identical copy, so it carries the same ingest and event
    times as the original. An event whose ingest time is over `delay` behind that of
    an earlier batch is taken for a replay, so `delay` has to cover how far files
    of the feed come out of order. How late an event is in event time does not matter.
    Jobs that aggregate by event time pass their own event-time watermark here (a
    query has one watermark per stream).
    """
    return feed.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["event_id"])


def tagged(events: DataFrame) -> DataFrame:
    """Events with their tag; events without page or type are left out."""
    return events.withColumn("tag", make_tag("curr", "type")).where(F.col("tag").isNotNull())


def _start(df_writer, checkpoint: str):
    writer = df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_state_partitions(writer, SparkSession.active())


def dedupe_feed(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Append every distinct event once to a Parquet table."""
    q = _start(deduplicated(feed).writeStream.format("parquet").option("path", out), checkpoint)
    run_to_end(q)


def late_events(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Append distinct events that arrived more than an hour after they happened.

    lag_seconds = whole seconds from event_time to ingest_time; tag is null
    when page or type is missing.
    """
    micros = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    lag = F.floor(micros / F.lit(1_000_000))
    late = (
        deduplicated(feed)
        .where(micros > 3_600_000_000)
        .select(
            "event_id",
            "event_time",
            "ingest_time",
            lag.cast("long").alias("lag_seconds"),
            make_tag("curr", "type").alias("tag"),
        )
    )
    run_to_end(_start(late.writeStream.format("parquet").option("path", out), checkpoint))


def _versioned(agg: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    q = _start(agg.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint)
    run_to_end(q)


def hourly_tag_counts(
    feed: DataFrame, table: VersionedTable, checkpoint: str, finished: str | None = None
) -> None:
    """Clicks per (event-time hour, tag) with a one-hour event-time watermark.

    Events older than the watermark when they arrive are dropped. Two sinks,
    each with its own checkpoint:

    * `finished` (optional): an append-only Parquet table that receives each
      (window_start, tag) row once, when the watermark passes the end of its
      hour -- the stream's settled history;
    * `table`: each batch's updated counts (update mode), so the latest
      version of every window is available at once, including hours that are
      still open when a finite feed ends.
    """

    def counts() -> DataFrame:
        events = tagged(deduplicated(feed, "event_time", EVENT_DELAY))
        agg = events.groupBy(F.window("event_time", "1 hour").alias("w"), "tag").agg(
            F.count(F.lit(1)).alias("clicks")
        )
        return agg.select(F.col("w.start").alias("window_start"), "tag", "clicks")

    if finished is not None:
        done = counts().writeStream.outputMode("append").format("parquet").option("path", finished)
        run_to_end(_start(done, f"{checkpoint}-finished"))
    _versioned(counts(), table, checkpoint)


def hourly_counts_all(feed: DataFrame, table: AdditiveTable, checkpoint: str) -> None:
    """Clicks per (event-time hour, tag), counting events however late."""
    _add_hourly_counts(tagged(deduplicated(feed)), "tag", table, checkpoint)


def hourly_page_counts(feed: DataFrame, table: AdditiveTable, checkpoint: str) -> None:
    """Clicks per (event-time hour, page), counting events however late; no page, no count."""
    pages = deduplicated(feed).withColumn("page", trim_edges("curr")).where(F.col("page").isNotNull())
    _add_hourly_counts(pages, "page", table, checkpoint)


def _add_hourly_counts(events: DataFrame, key: str, table: AdditiveTable, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.window("event_time", "1 hour").alias("w"), key)
        counts = hours.agg(F.count(F.lit(1)).alias("clicks"))
        table.write_batch(counts.select(F.col("w.start").alias("window_start"), key, "clicks"), batch_id)

    run_to_end(_start(events.writeStream.foreachBatch(write), checkpoint))


def running_tag_totals(feed: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """All-time distinct clicks per tag, updated after each batch (key: tag)."""
    agg = tagged(deduplicated(feed)).groupBy("tag").agg(F.count(F.lit(1)).alias("clicks"))
    _versioned(agg, table, checkpoint)


def key_list_hits(feed: DataFrame, keys: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Live clicks on a static key set: clicks, first_seen, last_seen per key.

    A stream-static left-semi join; the key set carries no broadcast hint
    since its size is not bounded.
    """
    hits = tagged(deduplicated(feed)).join(keys.select("tag").distinct(), "tag", "left_semi")
    agg = hits.groupBy("tag").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    _versioned(agg, table, checkpoint)


def top_keys_followup(feed: DataFrame, top_keys: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Live clicks of a bounded top-k key set (broadcast to every task)."""
    hits = tagged(deduplicated(feed)).join(F.broadcast(top_keys.select("tag")), "tag", "left_semi")
    agg = hits.groupBy("tag").agg(F.count(F.lit(1)).alias("clicks"))
    _versioned(agg, table, checkpoint)


def daily_pair_counts(
    feed: DataFrame, table: AdditiveTable, dump_root: str, checkpoint: str
) -> None:
    """Roll the feed up into daily (prev, curr, type) counts and TSV dump folders.

    Day = UTC date of event_time; fields trimmed; events with a missing
    field left out; events count however late. After each batch the dump folder
    of every day it touched (`dump_root/day=YYYY-MM-DD`) is rewritten from the
    current counts, by DAY_FILES tasks a day, with lines
    ``prev<TAB>curr<TAB>type<TAB>n``. A field with a TAB or line break fails the batch.
    """
    fields = ("prev", "curr", "type")
    rows = deduplicated(feed).select(utc_day("event_time").alias("day"), *[trim_edges(c).alias(c) for c in fields])
    for c in fields:
        rows = rows.where(F.col(c).isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.groupBy("day", *fields).agg(F.count(F.lit(1)).alias("n")), batch_id)
        spark = batch.sparkSession
        days = table.batch(spark, batch_id).select("day").distinct()
        current = table.current(spark).join(F.broadcast(days), "day", "left_semi")
        safe = [one_field(c) for c in fields]
        lines = current.select("day", F.concat_ws("\t", *safe, F.col("n").cast("string")).alias("value"))
        part = F.pmod(F.xxhash64("value"), F.lit(DAY_FILES))
        (
            lines.repartition("day", part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .text(dump_root)
        )

    run_to_end(_start(rows.writeStream.foreachBatch(write), checkpoint))


def page_click_times(feed: DataFrame, table: AdditiveTable, checkpoint: str) -> None:
    """Clicks per (page, event_time), counting events however late; page is null for events without one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.groupBy("page", "event_time").agg(F.count(F.lit(1)).alias("n")), batch_id)

    events = deduplicated(feed).select(trim_edges("curr").alias("page"), "event_time")
    run_to_end(_start(events.writeStream.foreachBatch(write), checkpoint))


def land_events(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Append distinct events to a table partitioned by event day (for sessions)."""
    ev = deduplicated(feed).withColumn("event_day", utc_day("event_time"))
    w = ev.writeStream.format("parquet").option("path", out).partitionBy("event_day")
    run_to_end(_start(w, checkpoint))
