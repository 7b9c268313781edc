"""Streaming restarts, idempotent sinks, and the file jobs' failure rules."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.operators.loads import latest_per_key
from clickrank.plans import feed as feed_plans
from clickrank.plans import jobs
from clickrank.streaming import feed as live
from clickrank.streaming.loads import read_current, upsert_stream
from clickrank.streaming.sinks import VersionedTable
from clickrank.workspace import path_exists


def _feed_frames():
    # A made-up click feed in ingest order: replays (identical copies, also
    # across files), events hours late in event time, null pages and types.
    t0 = datetime(2031, 4, 21)
    rows = []
    for i in range(600):
        ingest = t0 + timedelta(minutes=i)
        event = ingest - (timedelta(hours=5) if i % 50 == 7 else timedelta(seconds=20))
        curr = None if i % 97 == 3 else f" Page{i % 9} "
        typ = None if i % 89 == 5 else ("link" if i % 2 else "external")
        rows.append((1000 + i, event, ingest, i % 17, "other-search", curr, typ))
    df = pd.DataFrame(rows, columns=["event_id", "event_time", "ingest_time", "session_id", "prev", "curr", "type"])
    replay = df.iloc[[10, 11, 150, 151, 400]]
    chunks = [df.iloc[:200], pd.concat([df.iloc[200:210], replay.iloc[:2]]), df.iloc[210:400], pd.concat([replay.iloc[2:], df.iloc[400:]])]
    return df, chunks


def _to_parquet(frame, path):
    out = frame.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].dt.tz_localize("UTC")
    out.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def _write_chunks(folder, chunks, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks, start):
        path = f"{folder}/click_feed-{i:04d}.parquet"
        _to_parquet(c, path)
        os.utime(path, (1_900_000_000 + i * 10, 1_900_000_000 + i * 10))


def test_dedupe_and_running_totals_survive_restart(spark):
    df, chunks = _feed_frames()
    base = tempfile.mkdtemp(prefix="clickrank-stream-")
    src = f"{base}/feed"
    _write_chunks(src, chunks[:2])
    totals = VersionedTable(f"{base}/totals", ["tag"])
    live.dedupe_feed(live.feed_stream(spark, src), f"{base}/events", f"{base}/ck1")
    live.running_tag_totals(live.feed_stream(spark, src), totals, f"{base}/ck2")
    _write_chunks(src, chunks[2:], start=2)
    live.dedupe_feed(live.feed_stream(spark, src), f"{base}/events", f"{base}/ck1")
    live.running_tag_totals(live.feed_stream(spark, src), totals, f"{base}/ck2")
    live.running_tag_totals(live.feed_stream(spark, src), totals, f"{base}/ck2")
    events = spark.read.parquet(f"{base}/events")
    assert events.count() == 600
    assert events.select("event_id").distinct().count() == 600
    batch = spark.createDataFrame(df).withColumn("tag", F.concat(F.btrim("curr"), F.lit("#"), F.btrim("type")))
    want = {r.tag: r["count"] for r in batch.where("tag IS NOT NULL").groupBy("tag").count().collect()}
    assert {r.tag: r.clicks for r in totals.current(spark).collect()} == want


def test_hourly_counts_within_watermark_bounds(spark):
    df, chunks = _feed_frames()
    base = tempfile.mkdtemp(prefix="clickrank-stream-")
    _write_chunks(f"{base}/feed", chunks)
    table = VersionedTable(f"{base}/hourly", ["window_start", "tag"])
    live.hourly_tag_counts(live.feed_stream(spark, f"{base}/feed"), table, f"{base}/ck", finished=f"{base}/done")
    got = {(r.window_start, r.tag): r.clicks for r in table.current(spark).collect()}
    settled = {(r.window_start, r.tag): r.clicks for r in spark.read.parquet(f"{base}/done").collect()}
    assert settled and all(got[key] == n for key, n in settled.items())
    assert max(k[0] for k in settled) < max(k[0] for k in got)
    d = df.dropna(subset=["curr", "type"]).copy()
    d["tag"] = d["curr"].str.strip() + "#" + d["type"].str.strip()
    d["hour"] = d["event_time"].dt.floor("h")
    upper = d.groupby(["hour", "tag"]).size().to_dict()
    for key, clicks in got.items():
        assert clicks <= upper[(pd.Timestamp(key[0]), key[1])]
    on_time = d[(d["event_time"] - d["ingest_time"]) > -timedelta(minutes=30)]
    for (hour, tag), n in on_time.groupby(["hour", "tag"]).size().items():
        assert got.get((hour.to_pydatetime(), tag), 0) >= n


def test_monthly_upsert_stream_equals_batch_and_replays_cleanly(spark):
    t0 = datetime(2031, 4, 2)
    rows = []
    for i in range(300):
        rows.append((datetime(2031, 3 + i % 2, 1).date(), f"p{i % 7}", f"c{i % 11}", "link", i, t0 + timedelta(days=i % 3)))
    df = pd.DataFrame(rows, columns=["month", "prev", "curr", "type", "n", "loaded_at"])
    base = tempfile.mkdtemp(prefix="clickrank-upsert-")
    for i, part in enumerate([df.iloc[:100], df.iloc[100:200], df.iloc[200:], df.iloc[50:120]]):
        path = f"{base}/loads/clickstream-{i}.parquet"
        os.makedirs(f"{base}/loads", exist_ok=True)
        _to_parquet(part, path)
        os.utime(path, (1_900_000_000 + i * 10, 1_900_000_000 + i * 10))
    schema = spark.read.parquet(f"{base}/loads").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/loads")
    upsert_stream(stream, f"{base}/current", f"{base}/ck")
    upsert_stream(stream, f"{base}/current", f"{base}/ck")
    got = sorted(map(tuple, read_current(spark, f"{base}/current").collect()), key=repr)
    want = sorted(map(tuple, latest_per_key(spark.read.parquet(f"{base}/loads")).collect()), key=repr)
    assert got == want


def _lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_tag_totals_job_fails_without_output_on_bad_line(spark):
    # The second line is deliberately malformed, made up for the test.
    base = tempfile.mkdtemp(prefix="clickrank-job-")
    _lines(f"{base}/in/a.tsv", ["p\tX\tlink\t1", "p\tY\tlink\tnot-a-number"])
    with pytest.raises(PySparkException):
        jobs.tag_totals_job(spark, f"{base}/in", f"{base}/out")
    assert not path_exists(spark, f"{base}/out")
    assert [f for f in os.listdir(base) if f != "in"] == []
    with pytest.raises(PySparkException):
        jobs.tag_totals_job(spark, f"{base}/missing", f"{base}/out2")


def test_jobs_write_and_refuse_existing_output(spark):
    base = tempfile.mkdtemp(prefix="clickrank-job-")
    _lines(f"{base}/in/a.tsv", ["p\tX\tlink\t5", "q\tX\tlink\t5", "p\tY\texternal\t3", "p\tZ\tlink\t3"])
    jobs.tag_totals_job(spark, f"{base}/in", f"{base}/totals")
    with pytest.raises(FileExistsError):
        jobs.tag_totals_job(spark, f"{base}/in", f"{base}/totals")
    jobs.rank_totals_job(spark, f"{base}/totals", f"{base}/ranked", k=2)
    parts = [f for f in os.listdir(f"{base}/ranked") if f.startswith("part-")]
    with open(f"{base}/ranked/{parts[0]}", encoding="utf-8") as f:
        assert f.read() == "10\tX#link\n3\tY#external\n"


def test_key_list_followup_job_takes_keys_exactly(spark):
    base = tempfile.mkdtemp(prefix="clickrank-job-")
    _lines(f"{base}/clicks/a.tsv", ["p\tX\tlink\t5", "p\tX\tlink\t5", "p\tY\tlink\t1", "p\tW\tlink\t4"])
    _lines(f"{base}/keys/list.txt", ["9\tX#link", "8\tX#link", "7\tY#link \r", "1\tNone#link"])
    jobs.key_list_followup_job(spark, f"{base}/clicks", f"{base}/keys", f"{base}/out")
    from clickrank.sources.text import read_totals_text

    assert {r.tag: r.total for r in read_totals_text(spark, f"{base}/out").collect()} == {"X#link": 10}
    _lines(f"{base}/empty/list.txt", [])
    jobs.key_list_followup_job(spark, f"{base}/clicks", f"{base}/empty", f"{base}/out-empty")
    assert read_totals_text(spark, f"{base}/out-empty").count() == 0
    with pytest.raises(PySparkException):
        jobs.key_list_followup_job(spark, f"{base}/clicks", f"{base}/nope", f"{base}/out-missing")


def test_stream_start_keeps_the_session_shuffle_setting(spark):
    df, chunks = _feed_frames()
    base = tempfile.mkdtemp(prefix="clickrank-stream-")
    _write_chunks(f"{base}/feed", chunks[:1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        live.dedupe_feed(live.feed_stream(spark, f"{base}/feed"), f"{base}/out", f"{base}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.read.parquet(f"{base}/out").count() == 200


def test_an_event_behind_the_feed_is_kept_and_its_replay_is_not(spark, tmp_path):
    """Files out of order by half an hour; each file is a batch of its own."""
    at = lambda minutes: datetime(2031, 4, 21, 12) + timedelta(minutes=minutes)
    files = [[(1, at(0)), (2, at(60))], [(3, at(90)), (1, at(0))], [(4, at(60)), (4, at(60))], [(5, at(95)), (2, at(60))]]
    for i, rows in enumerate(files):
        table = spark.createDataFrame([(e, t, t, 1, "p", "q", "link") for e, t in rows], FEED_COLUMNS).coalesce(1)
        table.write.parquet(f"{tmp_path}/parts/{i}")
        (part,) = (tmp_path / "parts" / str(i)).glob("*.parquet")
        (tmp_path / "feed").mkdir(exist_ok=True)
        part.rename(tmp_path / "feed" / f"click_feed-{i}.parquet")
    for _ in range(2):  # a second run starts from the checkpoint and adds nothing
        live.dedupe_feed(live.feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        got = [r.event_id for r in spark.read.parquet(f"{tmp_path}/out").select("event_id").collect()]
        assert sorted(got) == [1, 2, 3, 4, 5]


FEED_COLUMNS = "event_id long, event_time timestamp, ingest_time timestamp, session_id long, prev string, curr string, type string"


FEED_DAYS = (3, 0, 4, 1, 2)  # the order in which a stored feed holds its days


def _events_of_day(spark, day: int):
    """Made-up clicks: one page read every five minutes of one hour, then nothing until the next day."""
    rows = []
    for i in range(12):
        at = datetime(2031, 4, 20 + day, 12) + timedelta(minutes=5 * i)
        seen = at + timedelta(hours=2 * (i % 6 == 0))
        rows.append((100 * day + i, at, seen, i % 3, "other-search", f"p{day % 2}" if i % 4 else "start", "link"))
    return spark.createDataFrame([*rows, rows[0]], FEED_COLUMNS).coalesce(1)


@pytest.fixture(scope="module")
def feed_tables(spark, tmp_path_factory):
    """The same tables twice: the feed as one file, and as a folder of files out of order."""
    base = tmp_path_factory.mktemp("feed-tables")
    days = [_events_of_day(spark, d) for d in FEED_DAYS]
    clicks = spark.createDataFrame(
        [("other-search", f"p{i}", "link", 10 + i) for i in range(2)], "prev string, curr string, type string, n long"
    ).selectExpr("DATE '2031-03-01' AS month", "*", "TIMESTAMP '2031-04-02 00:00:00' AS loaded_at")
    keys = spark.createDataFrame([("newsroom-watch-000", 1, "7\tp1#link")], "list_name string, line_no int, line string")
    for layout in ("file", "folder"):
        for name, table in (("clickstream", clicks), ("key_lists", keys)):
            table.coalesce(1).write.parquet(f"{base}/{layout}/{name}.parquet")
    for day in days:
        day.write.mode("append").parquet(f"{base}/folder/click_feed.parquet")
    spark.read.parquet(f"{base}/folder/click_feed.parquet").coalesce(1).write.parquet(f"{base}/one")
    (part,) = (base / "one").glob("part-*.parquet")
    part.rename(base / "file" / "click_feed.parquet")
    return base


@pytest.mark.parametrize("job", [
    feed_plans.quiet_page_alerts,
    feed_plans.stream_dedupe_feed,
    feed_plans.stream_hourly_tag_counts,
    feed_plans.stream_feed_to_daily_dump,
    feed_plans.stream_hourly_top_tags,
    feed_plans.stream_key_list_hits,
    feed_plans.stream_late_events,
    feed_plans.stream_running_tag_totals,
    feed_plans.stream_session_paths,
    feed_plans.stream_sessions,
    feed_plans.stream_top_k_followup,
    feed_plans.stream_trending_pages,
])
def test_a_feed_stored_as_a_folder_gives_the_same_as_one_file(spark, feed_tables, job):
    one, many = (sorted(map(tuple, job(spark, f"{feed_tables}/{layout}").collect())) for layout in ("file", "folder"))
    assert one and many == one


def test_loads_stored_as_a_folder_are_all_merged(spark, feed_tables):
    merged = feed_plans.stream_monthly_upsert(spark, f"{feed_tables}/folder")
    assert sorted((r.curr, r.n) for r in merged.collect()) == [("p0", 10), ("p1", 11)]


def test_a_replayed_feed_keeps_events_of_files_days_out_of_order(spark, feed_tables, tmp_path):
    events = spark.read.parquet(f"{feed_tables}/folder/click_feed.parquet")
    live.dedupe_feed(live.replayed_feed(events, f"{tmp_path}/feed", 5), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) > 2
    got = [r.event_id for r in spark.read.parquet(f"{tmp_path}/out").select("event_id").collect()]
    assert sorted(got) == [100 * day + i for day in range(5) for i in range(12)]
