"""Results that must not depend on how many partitions or micro-batches there are."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickrank.__main__ import main
from clickrank.operators.ranking import global_rank
from clickrank.operators.sketches import heavy_keys
from clickrank.sources.text import read_click_text, read_text_numbered
from clickrank.streaming import feed as live
from clickrank.streaming.sinks import AdditiveTable, VersionedTable


@pytest.fixture
def many_partitions(spark):
    keys = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_ranks_over_many_partitions(spark, many_partitions):
    n = 200_000
    rows = spark.range(n).select(
        F.xxhash64("id").alias("total"), F.col("id").cast("string").alias("tag"), F.md5(F.col("id").cast("string")).alias("extra")
    )
    ranked = global_rank(rows, [F.col("total").desc(), F.col("tag").asc()])
    got = ranked.select("rank", "total").toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, n + 1))
    assert got["total"].is_monotonic_decreasing


def test_line_numbers_over_many_files(spark, many_partitions):
    folder = tempfile.mkdtemp(prefix="clickrank-lines-") + "/text"
    spark.range(50_000).orderBy("id").select(F.col("id").cast("string").alias("value")).write.text(folder)
    got = read_text_numbered(spark, folder).toPandas()
    assert (got["line"].astype(int) + 1 == got["line_no"]).all()


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"x\tpa\rge\tlink\t3\r\ny\tp\tlink\t4\n")
    got = {tuple(r) for r in read_click_text(spark, str(tmp_path)).collect()}
    assert got == {("x", "pa\rge", "link", 3), ("y", "p", "link", 4)}


def test_equal_weights_still_fill_the_top_list(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("tag"), F.lit(1).alias("n"))
    assert heavy_keys(rows, 1000).count() == 1000


def test_events_count_however_late(spark):
    """Made-up feed of three files, the last with an event from a month before, read in two runs."""
    base = tempfile.mkdtemp(prefix="clickrank-late-")
    start = datetime(2031, 4, 21, tzinfo=timezone.utc)
    schema = "event_id long, event_time timestamp, ingest_time timestamp, session_id long, prev string, curr string, type string"
    hours, days = AdditiveTable(f"{base}/h", ["window_start", "tag"]), AdditiveTable(f"{base}/d", ["day", "prev", "curr", "type"])
    for i in range(3):
        ingest = start + timedelta(hours=i)
        event = ingest - timedelta(days=30 if i == 2 else 0)
        row = [(i, event, ingest, 1, "a", "P", "link")] * 2
        spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        if i:
            feed = live.feed_stream(spark, f"{base}/feed", glob="*.parquet")
            live.hourly_counts_all(feed, hours, f"{base}/hc")
            live.daily_pair_counts(feed, days, f"{base}/dump", f"{base}/dc")
    assert sorted(r["clicks"] for r in hours.current(spark).collect()) == [1, 1, 1]
    assert {(str(r["day"]), r["n"]) for r in days.current(spark).collect()} == {("2031-04-21", 2), ("2031-03-22", 1)}
    dumped = spark.read.text(f"{base}/dump").select(F.col("day").cast("string"), "value").collect()
    assert {tuple(r) for r in dumped} == {("2031-04-21", "a\tP\tlink\t2"), ("2031-03-22", "a\tP\tlink\t1")}


def test_a_stream_without_hits_reads_as_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="clickrank-none-")
    table = VersionedTable(f"{base}/t", ["tag"])
    table.write_batch(spark.createDataFrame([], "tag string, clicks long"), 0)
    assert table.current(spark).collect() == []


def test_text_jobs_from_the_command_line_agree_with_the_one_call_form(spark, tmp_path):
    for month, n in (("a", 5), ("b", 7)):
        (tmp_path / month).mkdir()
        lines = "".join(f"x\tP{i % 9}\tlink\t{i * n}\n" for i in range(40))
        (tmp_path / month / "part.tsv").write_text(lines)
    at = lambda name: str(tmp_path / name)
    main(["text", "tag_totals_job", at("a"), at("totals")])
    main(["text", "rank_totals_job", at("totals"), at("top"), "--k", "4"])
    main(["text", "key_list_followup_job", at("b"), f"{at('top')},{at('top')}", at("follow")])
    main(["text", "rank_followup_job", at("follow"), at("ranked")])
    main(["text", "followup_job", at("a"), at("b"), at("once"), "--k", "4"])
    read = lambda name: [r["value"] for r in spark.read.text(at(name)).collect()]
    assert len(read("ranked")) == 4
    assert read("ranked") == read("once")
