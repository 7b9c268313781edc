"""Reading the loaded tables.

Each table is one Parquet dataset named after the table inside a folder the
caller passes in. Reads are lazy: filters on `month` and the columns a job
uses reach the Parquet reader, so a monthly job reads one month's row groups
and only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICKSTREAM = "clickstream"
DUMP_LINES = "dump_lines"
KEY_LISTS = "key_lists"
CLICK_FEED = "click_feed"
SESSION_TRAILS = "session_trails"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pair counts: month, prev, curr, type, n, loaded_at."""
    return read_table(spark, tables_dir, CLICKSTREAM)


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump text: source_file, line_no, line, delivered_at."""
    return read_table(spark, tables_dir, DUMP_LINES)


def key_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranking text: list_name, line_no, line."""
    return read_table(spark, tables_dir, KEY_LISTS)


def click_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single click events: event_id, event_time, ingest_time, session_id, prev, curr, type."""
    return read_table(spark, tables_dir, CLICK_FEED)


def session_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages read per session: trail_id, started_at, pages."""
    return read_table(spark, tables_dir, SESSION_TRAILS)
