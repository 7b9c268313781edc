"""Jobs over the loaded monthly table: hygiene, quality and the current view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import LINK_TYPES, make_tag, trim_edges
from clickrank.operators.aggregate import monthly_tag_totals
from clickrank.operators.asof import totals_as_of
from clickrank.operators.loads import PAIR_KEY, count_changes, latest_per_key, repeated_rows, restatements
from clickrank.operators.sessions import distinct_events
from clickrank.plans.sql import TAG_SQL, trim_sql
from clickrank.sources.tables import click_feed, clickstream
from clickrank.streaming.loads import MonthlyTable
from clickrank.workspace import scratch_path


def drop_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct loaded row once, with copies = how many times it occurs."""
    return repeated_rows(clickstream(spark, tables_dir))


DROP_REPEATED_ROWS_SQL = """
SELECT month, prev, curr, type, n, loaded_at, count(*) AS copies
FROM clickstream GROUP BY ALL
"""


def upsert_monthly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current monthly table: per (month, prev, curr, type), the latest load wins.

    Every load is merged into a table in the shared checkpoint folder, which is then read.
    """
    table = MonthlyTable(scratch_path(spark, "monthly-clicks"))
    table.merge_history(clickstream(spark, tables_dir))
    return table.current(spark)


LATEST_SQL = """latest AS (
  SELECT month, prev, curr, type, n, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY month, prev, curr, type
                                 ORDER BY loaded_at DESC, n DESC NULLS LAST) AS r
    FROM clickstream) WHERE r = 1)"""

UPSERT_MONTHLY_CLICKS_SQL = f"""
WITH {LATEST_SQL}
SELECT * FROM latest
"""


def current_monthly_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tag totals over the current table only (no repeated or superseded row)."""
    return monthly_tag_totals(latest_per_key(clickstream(spark, tables_dir))).select(
        "month", "tag", "total"
    )


CURRENT_MONTHLY_TAG_TOTALS_SQL = f"""
WITH {LATEST_SQL}
SELECT month, {TAG_SQL} AS tag, CAST(sum(n) AS BIGINT) AS total FROM latest
WHERE curr IS NOT NULL AND type IS NOT NULL AND n IS NOT NULL
GROUP BY month, tag
"""


def restatement_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair rows that a later load changed, with first and latest counts."""
    return restatements(clickstream(spark, tables_dir))


RESTATEMENT_DELTAS_SQL = """
WITH g AS (
  SELECT month, prev, curr, type, min(loaded_at) AS first_loaded, max(loaded_at) AS latest_loaded,
         count(DISTINCT loaded_at) AS loads
  FROM clickstream GROUP BY month, prev, curr, type HAVING count(DISTINCT loaded_at) >= 2)
SELECT g.month, g.prev, g.curr, g.type, first_loaded, latest_loaded,
  (SELECT max(n) FROM clickstream c WHERE c.month IS NOT DISTINCT FROM g.month
     AND c.prev IS NOT DISTINCT FROM g.prev AND c.curr IS NOT DISTINCT FROM g.curr
     AND c.type IS NOT DISTINCT FROM g.type AND c.loaded_at = g.first_loaded) AS first_n,
  (SELECT max(n) FROM clickstream c WHERE c.month IS NOT DISTINCT FROM g.month
     AND c.prev IS NOT DISTINCT FROM g.prev AND c.curr IS NOT DISTINCT FROM g.curr
     AND c.type IS NOT DISTINCT FROM g.type AND c.loaded_at = g.latest_loaded) AS latest_n,
  loads
FROM g
"""

QUALITY_CHECKS = (
    "null_prev",
    "null_curr",
    "null_type",
    "null_n",
    "padded_curr",
    "padded_type",
    "unknown_type",
    "zero_or_negative_n",
    "repeated_row",
    "restated_key",
)


def clickstream_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of defect per month; every check for every month.

    The table is read once: rows are grouped with their number of copies, then by
    pair key, then by month, each time over fewer rows. Columns: month, check, rows.
    """
    copies = F.col("copies")

    def rows_where(cond, name: str):
        return F.sum(F.when(cond, copies).otherwise(0)).alias(name)

    per_key = (
        repeated_rows(clickstream(spark, tables_dir))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("copies").alias("total"),
            rows_where(F.col("n").isNull(), "null_n"),
            rows_where(F.col("n") <= 0, "zero_or_negative_n"),
            F.sum(copies - 1).alias("repeated_row"),
            (F.min("loaded_at") != F.max("loaded_at")).alias("restated"),
        )
        .withColumnRenamed("total", "copies")
    )
    t = trim_edges("type")
    wide = per_key.groupBy("month").agg(
        rows_where(F.col("prev").isNull(), "null_prev"),
        rows_where(F.col("curr").isNull(), "null_curr"),
        rows_where(F.col("type").isNull(), "null_type"),
        rows_where(F.col("curr") != trim_edges("curr"), "padded_curr"),
        rows_where(F.col("type") != t, "padded_type"),
        rows_where(~t.isin(*LINK_TYPES), "unknown_type"),
        rows_where(F.col("restated"), "restated_key"),
        *[F.sum(c).alias(c) for c in ("null_n", "zero_or_negative_n", "repeated_row")],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("rows"))
                for name in QUALITY_CHECKS
            ]
        )
    ).alias("_c")
    return wide.select("month", rows).select("month", "_c.check", "_c.rows")


CLICKSTREAM_QUALITY_REPORT_SQL = f"""
WITH per_row AS (
  SELECT month,
    count(*) FILTER (WHERE prev IS NULL) AS null_prev,
    count(*) FILTER (WHERE curr IS NULL) AS null_curr,
    count(*) FILTER (WHERE type IS NULL) AS null_type,
    count(*) FILTER (WHERE n IS NULL) AS null_n,
    count(*) FILTER (WHERE curr <> {trim_sql('curr')}) AS padded_curr,
    count(*) FILTER (WHERE type <> {trim_sql('type')}) AS padded_type,
    count(*) FILTER (WHERE {trim_sql('type')} NOT IN ('external', 'link', 'other')) AS unknown_type,
    count(*) FILTER (WHERE n <= 0) AS zero_or_negative_n
  FROM clickstream GROUP BY month),
rep AS (SELECT month, sum(c - 1) AS repeated_row FROM (
  SELECT month, count(*) AS c FROM clickstream GROUP BY month, prev, curr, type, n, loaded_at) GROUP BY month),
res AS (SELECT month, sum(CASE WHEN l >= 2 THEN c ELSE 0 END) AS restated_key FROM (
  SELECT month, count(DISTINCT loaded_at) AS l, count(*) AS c FROM clickstream
  GROUP BY month, prev, curr, type) GROUP BY month),
wide AS (SELECT * FROM per_row LEFT JOIN rep USING (month) LEFT JOIN res USING (month))
SELECT month, "check", CAST(coalesce(rows, 0) AS BIGINT) AS rows FROM (
  UNPIVOT wide ON null_prev, null_curr, null_type, null_n, padded_curr, padded_type, unknown_type,
                 zero_or_negative_n, repeated_row, restated_key
  INTO NAME "check" VALUE rows)
"""


def clicks_known_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed event with its tag's latest monthly total as it was known when the click happened.

    A model trained on these totals sees nothing that was loaded after the click.
    Columns: event_id, tag, known_month (the latest month with any row loaded by
    then), known_total (0 if the tag had no clicks in it).
    """
    clicks = clickstream(spark, tables_dir)
    # One row for each calendar month of the history.
    first_loads = clicks.groupBy("month").agg(F.min("loaded_at").alias("first")).where(F.col("first").isNotNull()).collect()
    kind = "array<struct<month: date, first: timestamp>>"
    months = F.array(*[F.struct(F.lit(r["month"]).alias("month"), F.lit(r["first"]).alias("first")) for r in first_loads])
    known = F.filter(months.cast(kind), lambda m: m["first"] <= F.col("event_time"))
    month = F.array_max(F.transform(known, lambda m: m["month"])).alias("month")
    # A feed often covers a small part of the history: loads of months that no event asks for are left out.
    asked = [r["month"] for r in click_feed(spark, tables_dir).select(month).where("month IS NOT NULL").distinct().collect()]
    events = distinct_events(click_feed(spark, tables_dir)).select(
        "event_id",
        F.col("event_time").alias("at"),
        make_tag("curr", "type").alias("tag"),
        month,
    )
    changes = (
        count_changes(clicks.where(F.col("month").isin(asked)))
        .select("month", make_tag("curr", "type").alias("tag"), F.col("loaded_at").alias("at"), F.col("change").alias("amount"))
        .where(F.col("tag").isNotNull())
    )
    answerable = F.col("tag").isNotNull() & F.col("month").isNotNull()
    totals = totals_as_of(events.where(answerable), changes, ["month", "tag"])
    unknown = events.where(~answerable).withColumn("total", F.lit(None).cast("long"))
    return totals.unionByName(unknown).select(
        "event_id", "tag", F.col("month").alias("known_month"), F.col("total").alias("known_total")
    )


CLICKS_KNOWN_AT_EVENT_TIME_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, event_time, {TAG_SQL} AS tag FROM click_feed),
firsts AS (SELECT month, min(loaded_at) AS first FROM clickstream GROUP BY month),
e AS (SELECT ev.*, (SELECT max(month) FROM firsts WHERE first <= event_time) AS month FROM ev),
rows AS (SELECT month, prev, curr, type, n, loaded_at, {TAG_SQL} AS tag FROM clickstream),
known AS (SELECT event_id, n, row_number() OVER (
    PARTITION BY event_id, prev, curr, type ORDER BY loaded_at DESC, n DESC NULLS LAST) AS r
  FROM e JOIN rows ON rows.month = e.month AND rows.tag = e.tag AND loaded_at <= event_time),
sums AS (SELECT event_id, sum(n) AS total FROM known WHERE r = 1 GROUP BY event_id)
SELECT e.event_id, tag, month AS known_month,
  CASE WHEN tag IS NOT NULL AND month IS NOT NULL THEN CAST(coalesce(total, 0) AS BIGINT) END AS known_total
FROM e LEFT JOIN sums ON sums.event_id = e.event_id
"""
