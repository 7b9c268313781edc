"""The loaded click table held against the raw dump files, and mended from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.loads import PAIR_KEY, ROW_COLUMNS, latest_per_key
from clickrank.plans.dumps import DUMP_PARSE_SQL, LINE_KEY, accepted, month_of_file, parsed_lines
from clickrank.plans.loads import LATEST_SQL
from clickrank.plans.sql import trim_sql
from clickrank.sources.months import MonthFolders
from clickrank.sources.tables import clickstream, dump_lines
from clickrank.sources.text import ACCEPTED, parse_click_lines
from clickrank.workspace import scratch_path


def reconcile_dumps_with_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly pair on which the raw dump files and the loaded click table disagree.

    Both sides are summed per trimmed (month, prev, curr, type) over the months that
    dump files name, nulls equal to nulls. status: dump_only, table_only or differs.
    Columns: month, prev, curr, type, status, dump_n, table_n.
    """
    lines = dump_lines(spark, tables_dir)
    months = lines.select(month_of_file().alias("month")).distinct()
    # One row per calendar month, so it fits in every task.
    table = clickstream(spark, tables_dir).join(F.broadcast(months), "month", "left_semi")
    none = F.lit(None).cast("long")
    dumped = accepted(parsed_lines(lines)).select(*PAIR_KEY, F.col("n").alias("dump_n"), none.alias("table_n"))
    loaded = latest_per_key(table).select(
        "month", *[trim_edges(c).alias(c) for c in PAIR_KEY[1:]], none.alias("dump_n"), F.col("n").alias("table_n")
    )
    in_dump = dumped.withColumn("in_table", F.lit(False))
    both = in_dump.unionByName(loaded.withColumn("in_table", F.lit(True)))
    sums = both.groupBy(*PAIR_KEY).agg(
        F.sum("dump_n").alias("dump_n"), F.sum("table_n").alias("table_n"), F.max("in_table").alias("in_table")
    )
    status = (
        F.when(~F.col("in_table"), "dump_only").when(F.col("dump_n").isNull(), "table_only").otherwise("differs")
    )
    apart = F.col("dump_n").isNull() | ~F.col("dump_n").eqNullSafe(F.col("table_n"))
    return sums.where(apart).select(*PAIR_KEY, status.alias("status"), "dump_n", "table_n")


_MONTH_SQL = "CAST(nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), '') || '-01' AS DATE)"

RECONCILE_DUMPS_WITH_TABLE_SQL = f"""
WITH {DUMP_PARSE_SQL}, {LATEST_SQL},
d AS (SELECT {_MONTH_SQL} AS month, {trim_sql('p[1]')} AS prev, {trim_sql('p[2]')} AS curr,
             {trim_sql('p[3]')} AS type, CAST(sum(CAST(nt AS BIGINT)) AS BIGINT) AS dump_n
      FROM c WHERE status = 'accepted' GROUP BY ALL),
t AS (SELECT month, {trim_sql('prev')} AS prev, {trim_sql('curr')} AS curr, {trim_sql('type')} AS type,
             CAST(sum(n) AS BIGINT) AS table_n
      FROM latest WHERE month IN (SELECT {_MONTH_SQL} FROM dump_lines) GROUP BY ALL)
SELECT d.month, d.prev, d.curr, d.type, 'dump_only' AS status, dump_n, NULL AS table_n
FROM d WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.month = d.month AND t.prev = d.prev AND t.curr = d.curr
                                           AND t.type = d.type)
UNION ALL
SELECT t.month, t.prev, t.curr, t.type, 'table_only', NULL, table_n
FROM t WHERE NOT EXISTS (SELECT 1 FROM d WHERE t.month = d.month AND t.prev = d.prev AND t.curr = d.curr
                                           AND t.type = d.type)
UNION ALL
SELECT d.month, d.prev, d.curr, d.type, 'differs', dump_n, table_n
FROM d JOIN t ON t.month = d.month AND t.prev = d.prev AND t.curr = d.curr AND t.type = d.type
WHERE dump_n IS DISTINCT FROM table_n
"""


def monthly_rows_of_dumps(lines: DataFrame) -> DataFrame:
    """Dump lines as rows of the click table: one per month and pair, with summed counts.

    A line delivered twice counts once; loaded_at is the latest delivery of a
    pair's lines. Malformed lines and files that name no month give no row.
    """
    once = lines.groupBy(*LINE_KEY).agg(F.first("line").alias("line"), F.max("delivered_at").alias("delivered_at"))
    parsed = parse_click_lines(once, keep=("source_file", "delivered_at")).where(F.col("status") == ACCEPTED)
    rows = parsed.withColumn("month", month_of_file()).where(F.col("month").isNotNull())
    sums = rows.groupBy(*PAIR_KEY).agg(F.sum("n").alias("n"), F.max("delivered_at").alias("loaded_at"))
    return sums.select(*ROW_COLUMNS)


def replace_months_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild whole months of the current click table from delivered dump files.

    Months without a well-formed dump line stay exactly as they were. All rebuilt
    months appear at once, and until then readers see the old ones.
    Columns: month, prev, curr, type, n, loaded_at.
    """
    table = MonthFolders(scratch_path(spark, "clicks-by-month"))
    table.replace(latest_per_key(clickstream(spark, tables_dir)))
    table.replace(monthly_rows_of_dumps(dump_lines(spark, tables_dir)))
    return table.current(spark).select(*ROW_COLUMNS)


REPLACE_MONTHS_FROM_DUMPS_SQL = f"""
WITH {DUMP_PARSE_SQL}, {LATEST_SQL},
d AS (SELECT {_MONTH_SQL} AS month, {trim_sql('p[1]')} AS prev, {trim_sql('p[2]')} AS curr,
             {trim_sql('p[3]')} AS type, CAST(sum(CAST(nt AS BIGINT)) AS BIGINT) AS n, max(delivered_at) AS loaded_at
      FROM c JOIN (SELECT source_file, line_no, max(delivered_at) AS delivered_at FROM dump_lines GROUP BY ALL)
             USING (source_file, line_no)
      WHERE status = 'accepted' AND {_MONTH_SQL} IS NOT NULL GROUP BY ALL)
SELECT month, prev, curr, type, n, loaded_at FROM d
UNION ALL
SELECT month, prev, curr, type, n, loaded_at FROM latest WHERE month NOT IN (SELECT month FROM d)
"""
