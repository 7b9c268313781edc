"""Jobs over saved key lists (ranking text files loaded as lines).

A key is the second TAB field of a list line, taken exactly as written: only
the line end is dropped, so a key with a trailing space is a different key
and matches no click. Key lists are small next to the clicks, but nothing
bounds them, so joins against them carry no broadcast hint: adaptive
execution measures their real size at run time and broadcasts only when it
is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import make_tag
from clickrank.operators.aggregate import select_period, sum_by_key, tag_clicks
from clickrank.operators.matching import anti_join, key_set, semi_join, sum_matching
from clickrank.operators.spelling import nearest_keys
from clickrank.plans.followup import MONTH_B, month_totals
from clickrank.plans.sql import COUNTED_SQL, TAG_SQL, month_sql
from clickrank.sources.tables import clickstream, key_lists
from clickrank.sources.text import parse_ranking_lines
from clickrank.workspace import cut_lineage

WATCH_LIST = "editors-watch-000"


def key_list_entries(lists: DataFrame) -> DataFrame:
    """(list_name, line_no, total_text, tag) for every list line; short lines fail."""
    return parse_ranking_lines(lists, line="line", keep=("list_name", "line_no"))


def read_key_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every saved list line into list_name, line_no, total_text, tag."""
    return key_list_entries(key_lists(spark, tables_dir))


_ENTRIES_SQL = """entries AS (
  SELECT list_name, line_no,
         split_part(regexp_replace(line, '\\r$', ''), chr(9), 1) AS total_text,
         split_part(regexp_replace(line, '\\r$', ''), chr(9), 2) AS tag
  FROM key_lists)"""

READ_KEY_LIST_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT list_name, line_no, total_text, tag FROM entries
"""


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (list_name, tag) once, with its first line and number of copies."""
    e = key_list_entries(key_lists(spark, tables_dir))
    return e.groupBy("list_name", "tag").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")
    )


DISTINCT_KEYS_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT list_name, tag, min(line_no) AS first_line, count(*) AS copies FROM entries
GROUP BY list_name, tag
"""


def union_key_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of all lists: tag, lists = number of lists holding it."""
    e = key_list_entries(key_lists(spark, tables_dir))
    return e.groupBy("tag").agg(F.countDistinct("list_name").alias("lists"))


UNION_KEY_LISTS_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT tag, count(DISTINCT list_name) AS lists FROM entries GROUP BY tag
"""


def watch_keys(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Distinct keys of one saved list."""
    lists = key_lists(spark, tables_dir).where(F.col("list_name") == list_name)
    return key_set(key_list_entries(lists))


def key_list_coverage(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """For every distinct list entry: found (the key was clicked in the month) and total."""
    entries = key_list_entries(key_lists(spark, tables_dir)).select("list_name", "tag").distinct()
    totals = month_totals(clickstream(spark, tables_dir), month)
    hit = semi_join(totals, entries.select("tag").distinct())
    j = entries.join(hit, "tag", "left")
    return j.select(
        "list_name",
        "tag",
        F.col("total").isNotNull().alias("found"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
    )


KEY_LIST_COVERAGE_SQL = f"""
WITH {_ENTRIES_SQL}, {COUNTED_SQL},
totals AS (SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
           WHERE month = {month_sql(MONTH_B)} GROUP BY tag),
e AS (SELECT DISTINCT list_name, tag FROM entries)
SELECT e.list_name, e.tag, t.total IS NOT NULL AS found, CAST(coalesce(t.total, 0) AS BIGINT) AS total
FROM e LEFT JOIN totals t ON t.tag = e.tag
"""


def sum_matching_key_list(
    spark: SparkSession, tables_dir: str, list_name: str = WATCH_LIST, month=MONTH_B
) -> DataFrame:
    """Month totals for the tags named in a saved list: tag, total.

    A listed key without click rows gives no row.
    """
    keys = watch_keys(spark, tables_dir, list_name)
    pairs = tag_clicks(select_period(clickstream(spark, tables_dir), "month", month))
    return sum_matching(pairs, keys)


_WATCH_SQL = f"""keys AS (SELECT DISTINCT tag FROM entries WHERE list_name = '{WATCH_LIST}')"""

SUM_MATCHING_KEY_LIST_SQL = f"""
WITH {_ENTRIES_SQL}, {_WATCH_SQL}, {COUNTED_SQL}
SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
WHERE month = {month_sql(MONTH_B)} AND tag IN (SELECT tag FROM keys)
GROUP BY tag
"""


def semi_join_key_list(
    spark: SparkSession, tables_dir: str, list_name: str = WATCH_LIST, month=MONTH_B
) -> DataFrame:
    """Click rows of a month whose tag is in a saved list: tag, prev, n.

    Repeated click rows stay repeated; repeated keys act once.
    """
    keys = watch_keys(spark, tables_dir, list_name)
    c = select_period(clickstream(spark, tables_dir), "month", month)
    rows = c.select(make_tag("curr", "type").alias("tag"), "prev", "n").where(
        F.col("tag").isNotNull()
    )
    return semi_join(rows, keys)


SEMI_JOIN_KEY_LIST_SQL = f"""
WITH {_ENTRIES_SQL}, {_WATCH_SQL}
SELECT tag, prev, n FROM (SELECT {TAG_SQL} AS tag, prev, n FROM clickstream
                          WHERE month = {month_sql(MONTH_B)})
WHERE tag IN (SELECT tag FROM keys)
"""


def suggest_key_list_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed key that was never clicked, the nearest tag that was.

    Columns: list_name, lost_key, suggestion, distance, total (the suggestion's
    clicks over all months). Tags up to two single-character edits away count as
    near; case, spaces and accents are differences. Without one, the last three
    are null, so an editor sees every lost key.
    """
    totals = cut_lineage(sum_by_key(tag_clicks(clickstream(spark, tables_dir))))
    entries = key_list_entries(key_lists(spark, tables_dir)).select("list_name", "tag").distinct()
    lost = cut_lineage(anti_join(entries, totals))
    fixes = nearest_keys(lost, totals)
    return lost.withColumnRenamed("tag", "lost_key").join(fixes, "lost_key", "left").select(
        "list_name", "lost_key", "suggestion", "distance", "total"
    )
