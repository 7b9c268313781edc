"""Raw dump lines: parsing with quarantine, validation and end-to-end jobs.

The dump table holds one row per text line (source_file, line_no, line,
delivered_at); a line delivered twice appears twice with the same
(source_file, line_no), so every job first keeps one row per such pair. A
line is well-formed when, after one trailing CR is dropped, it has at least
four TAB fields and the fourth, trimmed, is a signed 64-bit integer.
Malformed lines never fail these jobs: they go to a quarantine table with
their reason (blank, short, bad_count).
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.aggregate import sum_by_key
from clickrank.operators.ranking import order_by_total, top_k
from clickrank.operators.matching import sum_matching
from clickrank.sources.sinks import write_ranking
from clickrank.sources.tables import dump_lines
from clickrank.sources.text import ACCEPTED, parse_click_lines
from clickrank.workspace import publish_atomically, scratch_path, stored

LINE_KEY = ["source_file", "line_no"]


def month_of_file(source_file: str = "source_file"):
    """First day of the YYYY-MM month named in a dump file name."""
    ym = F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): redelivered copies collapse."""
    return lines.select("source_file", "line_no", "line").dropDuplicates(LINE_KEY)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every unique line with its fields, month and status."""
    parsed = parse_click_lines(unique_lines(lines), keep=("source_file", "line_no", "line"))
    return parsed.withColumn("month", month_of_file())


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == ACCEPTED).select(
        "source_file", "line_no", "month", "prev", "curr", "type", "n"
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != ACCEPTED).select(
        "source_file", "line_no", "line", F.col("status").alias("reason")
    )


def split_once(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """The parsed lines, stored until all outputs are written; only rejected ones keep their text."""
    text = F.when(F.col("status") != ACCEPTED, F.col("line"))
    return stored(parsed_lines(lines).withColumn("line", text))


def ingest_lines_to(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed click table and the quarantine of rejected lines.

    Lines are parsed once and split into the two outputs. Each output appears only when complete (written to
    a staging folder, then renamed); an existing folder is refused.
    """
    spark = lines.sparkSession
    with split_once(lines) as parsed:
        publish_atomically(spark, table_path, lambda staging: accepted(parsed).write.parquet(staging))
        publish_atomically(spark, quarantine_path, lambda staging: quarantined(parsed).write.parquet(staging))


def ingest_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all dump lines into a typed click table, quarantining bad lines.

    Columns: source_file, line_no, month, prev, curr, type, n. The table and
    the quarantine are written to new folders; the table is returned.
    """
    out = scratch_path(spark, "ingest")
    ingest_lines_to(dump_lines(spark, tables_dir), f"{out}/clicks", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clicks")


DUMP_PARSE_SQL = r"""u AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no,
         regexp_replace(line, '\r$', '') AS l FROM dump_lines),
f AS (SELECT source_file, line_no, l, string_split(l, chr(9)) AS p FROM u),
c AS (SELECT *,
  regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS nt,
  CASE WHEN regexp_replace(l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
       WHEN len(p) < 4 THEN 'short'
       WHEN NOT regexp_full_match(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
            OR TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NULL
         THEN 'bad_count'
       ELSE 'accepted' END AS status
  FROM f)"""

INGEST_DUMP_LINES_SQL = f"""
WITH {DUMP_PARSE_SQL}
SELECT source_file, line_no,
       CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS month,
       regexp_replace(p[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS prev,
       regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS curr,
       regexp_replace(p[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS type,
       CAST(nt AS BIGINT) AS n
FROM c WHERE status = 'accepted'
"""


def dump_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines accepted and rejected by reason (blank, short, bad_count)."""
    parsed = parsed_lines(dump_lines(spark, tables_dir))
    return parsed.groupBy("source_file", "status").agg(F.count(F.lit(1)).alias("lines"))


DUMP_QUALITY_REPORT_SQL = f"""
WITH {DUMP_PARSE_SQL}
SELECT source_file, status, count(*) AS lines FROM c GROUP BY source_file, status
"""


def _tags_of(clicks: DataFrame) -> DataFrame:
    return clicks.select(F.concat("curr", F.lit("#"), "type").alias("tag"), "n")


def followup_from_dump_lines(
    lines: DataFrame,
    month_a: str,
    month_b: str,
    k: int,
    result_path: str,
    quarantine_path: str,
) -> None:
    """End to end from raw dump lines to one ``total<TAB>tag`` result file.

    Period A is every file whose name holds `month_a` (e.g. "2031-03"),
    period B every file holding `month_b`. Rejected lines of both periods go
    to the quarantine (source_file, line_no, line, reason), each once.
    """
    picked = lines.where(
        F.col("source_file").contains(month_a) | F.col("source_file").contains(month_b)
    )
    spark = lines.sparkSession
    with split_once(picked) as parsed:
        publish_atomically(spark, quarantine_path, lambda staging: quarantined(parsed).write.parquet(staging))
        good = accepted(parsed)
        a = _tags_of(good.where(F.col("source_file").contains(month_a)))
        b = _tags_of(good.where(F.col("source_file").contains(month_b)))
        keys = top_k(sum_by_key(a), k, order_by_total(), rank=None).select("tag")
        result = sum_matching(b, keys, max_keys=k)
        publish_atomically(spark, result_path, lambda staging: write_ranking(result, staging, single_file=True))


def top_k_followup_from_dumps(
    spark: SparkSession, tables_dir: str, month_a: str = "2031-03", month_b: str = "2031-04", k: int = 1000
) -> DataFrame:
    """The follow-up computed from raw dump lines, with malformed lines quarantined.

    Returns the written result file read back as (total, tag).
    """
    out = scratch_path(spark, "followup-dumps")
    followup_from_dump_lines(
        dump_lines(spark, tables_dir), month_a, month_b, k, f"{out}/result", f"{out}/quarantine"
    )
    raw = spark.read.text(f"{out}/result")
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(F.get(parts, 0).cast("long").alias("total"), F.get(parts, 1).alias("tag"))


TOP_K_FOLLOWUP_FROM_DUMPS_SQL = f"""
WITH {DUMP_PARSE_SQL},
g AS (SELECT source_file,
             regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') || '#' ||
             regexp_replace(p[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tag,
             CAST(nt AS BIGINT) AS n
      FROM c WHERE status = 'accepted'),
top_a AS (SELECT tag FROM g WHERE contains(source_file, '2031-03')
          GROUP BY tag ORDER BY sum(n) DESC, tag LIMIT 1000)
SELECT CAST(sum(n) AS BIGINT) AS total, tag FROM g
WHERE contains(source_file, '2031-04') AND tag IN (SELECT tag FROM top_a)
GROUP BY tag ORDER BY total DESC, tag
"""
