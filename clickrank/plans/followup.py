"""The follow-up report and its relatives.

The flagship question: which keys were most clicked in month A, and how
much were they clicked in month B? Everything is one lazy plan:

    month A rows -> tag -> partial sum -> shuffle -> sum -> top k (k rows)
                                                              | broadcast
    month B rows -> tag -> semi-join with the k keys -> partial sum -> shuffle -> sum -> sort

Only month A's sum moves all of A's keys; the top k is a bounded `k`-row
table, so broadcasting it is safe at any data size, and month B is filtered
by it inside the scan stage before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.operators.aggregate import (
    add_months,
    monthly_tag_totals,
    page_clicks,
    select_period,
    sum_by_key,
    tag_clicks,
)
from clickrank.operators.matching import anti_join, semi_join, sum_matching
from clickrank.operators.ranking import (
    bucket_by_total,
    first_rows_of_buckets,
    global_rank,
    order_by_total,
    ranks_of,
    top_k,
    top_k_per_group,
)
from clickrank.plans.sql import COUNTED_SQL, MONTHLY_SQL, month_sql, trim_sql
from clickrank.sources.sinks import write_ranking
from clickrank.sources.tables import clickstream
from clickrank.sources.text import read_text_numbered
from clickrank.workspace import publish_atomically, scratch_path

MONTH_A = "2031-03-01"
MONTH_B = "2031-04-01"
K = 1000


# ---------------------------------------------------------------- DataFrame level


def month_totals(clicks: DataFrame, month) -> DataFrame:
    """(tag, total) of one month."""
    return sum_by_key(tag_clicks(select_period(clicks, "month", month)))


def top_tags(clicks: DataFrame, month, k: int, rank: str | None = "rank") -> DataFrame:
    """The k tags of a month with the largest totals: (tag, total, rank)."""
    return top_k(month_totals(clicks, month), k, order_by_total(), rank=rank)


def followup_totals(
    clicks_a: DataFrame, clicks_b: DataFrame, k: int = K, key: str = "tag"
) -> DataFrame:
    """Period-B totals of period A's top k keys, unordered.

    `clicks_a` and `clicks_b` are (key, n) rows. A top key without B rows
    gives no row; a zero sum keeps its row.
    """
    totals_a = sum_by_key(clicks_a, keys=(key,))
    keys = top_k(totals_a, k, order_by_total("total", key), rank=None).select(key)
    return sum_matching(clicks_b, keys, on=(key,), max_keys=k)


def top_k_followup_df(clicks: DataFrame, month_a=MONTH_A, month_b=MONTH_B, k: int = K) -> DataFrame:
    a = tag_clicks(select_period(clicks, "month", month_a))
    b = tag_clicks(select_period(clicks, "month", month_b))
    return followup_totals(a, b, k).orderBy(*order_by_total()).select("total", "tag")


# ---------------------------------------------------------------- table level


def top_k_followup(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """Clicks in month B for the k tags most clicked in month A, largest first.

    Columns: total, tag. Ties in the top k and in the output break on tag.
    """
    return top_k_followup_df(clickstream(spark, tables_dir), month_a, month_b, k)


TOP_K_FOLLOWUP_SQL = f"""
WITH {COUNTED_SQL},
top_a AS (
  SELECT tag FROM counted WHERE month = {month_sql(MONTH_A)}
  GROUP BY tag ORDER BY sum(n) DESC, tag LIMIT {K}
)
SELECT CAST(sum(n) AS BIGINT) AS total, tag FROM counted
WHERE month = {month_sql(MONTH_B)} AND tag IN (SELECT tag FROM top_a)
GROUP BY tag ORDER BY total DESC, tag
"""


def top_k_tags(spark: SparkSession, tables_dir: str, month=MONTH_A, k: int = K) -> DataFrame:
    """The k tags with the largest totals in one month: rank, tag, total."""
    ranked = top_tags(clickstream(spark, tables_dir), month, k)
    return ranked.select("rank", "tag", "total")


TOP_K_TAGS_SQL = f"""
WITH {COUNTED_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, tag) AS INTEGER) AS rank, tag, total
FROM (SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
      WHERE month = {month_sql(MONTH_A)} GROUP BY tag)
ORDER BY total DESC, tag LIMIT {K}
"""


def top_k_per_month_df(totals: DataFrame, k: int = K) -> DataFrame:
    """(month, rank, tag, total): the k largest totals of every month."""
    return top_k_per_group(
        totals, ["month"], order_by_total(), k, salt_on=["tag"], rank="rank"
    )


def top_k_per_month(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The k most clicked tags of every month: month, rank, tag, total."""
    totals = monthly_tag_totals(clickstream(spark, tables_dir))
    return top_k_per_month_df(totals, k).select("month", "rank", "tag", "total")


TOP_K_PER_MONTH_SQL = f"""
WITH {COUNTED_SQL}, {MONTHLY_SQL}
SELECT month, rank, tag, total FROM (
  SELECT month, tag, total,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, tag) AS INTEGER) AS rank
  FROM monthly)
WHERE rank <= {K}
"""


def followup_all_month_pairs(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The follow-up for every month A whose next month B exists.

    Columns: month_a, tag, total. One aggregation gives the totals of all
    months; the per-month top k is ranked with hot months split by salt;
    B totals are shifted one month back and joined on (month_a, tag).
    """
    totals = monthly_tag_totals(clickstream(spark, tables_dir))
    tops = top_k_per_month_df(totals, k).select(F.col("month").alias("month_a"), "tag")
    b = totals.select(add_months(F.col("month"), -1).alias("month_a"), "tag", "total")
    return b.join(tops, ["month_a", "tag"], "inner").select("month_a", "tag", "total")


FOLLOWUP_ALL_MONTH_PAIRS_SQL = f"""
WITH {COUNTED_SQL}, {MONTHLY_SQL},
tops AS (
  SELECT month, tag FROM (
    SELECT month, tag, row_number() OVER (PARTITION BY month ORDER BY total DESC, tag) AS r
    FROM monthly) WHERE r <= {K}
)
SELECT t.month AS month_a, b.tag, b.total
FROM tops t JOIN monthly b ON b.month = t.month + INTERVAL 1 MONTH AND b.tag = t.tag
"""


def rank_movers(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """Rank change of every tag in the top k of month A or of month B.

    rank_a and rank_b are full ranks over all tags of the month (null if the
    tag has no counted row that month); change = rank_a - rank_b.
    """
    clicks = clickstream(spark, tables_dir)
    totals_a, totals_b = month_totals(clicks, month_a), month_totals(clicks, month_b)
    tops = (
        top_k(totals_a, k, order_by_total(), rank=None).select("tag")
        .unionByName(top_k(totals_b, k, order_by_total(), rank=None).select("tag"))
        .distinct()
    )

    def ranked(totals: DataFrame, rank: str, total: str) -> DataFrame:
        found = ranks_of(totals, semi_join(totals, tops, max_keys=2 * k), max_chosen=2 * k)
        return found.select("tag", F.col("rank").alias(rank), F.col("total").alias(total))

    a, b = ranked(totals_a, "rank_a", "total_a"), ranked(totals_b, "rank_b", "total_b")
    out = tops.join(a, "tag", "left").join(b, "tag", "left")
    return out.select(
        "tag",
        "rank_a",
        "rank_b",
        "total_a",
        "total_b",
        (F.col("rank_a") - F.col("rank_b")).alias("change"),
    )


RANK_MOVERS_SQL = f"""
WITH {COUNTED_SQL}, {MONTHLY_SQL},
ra AS (SELECT tag, total AS total_a, row_number() OVER (ORDER BY total DESC, tag) AS rank_a
       FROM monthly WHERE month = {month_sql(MONTH_A)}),
rb AS (SELECT tag, total AS total_b, row_number() OVER (ORDER BY total DESC, tag) AS rank_b
       FROM monthly WHERE month = {month_sql(MONTH_B)}),
tops AS (SELECT tag FROM ra WHERE rank_a <= {K} UNION SELECT tag FROM rb WHERE rank_b <= {K})
SELECT t.tag, CAST(rank_a AS BIGINT) AS rank_a, CAST(rank_b AS BIGINT) AS rank_b,
       total_a, total_b, CAST(rank_a - rank_b AS BIGINT) AS change
FROM tops t LEFT JOIN ra USING (tag) LEFT JOIN rb USING (tag)
"""


def top_k_entrants(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """Tags in month B's top k that were not in month A's top k.

    Columns: tag, rank_b, total_b, total_a (null when A has no row).
    """
    clicks = clickstream(spark, tables_dir)
    totals_a = month_totals(clicks, month_a)
    top_a = top_k(totals_a, k, order_by_total(), rank=None)
    top_b = top_tags(clicks, month_b, k)
    entrants = anti_join(top_b, top_a, max_keys=k)
    a_of_entrants = semi_join(totals_a, entrants, max_keys=k).select(
        "tag", F.col("total").alias("total_a")
    )
    return entrants.join(a_of_entrants, "tag", "left").select(
        "tag", F.col("rank").alias("rank_b"), F.col("total").alias("total_b"), "total_a"
    )


TOP_K_ENTRANTS_SQL = f"""
WITH {COUNTED_SQL}, {MONTHLY_SQL},
ra AS (SELECT tag, total, row_number() OVER (ORDER BY total DESC, tag) AS r
       FROM monthly WHERE month = {month_sql(MONTH_A)}),
rb AS (SELECT tag, total, row_number() OVER (ORDER BY total DESC, tag) AS r
       FROM monthly WHERE month = {month_sql(MONTH_B)})
SELECT rb.tag, CAST(rb.r AS INTEGER) AS rank_b, rb.total AS total_b, ra.total AS total_a
FROM rb LEFT JOIN ra ON ra.tag = rb.tag
WHERE rb.r <= {K} AND (ra.r IS NULL OR ra.r > {K})
"""


def top_k_dropouts(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """Month A top-k tags without any counted row in month B: tag, rank_a, total_a."""
    clicks = clickstream(spark, tables_dir)
    top_a = top_tags(clicks, month_a, k)
    b = tag_clicks(select_period(clicks, "month", month_b))
    seen_in_b = semi_join(b, top_a, max_keys=k).select("tag").distinct()
    return anti_join(top_a, seen_in_b, max_keys=k).select(
        "tag", F.col("rank").alias("rank_a"), F.col("total").alias("total_a")
    )


TOP_K_DROPOUTS_SQL = f"""
WITH {COUNTED_SQL},
ra AS (SELECT tag, total, row_number() OVER (ORDER BY total DESC, tag) AS r FROM (
         SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
         WHERE month = {month_sql(MONTH_A)} GROUP BY tag))
SELECT tag, CAST(r AS INTEGER) AS rank_a, total AS total_a FROM ra
WHERE r <= {K} AND tag NOT IN (SELECT tag FROM counted WHERE month = {month_sql(MONTH_B)})
"""


def followup_retention(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Per month A with a next month B: how A's top k fares in B.

    kept = A's top-k tags also in B's top k; clicked = A's top-k tags with a
    counted row in B; clicks_b = their B total; share_b = clicks_b over B's
    grand total.
    """
    totals = monthly_tag_totals(clickstream(spark, tables_dir))
    tops = top_k_per_month_df(totals, k)
    tops_a = tops.select(F.col("month").alias("month_a"), "tag")
    tops_b = tops.select(
        add_months(F.col("month"), -1).alias("month_a"), "tag", F.lit(1).alias("in_top_b")
    )
    b = totals.select(add_months(F.col("month"), -1).alias("month_a"), "tag", F.col("total").alias("total_b"))
    grand_b = totals.groupBy("month").agg(F.sum("total").alias("grand_b")).select(
        add_months(F.col("month"), -1).alias("month_a"), "grand_b"
    )
    # Only top-k tags matter on the B side: filter the full totals by the
    # bounded top lists first (a semi-join), so the left joins stay small.
    b = b.join(tops_a, ["month_a", "tag"], "left_semi")
    joined = tops_a.join(b, ["month_a", "tag"], "left").join(tops_b, ["month_a", "tag"], "left")
    per_month = joined.groupBy("month_a").agg(
        F.count("in_top_b").alias("kept"),
        F.count("total_b").alias("clicked"),
        F.coalesce(F.sum("total_b"), F.lit(0)).cast("long").alias("clicks_b"),
    )
    return per_month.join(grand_b, "month_a", "inner").select(
        "month_a",
        "kept",
        "clicked",
        "clicks_b",
        F.when(
            F.col("grand_b") != 0, F.col("clicks_b").cast("double") / F.col("grand_b").cast("double")
        ).alias("share_b"),
    )


FOLLOWUP_RETENTION_SQL = f"""
WITH {COUNTED_SQL}, {MONTHLY_SQL},
tops AS (SELECT month, tag FROM (
  SELECT month, tag, row_number() OVER (PARTITION BY month ORDER BY total DESC, tag) AS r
  FROM monthly) WHERE r <= {K}),
grand AS (SELECT month, sum(total) AS g FROM monthly GROUP BY month)
SELECT a.month AS month_a,
       CAST(count(tb.tag) AS BIGINT) AS kept,
       CAST(count(b.tag) AS BIGINT) AS clicked,
       CAST(coalesce(sum(b.total), 0) AS BIGINT) AS clicks_b,
       CAST(coalesce(sum(b.total), 0) AS DOUBLE) / CAST(any_value(g.g) AS DOUBLE) AS share_b
FROM tops a
JOIN grand g ON g.month = a.month + INTERVAL 1 MONTH
LEFT JOIN monthly b ON b.month = a.month + INTERVAL 1 MONTH AND b.tag = a.tag
LEFT JOIN tops tb ON tb.month = a.month + INTERVAL 1 MONTH AND tb.tag = a.tag
GROUP BY a.month
"""


def page_followup(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """The follow-up with pages as keys (all link types of a page summed): total, page."""
    clicks = clickstream(spark, tables_dir)
    a = page_clicks(select_period(clicks, "month", month_a))
    b = page_clicks(select_period(clicks, "month", month_b))
    out = followup_totals(a, b, k, key="page")
    return out.orderBy(*order_by_total("total", "page")).select("total", "page")


PAGE_FOLLOWUP_SQL = f"""
WITH pages AS (
  SELECT month, {trim_sql('curr')} AS page, n FROM clickstream
  WHERE curr IS NOT NULL AND n IS NOT NULL
), top_a AS (
  SELECT page FROM pages WHERE month = {month_sql(MONTH_A)}
  GROUP BY page ORDER BY sum(n) DESC, page LIMIT {K}
)
SELECT CAST(sum(n) AS BIGINT) AS total, page FROM pages
WHERE month = {month_sql(MONTH_B)} AND page IN (SELECT page FROM top_a)
GROUP BY page ORDER BY total DESC, page
"""

AS_RUN_BUCKETS = 4


def as_run_top_k_df(clicks: DataFrame, month=MONTH_A, k: int = K, buckets: int = AS_RUN_BUCKETS) -> DataFrame:
    return first_rows_of_buckets(month_totals(clicks, month), buckets, k).select(
        "bucket", "total", "tag"
    )


def as_run_top_k(
    spark: SparkSession, tables_dir: str, month=MONTH_A, k: int = K, buckets: int = AS_RUN_BUCKETS
) -> DataFrame:
    """The k rows a bucketed sort selects when its first runs are read in turn.

    A descending sort spread over `buckets` reducers by `total mod buckets`
    writes one sorted run per bucket; taking the first k lines of the runs
    read in bucket order selects these rows (not the true top k).
    Columns: bucket, total, tag.
    """
    return as_run_top_k_df(clickstream(spark, tables_dir), month, k, buckets)


AS_RUN_TOP_K_SQL = f"""
WITH {COUNTED_SQL},
totals AS (SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
           WHERE month = {month_sql(MONTH_A)} GROUP BY tag)
SELECT CAST(((total % 4) + 4) % 4 AS INTEGER) AS bucket, total, tag FROM totals
ORDER BY bucket, total DESC, tag LIMIT {K}
"""


def as_run_gap(
    spark: SparkSession, tables_dir: str, month=MONTH_A, k: int = K, buckets: int = AS_RUN_BUCKETS
) -> DataFrame:
    """How the bucketed (as-run) selection differs from the true top k.

    One row per tag in either selection: total, intended_rank (full rank by
    total descending then tag), in_intended, in_as_run.
    """
    clicks = clickstream(spark, tables_dir)
    totals = month_totals(clicks, month)
    intended = top_k(totals, k, order_by_total(), rank=None).select(
        "tag", F.lit(True).alias("in_intended")
    )
    as_run = first_rows_of_buckets(totals, buckets, k).select("tag", F.lit(True).alias("in_as_run"))
    either = intended.join(as_run, "tag", "full")
    ranked = ranks_of(totals, semi_join(totals, either, max_keys=2 * k), max_chosen=2 * k)
    return either.join(ranked, "tag", "inner").select(
        "tag",
        "total",
        F.col("rank").alias("intended_rank"),
        F.coalesce("in_intended", F.lit(False)).alias("in_intended"),
        F.coalesce("in_as_run", F.lit(False)).alias("in_as_run"),
    )


AS_RUN_GAP_SQL = f"""
WITH {COUNTED_SQL},
totals AS (SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
           WHERE month = {month_sql(MONTH_A)} GROUP BY tag),
ranked AS (SELECT tag, total, row_number() OVER (ORDER BY total DESC, tag) AS r,
                  ((total % 4) + 4) % 4 AS bucket FROM totals),
as_run AS (SELECT tag FROM ranked ORDER BY bucket, total DESC, tag LIMIT {K})
SELECT tag, total, CAST(r AS BIGINT) AS intended_rank,
       r <= {K} AS in_intended, tag IN (SELECT tag FROM as_run) AS in_as_run
FROM ranked WHERE r <= {K} OR tag IN (SELECT tag FROM as_run)
"""


def export_single_file_to(result: DataFrame, out_dir: str) -> DataFrame:
    """Write a small ranking as exactly one ordered ``total<TAB>tag`` file.

    The whole result goes through one task, so this is for bounded results
    (a top k, a key-list follow-up). An existing target folder is an error.
    Returns the written file's lines: line_no, line.
    """
    spark = result.sparkSession
    publish_atomically(spark, out_dir, lambda staging: write_ranking(result, staging, single_file=True))
    return read_text_numbered(spark, out_dir)


def export_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up report exported as one text file, read back line by line."""
    result = top_k_followup(spark, tables_dir)
    return export_single_file_to(result, scratch_path(spark, "export"))


EXPORT_SINGLE_FILE_SQL = f"""
WITH r AS ({TOP_K_FOLLOWUP_SQL})
SELECT row_number() OVER (ORDER BY total DESC, tag) AS line_no,
       CAST(total AS VARCHAR) || chr(9) || tag AS line
FROM r
"""


def sort_within_buckets(
    spark: SparkSession, tables_dir: str, month=MONTH_A, buckets: int = AS_RUN_BUCKETS
) -> DataFrame:
    """A month's tag totals laid out as `buckets` sorted runs, as a sort spread
    over several reducers by `total mod buckets` writes them.

    Every tag once: bucket, position (1-based inside its bucket, by total
    descending then tag), total, tag.
    """
    totals = bucket_by_total(month_totals(clickstream(spark, tables_dir), month), buckets)
    ranked = global_rank(totals, order_by_total(), group=["bucket"], rank="position")
    return ranked.select("bucket", "position", "total", "tag")


SORT_WITHIN_BUCKETS_SQL = f"""
WITH {COUNTED_SQL},
totals AS (SELECT tag, CAST(sum(n) AS BIGINT) AS total FROM counted
           WHERE month = {month_sql(MONTH_A)} GROUP BY tag),
b AS (SELECT CAST(((total % 4) + 4) % 4 AS INTEGER) AS bucket, total, tag FROM totals)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY total DESC, tag) AS position, total, tag
FROM b
"""


def sort_joined_desc(
    spark: SparkSession, tables_dir: str, month_a=MONTH_A, month_b=MONTH_B, k: int = K
) -> DataFrame:
    """The follow-up result as a full ranking: rank, total, tag (nothing cut).

    The ranking is bounded by k rows, so its rank comes from one small window.
    """
    result = followup_totals(
        tag_clicks(select_period(clickstream(spark, tables_dir), "month", month_a)),
        tag_clicks(select_period(clickstream(spark, tables_dir), "month", month_b)),
        k,
    )
    ranked = result.withColumn("rank", F.row_number().over(Window.orderBy(*order_by_total())))
    return ranked.select("rank", "total", "tag")


SORT_JOINED_DESC_SQL = f"""
WITH r AS ({TOP_K_FOLLOWUP_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, tag) AS INTEGER) AS rank, total, tag FROM r
"""
