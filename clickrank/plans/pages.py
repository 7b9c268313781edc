"""Page-level reports: totals by link type, referrers, sources and link edges.

page = trimmed curr, referrer = trimmed prev. Per-page top lists are ranked
with salted sub-groups, so a hot page with a huge number of referrers is
split over many tasks before its final top ten is picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.aggregate import page_clicks, select_period
from clickrank.operators.graph import link_edges
from clickrank.operators.ranking import order_by_total, top_k_per_group
from clickrank.operators.sketches import approx_distinct
from clickrank.plans.followup import MONTH_B
from clickrank.plans.sql import month_sql, trim_sql
from clickrank.sources.tables import clickstream

TOP_N = 10


def page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per page per month, with the part of each link type.

    total counts every row with a page and a count (a null or unknown type
    counts only in total); external, link, other are exact-type sums.
    """
    c = clickstream(spark, tables_dir)
    rows = c.select("month", trim_edges("curr").alias("page"), trim_edges("type").alias("t"), "n").where(
        F.col("page").isNotNull() & F.col("n").isNotNull()
    )

    def part(t: str):
        return F.coalesce(F.sum(F.when(F.col("t") == t, F.col("n"))), F.lit(0)).cast("long").alias(t)

    return rows.groupBy("month", "page").agg(
        F.sum("n").cast("long").alias("total"), part("external"), part("link"), part("other")
    )


PAGE_TOTALS_SQL = f"""
WITH r AS (SELECT month, {trim_sql('curr')} AS page, {trim_sql('type')} AS t, n FROM clickstream
           WHERE curr IS NOT NULL AND n IS NOT NULL)
SELECT month, page, CAST(sum(n) AS BIGINT) AS total,
       CAST(coalesce(sum(n) FILTER (WHERE t = 'external'), 0) AS BIGINT) AS external,
       CAST(coalesce(sum(n) FILTER (WHERE t = 'link'), 0) AS BIGINT) AS link,
       CAST(coalesce(sum(n) FILTER (WHERE t = 'other'), 0) AS BIGINT) AS other
FROM r GROUP BY month, page
"""


def onward_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and month, how much of its traffic goes on to click a link on that page.

    arrivals = clicks to the page, onward = link clicks from it, rate = onward over
    arrivals (null without arrivals). Each row is read once and counts for both its
    ends. Columns: month, page, arrivals, onward, rate.
    """
    n, none = F.col("n"), F.lit(None).cast("long")
    link = F.when(trim_edges("type") == "link", n)
    ends = F.array(
        F.struct(trim_edges("curr").alias("page"), n.alias("arrived"), none.alias("left")),
        F.struct(trim_edges("prev").alias("page"), none.alias("arrived"), link.alias("left")),
    )
    rows = clickstream(spark, tables_dir).where(n.isNotNull()).select("month", F.inline(ends))
    counted = F.col("page").isNotNull() & (F.col("arrived").isNotNull() | F.col("left").isNotNull())
    per_page = rows.where(counted).groupBy("month", "page").agg(
        F.sum("arrived").alias("arrivals"), F.coalesce(F.sum("left"), F.lit(0)).alias("onward")
    )
    rate = F.when(F.col("arrivals") != 0, F.col("onward") / F.col("arrivals"))
    return per_page.where(F.col("arrivals").isNotNull()).withColumn("rate", rate)


ONWARD_CLICK_RATE_SQL = f"""
WITH a AS (SELECT month, {trim_sql('curr')} AS page, CAST(sum(n) AS BIGINT) AS arrivals
           FROM clickstream WHERE curr IS NOT NULL AND n IS NOT NULL GROUP BY ALL),
o AS (SELECT month, {trim_sql('prev')} AS page, CAST(sum(n) AS BIGINT) AS onward
      FROM clickstream WHERE prev IS NOT NULL AND n IS NOT NULL AND {trim_sql('type')} = 'link' GROUP BY ALL)
SELECT a.month, a.page, arrivals, coalesce(onward, 0) AS onward,
       coalesce(onward, 0) / CAST(nullif(arrivals, 0) AS DOUBLE) AS rate
FROM a LEFT JOIN o ON o.month = a.month AND o.page = a.page
"""


def referrer_clicks(clicks: DataFrame) -> DataFrame:
    """(page, referrer, clicks) summed over types and rows; nulls left out."""
    rows = clicks.select(
        trim_edges("curr").alias("page"), trim_edges("prev").alias("referrer"), "n"
    ).where(F.col("page").isNotNull() & F.col("referrer").isNotNull() & F.col("n").isNotNull())
    return rows.groupBy("page", "referrer").agg(F.sum("n").cast("long").alias("clicks"))


def top_referrers_per_page(spark: SparkSession, tables_dir: str, month=MONTH_B, n: int = TOP_N) -> DataFrame:
    """For each page, its ten largest referrers in a month: page, rank, referrer, clicks."""
    pc = referrer_clicks(select_period(clickstream(spark, tables_dir), "month", month))
    ranked = top_k_per_group(pc, ["page"], order_by_total("clicks", "referrer"), n, salt_on=["referrer"])
    return ranked.select("page", "rank", "referrer", "clicks")


_REFERRER_CLICKS_SQL = f"""pc AS (
  SELECT {trim_sql('curr')} AS page, {trim_sql('prev')} AS referrer, CAST(sum(n) AS BIGINT) AS clicks
  FROM clickstream
  WHERE month = {month_sql(MONTH_B)} AND curr IS NOT NULL AND prev IS NOT NULL AND n IS NOT NULL
  GROUP BY page, referrer)"""

TOP_REFERRERS_PER_PAGE_SQL = f"""
WITH {_REFERRER_CLICKS_SQL}
SELECT page, rank, referrer, clicks FROM (
  SELECT page, referrer, clicks,
         CAST(row_number() OVER (PARTITION BY page ORDER BY clicks DESC, referrer) AS INTEGER) AS rank
  FROM pc) WHERE rank <= {TOP_N}
"""


def top_targets_per_referrer(spark: SparkSession, tables_dir: str, month=MONTH_B, n: int = TOP_N) -> DataFrame:
    """For each referrer (outside sources included), its ten largest target pages."""
    pc = referrer_clicks(select_period(clickstream(spark, tables_dir), "month", month))
    ranked = top_k_per_group(pc, ["referrer"], order_by_total("clicks", "page"), n, salt_on=["page"])
    return ranked.select("referrer", "rank", "page", "clicks")


TOP_TARGETS_PER_REFERRER_SQL = f"""
WITH {_REFERRER_CLICKS_SQL}
SELECT referrer, rank, page, clicks FROM (
  SELECT page, referrer, clicks,
         CAST(row_number() OVER (PARTITION BY referrer ORDER BY clicks DESC, page) AS INTEGER) AS rank
  FROM pc) WHERE rank <= {TOP_N}
"""


def _page_referrers(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "month", trim_edges("curr").alias("page"), trim_edges("prev").alias("referrer")
    ).where(F.col("page").isNotNull() & F.col("referrer").isNotNull())


def distinct_referrers_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct referrers per page per month.

    Two aggregations: (month, page, referrer) pairs are de-duplicated first,
    then counted per page, so no task ever holds one page's whole referrer set.
    """
    pr = _page_referrers(clickstream(spark, tables_dir)).distinct()
    return pr.groupBy("month", "page").agg(F.count(F.lit(1)).alias("referrers"))


DISTINCT_REFERRERS_PER_PAGE_SQL = f"""
SELECT month, {trim_sql('curr')} AS page, count(DISTINCT {trim_sql('prev')}) AS referrers
FROM clickstream WHERE curr IS NOT NULL AND prev IS NOT NULL
GROUP BY month, page
"""


def approx_distinct_referrers(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct referrers per page per month from HLL sketches.

    One aggregation with a fixed-size sketch per group (exact for small
    groups); no shuffle of the distinct pairs. Columns: month, page,
    referrers_estimate.
    """
    pr = _page_referrers(clickstream(spark, tables_dir))
    return approx_distinct(pr, ["month", "page"], "referrer", "referrers_estimate", lg_k).select(
        "month", "page", F.col("referrers_estimate").cast("long")
    )


def source_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clicks by kind of referrer: each outside source, 'page', or 'unknown'."""
    c = clickstream(spark, tables_dir).where(F.col("n").isNotNull())
    p = trim_edges("prev")
    source = (
        F.when(F.col("prev").isNull(), F.lit("unknown"))
        .when(p.startswith("other-"), p)
        .otherwise(F.lit("page"))
    )
    per = c.groupBy("month", source.alias("source")).agg(F.sum("n").cast("long").alias("clicks"))
    grand = c.groupBy("month").agg(F.sum("n").alias("_g"))
    return per.join(grand, "month").select(
        "month",
        "source",
        "clicks",
        F.when(F.col("_g") != 0, F.col("clicks") / F.col("_g").cast("double")).alias("share"),
    )


SOURCE_MIX_MONTHLY_SQL = f"""
WITH r AS (
  SELECT month, n,
         CASE WHEN prev IS NULL THEN 'unknown'
              WHEN starts_with({trim_sql('prev')}, 'other-') THEN {trim_sql('prev')}
              ELSE 'page' END AS source
  FROM clickstream WHERE n IS NOT NULL)
SELECT month, source, CAST(sum(n) AS BIGINT) AS clicks,
       CAST(sum(n) AS DOUBLE) / CAST(any_value(g) AS DOUBLE) AS share
FROM r JOIN (SELECT month, sum(n) AS g FROM r GROUP BY month) USING (month)
GROUP BY month, source
"""


def page_link_degrees(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """Per page: distinct pages linking in and out, and clicks in and out.

    Columns: page, in_pages, out_pages, in_clicks, out_clicks (0 where none).
    """
    edges = link_edges(clickstream(spark, tables_dir), month)
    out_deg = edges.groupBy(F.col("src").alias("page")).agg(
        F.count(F.lit(1)).alias("out_pages"), F.sum("weight").alias("out_clicks")
    )
    in_deg = edges.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("in_pages"), F.sum("weight").alias("in_clicks")
    )
    j = in_deg.join(out_deg, "page", "full")
    return j.select(
        "page",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("in_pages", "out_pages", "in_clicks", "out_clicks")
        ],
    )


_LINK_EDGES_SQL = f"""edges AS (
  SELECT {trim_sql('prev')} AS src, {trim_sql('curr')} AS dst, CAST(sum(n) AS BIGINT) AS weight
  FROM clickstream
  WHERE month = {month_sql(MONTH_B)} AND {trim_sql('type')} = 'link'
    AND prev IS NOT NULL AND curr IS NOT NULL AND n IS NOT NULL
  GROUP BY src, dst)"""

PAGE_LINK_DEGREES_SQL = f"""
WITH {_LINK_EDGES_SQL},
o AS (SELECT src AS page, count(*) AS out_pages, sum(weight) AS out_clicks FROM edges GROUP BY src),
i AS (SELECT dst AS page, count(*) AS in_pages, sum(weight) AS in_clicks FROM edges GROUP BY dst)
SELECT coalesce(i.page, o.page) AS page,
       CAST(coalesce(in_pages, 0) AS BIGINT) AS in_pages, CAST(coalesce(out_pages, 0) AS BIGINT) AS out_pages,
       CAST(coalesce(in_clicks, 0) AS BIGINT) AS in_clicks, CAST(coalesce(out_clicks, 0) AS BIGINT) AS out_clicks
FROM i FULL OUTER JOIN o ON i.page = o.page
"""


def reciprocal_links(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """Page pairs linking to each other in the same month: page_a < page_b, ab, ba.

    An equi-join of the edge list with itself reversed, on the (page, page)
    pair: every pair is unique, so the join is free of hot keys.
    """
    edges = link_edges(clickstream(spark, tables_dir), month)
    fwd = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("weight").alias("ab")
    )
    back = edges.where(F.col("dst") < F.col("src")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("weight").alias("ba")
    )
    return fwd.join(back, ["page_a", "page_b"], "inner")


RECIPROCAL_LINKS_SQL = f"""
WITH {_LINK_EDGES_SQL}
SELECT a.src AS page_a, a.dst AS page_b, a.weight AS ab, b.weight AS ba
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def search_box_suggestions(
    spark: SparkSession, tables_dir: str, month=MONTH_B, k: int = 10, longest: int = 20
) -> DataFrame:
    """For everything a reader may begin to type, the ten most clicked titles that start so.

    Columns: prefix (1 to `longest` characters), rank, title, total. Typed text is
    compared in lower case and with spaces for underscores.
    """
    rows = select_period(clickstream(spark, tables_dir), "month", month)
    totals = page_clicks(rows).groupBy(F.col("page").alias("title")).agg(F.sum("n").cast("long").alias("total"))
    # Letter by letter, as whole words have lower-case forms of their own in some scripts.
    letters = F.split(F.translate(F.substring("title", 1, longest), "_", " "), "")
    typed = F.array_join(F.transform(letters, lambda c: F.substring(F.lower(c), 1, 1)), "")
    size = F.length("typed")
    prefixes = F.when(size > 0, F.transform(F.sequence(F.lit(1), size), lambda n: F.substring("typed", F.lit(1), n)))
    each = totals.withColumn("typed", typed).select("title", "total", F.explode(prefixes).alias("prefix"))
    ranked = top_k_per_group(each, ["prefix"], order_by_total("total", "title"), k, salt_on=["title"])
    return ranked.select("prefix", "rank", "title", "total")


SEARCH_BOX_SUGGESTIONS_SQL = f"""
WITH t AS (SELECT {trim_sql('curr')} AS title, CAST(sum(n) AS BIGINT) AS total FROM clickstream
           WHERE month = {month_sql(MONTH_B)} AND curr IS NOT NULL AND n IS NOT NULL GROUP BY title),
p AS (SELECT lower(replace(title, '_', ' ')) AS typed, title, total FROM t),
e AS (SELECT left(typed, CAST(i AS BIGINT)) AS prefix, title, total FROM p, range(1, 21) r(i) WHERE i <= length(typed))
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY total DESC, title) AS INTEGER) AS rank, title, total
FROM e QUALIFY rank <= 10
"""
