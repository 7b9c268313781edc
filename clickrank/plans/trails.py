"""Jobs over reader sessions stored as page lists."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.chains import steps_until_end
from clickrank.operators.ranking import order_by_total, top_k_per_group
from clickrank.operators.sessions import read_later
from clickrank.plans.sql import trim_sql
from clickrank.sources.tables import clickstream, session_trails
from clickrank.workspace import cut_lineage

MIN_SHARE = 1 / 400
ANY_LENGTH = (1 << 31) - 1


def readings(trails: DataFrame) -> DataFrame:
    """(titles) of every session: trimmed, in order, without nulls; null lists count as empty."""
    titles = F.filter(F.transform("pages", trim_edges), lambda t: t.isNotNull())
    return trails.select(F.coalesce(titles, F.array().cast("array<string>")).alias("titles"))


def frequent_reading_paths(spark: SparkSession, tables_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Page sequences of two or more titles that at least `min_share` of all sessions read.

    Columns: path, sessions. Other pages may come in between; a session counts once.
    Opening the same page again at once is a reload, not a reading. Any length is
    found: a path is grown title by title in the sessions that hold what it has so far.
    """
    titles = readings(session_trails(spark, tables_dir))
    fresh = F.filter("titles", lambda t, i: (i == 0) | (t != F.get("titles", i - 1)))
    steps = cut_lineage(titles.select(F.transform(fresh, lambda t: F.array(t)).alias("sequence")))
    n = steps.count()
    needed = max(2, ceil(round(n * min_share, 6)))
    if needed > n:
        return spark.createDataFrame([], "path array<string>, sessions bigint")
    # Half a session less than needed, so that rounding the share up gives exactly `needed`.
    miner = PrefixSpan(minSupport=(needed - 0.5) / n, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(steps)
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))


def clicks_until_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many further clicks a reader makes, on average, after opening each page.

    Columns: page, readings, exits (readings that end the session), expected_clicks.
    Readers are taken to choose the next page by the present one alone.
    """
    titles = readings(session_trails(spark, tables_dir))
    each = titles.select(F.posexplode("titles").alias("place", "page"), "titles")
    steps = each.select("page", F.get("titles", F.col("place") + 1).alias("next"))
    counts = cut_lineage(steps.groupBy("page", "next").agg(F.count(F.lit(1)).alias("n")))
    pages = cut_lineage(
        counts.groupBy("page").agg(
            F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("next").isNull(), F.col("n"))), F.lit(0)).alias("exits")
        )
    )
    share = F.when(F.col("next").isNotNull(), F.col("n") / F.col("readings"))
    expected = steps_until_end(counts.join(pages, "page").select("page", "next", share.alias("share")))
    return pages.join(expected, "page").select("page", "readings", "exits", F.col("steps").alias("expected_clicks"))


MIN_SESSIONS = 10
SUGGESTIONS = 10


def suggest_missing_links(
    spark: SparkSession, tables_dir: str, min_sessions: int = MIN_SESSIONS, n: int = SUGGESTIONS
) -> DataFrame:
    """For each page, the pages its readers most often go on to read although no link leads there.

    Columns: from_page, rank, to_page, sessions, share (of the sessions that hold
    from_page). The other page may be read at any later point of the session. Pairs
    with fewer than `min_sessions` sessions are left out, and so are pairs with a
    row of type link in any month, clicked or not. Ties go by title.
    """
    ends = clickstream(spark, tables_dir).where(trim_edges("type") == "link")
    linked = ends.select(trim_edges("prev").alias("from_page"), trim_edges("curr").alias("to_page"))
    often = read_later(readings(session_trails(spark, tables_dir)), least=min_sessions)
    unlinked = often.join(linked, ["from_page", "to_page"], "left_anti")
    order = order_by_total("sessions", "to_page")
    ranked = top_k_per_group(unlinked, ["from_page"], order, n, salt_on=["to_page"])
    return ranked.select("from_page", "rank", "to_page", "sessions", "share")


SUGGEST_MISSING_LINKS_SQL = f"""
WITH r AS (SELECT trail_id, {trim_sql('page')} AS page, place
           FROM (SELECT trail_id, unnest(pages) AS page, generate_subscripts(pages, 1) AS place FROM session_trails)
           WHERE page IS NOT NULL),
m AS (SELECT trail_id, page, min(place) AS first, max(place) AS last FROM r GROUP BY ALL),
h AS (SELECT page, count(*) AS holding FROM m GROUP BY page),
p AS (SELECT a.page AS from_page, b.page AS to_page, count(*) AS sessions
      FROM m a JOIN m b ON a.trail_id = b.trail_id AND a.page <> b.page AND a.first < b.last
      GROUP BY ALL HAVING count(*) >= {MIN_SESSIONS}),
l AS (SELECT DISTINCT {trim_sql('prev')} AS from_page, {trim_sql('curr')} AS to_page
      FROM clickstream WHERE {trim_sql('type')} = 'link')
SELECT from_page, rank, to_page, sessions, share FROM (
  SELECT p.*, p.sessions / CAST(h.holding AS DOUBLE) AS share,
         CAST(row_number() OVER (PARTITION BY p.from_page ORDER BY p.sessions DESC, p.to_page) AS INTEGER) AS rank
  FROM p JOIN h ON h.page = p.from_page ANTI JOIN l ON l.from_page = p.from_page AND l.to_page = p.to_page)
WHERE rank <= {SUGGESTIONS}
"""
