"""Jobs over the click feed: streaming roll-ups, sessions and next-page lists.

The streaming jobs replay the feed table as a file stream (`replayed_feed`),
write through checkpointed sinks under a fresh folder of the shared
checkpoint root, and return the final table once the available-now run has
processed everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.operators.ranking import order_by_total, top_k_per_group
from clickrank.operators.silence import silences
from clickrank.operators.sessions import co_read_pages, distinct_events, step_counts, visit_ends, visits
from clickrank.plans.followup import MONTH_A, K, top_tags
from clickrank.plans.keylists import watch_keys
from clickrank.sources.tables import CLICKSTREAM, click_feed, clickstream, session_trails
from clickrank.streaming import feed as live
from clickrank.streaming.loads import read_current, upsert_stream
from clickrank.streaming.sinks import AdditiveTable, VersionedTable
from clickrank.workspace import scratch_path

NEWS_LIST = "newsroom-watch-000"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.replayed_feed(click_feed(spark, tables_dir), scratch_path(spark, "feed-files"))


def stream_dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed event once, as streamed into a Parquet table."""
    base = scratch_path(spark, "feed-dedupe")
    live.dedupe_feed(_stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    cols = ["event_id", "event_time", "ingest_time", "session_id", "prev", "curr", "type"]
    return spark.read.parquet(f"{base}/out").select(*cols)


_FEED_SQL = """ev AS (SELECT DISTINCT ON (event_id) * FROM click_feed)"""
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_TAG = f"{_TRIM.format('curr')} || '#' || {_TRIM.format('type')}"

STREAM_DEDUPE_FEED_SQL = f"""
WITH {_FEED_SQL}
SELECT event_id, event_time, ingest_time, session_id, prev, curr, type FROM ev
"""


def stream_hourly_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per tag per event-time hour, late events past a one-hour watermark dropped."""
    base = scratch_path(spark, "feed-hourly")
    table = VersionedTable(f"{base}/counts", ["window_start", "tag"])
    live.hourly_tag_counts(
        _stream(spark, tables_dir), table, f"{base}/checkpoint", finished=f"{base}/finished"
    )
    return table.current(spark).select("window_start", "tag", "clicks")


def stream_running_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time distinct clicks per tag, kept current batch by batch."""
    base = scratch_path(spark, "feed-running")
    table = VersionedTable(f"{base}/totals", ["tag"])
    live.running_tag_totals(_stream(spark, tables_dir), table, f"{base}/checkpoint")
    return table.current(spark).select("tag", "clicks")


STREAM_RUNNING_TAG_TOTALS_SQL = f"""
WITH {_FEED_SQL}
SELECT {_TAG} AS tag, count(*) AS clicks FROM ev
WHERE curr IS NOT NULL AND type IS NOT NULL GROUP BY tag
"""


def stream_hourly_top_tags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most clicked tags of every event-time hour, all events counted."""
    base = scratch_path(spark, "feed-hourly-top")
    table = AdditiveTable(f"{base}/counts", ["window_start", "tag"])
    live.hourly_counts_all(_stream(spark, tables_dir), table, f"{base}/checkpoint")
    counts = table.current(spark)
    ranked = top_k_per_group(counts, ["window_start"], order_by_total("clicks", "tag"), n, salt_on=["tag"])
    return ranked.select("window_start", "rank", "tag", "clicks")


STREAM_HOURLY_TOP_TAGS_SQL = f"""
WITH {_FEED_SQL},
c AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, {_TAG} AS tag, count(*) AS clicks
      FROM ev WHERE curr IS NOT NULL AND type IS NOT NULL GROUP BY ALL)
SELECT window_start, rank, tag, clicks FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, tag) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10
"""


def quiet_page_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy pages that stopped getting clicks, as a broken link or page would cause.

    Columns: page, last_click, clicks (in the hour up to last_click, at least 5). An
    alert stands once the feed has gone two hours past the last click without another.
    The stream keeps when each page was clicked; the alerts are read from that, so
    they are right after every batch, and a late click withdraws or moves one.
    """
    base = scratch_path(spark, "feed-quiet")
    table = AdditiveTable(f"{base}/clicks", ["page", "event_time"])
    live.page_click_times(_stream(spark, tables_dir), table, f"{base}/checkpoint")
    clicks = table.current(spark)
    return silences(clicks, clicks.agg(F.max("event_time")).first()[0])


QUIET_PAGE_ALERTS_SQL = f"""
WITH {_FEED_SQL},
p AS (SELECT {_TRIM.format('curr')} AS page, event_time AS t FROM ev WHERE curr IS NOT NULL),
c AS (SELECT page, t, count(*) OVER (PARTITION BY page ORDER BY t
        RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS clicks,
      min(t) OVER (PARTITION BY page ORDER BY t
        RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 2 HOURS FOLLOWING) AS next
      FROM p)
SELECT DISTINCT page, t AS last_click, clicks FROM c
WHERE clicks >= 5 AND next IS NULL AND t + INTERVAL 2 HOURS <= (SELECT max(event_time) FROM ev)
"""


def stream_trending_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per hour of the feed, the ten pages whose clicks rise most above their previous day.

    rise = 24 * clicks - clicks of the 24 hours before; only pages that rise are
    listed. The stream keeps hourly counts, so an event counts however late it comes.
    Columns: window_start, rank, page, clicks, day_before.
    """
    base = scratch_path(spark, "feed-trending")
    table = AdditiveTable(f"{base}/counts", ["window_start", "page"])
    live.hourly_page_counts(_stream(spark, tables_dir), table, f"{base}/checkpoint")
    hour = (F.unix_seconds("window_start") / 3600).cast("long")
    day = Window.partitionBy("page").orderBy(hour).rangeBetween(-24, -1)
    counts = table.current(spark).withColumn("day_before", F.coalesce(F.sum("clicks").over(day), F.lit(0)))
    rising = counts.withColumn("rise", 24 * F.col("clicks") - F.col("day_before")).where(F.col("rise") > 0)
    ranked = top_k_per_group(rising, ["window_start"], order_by_total("rise", "page"), n, salt_on=["page"])
    return ranked.select("window_start", "rank", "page", "clicks", "day_before")


STREAM_TRENDING_PAGES_SQL = f"""
WITH {_FEED_SQL},
c AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, {_TRIM.format('curr')} AS page,
             count(*) AS clicks
      FROM ev WHERE curr IS NOT NULL GROUP BY ALL),
d AS (SELECT a.window_start, a.page, a.clicks, CAST(coalesce(sum(b.clicks), 0) AS BIGINT) AS day_before
      FROM c a LEFT JOIN c b ON b.page = a.page AND b.window_start < a.window_start
                            AND b.window_start >= a.window_start - INTERVAL 24 HOUR
      GROUP BY ALL)
SELECT window_start, rank, page, clicks, day_before FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                    ORDER BY 24 * clicks - day_before DESC, page) AS INTEGER) AS rank
  FROM d WHERE 24 * clicks > day_before) WHERE rank <= 10
"""


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events that arrived over an hour after they happened."""
    base = scratch_path(spark, "feed-late")
    live.late_events(_stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(
        "event_id", "event_time", "ingest_time", "lag_seconds", "tag"
    )


STREAM_LATE_EVENTS_SQL = f"""
WITH {_FEED_SQL}
SELECT event_id, event_time, ingest_time,
       CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds,
       {_TAG} AS tag
FROM ev WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
"""


def stream_feed_to_daily_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily (prev, curr, type) counts, also written as one TSV dump folder per day."""
    base = scratch_path(spark, "feed-daily")
    table = AdditiveTable(f"{base}/counts", ["day", "prev", "curr", "type"])
    live.daily_pair_counts(_stream(spark, tables_dir), table, f"{base}/dumps", f"{base}/checkpoint")
    return table.current(spark).select("day", "prev", "curr", "type", "n")


STREAM_FEED_TO_DAILY_DUMP_SQL = f"""
WITH {_FEED_SQL}
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       {_TRIM.format('prev')} AS prev, {_TRIM.format('curr')} AS curr, {_TRIM.format('type')} AS type,
       count(*) AS n
FROM ev WHERE prev IS NOT NULL AND curr IS NOT NULL AND type IS NOT NULL
GROUP BY ALL
"""


def stream_key_list_hits(spark: SparkSession, tables_dir: str, list_name: str = NEWS_LIST) -> DataFrame:
    """Live clicks on the tags of a saved key list: clicks, first_seen, last_seen."""
    base = scratch_path(spark, "feed-key-hits")
    table = VersionedTable(f"{base}/hits", ["tag"])
    keys = watch_keys(spark, tables_dir, list_name)
    live.key_list_hits(_stream(spark, tables_dir), keys, table, f"{base}/checkpoint")
    return table.current(spark).select("tag", "clicks", "first_seen", "last_seen")


STREAM_KEY_LIST_HITS_SQL = f"""
WITH {_FEED_SQL},
keys AS (SELECT DISTINCT split_part(regexp_replace(line, '\\r$', ''), chr(9), 2) AS tag
         FROM key_lists WHERE list_name = '{NEWS_LIST}')
SELECT {_TAG} AS tag, count(*) AS clicks, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev WHERE curr IS NOT NULL AND type IS NOT NULL AND {_TAG} IN (SELECT tag FROM keys)
GROUP BY 1
"""


def stream_top_k_followup(spark: SparkSession, tables_dir: str, month_a=MONTH_A, k: int = K) -> DataFrame:
    """Live feed clicks of last month's top k tags, largest first: clicks, tag."""
    base = scratch_path(spark, "feed-followup")
    table = VersionedTable(f"{base}/clicks", ["tag"])
    top = top_tags(clickstream(spark, tables_dir), month_a, k, rank=None)
    live.top_keys_followup(_stream(spark, tables_dir), top, table, f"{base}/checkpoint")
    return table.current(spark).orderBy(*order_by_total("clicks", "tag")).select("clicks", "tag")


STREAM_TOP_K_FOLLOWUP_SQL = f"""
WITH {_FEED_SQL},
counted AS (SELECT month, {_TAG} AS tag, n FROM clickstream
            WHERE curr IS NOT NULL AND type IS NOT NULL AND n IS NOT NULL),
top_a AS (SELECT tag FROM counted WHERE month = DATE '2031-03-01'
          GROUP BY tag ORDER BY sum(n) DESC, tag LIMIT 1000)
SELECT count(*) AS clicks, {_TAG} AS tag FROM ev
WHERE curr IS NOT NULL AND type IS NOT NULL AND {_TAG} IN (SELECT tag FROM top_a)
GROUP BY 2 ORDER BY clicks DESC, tag
"""


def stream_monthly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loads streamed into the current monthly table (latest load wins)."""
    base = scratch_path(spark, "loads-upsert")
    schema = clickstream(spark, tables_dir).schema
    loads = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", spark.sparkContext.defaultParallelism)
        # As a pattern, the path may name one file or a folder of files.
        .parquet(f"{tables_dir.rstrip('/')}/{CLICKSTREAM}[.]parquet")
    )
    upsert_stream(loads, f"{base}/current", f"{base}/checkpoint")
    return read_current(spark, f"{base}/current", schema)


STREAM_MONTHLY_UPSERT_SQL = """
SELECT month, prev, curr, type, n, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY month, prev, curr, type
                               ORDER BY loaded_at DESC, n DESC NULLS LAST) AS r
  FROM clickstream) WHERE r = 1
"""


def _landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "feed-landed")
    live.land_events(_stream(spark, tables_dir), f"{base}/events", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/events")


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader visits from the streamed feed: a new visit after 30 idle minutes.

    Distinct events are landed first, so an event counts however late it comes.
    Columns: session_id, visit_start, visit_end, clicks, pages.
    """
    return visits(_landed_events(spark, tables_dir))


_VISITS_SQL = f"""{_FEED_SQL},
o AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY event_time, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM o)"""

STREAM_SESSIONS_SQL = f"""
WITH {_VISITS_SQL}
SELECT session_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS clicks, count(DISTINCT {_TRIM.format('curr')}) AS pages
FROM v GROUP BY session_id, visit
"""


def stream_session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive page-to-page steps within sessions of the streamed feed."""
    return step_counts(_landed_events(spark, tables_dir))


_STEPS_SQL = f"""{_FEED_SQL},
n AS (SELECT {_TRIM.format('curr')} AS from_page,
             lead({_TRIM.format('curr')}) OVER w AS to_page,
             epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS gap
      FROM ev WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id)),
st AS (SELECT from_page, to_page FROM n
       WHERE gap IS NOT NULL AND gap <= 1800000000 AND from_page IS NOT NULL AND to_page IS NOT NULL)"""

STREAM_SESSION_PATHS_SQL = f"""
WITH {_STEPS_SQL}
SELECT from_page, to_page, count(*) AS steps FROM st GROUP BY ALL
"""


def next_page_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each page, the five pages readers most often open next in a session.

    Steps as in the session paths, self-steps left out; ties by page name.
    Columns: from_page, rank, to_page, steps.
    """
    counts = step_counts(distinct_events(click_feed(spark, tables_dir))).where(
        F.col("from_page") != F.col("to_page")
    )
    ranked = top_k_per_group(counts, ["from_page"], order_by_total("steps", "to_page"), n, salt_on=["to_page"])
    return ranked.select("from_page", "rank", "to_page", "steps")


NEXT_PAGE_RECOMMENDATIONS_SQL = f"""
WITH {_STEPS_SQL},
c AS (SELECT from_page, to_page, count(*) AS steps FROM st WHERE from_page <> to_page GROUP BY ALL)
SELECT from_page, rank, to_page, steps FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY from_page ORDER BY steps DESC, to_page) AS INTEGER) AS rank
  FROM c) WHERE rank <= 5
"""


def landing_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where reader visits begin, end and bounce: page, views, landings, exits, bounces.

    A bounce is a visit of one single event. Events without a page belong to
    their visit but count for no page.
    """
    ends = visit_ends(distinct_events(click_feed(spark, tables_dir))).where(F.col("page").isNotNull())
    landing, exit_ = F.col("landing"), F.col("exit")
    return ends.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(landing).alias("landings"),
        F.count_if(exit_).alias("exits"),
        F.count_if(landing & exit_).alias("bounces"),
    )


LANDING_EXIT_PAGES_SQL = f"""
WITH {_VISITS_SQL},
e AS (SELECT {_TRIM.format('curr')} AS page,
             row_number() OVER (PARTITION BY session_id, visit ORDER BY event_time, event_id) = 1 AS landing,
             row_number() OVER (PARTITION BY session_id, visit ORDER BY event_time DESC, event_id DESC) = 1 AS leaving
      FROM v)
SELECT page, count(*) AS views, count(*) FILTER (WHERE landing) AS landings,
       count(*) FILTER (WHERE leaving) AS exits, count(*) FILTER (WHERE landing AND leaving) AS bounces
FROM e WHERE page IS NOT NULL GROUP BY page
"""


def related_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each page, the ten pages most often read in the same sessions, corrected for popularity.

    score = sessions holding both pages over sessions holding either. Columns:
    page, rank, related, together, score.
    """
    ranked = co_read_pages(session_trails(spark, tables_dir), most=n)
    return ranked.select("page", "rank", "related", "together", "score")


RELATED_PAGES_SQL = f"""
WITH m AS (SELECT DISTINCT trail_id, {_TRIM.format('page')} AS page
           FROM (SELECT trail_id, unnest(pages) AS page FROM session_trails) WHERE page IS NOT NULL),
s AS (SELECT page, count(*) AS sessions FROM m GROUP BY page),
t AS (SELECT a.page, b.page AS related, count(*) AS together
      FROM m a JOIN m b ON a.trail_id = b.trail_id AND a.page <> b.page GROUP BY ALL),
r AS (SELECT t.*, together / CAST(s.sessions + o.sessions - together AS DOUBLE) AS score
      FROM t JOIN s ON s.page = t.page JOIN s o ON o.page = t.related)
SELECT page, rank, related, together, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY page ORDER BY score DESC, together DESC, related) AS INTEGER) AS rank
  FROM r) WHERE rank <= 10
"""
