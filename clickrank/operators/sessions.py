"""Reader sessions and page-to-page steps from single click events.

A session id's events, ordered by (event_time, event_id), split into visits
wherever two consecutive events are more than `gap` apart; a step joins an
event to the next one of the same session id when they are at most `gap`
apart.

One session id can be hot (a crawler, a shared kiosk), so its events are not
sorted in one task. Events are first cut into time buckets per session id
(default one hour). Visits and steps inside a bucket come from small
windows over (session_id, bucket); the only per-session window runs over
bucket summaries -- one row per non-empty bucket, bounded by the time span
of the session, not its number of events -- and stitches visits and steps
across bucket edges exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.ranking import global_rank
from clickrank.workspace import cut_lineage

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 60 * 60
LONG_SESSION = 500
PART_READINGS = 250_000  # pages of sessions whose pairs one task counts
PART_PAIRS = 1_000_000  # pairs of pages read one after the other that one task counts


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id (a replayed event is an identical copy)."""
    return feed.dropDuplicates(["event_id"])


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def _bucketed(events: DataFrame, bucket_seconds: int, gap_seconds: int) -> DataFrame:
    """Events with bucket, local step to the next event, and local visit number.

    opens = 1 if the event is the first of its local visit, else 0.
    """
    gap = gap_seconds * 1_000_000
    e = events.select(
        "session_id",
        "event_id",
        "event_time",
        trim_edges("curr").alias("page"),
        F.floor(_micros("event_time") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    w = Window.partitionBy("session_id", "bucket").orderBy("event_time", "event_id")
    prev_t = F.lag(_micros("event_time")).over(w)
    new_visit = F.when(prev_t.isNull() | (_micros("event_time") - prev_t > gap), 1).otherwise(0)
    e = e.withColumn("opens", new_visit)
    e = e.withColumn(
        "local_visit",
        F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return e.withColumn("next_time", F.lead("event_time").over(w)).withColumn(
        "next_page", F.lead("page").over(w)
    )


def _bucket_summaries(b: DataFrame, gap_seconds: int) -> DataFrame:
    """Per (session_id, bucket): first/last event, visits, and links to neighbours."""
    gap = gap_seconds * 1_000_000
    s = b.groupBy("session_id", "bucket").agg(
        F.min(F.struct("event_time", "event_id", "page")).alias("first"),
        F.max(F.struct("event_time", "event_id", "page")).alias("last"),
        F.max("local_visit").alias("visits"),
    )
    w = Window.partitionBy("session_id").orderBy("bucket")
    prev_last = F.lag(F.col("last.event_time")).over(w)
    joins_prev = (
        prev_last.isNotNull()
        & (F.unix_micros(F.col("first.event_time")) - F.unix_micros(prev_last) <= gap)
    ).cast("int")
    s = s.withColumn("joins_prev", joins_prev)
    starts = F.col("visits") - F.col("joins_prev")
    s = s.withColumn(
        "offset",
        F.coalesce(
            F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    return s.withColumn("next_first", F.lead("first").over(w))


def visits(events: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(session_id, visit_start, visit_end, clicks, pages) per visit.

    pages counts distinct trimmed, non-null curr values.
    """
    b = _bucketed(events, bucket_seconds, gap_seconds)
    s = _bucket_summaries(b, gap_seconds).select("session_id", "bucket", "joins_prev", "offset")
    tagged = b.join(s, ["session_id", "bucket"]).withColumn(
        "visit", F.col("offset") + F.col("local_visit") - F.col("joins_prev")
    )
    return tagged.groupBy("session_id", "visit").agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("page").alias("pages"),
    ).select("session_id", "visit_start", "visit_end", "clicks", "pages")


def steps(events: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(from_page, to_page) of every step: consecutive events at most `gap` apart.

    Steps whose from or to page is null are left out.
    """
    gap = gap_seconds * 1_000_000
    b = _bucketed(events, bucket_seconds, gap_seconds)
    inside = b.where(
        F.col("next_time").isNotNull()
        & (F.unix_micros(F.col("next_time")) - _micros("event_time") <= gap)
    ).select(F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))
    s = _bucket_summaries(b, gap_seconds)
    across = s.where(
        F.col("next_first").isNotNull()
        & (
            F.unix_micros(F.col("next_first.event_time")) - F.unix_micros(F.col("last.event_time"))
            <= gap
        )
    ).select(F.col("last.page").alias("from_page"), F.col("next_first.page").alias("to_page"))
    both = inside.unionByName(across)
    return both.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())


def step_counts(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(from_page, to_page, steps)."""
    return steps(events, gap_seconds).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("steps")
    )


def visit_ends(events: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(page, landing, exit) per event: whether it is the first and the last of its visit."""
    gap = gap_seconds * 1_000_000
    b = _bucketed(events, bucket_seconds, gap_seconds)
    s = _bucket_summaries(b, gap_seconds)
    to_next = F.unix_micros(F.col("next_first.event_time")) - F.unix_micros(F.col("last.event_time"))
    joins = s.select(
        "session_id", "bucket", "joins_prev", F.coalesce(to_next <= gap, F.lit(False)).alias("joins_next")
    )
    next_time = F.unix_micros(F.col("next_time"))
    goes_on = F.coalesce(next_time - _micros("event_time") <= gap, "joins_next")
    continues = (F.col("local_visit") == 1) & (F.col("joins_prev") == 1)
    return b.join(joins, ["session_id", "bucket"]).select(
        "page", ((F.col("opens") == 1) & ~continues).alias("landing"), (~goes_on).alias("exit")
    )


def each_page(sessions: DataFrame, pages: str, block: int = LONG_SESSION) -> DataFrame:
    """(place, page, `pages`) for every page of every session, place counted from 0.

    What is then formed from a page and the rest of its session grows with the
    square of the session. Sessions of over `block` pages are therefore cut into
    blocks of pages that are dealt out over all tasks.
    """
    size = F.size(pages)
    tasks = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.explode(F.sequence(F.lit(0), size - 1, F.lit(block)))
    blocks = sessions.where(size > block).select(pages, first.alias("_first")).repartition(tasks)
    of_long = blocks.select(pages, "_first", F.posexplode(F.slice(pages, F.col("_first") + 1, block)).alias("_at", "page"))
    of_short = sessions.where(size <= block).select(F.posexplode(pages).alias("place", "page"), pages)
    return of_short.unionByName(of_long.select((F.col("_first") + F.col("_at")).alias("place"), "page", pages))


def co_read_pages(trails: DataFrame, most: int | None = None) -> DataFrame:
    """(page, related, together, score) for every two pages read in one session, both ways round.

    `trails` has one row per session with its `pages`. together = sessions holding
    both pages, score = together over the sessions holding either. With `most`, only
    that many pages of the best score stay for each page, with their `rank`; ties go by
    together, then by title.

    Pages are numbered first, as pairs of titles take far more room. Of two pages, the
    one read in fewer sessions gathers what it is read with, so the most read pages,
    which are read with almost any other, gather next to nothing.
    """
    trimmed = F.array_distinct(F.transform(F.filter("pages", lambda p: p.isNotNull()), trim_edges))
    sessions = trails.select(F.monotonically_increasing_id().alias("session"), trimmed.alias("pages"))
    each = sessions.select("session", F.explode("pages").alias("page"))
    numbers = cut_lineage(_numbered_by_sessions(each))
    sets = each.join(numbers, "page").groupBy("session").agg(F.array_sort(F.collect_list("number")).alias("numbers"))
    more_read = F.slice("numbers", F.col("place") + 2, F.size("numbers"))
    gathered = each_page(sets, "numbers").select(F.col("page").alias("fewer"), more_read.alias("others"))
    readings = numbers.agg(F.sum(_sessions_of("number"))).first()[0] or 0
    pairs = (
        gathered.where(F.size("others") > 0)
        .repartition(max(trails.sparkSession.sparkContext.defaultParallelism, ceil(readings / PART_READINGS)), "fewer")
        .select("fewer", F.explode("others").alias("more"))
        .groupBy("fewer", "more")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    ways = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("fewer", "more"), ("more", "fewer"))]
    both = pairs.select(F.explode(F.array(*ways)).alias("_p"), "together").select("_p.*", "together")
    either = _sessions_of("a") + _sessions_of("b") - F.col("together")
    scored = both.withColumn("score", F.col("together") / either)
    columns = ["page", "related", "together", "score"]
    if most is not None:
        # Each task passes on no more than `most` rows of a page, so no page is too large for one.
        order = [F.col("score").desc(), F.col("together").desc(), _title_place("b").asc()]
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(*order)))
        scored = scored.where(F.col("rank") <= most)
        columns.append("rank")
    titles = scored.join(numbers.select(F.col("number").alias("a"), "page"), "a")
    return titles.join(numbers.select(F.col("number").alias("b"), F.col("page").alias("related")), "b").select(*columns)


_PLACE_BITS = 32


def _numbered_by_sessions(each: DataFrame) -> DataFrame:
    """(page, number) of the pages in `each(session, page)`.

    The upper half of a number is the number of sessions that hold the page, the lower
    half its place by title, so numbers sort by sessions and then by title.
    """
    sizes = each.groupBy("page").agg(F.count(F.lit(1)).alias("sessions"))
    placed = global_rank(sizes, [F.col("page").asc()], rank="place")
    return placed.select("page", (F.col("sessions") * F.lit(1 << _PLACE_BITS) + F.col("place")).alias("number"))


def _sessions_of(number: str) -> Column:
    return F.shiftright(number, _PLACE_BITS)


def _title_place(number: str) -> Column:
    return F.col(number).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def read_later(sessions: DataFrame, least: int = 1) -> DataFrame:
    """(from_page, to_page, sessions, share) for every two pages of which one is read after the other.

    `sessions` has one row per session with its `titles` in order, without nulls.
    A session counts once per pair and direction, whatever is read in between;
    share = sessions over all sessions that hold from_page. Pairs of fewer than `least`
    sessions are left out, and so is, from the start, any page that fewer sessions hold.

    There are far more pairs than readings, so pages are numbered first, and pairs of
    numbers are formed and counted in as many tasks as there are pairs to hold.
    """
    held = sessions.select(F.explode(F.array_distinct("titles")).alias("page"), F.size("titles").alias("_size"))
    holding = held.groupBy("page").agg(F.count(F.lit(1)).alias("_holding"), F.sum("_size").alias("_near"))
    pages = cut_lineage(global_rank(holding.where(F.col("_holding") >= least), [F.col("page").asc()], rank="number"))
    # Half of all pages read with another one are read after it.
    tasks = max(1, ceil((pages.agg(F.sum("_near")).first()[0] or 0) / 2 / PART_PAIRS))

    each = sessions.select(F.monotonically_increasing_id().alias("session"), "titles").select(
        "session", F.posexplode("titles").alias("place", "page")
    )
    numbered = each.join(pages, "page").select("session", "place", "number").repartition(tasks, "session")
    in_order = F.array_sort(F.collect_list(F.struct("place", "number")))
    paths = numbered.groupBy("session").agg(in_order.alias("read")).select(F.col("read.number").alias("path"))
    # Whatever follows a later reading of a page also follows its first one.
    first = each_page(paths, "path").where(F.array_position("path", F.col("page")) == F.col("place") + 1)
    rest = F.slice("path", F.col("place") + 2, F.size("path"))
    pairs = (
        first.select(F.col("page").alias("a"), F.explode(F.array_except(rest, F.array("page"))).alias("b"))
        .repartition(tasks, "a", "b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= least)
    )
    from_pages = pages.select(F.col("number").alias("a"), F.col("page").alias("from_page"), "_holding")
    to_pages = pages.select(F.col("number").alias("b"), F.col("page").alias("to_page"))
    return pairs.join(from_pages, "a").join(to_pages, "b").select(
        "from_page", "to_page", "sessions", (F.col("sessions") / F.col("_holding")).alias("share")
    )
