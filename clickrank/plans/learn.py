"""Learned and statistical reports: forecasts, spikes, embeddings, clusters.

All work is Spark aggregations, windows bounded by the length of the
history, or MLlib estimators (ALS, KMeans) that train across the
cluster; nothing is gathered on the Spark driver except model parameters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.aggregate import monthly_tag_totals
from clickrank.operators.levels import level_changes
from clickrank.operators.loads import latest_per_key
from clickrank.operators.ranking import global_rank
from clickrank.operators.sessions import distinct_events, step_counts
from clickrank.plans.followup import MONTH_A, MONTH_B
from clickrank.sources.tables import click_feed, clickstream
from clickrank.workspace import cut_lineage

# Candidate forecasters: weight on the last month, and the trailing window
# whose median gets the rest of the weight. Weight 1.0 is "no change".
BLEND_WEIGHTS = (1.0, 0.75, 0.5, 0.25, 0.0)
TRAILING_MONTHS = (2, 3, 4, 5, 6)
VALIDATION_MONTHS = 6


def _month_list(totals: DataFrame, last) -> list:
    rows = totals.where(F.col("month") <= F.lit(str(last)).cast("date")).select("month").distinct()
    return [r[0] for r in rows.orderBy("month").collect()]


def _trailing_median(series: str, t, m: int):
    """Median of the m values before 1-based position t+1 (fewer at the start)."""
    start = F.greatest(F.lit(1), t - F.lit(m - 1))
    length = t - start + F.lit(1)
    a = F.array_sort(F.slice(F.col(series), start, length))
    odd = F.element_at(a, ((length + 1) / 2).cast("int"))
    even = (F.element_at(a, (length / 2).cast("int")) + F.element_at(a, (length / 2 + 1).cast("int"))) / 2
    return F.when(length % 2 == 1, odd).otherwise(even)


def forecast_next_month_totals(
    spark: SparkSession, tables_dir: str, train_until=MONTH_A
) -> DataFrame:
    """Forecast each tag's next monthly total from its own history.

    Model family: predicted = w * last month + (1 - w) * median of the last
    m months (a missing month counts as 0); the median keeps one abnormal
    month from dragging the forecast. w and m are learned: the pair with the
    smallest total absolute error when predicting each of the last few
    training months from the months before it wins ("no change", w = 1, is a
    candidate). Only months up to `train_until` are read.
    Columns: tag, predicted (for every tag with a total in `train_until`).
    """
    totals = monthly_tag_totals(clickstream(spark, tables_dir)).where(
        F.col("month") <= F.lit(str(train_until)).cast("date")
    )
    months = _month_list(totals, train_until)
    if not months:
        return spark.createDataFrame([], "tag string, predicted double")
    # One row per tag with its monthly series as an array (0 where absent);
    # the array length is the number of months, not the number of rows.
    series = totals.groupBy("tag").pivot("month", months).agg(F.first("total"))
    # Materialised once: scored for every candidate and then used to predict.
    s = cut_lineage(
        series.select(
            "tag",
            F.array(*[F.coalesce(F.col(str(m)), F.lit(0)).cast("double") for m in months]).alias("s"),
            F.col(str(months[-1])).isNotNull().alias("_has_last"),
        )
    )
    n = len(months)
    targets = list(range(max(1, n - VALIDATION_MONTHS), n))
    w_best, m_best = 1.0, 1
    if targets:
        t = F.col("t")
        rows = s.select("s", F.explode(F.array(*[F.lit(x) for x in targets])).alias("t"))
        rows = rows.select(
            F.element_at("s", t).alias("last"),
            F.element_at("s", t + 1).alias("actual"),
            *[_trailing_median("s", t, m).alias(f"med{m}") for m in TRAILING_MONTHS],
        ).where((F.col("last") > 0) & (F.col("actual") > 0))
        # Every candidate is a column of the same aggregation, in order of preference.
        candidates = [(w, m) for w in BLEND_WEIGHTS for m in TRAILING_MONTHS]
        off = [
            F.sum(F.abs(F.col("last") * w + F.col(f"med{m}") * (1.0 - w) - F.col("actual"))) for w, m in candidates
        ]
        errors = rows.agg(*off).first()
        if errors[0] is not None:
            w_best, m_best = candidates[errors.index(min(errors))]
    last = F.element_at("s", F.lit(n))
    pred = F.lit(w_best) * last + F.lit(1.0 - w_best) * _trailing_median("s", F.lit(n), m_best)
    return s.where("_has_last").select("tag", F.greatest(pred, F.lit(0.0)).alias("predicted"))


SPIKE_FACTOR = 3.0
SPIKE_SIGMAS = 3.0
BASELINE_MONTHS = 6
MIN_HISTORY = 3


def traffic_spike_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose monthly clicks jump far above their own usual level.

    Baseline = mean and standard deviation of the page's previous six
    monthly totals (absent months count as no row, at least three needed).
    A month is a spike when its total is at least three times the baseline
    mean and more than three standard deviations above it. Columns: month,
    page, total, baseline, ratio, zscore.
    """
    c = clickstream(spark, tables_dir)
    page_month = (
        c.select("month", trim_edges("curr").alias("page"), "n")
        .where(F.col("page").isNotNull() & F.col("n").isNotNull())
        .groupBy("month", "page")
        .agg(F.sum("n").cast("long").alias("total"))
    )
    pm = page_month.withColumn("month_idx", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("page").orderBy("month_idx").rangeBetween(-BASELINE_MONTHS, -1)
    stats = pm.select(
        "month",
        "page",
        "total",
        F.avg("total").over(w).alias("baseline"),
        F.stddev_pop("total").over(w).alias("sd"),
        F.count("total").over(w).alias("history"),
    )
    ratio = F.when(F.col("baseline") > 0, F.col("total") / F.col("baseline"))
    z = (F.col("total") - F.col("baseline")) / F.greatest(F.col("sd"), F.lit(1.0))
    return stats.where(
        (F.col("history") >= MIN_HISTORY)
        & (F.col("baseline") > 0)
        & (ratio >= SPIKE_FACTOR)
        & (z > SPIKE_SIGMAS)
    ).select("month", "page", "total", "baseline", ratio.alias("ratio"), z.alias("zscore"))


VECTOR_SIZE = 32


def page_affinities(steps: DataFrame) -> DataFrame:
    """(a, b, affinity) both ways from `steps(from_page, to_page, steps)`, positive ones only.

    The affinity is the logarithm of how much more often readers go between
    two pages than the pages' own traffic would give (positive pointwise mutual
    information). Every page has one row with itself.
    """
    both = steps.unionByName(
        steps.select(F.col("to_page").alias("from_page"), F.col("from_page").alias("to_page"), "steps")
    )
    pairs = cut_lineage(
        both.where(F.col("from_page") != F.col("to_page"))
        .groupBy(F.col("from_page").alias("a"), F.col("to_page").alias("b"))
        .agg(F.sum("steps").alias("n"))
    )
    traffic = pairs.groupBy("a").agg(F.sum("n").alias("n_a"))
    total = float(pairs.agg(F.sum("n")).first()[0] or 1)
    at_b = traffic.select(F.col("a").alias("b"), F.col("n_a").alias("n_b"))
    lift = F.log(F.col("n") * total / F.col("n_a") / F.col("n_b"))
    return (
        pairs.join(traffic, "a")
        .join(at_b, "b")
        .select("a", "b", lift.alias("affinity"))
        .unionByName(traffic.select("a", F.col("a").alias("b"), F.log(total / F.col("n_a")).alias("affinity")))
        .where(F.col("affinity") > 0)
    )


def page_embeddings_from_sessions(
    spark: SparkSession, tables_dir: str, vector_size: int = VECTOR_SIZE, seed: int = 7
) -> DataFrame:
    """A vector per page learned from the steps readers take within sessions.

    The affinities of all page pairs are factored by alternating least squares,
    in blocks spread over the cluster. Pages read one after the other, or before and
    after the same pages, get nearby vectors. Pages that no reader left for or
    reached from another page have none. Columns: page, vector (array<float>).
    """
    affinities = cut_lineage(page_affinities(step_counts(distinct_events(click_feed(spark, tables_dir)))))
    pages = cut_lineage(global_rank(affinities.select("a").distinct(), [F.col("a").asc()], rank="id"))
    if pages.isEmpty():
        return spark.createDataFrame([], "page string, vector array<float>")
    numbered = affinities.join(pages, "a").join(
        pages.select(F.col("a").alias("b"), F.col("id").alias("other")), "b"
    )
    model = ALS(
        rank=vector_size,
        maxIter=6,
        regParam=0.05,
        implicitPrefs=True,
        alpha=10.0,
        seed=seed,
        userCol="id",
        itemCol="other",
        ratingCol="affinity",
    ).fit(numbered.select("id", "other", "affinity"))
    return model.userFactors.join(pages, "id").select(F.col("a").alias("page"), F.col("features").alias("vector"))


SOURCE_KINDS = ("search", "external", "link", "other")
N_CLUSTERS = 5


def arrival_mix(clicks: DataFrame) -> DataFrame:
    """Per page: clicks and the share arriving from search, external sites, links or other."""
    p = trim_edges("prev")
    kind = (
        F.when(p == "other-search", F.lit("search"))
        .when(p == "other-external", F.lit("external"))
        .when(p.isNotNull() & ~p.startswith("other-"), F.lit("link"))
        .otherwise(F.lit("other"))
    )
    rows = clicks.select(trim_edges("curr").alias("page"), kind.alias("kind"), "n").where(
        F.col("page").isNotNull() & F.col("n").isNotNull() & (F.col("n") > 0)
    )
    wide = rows.groupBy("page").agg(
        F.sum("n").alias("clicks"),
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"_{k}") for k in SOURCE_KINDS],
    )
    return wide.where(F.col("clicks") > 0).select(
        "page",
        F.col("clicks").cast("long").alias("clicks"),
        *[(F.col(f"_{k}") / F.col("clicks")).alias(k) for k in SOURCE_KINDS],
    )


def referrer_type_clusters(
    spark: SparkSession, tables_dir: str, month=MONTH_B, k: int = N_CLUSTERS, seed: int = 11
) -> DataFrame:
    """Group pages by how readers arrive: search, external sites, links, other.

    KMeans on each page's arrival shares in a month. Each cluster is named
    after the source kind with the largest mean share in it. Columns: page,
    cluster, profile, clicks, search, external, link, other.
    """
    mix = arrival_mix(clickstream(spark, tables_dir).where(F.col("month") == F.lit(str(month)).cast("date")))
    # KMeans iterates over its input: materialise the per-page mix once.
    feats = cut_lineage(VectorAssembler(inputCols=list(SOURCE_KINDS), outputCol="_x").transform(mix))
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(feats)
    centers = model.clusterCenters()
    names = {i: SOURCE_KINDS[int(max(range(len(SOURCE_KINDS)), key=lambda j: c[j]))] for i, c in enumerate(centers)}
    profile = F.create_map(*[x for i, nm in names.items() for x in (F.lit(i), F.lit(nm))])
    out = model.transform(feats)
    return out.select(
        "page",
        F.col("cluster").cast("int").alias("cluster"),
        profile[F.col("cluster")].alias("profile"),
        "clicks",
        *SOURCE_KINDS,
    )



def traffic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a tag's clicks moved to a new level and stayed there.

    Columns: tag, month (the first on the new level), level_before, level_after. Only the
    latest load of each pair counts; a month without clicks is 0.
    """
    clicks = clickstream(spark, tables_dir)
    first, last = clicks.agg(F.min("month"), F.max("month")).first()
    totals = monthly_tag_totals(latest_per_key(clicks))
    history = totals.groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.greatest("total", F.lit(0))))).alias("by_month")
    )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    series = F.transform(months, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0)))
    changes = history.select("tag", F.explode(level_changes(series)).alias("change"))
    return changes.select(
        "tag", F.get(months, F.col("change.place")).alias("month"), "change.level_before", "change.level_after"
    )
