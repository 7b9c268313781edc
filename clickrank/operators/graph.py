"""The monthly link graph and iterative graph algorithms on DataFrames.

Edges are (src, dst, weight): link-type rows of one month, pages trimmed,
weights summed per (src, dst). Every algorithm is a loop of joins and
aggregations over the edge list; the loop state is written to the shared
checkpoint folder every few steps so plans stay short and a lost executor
only costs the current step. Convergence is tested with one small aggregate
per step; nothing but that number reaches the Spark driver.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import trim_edges
from clickrank.operators.aggregate import select_period
from clickrank.operators.ranking import global_rank, top_k, top_k_per_group
from clickrank.operators.components import component_labels
from clickrank.workspace import cut_lineage, drop_scratch, fixed_partitions, rewritten, scratch_path

PART_PAGES = 250_000


def link_edges(clicks: DataFrame, month) -> DataFrame:
    """(src, dst, weight) of one month: trimmed type exactly 'link', nulls left out."""
    rows = select_period(clicks, "month", month).select(
        trim_edges("prev").alias("src"),
        trim_edges("curr").alias("dst"),
        trim_edges("type").alias("t"),
        "n",
    )
    rows = rows.where(
        (F.col("t") == "link")
        & F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("n").isNotNull()
    )
    return rows.groupBy("src", "dst").agg(F.sum("n").cast("long").alias("weight"))


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every page that is an end of an edge, once."""
    return (
        edges.select(F.col("src").alias("page"))
        .unionByName(edges.select(F.col("dst").alias("page")))
        .distinct()
    )


def _checkpoint_observed(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and collect small metrics in the same job."""
    obs = Observation()
    saved = cut_lineage(df.observe(obs, *metrics))
    return saved, obs.get


def pagerank(
    edges: DataFrame, damping: float = 0.85, rtol: float = 1e-8, max_steps: int = 10_000
) -> DataFrame:
    """PageRank over click weights: (page, rank), ranks summing to 1.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N), where
    W(u) is u's out weight and D the rank held by pages without out edges.

    Because D is spread evenly, r is proportional to the solution of the
    linear system y = 1/N + d * P^T y (P: edge weights over out weight),
    which needs no global sum per step. Each step is one join and one
    aggregation, checkpointed, with the largest change measured in the same
    job; y is normalised to sum 1 at the end. Edges and values stay partitioned
    by page, so a step shuffles nothing but the sums it sends along the edges.

    Stopping: the largest relative step r = max |y_new - y| / y_new is
    measured each step, the contraction rate q is estimated from two
    successive steps (never above d, the proven rate), and iteration stops
    once the remaining relative error r * q / (1 - q) is below `rtol`.
    """
    spark = edges.sparkSession
    nodes = cut_lineage(nodes_of(edges))
    edges = cut_lineage(edges.where(F.col("weight") > 0))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page string, rank double")
    base = 1.0 / n
    parts = max(spark.sparkContext.defaultParallelism, ceil(n / PART_PAGES))
    with fixed_partitions(spark, parts):
        out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
        share = F.col("weight") / F.col("_w").cast("double")
        trans = cut_lineage(edges.join(out_w, "src").select("src", "dst", share.alias("p")).repartition(parts, "src"))
        y = cut_lineage(nodes.select("page", F.lit(base).alias("y")).repartition(parts, "page"))
        prev_delta = None
        for _ in range(max_steps):
            step = pagerank_step(trans, y, base, damping)
            saved, m = _checkpoint_observed(step, F.max("_delta").alias("delta"), F.sum("y").alias("total"))
            y = saved.select("page", "y")
            delta = m["delta"] or 0.0
            rate = damping if not prev_delta else min(damping, delta / prev_delta)
            prev_delta = delta
            if delta * rate / (1.0 - rate) <= rtol:
                return y.select("page", (F.col("y") / F.lit(m["total"])).alias("rank"))
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps")


def pagerank_step(trans: DataFrame, y: DataFrame, base: float, damping: float) -> DataFrame:
    """(page, y, _delta): the next values and their relative change, from `trans(src, dst, p)` and `y(page, y)`."""
    sent = trans.join(y.select(F.col("page").alias("src"), "y"), "src").select(
        F.col("dst").alias("page"), (F.col("p") * F.col("y")).alias("_in"), F.lit(None).cast("double").alias("_old")
    )
    # Summed together instead of joined: size estimates of joins multiply from step to step.
    own = y.select("page", F.lit(0.0).alias("_in"), F.col("y").alias("_old"))
    sums = sent.unionByName(own).groupBy("page").agg(F.sum("_in").alias("_in"), F.max("_old").alias("_old"))
    new_y = F.lit(base) + F.lit(damping) * F.col("_in")
    return sums.select("page", new_y.alias("y"), (F.abs(new_y - F.col("_old")) / new_y).alias("_delta"))


def _krylov_step(edges: DataFrame, basis: DataFrame, size: int) -> tuple[DataFrame, list[float], float]:
    """Extend an orthonormal basis q0..q(size-1) by A A^T times its last vector.

    Returns the basis with the new column, the products of A A^T q with the
    old vectors, and the length of what was left. The old vectors are taken out
    twice, since once leaves rounding errors that grow with every step.
    """
    names = [f"q{i}" for i in range(size)]
    products = [F.sum(F.col("w") * F.col(q)).alias(q) for q in names]
    a = (
        edges.join(basis.select(F.col("page").alias("src"), names[-1]), "src")
        .groupBy("dst")
        .agg(F.sum(F.col("weight") * F.col(names[-1])).alias("a"))
    )
    h = edges.join(a, "dst").groupBy(F.col("src").alias("page")).agg(F.sum(F.col("weight") * F.col("a")).alias("w"))

    def without(dots: dict):
        return F.col("w") - sum(F.lit(dots[q]) * F.col(q) for q in names)

    step = basis.join(h, "page", "left").select("page", *names, F.coalesce("w", F.lit(0.0)).alias("w"))
    step, dots = _checkpoint_observed(step, *products)
    step = step.select("page", *names, without(dots).alias("w"))
    step, more = _checkpoint_observed(step, *products, F.sum(F.col("w") * F.col("w")).alias("square"))
    left = max(0.0, more["square"] - sum(more[q] ** 2 for q in names)) ** 0.5
    new = without(more) / F.lit(left or 1.0)
    return step.select("page", *names, new.alias(f"q{size}")), [dots[q] + more[q] for q in names], left


def hits(edges: DataFrame, tol: float = 1e-13, max_vectors: int = 40, max_restarts: int = 100) -> DataFrame:
    """Hub and authority scores (page, hub, authority) from all-ones start.

    Updating a = A^T h and h = A a without end, each scaled to length 1, leads
    to the part of the all-ones vector that lies in the leading eigenspace of
    A A^T. The Lanczos method finds the same part from a few products: it keeps
    an orthonormal basis of all vectors the updates have passed through, one
    column each, and solves the small problem inside it. That takes tens of
    steps where plain updates need thousands, because close runner-up
    eigenvalues are separated instead of waited out.

    It stops once the estimated error of the unit hub vector is at most `tol`,
    or at rounding level. After `max_vectors` columns it starts anew
    from the best vector so far. Scores under 1e-9 are reported as 0.
    """
    spark = edges.sparkSession
    nodes = cut_lineage(nodes_of(edges))
    edges = cut_lineage(
        edges.where(F.col("weight") != 0).select("src", "dst", F.col("weight").cast("double"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page string, hub double, authority double")
    start = nodes.select("page", F.lit(n**-0.5).alias("q0"))
    for _ in range(max_restarts):
        basis, inner = start, np.zeros((max_vectors, max_vectors))
        for size in range(1, max_vectors + 1):
            basis, column, left = _krylov_step(edges, basis, size)
            inner[:size, size - 1] = inner[size - 1, :size] = column
            values, vectors = np.linalg.eigh(inner[:size, :size])
            top, part = values[-1], vectors[:, -1] * (np.sign(vectors[0, -1]) or 1.0)
            residual = left * abs(part[-1])
            gap = top - values[-2] if size > 1 else top
            done = residual <= max(tol * gap, 1e-15 * top)
            if done:
                break
        best = sum(F.lit(float(x)) * F.col(f"q{i}") for i, x in enumerate(part))
        start = cut_lineage(basis.select("page", best.alias("q0")))
        if done:
            return _scores(edges, start, float(top))
    raise RuntimeError(f"HITS did not converge in {max_restarts} restarts")


def _scores(edges: DataFrame, hubs: DataFrame, top: float) -> DataFrame:
    """One last update of both scores from the hub vector; `top` is its eigenvalue."""
    top = top if top > 0 else 1.0
    a = (
        edges.join(hubs.select(F.col("page").alias("src"), "q0"), "src")
        .groupBy("dst")
        .agg((F.sum(F.col("weight") * F.col("q0")) / F.lit(top**0.5)).alias("authority"))
    )
    h = (
        edges.join(a, "dst")
        .groupBy("src")
        .agg((F.sum(F.col("weight") * F.col("authority")) / F.lit(top**0.5)).alias("hub"))
    )

    def score(name: str):
        return F.when(F.abs(F.col(name)) >= 1e-9, F.col(name)).otherwise(0.0).alias(name)

    return (
        hubs.select("page")
        .join(h.withColumnRenamed("src", "page"), "page", "left")
        .join(a.withColumnRenamed("dst", "page"), "page", "left")
        .select("page", score("hub"), score("authority"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(page, component, size), direction ignored; component = smallest title in it."""
    labels = component_labels(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("page"), "component", "size")


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """(page, hops): fewest directed edges from `source` to each reachable page.

    Breadth-first search: each round joins the frontier with the edge list
    and keeps only pages not reached before.
    """
    links = cut_lineage(edges.select("src", "dst"))
    reached = cut_lineage(
        nodes_of(edges).where(F.col("page") == F.lit(source)).select("page", F.lit(0).alias("hops"))
    )
    frontier = reached
    depth = 0
    while frontier.limit(1).count() > 0:
        depth += 1
        nxt = (
            links.join(frontier.select(F.col("page").alias("src")), "src")
            .select(F.col("dst").alias("page"))
            .distinct()
            .join(reached.select("page"), "page", "left_anti")
            .select("page", F.lit(depth).alias("hops"))
        )
        frontier = cut_lineage(nxt)
        reached = cut_lineage(reached.unionByName(frontier))
    return reached


def _merged_groups(links: DataFrame, total: float) -> DataFrame:
    """(u, label): groups to merge, by what raises modularity.

    Every group points at the neighbour it gains most from joining. Groups tied
    together by such pointers are merged if that raises modularity as a whole.
    Otherwise the heavier of the two among them that point at each other takes in
    the groups pointing at it, best first, as long as each raises modularity.
    """
    degrees = cut_lineage(links.groupBy("u").agg(F.sum("weight").alias("d")))
    at_v = degrees.select(F.col("u").alias("v"), F.col("d").alias("d_v"))
    # The same number from both ends, so that the best pair agrees.
    gain = F.col("weight") / total - F.col("d").cast("double") * F.col("d_v") / total / total
    pointers = cut_lineage(
        links.where(F.col("u") != F.col("v"))
        .join(degrees, "u")
        .join(at_v, "v")
        .select("u", "v", "d", "d_v", gain.alias("gain"))
        .where(F.col("gain") > 0)
        .groupBy(F.col("u").alias("a"))
        .agg(F.min(F.struct((-F.col("gain")).alias("loss"), F.col("v").alias("b"), "d", "d_v")).alias("best"))
        .select("a", "best.*")
    )
    labels = cut_lineage(component_labels(pointers).select(F.col("node").alias("u"), F.col("component").alias("label")))
    share = F.col("d") / total
    apart = labels.join(degrees, "u").groupBy("label").agg((F.sum(share) ** 2 - F.sum(share * share)).alias("lost"))
    inside = (
        links.where(F.col("u") != F.col("v"))
        .join(labels, "u")
        .join(labels.select(F.col("u").alias("v"), F.col("label").alias("label_v")), "v")
        .where(F.col("label") == F.col("label_v"))
        .groupBy("label")
        .agg((F.sum("weight") / total).alias("won"))
    )
    better = inside.join(apart, "label").where(F.col("won") - F.col("lost") > 1e-12).select("label")
    better = cut_lineage(better)
    heavier = F.struct("d", "a") > F.struct("d_v", "b")
    back = pointers.select(F.col("b").alias("a"), F.col("a").alias("b"))
    centres = (
        pointers.join(back, ["a", "b"])
        .where(heavier)
        .join(labels.withColumnRenamed("u", "a"), "a")
        .join(better, "label", "left_anti")
        .select(F.col("a").alias("b"))
    )
    ahead = Window.partitionBy("b").orderBy("loss", "a").rowsBetween(Window.unboundedPreceding, -1)
    crowd = F.coalesce(F.sum("d").over(ahead), F.lit(0)).cast("double")
    taken = (
        pointers.join(centres, "b")
        .withColumn("_crowd", crowd)
        .where(-F.col("loss") - F.col("d") * F.col("_crowd") / total / total > 0)
        .select(F.col("a").alias("u"), F.col("b").alias("label"))
    )
    whole = labels.join(better, "label", "left_semi").select("u", "label")
    return cut_lineage(whole.unionByName(taken).unionByName(centres.select(F.col("b").alias("u"), F.col("b").alias("label"))))


def communities(edges: DataFrame) -> DataFrame:
    """(page, community, size): densely linked pages, direction ignored.

    Starts with every page on its own and merges groups level by level as long
    as that raises modularity (the share of clicks inside communities beyond
    what page sizes alone would give). Every level leaves fewer groups and a
    better split, so it ends by itself, and one more level would change nothing.
    A community is named after its smallest title. Edges without clicks do not
    join pages.
    """
    ends = edges.where(F.col("weight") > 0)
    links = ends.select(F.col("src").alias("u"), F.col("dst").alias("v"), "weight").unionByName(
        ends.select(F.col("dst").alias("u"), F.col("src").alias("v"), "weight")
    )
    spark = edges.sparkSession
    level = scratch_path(spark, "communities")
    links = rewritten(links.groupBy("u", "v").agg(F.sum("weight").alias("weight")), f"{level}/links")
    pages = rewritten(nodes_of(edges).select("page", F.col("page").alias("u")), f"{level}/pages")
    total = float(links.agg(F.sum("weight")).first()[0] or 0)
    while total:
        merged = _merged_groups(links, total)
        if merged.isEmpty():
            break
        at_v = merged.select(F.col("u").alias("v"), F.col("label").alias("label_v"))
        joined = pages.join(merged, "u", "left").select("page", F.coalesce("label", "u").alias("u"))
        between = (
            links.join(merged, "u", "left")
            .join(at_v, "v", "left")
            .groupBy(F.coalesce("label", "u").alias("u"), F.coalesce("label_v", "v").alias("v"))
            .agg(F.sum("weight").alias("weight"))
        )
        before, level = level, scratch_path(spark, "communities")
        pages, links = rewritten(joined, f"{level}/pages"), rewritten(between, f"{level}/links")
        drop_scratch(spark, before)
    sizes = pages.groupBy("u").agg(F.min("page").alias("community"), F.count(F.lit(1)).alias("size"))
    return pages.join(sizes, "u").select("page", "community", "size")


def _paths_at_least(edges: DataFrame, t: int) -> DataFrame:
    """Every path a->b->c (a, b, c distinct) whose two edges weigh at least t.

    Only called with a t for which the number of such paths is known to be
    small. In-edges of pages without a qualifying out-edge (and the reverse)
    are dropped before the join, so a hub contributes only edges that pair.
    """
    e = edges.where((F.col("weight") >= t) & (F.col("src") != F.col("dst")))
    first = e.select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("weight").alias("w1"))
    second = e.select(F.col("src").alias("page_b"), F.col("dst").alias("page_c"), F.col("weight").alias("w2"))
    first = first.join(second.select("page_b").distinct(), "page_b", "left_semi")
    second = second.join(first.select("page_b").distinct(), "page_b", "left_semi")
    return (
        first.join(second, "page_b")
        .where(F.col("page_a") != F.col("page_c"))
        .select("page_a", "page_b", "page_c", F.least("w1", "w2").alias("strength"))
    )


def count_paths_at_thresholds(edges: DataFrame, thresholds: list[int]) -> list[int]:
    """For each t, the number of paths whose two edges weigh at least t.

    Counted without listing paths: per middle page b, in_t(b) * out_t(b)
    minus the pages linked both ways with b at weight >= t (those would give
    a == c). All thresholds are counted in one job, one column each.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst", "weight")

    def per_t(prefix: str, weight):
        return [F.count(F.when(weight >= F.lit(t), 1)).alias(f"{prefix}{i}") for i, t in enumerate(thresholds)]

    ins = e.groupBy(F.col("dst").alias("b")).agg(*per_t("i", F.col("weight")))
    outs = e.groupBy(F.col("src").alias("b")).agg(*per_t("o", F.col("weight")))
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight").alias("back"))
    pair = e.join(back, ["src", "dst"]).select("dst", F.least("weight", "back").alias("w"))
    recip = pair.groupBy(F.col("dst").alias("b")).agg(*per_t("r", F.col("w")))
    per_b = ins.join(outs, "b").join(recip, "b", "left")
    sums = per_b.agg(
        *[
            F.coalesce(
                F.sum(F.col(f"i{i}") * F.col(f"o{i}") - F.coalesce(F.col(f"r{i}"), F.lit(0))), F.lit(0)
            ).alias(f"c{i}")
            for i in range(len(thresholds))
        ]
    ).first()
    return [int(sums[f"c{i}"]) for i in range(len(thresholds))]


def count_paths_at_least(edges: DataFrame, t: int) -> int:
    """Number of paths whose two edges weigh at least t."""
    return count_paths_at_thresholds(edges, [t])[0]


PROBES_PER_ROUND = 32


def _smallest_tied_paths(edges: DataFrame, t: int, m: int) -> DataFrame:
    """The m paths of strength exactly t that come first by (a, b, c).

    Such a path has both edges at least t and one of them exactly t. Per
    in-edge (a, b) the number of valid c is counted from b's out-degrees, a
    running sum over the (a, b) order picks the first edges that together
    reach m paths (at most m edges), and their c's come from each middle
    page's m + 1 smallest out-neighbours -- so at most m * (m + 1) candidate
    rows exist, whatever the degrees.
    """
    e = edges.where(F.col("weight") >= t)
    degrees = e.groupBy(F.col("src").alias("b")).agg(
        F.count(F.lit(1)).alias("out_n"),
        F.count(F.when(F.col("weight") == t, 1)).alias("eq_n"),
    )
    first = e.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("w1"))
    back = e.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("weight").alias("w_back"))
    pairs = first.join(degrees, "b").join(back, ["a", "b"], "left")
    valid = F.when(
        F.col("w1") == t, F.col("out_n") - F.when(F.col("w_back").isNotNull(), 1).otherwise(0)
    ).otherwise(F.col("eq_n") - F.when(F.col("w_back") == t, 1).otherwise(0))
    pairs = pairs.withColumn("valid", valid.cast("long")).where(F.col("valid") > 0)
    ordered = global_rank(pairs, [F.col("a").asc(), F.col("b").asc()], rank="_pos", running_sum=("valid", "_cum"))
    chosen = ordered.where(F.col("_cum") - F.col("valid") < m).select("a", "b", "w1")
    second = e.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("weight").alias("w2"))
    by_c = [F.col("c").asc()]
    any_c = top_k_per_group(second, ["b"], by_c, m + 1, salt_on=["c"], rank="_r").drop("_r")
    eq_c = top_k_per_group(second.where(F.col("w2") == t), ["b"], by_c, m + 1, salt_on=["c"], rank="_r").drop("_r")
    via_eq_first = chosen.where(F.col("w1") == t).join(any_c, "b")
    via_eq_second = chosen.where(F.col("w1") > t).join(eq_c, "b")
    paths = via_eq_first.unionByName(via_eq_second).where(F.col("c") != F.col("a"))
    return paths.select(
        F.col("a").alias("page_a"),
        F.col("b").alias("page_b"),
        F.col("c").alias("page_c"),
        F.lit(t).cast("long").alias("strength"),
    )


def strongest_two_hop_paths(edges: DataFrame, k: int = 1000) -> DataFrame:
    """The k strongest paths a->b->c (a, b, c distinct), strength = the smaller edge weight.

    Listing every path would pair all in-links with all out-links of each
    hub page. Instead the largest weight threshold t that still leaves at
    least k paths is found by a multi-way search (32 thresholds counted per
    job), counting paths per middle page from degrees without listing them.
    Paths stronger than t (fewer than k) are listed; the remaining places go
    to the paths of strength exactly t that come first by (a, b, c), found
    without listing the other tied paths. Columns: rank, page_a, page_b,
    page_c, strength.
    """
    spark = edges.sparkSession
    edges = cut_lineage(
        edges.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("weight").cast("long"))
    )
    order = [F.col("strength").desc(), F.col("page_a").asc(), F.col("page_b").asc(), F.col("page_c").asc()]
    stats = edges.agg(F.min("weight"), F.max("weight")).first()
    if stats[0] is None:
        return spark.createDataFrame([], "rank int, page_a string, page_b string, page_c string, strength long")
    lo, hi = int(stats[0]), int(stats[1])
    if count_paths_at_least(edges, lo) <= k:
        paths = _paths_at_least(edges, lo)
    else:
        # Invariant: count(lo) >= k. Each round counts PROBES_PER_ROUND
        # evenly spaced thresholds in (lo, hi] in one job and keeps the
        # bracket where the count falls below k.
        while lo < hi:
            step = max(1, (hi - lo) // PROBES_PER_ROUND)
            probes = sorted({min(hi, lo + step * (i + 1)) for i in range(PROBES_PER_ROUND)})
            counts = count_paths_at_thresholds(edges, probes)
            passing = [t for t, c in zip(probes, counts) if c >= k]
            failing = [t for t, c in zip(probes, counts) if c < k]
            if passing:
                lo = max(passing)
            hi = min([t for t in failing if t > lo], default=hi + 1) - 1
        t = lo
        stronger = count_paths_at_least(edges, t + 1)
        paths = _paths_at_least(edges, t + 1).unionByName(_smallest_tied_paths(edges, t, k - stronger))
    best = top_k(paths, k, order)
    return best.select("rank", "page_a", "page_b", "page_c", F.col("strength").cast("long"))


def likeliest_paths(edges: DataFrame, source: str) -> DataFrame:
    """(page, probability, path): the most probable way from `source` to every page it reaches.

    At each page a reader takes an edge with a chance in proportion to its weight;
    self-links and edges without clicks are left out. Every round follows the
    edges of those pages only whose probability rose in the round before, and ends
    when none rises. No way passes a page twice, as a detour never raises a probability.
    """
    kept = edges.where((F.col("weight") > 0) & (F.col("src") != F.col("dst")))
    totals = kept.groupBy("src").agg(F.sum("weight").alias("all"))
    moves = cut_lineage(kept.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("all")).alias("chance")))
    start = moves.where(F.col("src") == source).limit(1)
    best = cut_lineage(
        start.select(F.col("src").alias("page"), F.lit(1.0).alias("probability"), F.array("src").alias("path"))
    )
    risen = best
    while not risen.isEmpty():
        further = (
            risen.join(moves, F.col("page") == F.col("src"))
            .groupBy("dst")
            .agg(F.max(F.struct((F.col("probability") * F.col("chance")).alias("new"), "src", "path")).alias("way"))
            .select(F.col("dst").alias("page"), F.col("way.new").alias("new"), F.col("way.path").alias("before"))
        )
        known = best.select("page", F.col("probability").alias("old"))
        better = further.join(known, "page", "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
        risen = cut_lineage(
            better.select("page", F.col("new").alias("probability"), F.concat("before", F.array("page")).alias("path"))
        )
        best = cut_lineage(best.join(risen.select("page"), "page", "left_anti").unionByName(risen))
    return best
