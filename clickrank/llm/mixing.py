"""Mix sources to target weights along a curriculum that changes over training.

Every source has a weight schedule: its rate of words rises or falls linearly
over training time 0..1. The integral of the schedule is the source's
cumulative demand for words. A document's place in its source's (repeated)
queue is a number of words demanded; inverting the demand curve there gives
the training time at which the document is due, its *position*. Sorting all
documents by position by ranges gives the order to train in.

The queue order is a hash of the doc_id, so reruns agree. Running sums are
taken over two levels of hash buckets per source: a source holding a third of
all documents is summed by many tasks, and only sums meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from clickrank.llm.texts import WORD, documents
from clickrank.workspace import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)
RAMPS = (0.5, 0.0, -0.5)
SHARE = 1.5
REPEATS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _cycled(values: Sequence[float], place: Column) -> Column:
    """The values in turn, by 1-based place, repeating."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place - 1) % len(values) + 1)


def source_targets(
    totals: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    repeats: int = REPEATS,
) -> DataFrame:
    """Add `target` and `ramp` to `totals(source, source_size)`, one row per source.

    Sources in code-point order, null last, take the weights in turn. Together
    the targets are `share` times all words. A target stops at `repeats` times
    the source's size; the excess goes to the others by weight until none is
    above. That settles at one level: target = min(cap, level * weight). A
    source is at its cap if the level at which it gets there needs no more
    words than there are to share out.

    One row per source meets in one task here, never one per document.
    """
    everything = Window.partitionBy()
    up_to = Window.orderBy("_full").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    budget = F.sum("source_size").over(everything) * share
    capped = F.sum("_cap").over(up_to) + F.col("_full") * (
        F.sum("_weight").over(everything) - F.sum("_weight").over(up_to)
    )
    free = F.when(~F.col("_capped"), F.col("_weight"))
    used = F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)
    level = (F.col("_budget") - F.sum(used).over(everything)) / F.sum(free).over(everything)
    return (
        totals.withColumn("_place", place)
        .withColumn("_weight", _cycled(weights, F.col("_place")))
        .withColumn("ramp", _cycled(ramps, F.col("_place")))
        .withColumn("_cap", F.col("source_size") * float(repeats))
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", budget)
        .withColumn("_capped", capped <= F.col("_budget"))
        .withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(level * F.col("_weight")))
        .drop("_place", "_weight", "_cap", "_full", "_budget", "_capped")
    )


def _due(part: Column, ramp: Column) -> Column:
    """Training time at which `part` (0..1) of a source's demand is reached.

    The rate at time t is 1 + ramp * (2t - 1), so the demand up to t is
    (1 - ramp) * t + ramp * t^2; this is its inverse, written to hold for ramp 0.
    """
    b = F.lit(1.0) - ramp
    root = F.sqrt(b * b + F.lit(4.0) * ramp * part)
    return F.when(part > 0, F.lit(2.0) * part / (b + root)).otherwise(0.0)


def _before(group: Sequence[str], *order: str) -> WindowSpec:
    """The rows of the same group that come before a row."""
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    repeats: int = REPEATS,
) -> DataFrame:
    """Add `source_size`, `target`, `takes` and `taken` to every row of `docs(doc_id, source, size, ...)`.

    `takes` lists the copies to train on as (position, words). Documents are
    taken in queue order, the whole source again from the start once it is used
    up, until the target is met; the last copy is counted up to the target only.
    `taken` is the sum of the words.

    Rows that agree in doc_id and size are interchangeable. Null sources are one
    source. Documents of size 0 and sources of size 0 are never taken.
    """
    queue = F.xxhash64("doc_id")
    placed = docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "_queue": queue,
            "_high": F.shiftrightunsigned(queue, 56),
            "_low": F.shiftrightunsigned(queue, 48).bitwiseAND(F.lit(255)),
        }
    )
    low = placed.groupBy("_source", "_high", "_low").agg(F.sum("size").alias("_words"), F.first("source").alias("source"))
    high = low.groupBy("_source", "_high").agg(F.sum("_words").alias("_words"), F.first("source").alias("source"))
    totals = high.groupBy("_source").agg(F.sum("_words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(totals, weights, ramps, share, repeats).drop("source")
    none = F.lit(0).cast("long")
    starts = (
        low.drop("source")
        .withColumn("_start", F.coalesce(F.sum("_words").over(_before(["_source", "_high"], "_low")), none))
        .drop("_words")
        .join(
            high.select(
                "_source",
                "_high",
                F.coalesce(F.sum("_words").over(_before(["_source"], "_high")), none).alias("_from"),
            ).join(targets, "_source"),
            ["_source", "_high"],
        )
    )
    own = _before(["_source", "_high", "_low"], "_queue", "doc_id", "size")
    start = F.col("_from") + F.col("_start") + F.coalesce(F.sum("size").over(own), none)
    takes = []
    for n in range(repeats):
        demanded = F.col("_at") + F.col("source_size") * n
        words = F.greatest(none, F.least(F.col("size"), F.floor(F.col("target") - demanded)))
        part = F.when(F.col("target") > 0, demanded / F.col("target")).otherwise(0.0)
        takes.append(F.struct(_due(part, F.col("ramp")).alias("position"), words.alias("words")))
    return (
        placed.drop("source_size", "target", "ramp", "takes", "taken")
        .join(starts, ["_source", "_high", "_low"])
        .withColumn("_at", start)
        .withColumn("takes", F.filter(F.array(*takes), lambda t: t["words"] > 0))
        .withColumn("taken", F.aggregate("takes", none, lambda total, t: total + t["words"]))
        .drop("_source", "_queue", "_high", "_low", "_start", "_from", "_at", "ramp")
    )


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, the words the mix takes, and when.

    Sorted by the position of the first copy; documents not taken come last.
    """
    sized = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (
        mix(cut_lineage(sized))  # the sizes are used several times, the texts only here
        .select("doc_id", "size", "source_size", "target", "taken", F.try_element_at("takes", F.lit(1))["position"].alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def in_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the copies the mix takes, in the order to train on them.

    Documents are not cut: a copy counts if the mix takes at least half its words.
    """
    row = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    return (
        mix(row)
        .select("row", "size", F.explode("takes").alias("take"))
        .where(F.col("take.words") * 2 >= F.col("size"))
        .orderBy("take.position", "row.doc_id")
        .select("row.*")
    )
