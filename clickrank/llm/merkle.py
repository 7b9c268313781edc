"""Document fingerprints as Merkle trees.

A text's sections are its lines; a section's paragraphs are its runs up to a
sentence end, of at most 48 characters, so that a text without sentences has
branches too. Paragraphs are hashed, a section is the hash of its paragraphs'
hashes and the root that of the sections. Equal roots mean equal texts; where
roots differ, the sections that have no equal in the other tree show where the
texts do, and the share of common paragraphs how much.

Everything here is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.texts import documents

#: A paragraph: up to 47 characters inside a sentence and the one after. Covers every character.
PARAGRAPH = r"(?s)[^.!?]{0,47}."


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def tree(text: Column) -> Column:
    """Struct of `root` (hex), `sections` (hashes) and `paragraphs` (hashes by section)."""
    paragraphs = F.transform(
        F.split(text, "\n", -1),
        lambda line: F.transform(F.regexp_extract_all(line, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)),
    )
    levels = _once(
        paragraphs,
        lambda found: F.struct(
            F.transform(found, lambda p: F.xxhash64(p, F.size(p))).alias("sections"), found.alias("paragraphs")
        ),
    )
    return _once(
        levels,
        lambda t: F.struct(
            F.md5(F.array_join(t["sections"].cast("array<string>"), ",").cast("binary")).alias("root"),
            t["sections"].alias("sections"),
            t["paragraphs"].alias("paragraphs"),
        ),
    )


def as_text(node: Column) -> Column:
    """The tree as text: root, then eight hex digits a paragraph, `/` between sections."""
    sections = F.transform(
        node["paragraphs"],
        lambda p: F.array_join(F.transform(p, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""),
    )
    return F.lower(F.concat(node["root"], F.lit(":"), F.array_join(sections, "/")))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct paragraphs two trees have in common: 1 for equal roots, 0 for none."""
    x, y = F.array_distinct(F.flatten(a["paragraphs"])), F.array_distinct(F.flatten(b["paragraphs"]))
    both = F.size(x) + F.size(y)
    common = F.when(both > 0, 2 * F.size(F.array_intersect(x, y)) / both).otherwise(0.0)
    return F.when(a["root"] == b["root"], 1.0).otherwise(common)


def changed_sections(a: Column, b: Column) -> Column:
    """Places (from 0) of the sections of `a` that have no equal in `b`."""
    changed = _once(
        F.array_except(a["sections"], b["sections"]),
        lambda gone: F.filter(
            F.transform(a["sections"], lambda s, i: F.when(F.array_contains(gone, s), i)), lambda i: i.isNotNull()
        ),
    )
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(changed)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>` of the next row by `doc_id`; the last row gets the first one's.

    Rows are cut into blocks of doc_ids at quantiles, four for each shuffle partition.
    The first row of each block also visits the block before, so each block is
    finished by itself. Rows with the same doc_id follow one another by a hash
    of their columns; rows without a doc_id come last.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10 * blocks)
    ).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    last = max(0, len(starts) - 1)
    known = F.array(*[F.lit(s).cast("long") for s in starts]) if starts else F.array().cast("array<bigint>")
    own = F.when(F.col("doc_id").isNull(), last).otherwise(F.size(F.filter(known, lambda s: s <= F.col("doc_id"))) - 1)
    visited = F.when(F.array_contains(known, F.col("doc_id")), F.pmod(own - 1, F.lit(last + 1)))
    places = F.filter(
        F.array(F.struct(own.alias("block"), F.lit(False).alias("visits")), F.struct(visited.alias("block"), F.lit(True).alias("visits"))),
        lambda p: p["block"].isNotNull(),
    )
    order = Window.partitionBy("_at.block").orderBy(
        "_at.visits", F.col("doc_id").asc_nulls_last(), F.xxhash64(*columns)
    )
    return (
        docs.withColumn("_at", F.explode(places))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_at.visits"))
        .drop("_at")
    )


def edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint, and how like it those of an edited copy and of the next document are.

    The edited copy has its last quarter replaced by the start of the next
    document. Null texts count as empty.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("tree", tree(F.col("text"))), ["text", "tree"])
    n_chars = F.length("text").cast("long")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter),
        F.substring(F.coalesce("next_text", "text"), F.lit(1), quarter),
    )
    following = F.coalesce("next_tree", "tree")
    return (
        paired.select("doc_id", n_chars.alias("n_chars"), edited.alias("edited"), "tree", following.alias("next_tree"))
        .withColumn("edited_tree", tree(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("tree")).alias("fingerprint"),
            as_text(F.col("edited_tree")).alias("edited_fingerprint"),
            likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
            likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
            F.try_element_at(changed_sections(F.col("tree"), F.col("edited_tree")), F.lit(1)).alias("first_edited_section"),
        )
    )
