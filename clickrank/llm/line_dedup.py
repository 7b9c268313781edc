"""Drop lines that several documents share, keeping each in one document.

Lines are normalised (white space stripped at both ends, A-Z lower-cased),
hashed to 128 bits and exploded; the number of distinct documents per hash is
counted, and every document loses the lines whose hash is over the threshold
unless it is the one with the smallest doc_id. The rest is put together again
in the order of the lines.

Only hashes are exploded and counted. Spark counts distinct documents in two
shuffles, the first by (hash, doc_id), so a line found in a third of all
documents is spread over all tasks. The text is shuffled once, by doc_id.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents, utf8

SALTS = 16


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the normalised line; None if it is shorter than `min_chars`."""
    line = line.strip().lower()
    # A code point takes at most four bytes, so most lines need no decoding.
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Add `kept_text`, `n_lines` and `n_dropped` to every row of `docs(doc_id, text, ...)`.

    Lines of at least `min_chars` characters that occur in `min_documents` or
    more documents stay only in the document with the smallest doc_id.

    Null and empty texts are one empty line. Rows with the same doc_id are one
    document. Rows without a doc_id keep all their lines and count for none.
    Columns of `docs` with the names of the results are replaced.
    """

    @F.arrow_udf("array<binary>")
    def line_keys(texts: pa.Array) -> pa.Array:
        keys = [{_key(line, min_chars) for line in t.split(b"\n")} - {None} for t in utf8(texts)]
        return pa.array([list(k) for k in keys], pa.list_(pa.binary()))

    @F.arrow_udf("struct<text string, n_lines bigint, n_dropped bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, keys in zip(utf8(texts), dropped.to_pylist(), strict=True):
            lines = text.split(b"\n")
            gone = set(keys or ())
            stay = [x for x in lines if _key(x, min_chars) not in gone] if gone else lines
            kept.append(b"\n".join(stay).decode())
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.explode(line_keys("text")).alias("line")
    )
    shared = (
        lines.groupBy("line")
        .agg(F.countDistinct("doc_id").alias("n"), F.min("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("line", "keeper")
    )
    # A line found in a third of all documents is looked up by SALTS tasks.
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    copies = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dropped = (
        salted.join(copies, ["line", "salt"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("_dropped"))
    )
    return (
        docs.join(dropped, "doc_id", "left")
        .withColumn("_out", without("text", "_dropped"))
        .withColumns(
            {
                "kept_text": F.col("_out.text"),
                "n_lines": F.col("_out.n_lines"),
                "n_dropped": F.col("_out.n_dropped"),
            }
        )
        .drop("_out", "_dropped")
    )


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as shared, and SHA-256 of the text that stays."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents without shared lines; null texts stay null."""
    row = docs.select("doc_id", "text", F.struct("*").alias("row"))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return drop_shared_lines(row).select(
        *[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns]
    )
