"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids of two bytes, one document after
another, each closed by an end-of-document id; there is no index. Files are
read in blocks by many tasks. Each block is searched for the separators at
once, as an array, which gives the lengths of the pieces between them. A
prefix scan over the blocks' separator counts then says which document of the
file a piece belongs to, and the pieces of a document that crosses blocks add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN = np.dtype("<u2")
BLOCK_TOKENS = 1 << 23


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def document_token_counts(
    spark: SparkSession, folder: str, end_id: int, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(file, document, n_tokens) of every document in the folder's `*.tokens` files.

    `document` counts from 0 in each file; `n_tokens` leaves out the separator.
    Two separators in a row enclose an empty document. Tokens after the last
    separator are a document too. Empty files have none.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["file"])
                with system.open_input_file(path) as file:
                    size = min(block_tokens, row["tokens"] - row["block"] * block_tokens) * TOKEN.itemsize
                    tokens = np.frombuffer(file.read_at(size, row["block"] * block_tokens * TOKEN.itemsize), TOKEN)
                ends = np.flatnonzero(tokens == end_id)
                lengths = np.diff(ends, prepend=-1, append=len(tokens)) - 1
                n = len(lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": pa.array([row["file"]] * n, pa.string()),
                        "block": pa.array(np.full(n, row["block"])),
                        "piece": pa.array(np.arange(n)),
                        "n_tokens": pa.array(lengths),
                        "closed": pa.array(np.arange(n) < n - 1),
                    }
                )

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
        .select(F.col("path").alias("file"), F.expr(f"length div {TOKEN.itemsize}").alias("tokens"))
    )
    blocks = files.where(F.col("tokens") > 0).select(
        "file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(tokens - 1) div {block_tokens}"))).alias("block")
    )
    found = blocks.repartition("file", "block").mapInArrow(
        pieces, "file string, block bigint, piece bigint, n_tokens bigint, closed boolean"
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        found.groupBy("file", "block")
        .agg(F.count_if("closed").alias("n"))
        .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    return (
        found.join(first, ["file", "block"])
        .groupBy("file", (F.col("first") + F.col("piece")).alias("document"))
        .agg(F.sum("n_tokens").alias("n_tokens"), F.bool_or("closed").alias("closed"))
        .where(F.col("closed") | (F.col("n_tokens") > 0))
        .drop("closed")
    )
