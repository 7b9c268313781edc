"""What the corpus operators share: reading documents and passing text to Python.

A *word* is a run of characters other than space and U+0009..U+000D, which is
also what `bytes.split` and `bytes.strip` take as white space, so Python steps
work on UTF-8 bytes and never touch other letters.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of one Arrow batch as UTF-8; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
