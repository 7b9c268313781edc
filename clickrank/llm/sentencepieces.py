"""Encode texts to SentencePiece ids and back, exactly as the model file does.

Giant documents are cut into chunks that many tasks encode. No piece of the
model reaches over a word start (a space after another character), so a text
may be cut before any word start: the ids of the chunks, strung together, are
those of the whole text. A word longer than a chunk stays whole.

The model merges pieces by rank. A segmentation by the best sum of scores would
cut many words in another way, so the merging is left to the model's library.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents

MODEL = "piece_bpe_32k.model"
GIANT_CHARS = 1_000_000  # longer texts are encoded in chunks
CHUNK_CHARS = 250_000
STEP = 200  # texts handed to the encoder at once
SPACE = "▁"  # how pieces write a space


class PieceModel:
    """A model file's content; each process loads the library's encoder from it once."""

    def __init__(self, content: bytes):
        self.content = content
        pieces = self.pieces
        if any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in range(pieces.get_piece_size())):
            raise ValueError("the model has pieces that reach over a word start")

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        if not hasattr(self, "_pieces"):
            self._pieces = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        return self._pieces

    def encode(self, texts: list[str], place: list[int]) -> list[np.ndarray]:
        """Ids of chunks. Place 0 starts a text; the encoder itself puts a space before each chunk."""
        found = self.pieces.encode_as_numpy([t[bool(i) :] for t, i in zip(texts, place, strict=True)], num_threads=1)
        lone = np.array([self.pieces.piece_to_id(SPACE)], np.int32)
        return [lone if i and t == " " else ids for t, i, ids in zip(texts, place, found, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; no ids give an empty text."""
        return self.pieces.decode(ids.tolist()) if len(ids) else ""


def read_model(path: str | None = None) -> PieceModel:
    """The model at `path`, by default the 32k model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return PieceModel(file.read())


def chunks(text: Column, size: int) -> Column:
    """The text cut before word starts, into chunks of `size` characters and the rest of a word.

    Spaces stay with the word after them, however many there are, or end the text.
    """
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?:.{{0,{size}}}| *)[^ ]+| +$"), F.lit(0))


def encode(
    docs: DataFrame, model: PieceModel, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add `token_ids` and `restored` to every row of `docs(text, n_chars, ...)`.

    `restored` tells whether decoding gives the text back. It does unless the text
    holds the sign that pieces use for a space. Null and empty texts have no ids.
    Texts with an `n_chars` above `giant_chars` are encoded in chunks; the ids are
    the same either way, so a wrong or null `n_chars` does no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<token_ids: array<int>, restored: boolean>")
    def tokens(texts: pa.Array, place: pa.Array) -> pa.Array:
        found, sizes, restored = [np.empty(0, np.int32)], [0], []
        for at in range(0, len(texts), STEP):
            some = [t or "" for t in texts.slice(at, STEP).to_pylist()]
            places = place.slice(at, STEP).to_pylist()
            ids = shared.value.encode(some, places)
            restored += [shared.value.decode(i) == t[bool(p) :] for i, t, p in zip(ids, some, places, strict=True)]
            found.append(np.concatenate(ids))
            sizes += map(len, ids)
        ids = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(found))
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    # Spark repeats a deterministic function in every expression that uses its result.
    tokens = tokens.asNondeterministic()
    giant = F.coalesce(F.col("n_chars") > giant_chars, F.lit(False))
    rest = [c for c in docs.columns if c not in ("token_ids", "restored")]
    usual = docs.where(~giant).select(*rest, tokens("text", F.lit(0)).alias("_found"))
    # Equal giant texts are encoded once, each chunk in whichever task gets it.
    giants = docs.where(giant).select(*rest, F.sha2("text", 256).alias("_text"))
    parts = (
        giants.dropDuplicates(["_text"])
        .select("_text", F.posexplode_outer(chunks(F.col("text"), chunk_chars)).alias("place", "part"))
        .repartition("_text", "place")
        .select("_text", "place", tokens("part", F.coalesce("place", F.lit(0))).alias("found"))
    )
    whole = parts.groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("place", "found"))).alias("parts"))
    joined = whole.select(
        "_text",
        F.struct(
            F.flatten("parts.found.token_ids").alias("token_ids"),
            F.forall("parts.found.restored", lambda r: r).alias("restored"),
        ).alias("_found"),
    )
    met = giants.join(joined, giants["_text"].eqNullSafe(joined["_text"])).drop("_text")
    return usual.unionByName(met).select(*rest, "_found.*")


def decode(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """The text of an array of ids; null and empty arrays give an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        rows = (row.values.to_numpy() if row.is_valid else np.empty(0, np.int32) for row in arrays)
        return pa.array([shared.value.decode(ids) for ids in rows], pa.string())

    return text(ids)


def tokenise(spark: SparkSession, docs: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, keep..., n_tokens, token_ids, restored) of `docs(doc_id, text, n_chars, keep...)`."""
    encoded = encode(docs.select("doc_id", *keep, "text", "n_chars"), read_model())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", *keep, n_tokens, "token_ids", "restored")


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, with a check that they decode to its text."""
    return tokenise(spark, documents(spark, tables_dir))


def place_in_files() -> Column:
    """Where a row stands in the Parquet files its table is read from: (part, file, row).

    Spark reads files in any order; sorting by this gives the order they were written in.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int")
    file = F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("int")
    return F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage, the last: the documents as token ids.

    `docs` is read from Parquet files in training order; `place` keeps that order.
    """
    return tokenise(spark, docs.select("doc_id", "text", "n_chars", place_in_files().alias("place")), "place")
