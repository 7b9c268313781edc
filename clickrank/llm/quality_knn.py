"""Text quality by similarity-weighted votes of labelled neighbours.

A text's terms are its words, hashed, and the trigrams of its character shapes
(letter, capital, digit, each common sign, ...), which hold for any language.
Term frequencies of a bounded sample of labelled documents are weighted and
factored, which gives a few latent directions; all texts are laid out along
them, together with how well they compress, which shows repeated passages. The
labelled vectors are sent to every task. Each document is compared with all of them by exact
cosine, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents, utf8
from clickrank.sources.tables import read_table

MAX_LABELLED = 4000  # labelled documents the model is fitted on and sends to every task
LATENT = 32
NEIGHBOURS = 15
BLOCK = 512  # documents compared with the labelled ones at once
KEEP_SCORE = 0.3

#: Signs with a shape of their own; other characters are letters, capitals, digits, other signs or non-ASCII.
SIGNS = b" \n.,!|"
SHAPES = len(SIGNS) + 5
TRIGRAMS = SHAPES**3
WORDS = 512  # buckets that words are hashed into
PIECE = 1 << 20  # bytes whose terms are counted at once
SQUEEZE_STEPS = np.linspace(0.0, 0.8, 9)


def _shapes() -> np.ndarray:
    """Shape of each byte value."""
    other = len(SIGNS)
    table = np.full(256, other, np.int64)
    for offset, members in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256)), 1):
        table[list(members)] = other + offset
    for shape, sign in enumerate(SIGNS):
        table[sign] = shape
    return table


SHAPE_OF = _shapes()


def term_counts(text: bytes) -> np.ndarray:
    """Counts of the shape trigrams and words, in steps so that a very long text needs little memory."""
    trigrams, words = np.zeros(TRIGRAMS, np.int64), np.zeros(WORDS, np.int64)
    for at in range(0, len(text), PIECE):
        s = SHAPE_OF[np.frombuffer(text, np.uint8)[at : at + PIECE + 2]]
        if len(s) > 2:
            trigrams += np.bincount((s[:-2] * SHAPES + s[1:-1]) * SHAPES + s[2:], minlength=TRIGRAMS)
        hashes = np.fromiter(map(zlib.crc32, text[at : at + PIECE].lower().split()), np.int64)
        words += np.bincount(hashes % WORDS, minlength=WORDS)
    return np.concatenate([trigrams, words])


def squeeze(text: bytes) -> np.ndarray:
    """How well the text compresses, spread over neighbouring steps."""
    packer = zlib.compressobj(1)
    size = len(packer.compress(text)) + len(packer.flush())
    ratio = min(size / max(len(text), 64), SQUEEZE_STEPS[-1])
    return np.exp(-0.5 * ((SQUEEZE_STEPS - ratio) / 0.08) ** 2)


def profiles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Term counts and compression of each text, all that the model knows of it."""
    return np.stack([term_counts(t) for t in texts]), np.stack([squeeze(t) for t in texts])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled latent vectors and what is needed to lay out further texts beside them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def layout(self, counts: np.ndarray, squeezed: np.ndarray) -> np.ndarray:
        """Unit vectors; a text too short for any term has only its compression part."""
        latent = _unit(np.sqrt(counts) * self.weights @ self.directions)
        return _unit(np.hstack([latent, _unit(squeezed)])).astype(np.float32)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled neighbours, by similarity."""
        out = []
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BLOCK):
            near = self.layout(*profiles(texts[at : at + BLOCK])) @ self.vectors.T
            best = np.argpartition(near, len(self.labels) - k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
            out.append((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(out), 0.0, 1.0) if out else np.empty(0)


def fit(counts: np.ndarray, squeezed: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit on the profiles of labelled texts; without any, every score is 1, so nothing is rejected."""
    if not len(labels):
        (counts, squeezed), labels = profiles([b""]), np.ones(1)
    weights = (np.log((1 + len(labels)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    terms = np.sqrt(counts, dtype=np.float32) * weights
    _, vectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    model = QualityModel(weights, vectors[:, ::-1][:, :LATENT], np.empty(0), np.asarray(labels, np.float64))
    model.vectors = model.layout(counts, squeezed)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most `max_labelled` labelled documents that aren't held out, chosen by hash.

    A document labelled both ways counts with the mean of its labels.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.first("label").alias("label"))
        .orderBy("doc_id")
    )

    @F.arrow_udf("struct<terms: array<int>, counts: array<int>, squeezed: array<double>>")
    def profile(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            counts = term_counts(text)
            used = np.flatnonzero(counts)
            rows.append({"terms": used, "counts": counts[used], "squeezed": squeeze(text)})
        number, share = pa.list_(pa.int32()), pa.list_(pa.float64())
        return pa.array(rows, pa.struct({"terms": number, "counts": number, "squeezed": share}))

    # The driver gets counts of a fixed number of terms, however long the texts are.
    rows = texts.select(profile("text").alias("profile"), "label").select("profile.*", "label").toArrow()
    counts = np.zeros((len(rows), TRIGRAMS + WORDS), np.int32)
    place = np.repeat(np.arange(len(rows)), [len(t) for t in rows["terms"]])
    counts[place, rows["terms"].combine_chunks().flatten()] = rows["counts"].combine_chunks().flatten()
    squeezed = rows["squeezed"].combine_chunks().flatten().to_numpy().reshape(-1, len(SQUEEZE_STEPS))
    return fit(counts, squeezed, rows["label"].to_numpy())


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score column, 0..1. Null and empty texts are scored like any other, as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(utf8(texts)), pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it is held out, its quality score, and the verdict."""
    docs = documents(spark, tables_dir)
    model = fit_on_sample(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that score at least KEEP_SCORE."""
    model = fit_on_sample(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(spark, model, F.col("text")) >= KEEP_SCORE)
