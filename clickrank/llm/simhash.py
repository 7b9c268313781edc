"""Near-duplicate groups from 64-bit SimHash fingerprints and covering codes.

Two fingerprints are linked if they differ in at most three bits. To find the
links without comparing all pairs, each half of a fingerprint is laid over the
code words of the [31, 26] Hamming code, the *anchors*. Every 31-bit word is
within one bit of an anchor (the covering radius). Of two linked fingerprints
one half differs in at most one bit, so the nearest anchor of one is within
two bits of the other. Sending each fingerprint to all anchors within radius
plus threshold, 1 + 1 bits, therefore brings every linked pair together: at
most 16 anchors per half, whatever the corpus.

Equal fingerprints are merged before that, so exact copies cost nothing, and
per anchor only a spanning set of links is written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents, utf8
from clickrank.operators.components import component_labels
from clickrank.workspace import cut_lineage

MAX_BITS = 3
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED)
                for i in range(at, min(at + BLOCK, n))
            ),
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every row of `docs(doc_id, text)`."""

    @F.arrow_udf("bigint")
    def fp(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in utf8(texts)], pa.int64())

    return docs.select("doc_id", fp("text").alias("fp"))


def _anchor_masks() -> list[list[int]]:
    """By syndrome: what to flip in a 31-bit word to reach each anchor within two bits."""
    masks: list[list[int]] = [[0]] + [[1 << (s - 1)] for s in range(1, 32)]
    for i, j in combinations(range(1, 32), 2):
        masks[i ^ j].append(1 << (i - 1) | 1 << (j - 1))
    return masks


def _anchors(half: Column) -> Column:
    """All anchors within two bits of the low 31 bits of `half`."""
    word = half.bitwiseAND(F.lit((1 << 31) - 1))
    syndrome = F.lit(1)
    for k in range(5):
        check = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        parity = F.bit_count(word.bitwiseAND(F.lit(check))).bitwiseAND(F.lit(1))
        syndrome = syndrome + parity * F.lit(1 << k)
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _anchor_masks()])
    return F.transform(F.element_at(masks, syndrome.cast("int")), lambda m: word.bitwiseXOR(m))


def spanning_links(fps: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints linked directly or through others.

    Each fingerprint is compared with those not yet reached only, so a dense
    group of n costs little more than n comparisons and gives n - 1 pairs.
    """
    pairs = []
    left = np.arange(len(fps))
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= MAX_BITS
            found = left[near].tolist()
            pairs += [(at, i) for i in found]
            todo += found
            left = left[~near]
    return pairs


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal anchors; the input is sorted by anchor."""
    held = np.empty((3, 0), np.int64)  # the last run, which the next batch may continue
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held = np.concatenate([held, rows], axis=1)
        last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
        yield _links_of(held[:, :last])
        held = held[:, last:]
    yield _links_of(held)


def _links_of(rows: np.ndarray) -> pa.RecordBatch:
    anchors, fps, nodes = rows
    edges = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] - 1, append=anchors[-1:] + 1))
    sizes = np.diff(edges)
    a, b = [], []
    for start, size in zip(edges[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        for i, j in spanning_links(fps[start : start + size].view(np.uint64)):
            a.append(nodes[start + i])
            b.append(nodes[start + j])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_groups(prints: DataFrame) -> DataFrame:
    """Add `component_id` to `prints(doc_id, fp)`: the smallest doc_id reachable over links.

    Texts without words share the fingerprint 0 and are linked like any other.
    Rows without a doc_id belong to the group of their fingerprint but never
    name it; a group of such rows only has a null component_id.
    """
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    halves = F.array(
        F.transform(_anchors(F.col("fp")), lambda x: x * 2),
        F.transform(_anchors(F.shiftrightunsigned("fp", 32)), lambda x: x * 2 + 1),
    )
    links = (
        nodes.where(F.col("node").isNotNull())
        .select(F.explode(F.flatten(halves)).alias("anchor"), "fp", "node")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_links, "a bigint, b bigint")
    )
    labels = component_labels(links)
    groups = nodes.join(labels, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fp", "left")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id of its near-duplicate group."""
    prints = cut_lineage(fingerprints(documents(spark, tables_dir)))
    return near_duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group, the document with the smallest doc_id.

    Repeated rows of that document are dropped too. Rows without a doc_id stay.
    """
    prints = cut_lineage(fingerprints(docs))
    keepers = (
        near_duplicate_groups(prints)
        .where(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    known = docs.join(keepers, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)
