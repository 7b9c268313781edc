"""Quality rules as a ledger of failure bits that versioned policies read.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a new policy, or the question what a single
rule costs, is a bitwise operation on the ledger and never reads texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents, utf8

WINDOW = 8  # words in a repeated passage
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

def rules() -> dict[str, Column]:
    """Each rule by name: true where a document fails it. Its bit is its place; append only."""
    m = {name: F.col(name) for name in MEASURES}
    return {
        "too_short": m["n_words"] < 20,
        "repeated_passages": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > 3 * m["n_words"],
        # Over a third: one line that stands twice among three is still a clean text.
        "repeated_lines": 3 * m["n_dup_lines"] > m["n_lines"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }


#: Rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_passages"),
    "v1": ("too_short", "repeated_passages", "symbols", "repeated_lines", "word_length"),
}


def policy_mask(policy: str | Sequence[str]) -> int:
    """The bits of a policy's rules; takes a version or rule names."""
    names = list(rules())
    return sum(1 << names.index(r) for r in (POLICIES[policy] if isinstance(policy, str) else policy))


def repeated_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of `window` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):  # a polynomial hash of each run, modulo 2^64
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.subtract.at(covered, np.flatnonzero(twice) + window, 1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    words = text.split()
    lines = text.split(b"\n")
    with_words = [x for x in lines if x.strip()]
    joined = b"".join(words)
    return (
        len(words),
        len(joined.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(with_words) - len(set(with_words)),
        repeated_words(words),
        len(with_words),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failed) of every row of `docs(doc_id, text)`.

    `failed` has one bit per rule. Null and empty texts measure 0 everywhere
    and fail `too_short`.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{m} bigint' for m in MEASURES)}>")
    def measured(texts: pa.Array) -> pa.Array:
        values = np.array([measure(t) for t in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(MEASURES))

    failed = F.lit(0).cast("long")
    for bit, fails in enumerate(rules().values()):
        failed = failed.bitwiseOR(F.when(fails, F.lit(1 << bit)).otherwise(0).cast("long"))
    return docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*").withColumn("failed", failed)


def fails(policy: str | Sequence[str]) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str | Sequence[str]) -> DataFrame:
    """(rule, failing, only): documents that break each rule of a policy, and that break no other.

    `only` is what the policy would keep without the rule. The ledger is reduced
    to counts per combination of bits first.
    """
    mask = policy_mask(policy)
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(rules()) if mask >> i & 1])
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combos.select("bits", "n", each.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only"),
        )
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measurements, the failure bits, and whether policy v1 keeps it."""
    return rule_ledger(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails("base").alias("base_failed"),
        (~fails("v1")).alias("kept"),
        "failed",
    )
