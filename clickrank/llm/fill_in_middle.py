"""Rearrange texts for fill-in-the-middle training: a model sees both ends and learns what lies between.

A text is cut at two places into prefix, middle and suffix, which are written
with a mark before each: prefix, suffix, middle (`psm`) or suffix, prefix,
middle (`spm`). Some texts stay as they are (`plain`).

Cuts are given in characters, texts are UTF-8, so each cut has to be turned
into a byte offset. A rank index does that: the offsets of all character
boundaries are covered by straight segments that miss none by more than
MAX_ERROR bytes, and what each boundary is off its segment is kept in one
byte. A cut is predicted from its segment and put right by its residual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.texts import documents, utf8

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SPM_PERCENT = 20  # of the texts that are cut

MAX_ERROR = 120  # bytes, so that residuals fit a signed byte
FIRST_REACH = 1 << 10  # boundaries a segment is first tried on
LAST_REACH = 1 << 16  # most boundaries in a segment


class RankIndex:
    """Finds the n-th of many ascending offsets from segments and residuals."""

    def __init__(self, offsets: np.ndarray):
        self.residuals = np.empty(len(offsets), np.int8)
        starts, bases, slopes = [], [], []
        at, reach = 0, FIRST_REACH
        while at < len(offsets):
            rise = offsets[at : at + reach] - offsets[at]
            run = np.arange(len(rise))
            # The slopes from the first point that pass within MAX_ERROR of all points so far.
            low = np.maximum.accumulate((rise[1:] - MAX_ERROR) / run[1:])
            high = np.minimum.accumulate((rise[1:] + MAX_ERROR) / run[1:])
            fits = int(np.searchsorted(low > high, True))
            if fits + 1 == reach < LAST_REACH and at + reach < len(offsets):
                reach = min(4 * reach, LAST_REACH)
                continue
            slope = float(low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0
            self.residuals[at : at + fits + 1] = rise[: fits + 1] - np.rint(slope * run[: fits + 1])
            starts.append(at)
            bases.append(int(offsets[at]))
            slopes.append(slope)
            at += fits + 1
            reach = min(max(fits + 1, FIRST_REACH), LAST_REACH)
        self.starts, self.bases, self.slopes = np.array(starts), bases, slopes

    def offset(self, rank: int) -> int:
        part = int(np.searchsorted(self.starts, rank, "right")) - 1
        predicted = self.bases[part] + round(self.slopes[part] * (rank - int(self.starts[part])))
        return predicted + int(self.residuals[rank])


def boundaries(text: bytes) -> np.ndarray:
    """Byte offsets of all characters of a UTF-8 text, and of its end."""
    points = np.frombuffer(text, np.uint8)
    return np.append(np.flatnonzero(points & 0xC0 != 0x80), len(text))


def rearranged(text: bytes, draws: list[int], plain_percent: int, spm_percent: int) -> dict:
    """One text cut and rearranged as its four random numbers say."""
    offsets = boundaries(text)
    n = len(offsets) - 1
    if not n or draws[2] % 100 >= 100 - plain_percent or any(mark.encode() in text for mark in MARKS):
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, last = sorted(draw % (n + 1) for draw in draws[:2])
    index = RankIndex(offsets)
    a, b = index.offset(first), index.offset(last)
    spm = draws[3] % 100 < spm_percent
    prefix, suffix = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
    ends = [suffix, prefix] if spm else [prefix, suffix]
    return {
        "n": n,
        "form": "spm" if spm else "psm",
        "prefix_chars": first,
        "middle_chars": last - first,
        "output": b"".join([*ends, MIDDLE.encode(), text[a:b]]),
    }


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of `docs(doc_id, text)`.

    The choices depend on the seed and the doc_id only, so reruns agree; rows
    without a doc_id share theirs. Null counts as an empty text. Empty texts and
    texts that hold a mark stay plain, with null prefix_chars and middle_chars.
    """
    fields = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}

    @F.arrow_udf("struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>")
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [
            rearranged(text, [int(key[i : i + 8], 16) for i in (0, 8, 16, 24)], plain_percent, spm_percent)
            for text, key in zip(utf8(texts), keys.to_pylist(), strict=True)
        ]
        columns = [pa.array([r[name] for r in rows], kind) for name, kind in fields.items()]
        outputs = pa.array([r["output"] for r in rows], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([*columns, outputs], [*fields, "output"])

    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    # Spark repeats a deterministic function in every expression that uses its result.
    found = cut.asNondeterministic()("text", key)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged: what follows each mark up to the next one, in the text's order."""

    def part(mark: str) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        for other in MARKS:
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it is cut and arranged, and digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle(documents(spark, tables_dir))
    text = restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )
