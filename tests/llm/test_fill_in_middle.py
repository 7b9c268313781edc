"""Fill-in-the-middle against plain string slicing, over texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from clickrank.llm import fill_in_middle
from clickrank.llm.fill_in_middle import RankIndex, boundaries

random.seed(5)
MIXED = "".join(random.choice(["a", "ß", "語", "🙂", " ", "\n"]) for _ in range(30_000))
TEXTS = [None, "", "x", "🙂", "plain words " * 9, "a <P> mark", "<", "<P", "P>", "S><M", MIXED, "é" * 70_000 + "z" * 70_000]
TEXTS += [MIXED[i : i + i % 40] for i in range(300)]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plainly(doc_id, text):
    text = text or ""
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, _sha(text), _sha(text)
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(text), form, a, b - a, _sha(output), _sha(text)


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_documents_are_cut_as_said(spark, tmp_path, texts):
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, output string, n int"
    spark.createDataFrame(rows + rows[:2], schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = fill_in_middle.rearranged_documents(spark, str(tmp_path)).collect()
    want = [_plainly(i, t) for i, t, *_ in rows + rows[:2]]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert not texts or {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_rows_without_an_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert sorted(r["n"] for r in fill_in_middle.fill_in_middle(docs).collect()) == [0, 9]


@pytest.mark.parametrize("text", ["", "a", "ab" * 3000, "é" * 200 + "a" * 5000, MIXED, "a" * 100_000 + "🙂" * 100_000])
def test_index_gives_every_boundary(text):
    offsets = boundaries(text.encode())
    index = RankIndex(offsets)
    step = max(1, len(offsets) // 5000)
    ranks = [*range(0, len(offsets), step), len(offsets) - 1]
    assert [index.offset(r) for r in ranks] == offsets[ranks].tolist()
    assert len(index.starts) < 3 + len(text) / 1000


def test_index_of_uneven_offsets():
    offsets = np.cumsum(np.random.default_rng(1).integers(0, 5000, 3000))
    index = RankIndex(offsets)
    assert [index.offset(r) for r in range(3000)] == offsets.tolist()
