"""Every corpus query and pipeline stage over rows that real tables hold now and then."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickrank.llm import (
    line_dedup,
    merkle,
    mixing,
    personal_data,
    quality_knn,
    quality_rules,
    secret_scan,
    sentencepieces,
    simhash,
)

QUERIES = (
    line_dedup.shared_line_report,
    mixing.mixing_plan,
    simhash.near_duplicates,
    personal_data.personal_data_spans,
    sentencepieces.tokenised_documents,
    secret_scan.secret_spans,
    quality_knn.quality_scores,
    merkle.edit_likeness,
    quality_rules.rule_verdicts,
)
#: Extra columns whose names the operators use for results or inside.
EXTRA = "size long, score double, takes string, row string, n_lines long, target double, token_ids string, fp string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"
LONG = " ".join(f"word{i % 977} and\nmore" for i in range(60_000))
TEXTS = [None, "", " ", "\n\n", "one", "same text of some length here", "same text of some length here", LONG, "é🙂 ß"]


def _write(spark, folder, rows):
    rows = [(*r, *[None] * (len(SCHEMA.split(",")) - len(r))) for r in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1), (1, 0), (2, None), (None, 1), (5, 1), (6, 0)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [(i, t, "en", f"s{i % 2}" if i % 3 else None, 1) for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, "no id", None, None, None), (None, None, None, None, None)]
    return _write(spark, tmp_path_factory.mktemp("odd"), rows), len(rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, odd, query):
    folder, n = odd
    rows = query(spark, folder).collect()
    assert len(rows) == n
    assert sum(r["doc_id"] is None for r in rows) == 2


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_table(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stage(spark, odd, empty, name, stage):
    folder, n = odd
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs, folder)
    assert name == "tokens" or got.columns == docs.columns
    assert 0 < got.count() <= 2 * n
    assert got.where(F.col("doc_id") == 4).count() > 0
    assert stage(spark, spark.read.parquet(f"{empty}/documents.parquet"), empty).count() == 0


def test_whole_pipeline(spark, odd):
    rows = corpus_pipeline.run(spark, odd[0]).collect()
    assert {r["doc_id"] for r in rows} >= {4, 7, 8}
