"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, tables_dir) whose result is written as
Parquet and read again as the next stage's documents, so a failed run can tell
where it was and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.llm import line_dedup, mixing, quality_knn, sentencepieces, simhash
from clickrank.llm.texts import documents
from clickrank.workspace import drop_scratch, scratch_path

STAGES = [
    ("quality", quality_knn.good_documents),
    ("shared lines", line_dedup.without_shared_lines),
    ("near duplicates", simhash.one_of_each_group),
    ("source mix", mixing.in_training_order),
    ("tokens", sentencepieces.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole corpus; returns the documents as token ids.

    The order to train in is that of `place`.
    """
    docs, before = documents(spark, sf_dir), None
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            drop_scratch(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, sf_dir)
