"""Incremental ingestion of delivered dump files, once each, safe to resume.

A run looks at the dump lines delivered so far, takes every file whose name
is not yet in the ledger, parses it (bad lines to the quarantine) and then
records the file in the ledger. Output tables are partitioned by source
file and written with dynamic partition overwrite, so a run that stops
after writing a file's rows but before recording it simply rewrites the same
partition on the next run: no row is lost and none is doubled. A file
delivered again under a name already in the ledger is skipped. Rerunning
with nothing new changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.plans.dumps import accepted, quarantined, split_once
from clickrank.workspace import path_exists

TARGET_COLUMNS = ["source_file", "line_no", "month", "prev", "curr", "type", "n"]


def ingested_files(spark: SparkSession, ledger: str) -> DataFrame:
    if path_exists(spark, ledger):
        return spark.read.parquet(ledger).select("source_file")
    return spark.createDataFrame([], "source_file string")


def pending_files(spark: SparkSession, lines: DataFrame, ledger: str) -> list[str]:
    """Names of delivered files not yet in the ledger, in delivery order.

    Only file names (one per file) reach the Spark driver.
    """
    delivered = lines.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))
    new = delivered.join(ingested_files(spark, ledger), "source_file", "left_anti")
    return [r[0] for r in new.orderBy("delivered_at", "source_file").select("source_file").collect()]


def write_files(lines: DataFrame, files: list[str], target: str, quarantine: str) -> None:
    """Parse the given files and overwrite exactly their partitions in both outputs."""
    picked = lines.where(F.col("source_file").isin(files))
    with split_once(picked) as parsed:
        for df, path in ((accepted(parsed), target), (quarantined(parsed), quarantine)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("source_file")
                .parquet(path)
            )


def record_files(spark: SparkSession, files: list[str], ledger: str) -> None:
    run = uuid.uuid4().hex
    rows = [(f, run) for f in files]
    spark.createDataFrame(rows, "source_file string, run_id string").write.mode("append").parquet(ledger)


def ingest_new_files(
    spark: SparkSession, lines: DataFrame, target: str, ledger: str, quarantine: str
) -> list[str]:
    """One run: ingest every delivered file not yet recorded. Returns their names."""
    files = pending_files(spark, lines, ledger)
    if files:
        write_files(lines, files, target, quarantine)
        record_files(spark, files, ledger)
    return files


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*TARGET_COLUMNS)
