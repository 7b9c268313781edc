"""Idempotent micro-batch sinks for Structured Streaming jobs.

`VersionedTable` stores, per micro-batch, the rows a stateful query reports
for the keys it updated (update output mode), in a Parquet folder
partitioned by batch id. Writing a batch overwrites exactly that batch's
partition, so a batch replayed after a restart replaces itself instead of
adding rows twice. The current table is the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from clickrank.workspace import folder_names, path_exists, publish_atomically

BATCH_COL = "_batch"
FOLD_EVERY = 64


class VersionedTable:
    """Latest row per key. `schema` is that of the rows, known once a batch was written here.

    Every `fold_every` batches, the finished ones are folded into one table of
    current rows under `_folded`, so a read touches that and the few batches since.
    Folded batches aren't read again; remove them whenever no reader uses them.
    """

    def __init__(
        self, path: str, key: Sequence[str], schema: StructType | None = None, fold_every: int = FOLD_EVERY
    ):
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.fold_every = fold_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.schema = df.schema
        spark = df.sparkSession
        if batch_id and batch_id % self.fold_every == 0:
            self.fold(spark, batch_id - 1)
        folded = self._folded_up_to(spark)
        if batch_id <= folded:
            raise ValueError(f"batch {batch_id} of {self.path} is folded already (up to {folded})")
        self.write_batches(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")))

    def write_batches(self, rows: DataFrame) -> None:
        """Write rows that carry their batch id, each batch replacing only itself."""
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(self.path)
        )

    def fold(self, spark: SparkSession, last_batch: int) -> None:
        """Fold all batches up to `last_batch`, which must be finished, into one table.

        The table appears under its name once it is complete; until then
        readers use the batches, so a run stopped in between loses nothing.
        """
        target = f"{self.path}/_folded/{last_batch}"
        if last_batch > self._folded_up_to(spark) and path_exists(spark, self.path):
            rows = self.merged(self._versions(spark).where(F.col(BATCH_COL) <= last_batch))
            rows = rows.withColumn(BATCH_COL, F.lit(last_batch).cast("long"))
            publish_atomically(spark, target, rows.write.parquet)

    def _folded_up_to(self, spark: SparkSession) -> int:
        """Last batch of the newest folded table; -1 without one."""
        names = folder_names(spark, f"{self.path}/_folded")
        return max((int(n) for n in names if n.isdigit()), default=-1)

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(StructType([*self.schema.fields, StructField(BATCH_COL, LongType())]))
        return reader.parquet(path)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        return self._read(spark, self.path).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)

    def _versions(self, spark: SparkSession) -> DataFrame:
        """The newest folded table and all batches since."""
        if self.schema is not None and not path_exists(spark, self.path):
            return spark.createDataFrame([], StructType([*self.schema.fields, StructField(BATCH_COL, LongType())]))
        rows = self._read(spark, self.path)
        folded = self._folded_up_to(spark)
        if folded < 0:
            return rows
        return self._read(spark, f"{self.path}/_folded/{folded}").unionByName(rows.where(F.col(BATCH_COL) > folded))

    def merged(self, versions: DataFrame) -> DataFrame:
        """One row per key out of rows of several batches: the latest."""
        values = [c for c in versions.columns if c not in self.key and c != BATCH_COL]
        latest = versions.groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
        )
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The current row of every key (empty if no batch had rows)."""
        return self.merged(self._versions(spark))


class AdditiveTable(VersionedTable):
    """Counts that each batch adds for its own rows; the current table sums them.

    A batch replayed after a restart replaces its own counts, and no count needs
    state in the stream, so rows may be as late as they like.
    """

    def merged(self, versions: DataFrame) -> DataFrame:
        """Sum of every value column by key."""
        values = [c for c in versions.columns if c not in self.key and c != BATCH_COL]
        return versions.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start_with_state_partitions(writer, spark, partitions: int | None = None):
    """Start a streaming query with a chosen number of state partitions.

    Stateful operators fix their partition count at a query's first start
    (it is stored with the checkpoint), and every micro-batch then runs that
    many state tasks. It defaults to the cluster's parallelism instead of
    whatever the session's shuffle setting happens to be. The query runs on
    a copy of the session settings taken at start, so the session's own
    setting is restored right after.
    """
    key = "spark.sql.shuffle.partitions"
    n = partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
