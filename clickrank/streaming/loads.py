"""The current monthly table, kept up to date load by load.

Every load (a micro-batch of arriving files, or all rows loaded in one calendar
month) is merged into the table as a version of its own, and a key's
latest load wins on reading. Applying a load again replaces only that version,
so a run may stop anywhere and start again without losing earlier loads or
counting one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.loads import PAIR_KEY, ROW_COLUMNS, latest_per_key
from clickrank.streaming.sinks import BATCH_COL, VersionedTable, run_to_end


class MonthlyTable(VersionedTable):
    """Per (month, prev, curr, type), the row of the latest load."""

    def __init__(self, path: str, **options):
        super().__init__(path, PAIR_KEY, **options)

    def merged(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions)

    def merge_load(self, load: DataFrame, batch_id: int) -> None:
        """Upsert one load; the same load under the same id changes nothing."""
        self.write_batch(latest_per_key(load), batch_id)

    def merge_history(self, rows: DataFrame) -> None:
        """Upsert all loads of a table in one pass, a version per calendar month of loading.

        `rows` must hold these months whole, as they replace what was applied before.
        """
        loaded = F.col("loaded_at")
        month = F.coalesce(F.year(loaded) * 12 + F.month(loaded), F.lit(0)).cast("long")
        self.schema = rows.select(*ROW_COLUMNS).schema
        self.write_batches(latest_per_key(rows, by=[month.alias(BATCH_COL)]))


def upsert_stream(loads: DataFrame, target: str, checkpoint: str) -> None:
    """Merge every arriving load batch into the monthly table at `target`."""
    q = (
        loads.writeStream.foreachBatch(MonthlyTable(target).merge_load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The current monthly table at `target`; pass a schema if it may have no load yet."""
    return MonthlyTable(target, schema=schema).current(spark)
