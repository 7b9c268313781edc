"""A monthly table whose months are replaced whole, all at once.

Each replacement writes its months to a folder of its own, which appears under
its number only when complete. A reader takes every month from the newest
folder that holds it, so months not replaced are neither read nor rewritten,
and a run that stops midway leaves the table as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickrank.workspace import folder_names, publish_atomically


class MonthFolders:
    """Rows with a `month` column under `path`; one writer at a time."""

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path
        self.schema = schema

    def _replacements(self, spark: SparkSession) -> list[int]:
        names = folder_names(spark, self.path)
        return sorted(int(m[1]) for m in (re.fullmatch(r"replaced=(\d+)", n) for n in names) if m)

    def replace(self, rows: DataFrame) -> None:
        """Put `rows` in place of all rows of the months that occur in them."""
        self.schema = rows.schema
        spark = rows.sparkSession
        number = max(self._replacements(spark), default=0) + 1
        publish_atomically(
            spark,
            f"{self.path}/replaced={number}",
            lambda staging: rows.write.partitionBy("month").parquet(staging),
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """All months as last replaced; needs the schema if nothing was written here by this object."""
        newest = {}
        for number in self._replacements(spark):
            folder = f"{self.path}/replaced={number}"
            newest |= {name: f"{folder}/{name}" for name in folder_names(spark, folder) if name.startswith("month=")}
        reader = spark.read.option("basePath", self.path)
        if self.schema is not None:
            if not newest:
                return spark.createDataFrame([], self.schema)
            reader = reader.schema(self.schema)
        return reader.parquet(*newest.values())
