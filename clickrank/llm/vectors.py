"""What the vector operators share: embeddings as integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import read_table

SCALE = 256
#: Components beyond this count as this, so that products and squares of vectors fit 64 bits.
LARGEST = 1 << 26


def integer_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, vector) of the table `embeddings`: each component x as the integer floor(SCALE * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x):
        inside = F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(inside).cast("int")

    rows = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & whole)
    return rows.select("vec_id", F.transform("embedding", scaled).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one Arrow batch as rows."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices.

    Floating-point numbers hold integers below 2^53 exactly and are multiplied much faster.
    """
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
