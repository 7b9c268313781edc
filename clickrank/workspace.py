"""Where jobs put intermediate tables, checkpoints and scratch output.

Everything lives under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), so a lost executor never takes a job's state with
it. A session that names no such folder gets a fresh local one only if it
runs in a single process (master `local[...]`, a laptop or a test run); on a
cluster that is an error, because other machines could not see the files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_made: set[str] = set()  # scratch folders named by this process


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating one only if unset."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder that all machines of {master} share"
            )
        root = tempfile.mkdtemp(prefix="clickrank-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that `scratch_path` named in this process, and no other."""
    if path in _made:
        _made.remove(path)
        fs, jpath = _fs_and_path(spark, path)
        fs.delete(jpath, True)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """`df` written once to the shared folder, for outputs that split it; deleted at the end."""
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        drop_scratch(spark, path)


def rewritten(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` as Parquet and read from there.

    For loops that join their own last result: what `cut_lineage` returns keeps the
    size Spark had estimated, and these estimates multiply from join to join until
    planning takes longer than the work. Files have a measured size. The order and
    partitioning of the rows are not kept.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and forget its plan.

    Used by iterative jobs so plans do not grow without end and a lost
    executor only costs the current step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def fixed_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let every shuffle have this many partitions, for loops that join their own results.

    What `cut_lineage` returns then keeps its partitioning, so that joins on the same
    key need no shuffle; adaptive plans forget it.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    fs, jpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []


def date_files_in_order(spark: SparkSession, folder: str) -> None:
    """Give the part files of a folder modification times a second apart, in part order.

    A file stream takes files by modification time, and parallel tasks finish in any order.
    """
    fs, jpath = _fs_and_path(spark, folder)
    parts = sorted((f for f in fs.listStatus(jpath) if f.getPath().getName().startswith("part-")), key=_part_number)
    latest = max((f.getModificationTime() for f in parts), default=0)
    for back, part in enumerate(reversed(parts)):
        fs.setTimes(part.getPath(), latest - 1000 * back, -1)


def _part_number(status) -> int:
    return int(status.getPath().getName().split("-")[1])


def publish_atomically(spark: SparkSession, target: str, write) -> None:
    """Run `write(staging_path)` and move the result to `target` only on success.

    An existing target is refused before any work starts. If the write
    fails, the staging folder this call created is removed and the error
    propagates, so a failed job leaves no output behind. The final rename is
    atomic on HDFS-like file systems; on object stores it is a copy, so
    readers should only trust a folder once this call has returned.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"output folder already exists: {target}")
    staging = f"{target.rstrip('/')}._staging-{uuid.uuid4().hex}"
    fs, jstaging = _fs_and_path(spark, staging)
    try:
        write(staging)
    except Exception:
        if fs.exists(jstaging):
            fs.delete(jstaging, True)
        raise
    _, jtarget = _fs_and_path(spark, target)
    if not fs.rename(jstaging, jtarget):
        raise OSError(f"could not move {staging} to {target}")
