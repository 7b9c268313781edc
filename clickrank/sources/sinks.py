"""Writing totals and rankings as tab-separated text part files.

Writers never overwrite: an existing target folder is an error (Spark's
`errorifexists` mode). A key holding a TAB, CR or LF would break the line
format, so writing one fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import has_line_break_or_tab
from clickrank.operators.ranking import order_by_total


def one_field(key: str) -> Column:
    """The column, failing the job where it holds a null, a TAB or a line break."""
    bad = F.col(key).isNull() | has_line_break_or_tab(key)
    message = F.concat(
        F.lit("key cannot be written as one text field: "),
        F.coalesce(F.to_json(F.struct(F.col(key).alias("key"))), F.lit("null")),
    )
    return F.when(bad, F.raise_error(message)).otherwise(F.col(key))


def totals_lines(df: DataFrame, key: str = "tag", total: str = "total") -> DataFrame:
    """One ``tag<TAB>total`` line per row."""
    return df.select(
        F.concat(one_field(key), F.lit("\t"), F.col(total).cast("string")).alias("value")
    )


def ranking_lines(df: DataFrame, key: str = "tag", total: str = "total") -> DataFrame:
    """One ``total<TAB>tag`` line per row, in the row order of `df`."""
    return df.select(
        F.concat(F.col(total).cast("string"), F.lit("\t"), one_field(key)).alias("value")
    )


def write_totals(df: DataFrame, path: str, key: str = "tag", total: str = "total") -> None:
    """Write ``tag<TAB>total`` part files to a new folder, one per task."""
    totals_lines(df, key, total).write.mode("errorifexists").text(path)


def write_ranking(
    df: DataFrame,
    path: str,
    key: str = "tag",
    total: str = "total",
    single_file: bool = False,
) -> None:
    """Write ``total<TAB>tag`` lines ordered by total descending, then key.

    With several part files the order is global: a range exchange gives part
    i only totals above those of part i+1, so reading the parts in name order
    reads the ranking in order. `single_file=True` gathers everything into
    one task and one file -- only for results of bounded size (a top k, a
    key-list follow-up).
    """
    order = order_by_total(total, key)
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    ranking_lines(ordered, key, total).write.mode("errorifexists").text(path)
