"""Keys, periods and sums over click rows.

Every sum here is a plain `groupBy().agg(sum)`, which Spark plans as a
partial aggregate before the shuffle and a final one after it: a hot key
(one page can carry a tenth of all rows) is collapsed to one row per map
task before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import make_tag, trim_edges


def as_date(value: str | date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def select_period(df: DataFrame, column: str, start, end=None) -> DataFrame:
    """Rows of one period.

    With only `start`, the column must equal it (a monthly partition value);
    with `end`, the half-open range [start, end). Both forms reach the Parquet
    reader as pushed filters.
    """
    if end is None:
        return df.where(F.col(column) == as_date(start))
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def tag_clicks(clicks: DataFrame, *keep: str, tag: str = "tag") -> DataFrame:
    """Click rows as (keep..., tag, n), dropping rows without page, type or count."""
    # A tag is null exactly when curr or type is null; saying so lets the
    # Parquet reader skip those rows by column statistics.
    present = F.col("curr").isNotNull() & F.col("type").isNotNull() & F.col("n").isNotNull()
    return clicks.where(present).select(*keep, make_tag("curr", "type").alias(tag), F.col("n"))


def page_clicks(clicks: DataFrame, *keep: str, page: str = "page") -> DataFrame:
    """Click rows as (keep..., page, n) with the page trimmed; type is not used."""
    present = F.col("curr").isNotNull() & F.col("n").isNotNull()
    return clicks.where(present).select(*keep, trim_edges("curr").alias(page), F.col("n"))


def sum_by_key(
    pairs: DataFrame,
    keys: Sequence[str] = ("tag",),
    value: str = "n",
    total: str = "total",
    rows: str | None = None,
) -> DataFrame:
    """Sum `value` per key as a 64-bit total; optionally count the rows summed."""
    aggs = [F.sum(F.col(value).cast("long")).alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return pairs.groupBy(*keys).agg(*aggs)


def merge_totals(
    tables: Iterable[DataFrame], keys: Sequence[str] = ("tag",), total: str = "total"
) -> DataFrame:
    """Combine totals computed separately (per shard, month or run) into one.

    Sum is associative, so this equals summing all underlying rows at once,
    whatever the split.
    """
    tables = list(tables)
    if not tables:
        raise ValueError("merge_totals needs at least one table")
    merged = tables[0].select(*keys, total)
    for t in tables[1:]:
        merged = merged.unionByName(t.select(*keys, total))
    return merged.groupBy(*keys).agg(F.sum(total).alias(total))


def monthly_tag_totals(clicks: DataFrame) -> DataFrame:
    """(month, tag, total) over every counted row, repeated and restated rows too."""
    return sum_by_key(tag_clicks(clicks, "month"), keys=("month", "tag"))


def add_months(month: str | Column, n: int) -> Column:
    return F.add_months(as_date(month) if not isinstance(month, Column) else month, n)
