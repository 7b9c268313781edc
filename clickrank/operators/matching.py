"""Key sets and semi-joins.

A key set is shipped to every task (broadcast hash join) only when its size
is proven bounded, e.g. the output of a top-k. For a key set of unknown size
no hint is given: adaptive execution measures the real size of the shuffled
side at run time and switches to a broadcast join only when it is small,
otherwise the join stays a shuffled hash or sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set, in rows, shipped whole to every task on a proven bound.
BROADCAST_MAX_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Hint a broadcast only when `max_rows` bounds the rows of `df`."""
    if max_rows is not None and max_rows <= BROADCAST_MAX_ROWS:
        return F.broadcast(df)
    return df


def key_set(keys: DataFrame, on: Sequence[str] = ("tag",)) -> DataFrame:
    """Distinct keys, null keys left out."""
    cond = None
    for c in on:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keys.select(*on).where(cond).distinct()


def semi_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] = ("tag",), max_keys: int | None = None
) -> DataFrame:
    """Rows whose key is in `keys`.

    Repeated rows stay repeated; repeated keys add nothing; no key column is
    added. `max_keys` is a proven upper bound on the rows of `keys`.
    """
    return rows.join(maybe_broadcast(keys.select(*on), max_keys), list(on), "left_semi")


def anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] = ("tag",), max_keys: int | None = None
) -> DataFrame:
    return rows.join(maybe_broadcast(keys.select(*on), max_keys), list(on), "left_anti")


def sum_matching(
    pairs: DataFrame,
    keys: DataFrame,
    on: Sequence[str] = ("tag",),
    value: str = "n",
    total: str = "total",
    max_keys: int | None = None,
) -> DataFrame:
    """Sum `value` per key over the rows that match `keys`.

    A key without rows gives no row, not a zero. With a proven small key set the
    semi-join runs in the scan, so only matching rows are summed and shuffled.
    Otherwise the rows are summed per key first, so a key holding a third of
    them reaches the join as a single row.
    """
    out = F.sum(F.col(value).cast("long")).alias(total)
    if max_keys is not None and max_keys <= BROADCAST_MAX_ROWS:
        return semi_join(pairs, keys, on, max_keys).groupBy(*on).agg(out)
    return semi_join(pairs.groupBy(*on).agg(out), keys, on)
