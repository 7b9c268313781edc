"""Where a series of counts moves to a new level and stays there."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 3  # months a level lasts at least
PENALTY = 3.0
TIE = 1e-9


def best_splits(series: np.ndarray) -> list[list[int]]:
    """For each row of values, the places where a new level begins.

    A row of M values is split into runs of at least SHORTEST. The split with the
    least cost is taken: squared distances to the mean of the run, plus for each
    change PENALTY * ln(M) times the variance of the noise, which is half the mean
    square of the steps from one value to the next. Of equal costs, fewer and then
    earlier changes win. All rows are split at once, from the end backwards: the
    best split from a place on takes the best first run and the best split after it.
    """
    rows, months = series.shape
    if months < 2 * SHORTEST:
        return [[] for _ in range(rows)]
    change = PENALTY * np.log(months) * (np.diff(series, axis=1) ** 2).sum(axis=1) / (2 * (months - 1))
    cost = np.full((months + 1, rows), np.inf)
    changes = np.zeros((months + 1, rows), np.int64)
    following = np.full((months + 1, rows), months)
    for start in range(months - SHORTEST, -1, -1):
        for end in range(months, start + SHORTEST - 1, -1):
            run = series[:, start:end]
            own = ((run - run.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)
            more = end < months
            total = own + (cost[end] + change if more else 0.0)
            count = changes[end] + 1 if more else np.zeros(rows, np.int64)
            tied = np.abs(total - cost[start]) <= TIE
            better = np.where(tied, count <= changes[start], total < cost[start])
            cost[start] = np.where(better, total, cost[start])
            changes[start] = np.where(better, count, changes[start])
            following[start] = np.where(better, end, following[start])
    found = []
    for row in range(rows):
        at, own = int(following[0, row]), []
        while at < months:
            own.append(at)
            at = int(following[at, row])
        found.append(own)
    return found


def level_changes(totals: Column) -> Column:
    """Changes of level in an array of counts, one value a month, as (place, level_before, level_after).

    Levels are means of ln(1 + count), given as counts again. All arrays of a table must
    have the same length; each is a history of months, so it is short.
    """
    kind = pa.struct({"place": pa.int32(), "level_before": pa.float64(), "level_after": pa.float64()})

    @F.arrow_udf("array<struct<place: int, level_before: double, level_after: double>>")
    def split(counts: pa.Array) -> pa.Array:
        if not len(counts):
            return pa.array([], pa.list_(kind))
        series = np.log1p(counts.flatten().to_numpy().reshape(len(counts), -1).astype(np.float64))
        found = []
        for values, starts in zip(series, best_splits(series), strict=True):
            levels = [float(np.expm1(run.mean())) for run in np.split(values, starts)]
            found.append([
                {"place": at, "level_before": before, "level_after": after}
                for at, before, after in zip(starts, levels, levels[1:], strict=False)
            ])
        return pa.array(found, pa.list_(kind))

    return split(totals)
