"""Stretches of a time series over which its level stays the same."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def break_cost(values: np.ndarray, strictness: float) -> float:
    """What a further stretch must save in squared deviations, judged by the noise between neighbours."""
    steps = np.abs(np.diff(values))
    # The median step ignores the few steps that are breaks; it is 0 where most neighbours are equal.
    noise = np.median(steps) / 0.954 if np.median(steps) else np.sqrt((steps**2).mean() / 2)
    return strictness * noise**2 * np.log(len(values)) + 1e-12 * float((values**2).sum())


def split_levels(values: np.ndarray, cost: float, shortest: int) -> list[int]:
    """Where the stretches start that leave the least squared deviation from their means plus ``cost`` each.

    Every division is considered: the best one up to a point extends the best one up to an earlier point.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, origin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        sums = best[begin] + spread + cost
        origin[end] = sums.argmin()
        best[end] = sums[origin[end]]
    starts, end = [], n
    while end:
        end = int(origin[end])
        starts.append(end)
    return starts[::-1]


def level_stretches(df: DataFrame, series: Sequence[str], time: str, value: str, shortest: int = 3, strictness: float = 4.0) -> DataFrame:
    """One row per stretch of each series: ``series..., first, last, points, level, change``.

    ``level`` is the mean of ``value`` from ``first`` to ``last``, ``change`` its difference to the
    stretch before (NULL for the first).  A stretch has at least ``shortest`` points, unless the
    whole series has fewer; a higher ``strictness`` finds fewer breaks.

    ``df`` holds one row per point, such as a month's total; the points of one series meet in one
    task, which takes time by their square.  Points without a time or a finite value are left out.
    """
    keys = [f"key_{i}" for i in range(len(series))]
    points = df.select(*(F.col(c).alias(k) for c, k in zip(series, keys)), F.col(time).alias("time"), F.col(value).cast("double").alias("value"))
    points = points.where("time is not null and value is not null and not isnan(value) and abs(value) < double('infinity')")
    schema = StructType([points.schema[k] for k in keys]).add("first", points.schema["time"].dataType).add("last", points.schema["time"].dataType)
    schema = schema.add("points", "long").add("level", "double").add("change", "double")

    def split(own: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["time", "value"])
        values, times = rows["value"].to_numpy(), rows["time"].tolist()
        starts = split_levels(values, break_cost(values, strictness) if len(values) > 1 else 0.0, shortest)
        ends = [*starts[1:], len(values)]
        levels = [values[a:b].mean() for a, b in zip(starts, ends)]
        changes = [None, *np.diff(levels)]
        found = [(*own, times[a], times[b - 1], b - a, level, change) for a, b, level, change in zip(starts, ends, levels, changes)]
        return pd.DataFrame(found, columns=schema.names)

    found = points.groupBy(*keys).applyInPandas(split, schema)
    return found.select(*(F.col(k).alias(c) for c, k in zip(series, keys)), "first", "last", "points", "level", "change")
