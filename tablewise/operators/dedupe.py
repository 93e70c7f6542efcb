"""Removing repeated rows and keeping the latest version of a key.

Both are aggregates (``min_by`` / ``max_by`` over a struct), not windows: the
partial aggregate runs before the shuffle, so a key repeated across a third
of the table is collapsed on the map side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewise.functions.columns import col


def first_of_repeats(df: DataFrame, ignore: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group of rows equal in every column but ``ignore``.

    NULL equals NULL and NaN equals NaN.  The kept row is the one smallest in
    ``order`` (which must be within ``ignore``); columns keep their order.
    """
    text = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    # Every row is shuffled whole: with numbers beside numbers it compresses better, and no column is sent twice.
    content = sorted([c for c in df.columns if c not in ignore], key=lambda c: c in text)
    rest = [*dict.fromkeys([*order, *ignore])]
    pick = F.min(F.struct(*[col(c).alias(f"_r{i}") for i, c in enumerate(rest)]))
    kept = df.groupBy(*[col(c) for c in content]).agg(pick.alias("_pick"))
    return kept.select(*[F.col(f"_pick._r{rest.index(c)}").alias(c) if c in rest else col(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later first, ties by the next column)."""
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    row = F.struct(*[col(c) for c in others])
    kept = df.groupBy(*[col(k) for k in keys]).agg(F.max_by(row, ranked).alias("_row"))
    return kept.select(*[col(k) if k in keys else F.col(f"_row.`{k}`").alias(k) for k in df.columns])
