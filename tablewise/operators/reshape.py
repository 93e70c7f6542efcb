"""Wide-to-long reshaping shared by the per-column operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import col


def long_values(
    df: DataFrame,
    columns: Sequence[str],
    cast_to: str,
    keep: Sequence[str] = (),
    label: str = "column",
    value: str = "value",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (input row, column): ``keep`` columns, the column's name and its value.

    Every value is cast to ``cast_to`` so the columns share one type.  The rows
    are generated inside the scan's stage (no shuffle), so a later aggregate
    over ``label`` still combines partially on the map side.
    """
    names = list(names) if names is not None else list(columns)
    pairs = [
        F.struct(F.lit(n).alias(label), col(c).cast(cast_to).alias(value))
        for c, n in zip(columns, names)
    ]
    return df.select(*[col(k) for k in keep], F.inline(F.array(*pairs)))
