"""Column lookup that tolerates odd names and ignores case, as Spark SQL does."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that is safe for names with dots, blanks or backquotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column(df: DataFrame, name: str) -> str:
    """The stored name of ``name`` in ``df``, matched without regard to case."""
    if name in df.columns:
        return name
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) != 1:
        raise ValueError(f"column {name!r} matches {len(matches)} columns of {df.columns}")
    return matches[0]


def resolve_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [resolve_column(df, n) for n in names]
