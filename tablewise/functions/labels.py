"""Derived labels and signed measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_values(c: Column, values: Sequence[str], yes: str, no: str) -> Column:
    """``yes`` where ``c`` equals one of ``values`` exactly, else ``no`` (NULL included)."""
    return F.when(c.isin(list(values)), F.lit(yes)).otherwise(F.lit(no))


def signed_value(label: Column, value: Column, keep_label: str, factor: int) -> Column:
    """``value`` where ``label`` equals ``keep_label``, else ``factor`` times it.

    The value is widened to bigint first, so an int column cannot overflow.
    A NULL label takes the factor; a NULL value stays NULL.
    """
    wide = value.cast("long")
    return F.when(label == F.lit(keep_label), wide).otherwise(F.lit(factor).cast("long") * wide)
