"""Filling gaps with a table-wide statistic, computed on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import col


def fill_with_mean(df: DataFrame, column: str, mean_column: str | None = None) -> DataFrame:
    """Replace NULLs of ``column`` with its mean over ``df``, as a double.

    The mean skips NULLs; an all-NULL column stays NULL.  It is a scalar
    subquery projected once (not fetched to the driver); with
    ``mean_column`` it is also kept as a column of that name, appended last.
    """
    mean = df.agg(F.avg(col(column)).cast("double")).scalar()
    holder = mean_column or f"__mean_of_{column}"
    with_mean = df.withColumn(holder, mean)
    filled = with_mean.withColumn(column, F.coalesce(col(column).cast("double"), F.col(holder)))
    return filled if mean_column else filled.drop(holder)
