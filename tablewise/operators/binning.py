"""Equal-width histograms and 2-D point grids: chart data reduced on Spark.

Bounds come from one scalar subquery over the same input, projected once
as a struct column (each separate reference to a subquery would run it
again); rows are then binned in place and counted with a map-side-combined
aggregate, so only bins x groups rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import col


def present(c: Column) -> Column:
    """Neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin k of ``bins`` covering [lo + (k-1)w, lo + kw), the maximum in the last bin.

    The position is computed as ``(v - lo) * bins / (hi - lo)`` so integer
    data on a bin edge lands exactly; when lo equals hi every value is in bin 1.
    """
    raw = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def bin_bounds(k: Column, lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    width = (hi - lo) / F.lit(float(bins))
    return lo + (k - 1) * width, lo + k * width


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    series: Column | None = None,
    all_label: str | None = "all",
) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the column's minimum to maximum.

    NULL and NaN are skipped.  With ``series`` (a label column), every row is
    counted under its label and, when ``all_label`` is set, under that label
    too, all on the same bins.  Columns: [series,] bin, lower, upper, count.
    """
    v = col(column).cast("double")
    base = df.select(v.alias("_v"), *([series.alias("_s")] if series is not None else [])).where(present(F.col("_v")))
    bounds = base.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
    with_bounds = base.withColumn("_bounds", bounds)
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    binned = with_bounds.withColumn("bin", equal_width_bin(F.col("_v"), lo, hi, bins))
    keys = ["bin", "_lo", "_hi"]
    binned = binned.withColumns({"_lo": lo, "_hi": hi})
    if series is None:
        counted = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    else:
        # Rows are counted once, and their counts go to the label and to all.
        labels = [F.col("_s")] + ([F.lit(all_label)] if all_label is not None else [])
        counted = binned.groupBy("_s", *keys).agg(F.count(F.lit(1)).alias("_n"))
        counted = counted.withColumn("series", F.explode(F.array(*labels)))
        counted = counted.groupBy("series", *keys).agg(F.sum("_n").alias("count"))
    lower, upper = bin_bounds(F.col("bin"), F.col("_lo"), F.col("_hi"), bins)
    shown = ["series", "bin"] if series is not None else ["bin"]
    return counted.select(*shown, lower.alias("lower"), upper.alias("upper"), "count")


def grid_counts(
    df: DataFrame,
    x: Column,
    y: Column,
    bins: int,
    x_name: str = "x_bin",
    y_name: str = "y_bin",
    by: Sequence[Column] = (),
) -> DataFrame:
    """Point counts on a ``bins`` x ``bins`` grid: a scatter plot as data.

    Rows with NULL or NaN on either axis are skipped; each axis spans its
    minimum to maximum over the rows used (all ``by`` groups together).
    Only cells holding rows appear.
    """
    base = df.select(*by, x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        present(F.col("_x")) & present(F.col("_y"))
    )
    bounds = base.agg(
        F.struct(F.min("_x").alias("xl"), F.max("_x").alias("xh"), F.min("_y").alias("yl"), F.max("_y").alias("yh"))
    ).scalar()
    keys = [c for c in base.columns if c not in ("_x", "_y")]
    with_bounds = base.withColumn("_bounds", bounds)
    cells = with_bounds.select(
        *keys,
        equal_width_bin(F.col("_x"), F.col("_bounds.xl"), F.col("_bounds.xh"), bins).alias(x_name),
        equal_width_bin(F.col("_y"), F.col("_bounds.yl"), F.col("_bounds.yh"), bins).alias(y_name),
    )
    return cells.groupBy(*keys, x_name, y_name).agg(F.count(F.lit(1)).alias("count"))
