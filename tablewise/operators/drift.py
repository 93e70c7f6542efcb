"""How the values of columns change from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.reshape import long_values


def value_drift(df: DataFrame, period: Column, columns: Sequence[str], name: str = "period") -> DataFrame:
    """Per period and column: rows, share of NULLs, and distance to the period before.

    The distance is half the sum, over all values, of the absolute difference between a
    value's shares of the two periods' rows: 0 for equal shares, 1 when no value is common,
    NULL for the first period.  NULL is a value.  Each share is entered once for its own
    period and once, negative, for the next one, so no pair of periods is joined.
    """
    df = df.select(period.alias("_period"), *columns)
    ordered = Window.orderBy("_period")  # one row per period
    periods = df.groupBy("_period").agg(F.count("*").alias("rows"))
    periods = periods.withColumns({"_next": F.lead("_period").over(ordered), "_first": F.row_number().over(ordered) == 1})
    cells = long_values(df, columns, "string", keep=["_period"]).groupBy("_period", "column", "value").agg(F.count("*").alias("n"))
    shares = cells.join(periods.select("_period", "_next", "rows"), "_period").withColumn("share", F.col("n") / F.col("rows"))
    missing = F.when(F.col("value").isNull(), F.col("share")).otherwise(0.0)
    entries = F.array(
        F.struct(F.col("_period").alias("at"), F.col("share").alias("change"), missing.alias("missing")),
        F.struct(F.col("_next").alias("at"), (-F.col("share")).alias("change"), F.lit(0.0).alias("missing")),
    )
    changes = shares.select("column", "value", F.inline(entries)).where("at is not null").groupBy("at", "column", "value")
    changes = changes.agg(F.sum("change").alias("change"), F.sum("missing").alias("missing"))
    moved = changes.groupBy(F.col("at").alias("_period"), "column")
    moved = moved.agg((F.sum(F.abs("change")) / 2).alias("distance"), F.sum("missing").alias("missing_share"))
    return moved.join(periods, "_period").select(
        F.col("_period").alias(name), "column", "rows", "missing_share", F.when(~F.col("_first"), F.col("distance")).alias("distance")
    )
