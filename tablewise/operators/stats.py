"""Pairwise statistics, contingency tables, frequent values and summaries.

All results are lazy DataFrames computed by one aggregate over the input, so
the work is spread over the executors and only a handful of numbers reach
the final task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewise.functions.columns import col, resolve_columns
from tablewise.functions.text import parse_decimal
from tablewise.operators.reshape import long_values


def _pair(df: DataFrame, a: str, b: str, nulls: str) -> tuple[Column, Column]:
    x, y = col(a).cast("double"), col(b).cast("double")
    if nulls == "zero":
        return F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    if nulls == "pairwise":
        return x, y
    raise ValueError("nulls must be 'zero' or 'pairwise'")


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL when there are fewer than two such rows or either side is constant,
    where Spark's ``corr`` would divide by zero; NaN when a NaN is present.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def covariance(df: DataFrame, a: str, b: str, nulls: str = "zero") -> DataFrame:
    """Sample covariance of two columns, one row ``covariance``.

    ``nulls="zero"`` reads a NULL as 0 and skips no row (the meaning of
    ``df.stat.cov``); ``"pairwise"`` skips rows where either side is NULL.
    """
    x, y = _pair(df, a, b, nulls)
    return df.agg(F.covar_samp(x, y).alias("covariance"))


def correlation(df: DataFrame, a: str, b: str, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of two columns, one row ``correlation`` (see :func:`covariance`)."""
    x, y = _pair(df, a, b, nulls)
    return df.agg(pearson(x, y).alias("correlation"))


def crosstab(df: DataFrame, row: str, column: str, values: Sequence | None = None) -> DataFrame:
    """Contingency table: one row per value of ``row``, one bigint column per value of ``column``.

    The first column is ``<row>_<column>`` holding the row value as text, NULL
    shown as ``null``; the cell columns are named by the value (NULL as
    ``null``, with underscores added where the text ``null`` occurs too) in name
    order, and absent pairs hold 0.  The distinct values of ``column`` become the
    output schema, so they are fetched first unless ``values`` is given.  For a
    column of many values use :func:`crosstab_long`, which fetches nothing.
    """
    if values is None:
        values = [r[0] for r in df.select(col(column)).distinct().collect()]
    missing = "null"
    while missing in {str(v) for v in values if v is not None}:
        missing += "_"
    named = sorted(((missing if v is None else str(v), v) for v in values), key=lambda p: p[0])
    cells = [F.count_if(col(column).eqNullSafe(F.lit(v))).alias(name) for name, v in named]
    label = F.coalesce(F.col("_row").cast("string"), F.lit("null")).alias(f"{row}_{column}")
    counted = df.groupBy(col(row).alias("_row")).agg(*cells)
    return counted.select(label, *[col(name) for name, _ in named])


def crosstab_long(df: DataFrame, columns: Sequence[str], by: str, names: tuple[str, str] = ("column", "value")) -> DataFrame:
    """Contingency tables of several columns against ``by``, one row per cell.

    Returns the column's name, its value as text, the value of ``by`` and ``count``.
    Each value of a column is paired with each value of ``by``, a pair without rows
    having count 0.  NULL is a value and stays NULL.  One scan; no value reaches the driver.
    """
    name, value = names
    one = F.struct(F.lit(1).alias("_"), col(by).alias("by"))
    pairs = df.select(
        one.alias("_by"),
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), col(c).cast("string").alias(value)) for c in columns])),
    )
    counts = pairs.groupBy(name, value, "_by").agg(F.count(F.lit(1)).alias("count"))
    # Per column, the counts of each value by label, filled up with the labels the column lacks.
    labels = counts.groupBy(name).agg(F.collect_set("_by").alias("_labels"))
    rows = counts.groupBy(name, value).agg(F.collect_list(F.struct("_by", "count")).alias("_cells"))
    filled = rows.join(labels, name).select(name, value, "_cells", F.explode("_labels").alias("_by"))
    own = F.filter("_cells", lambda cell: cell["_by"] == F.col("_by"))
    return filled.select(name, value, F.col("_by.by").alias(by), F.coalesce(F.get(own, F.lit(0))["count"], F.lit(0)).alias("count"))


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Exact frequent values of each column separately.

    A value is frequent when its row count is strictly greater than
    ``support`` times the number of rows.  Column names are matched without
    regard to case and reported as given; values are compared as text, NULL
    being a value of its own.  One row per (column, value): column, value, count.
    """
    stored = resolve_columns(df, columns)
    rows = df.select(F.count(F.lit(1))).scalar()
    pairs = long_values(df, stored, "string", names=list(columns))
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") > F.lit(Decimal(str(support))) * rows)


def frequent_items_approx(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """One-pass candidate frequent items (Karp-Schenker-Papadimitriou), as text arrays.

    Every value above the support is present; false positives are allowed.
    """
    stored = resolve_columns(df, columns)
    raw = df.stat.freqItems(stored, support)
    return raw.select(
        *[F.col(f"`{s}_freqItems`").cast("array<string>").alias(f"{c}_freqItems") for s, c in zip(stored, columns)]
    )


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], rel_error: float) -> DataFrame:
    """Quantiles within ``rel_error * n`` in rank (Greenwald-Khanna), one row per probability.

    NULL and NaN are skipped; no rows give NULL values.
    """
    v = col(column)
    accuracy = max(1, math.ceil(1.0 / rel_error)) if rel_error > 0 else 1_000_000
    usable = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    sketch = usable.agg(F.percentile_approx(v, list(probs), accuracy).alias("q"))
    structs = [
        F.struct(F.lit(float(p)).alias("probability"), F.col("q")[i].cast("double").alias("value"))
        for i, p in enumerate(probs)
    ]
    return sketch.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None, chunk: int = 8) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric and text columns, one row each.

    count is the non-NULL values.  mean and stddev are over values readable as
    a decimal number: the numbers themselves, or text that is wholly a number
    with blanks around allowed (NULL when there are none; stddev NULL below
    two values; NaN in a numeric column makes them NaN).  Numeric columns
    report min_value and max_value (NaN above every number), text columns
    min_text and max_text in code-point order.  Other types are left out.

    Columns are summarised ``chunk`` at a time, each chunk one aggregate that
    reads only its own columns from a columnar source; a single aggregate of
    hundreds of expressions would fall out of code generation.
    """
    names = list(columns) if columns is not None else df.columns
    names = [n for n in names if isinstance(df.schema[n].dataType, (NumericType, StringType))]
    if not names:
        return df.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    parts = [_describe(df, names[i : i + chunk]) for i in range(0, len(names), chunk)]
    return reduce(DataFrame.unionByName, parts)


SUMMARY_SCHEMA = (
    "column string, count bigint, mean double, stddev double, "
    "min_value double, max_value double, min_text string, max_text string"
)


def _describe(df: DataFrame, names: list[str]) -> DataFrame:
    """The summary of some numeric and text columns, by one aggregate."""
    aggs, specs = [], []
    for i, name in enumerate(names):
        dtype = df.schema[name].dataType
        c = col(name)
        if isinstance(dtype, NumericType):
            number, is_text = c.cast("double"), False
        else:
            number, is_text = parse_decimal(c), True
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(number).alias(f"m{i}"),
            F.stddev_samp(number).alias(f"s{i}"),
            F.min(c if is_text else number).alias(f"lo{i}"),
            F.max(c if is_text else number).alias(f"hi{i}"),
        ]
        specs.append((i, name, is_text))
    wide = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    structs = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            (null_d if is_text else F.col(f"lo{i}")).alias("min_value"),
            (null_d if is_text else F.col(f"hi{i}")).alias("max_value"),
            (F.col(f"lo{i}") if is_text else null_s).alias("min_text"),
            (F.col(f"hi{i}") if is_text else null_s).alias("max_text"),
        )
        for i, name, is_text in specs
    ]
    return wide.select(F.inline(F.array(*structs)))
