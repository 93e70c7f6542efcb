"""Whole-table audits: missing values, schema, approximate distinct counts.

Each audit is one aggregate over the table (a single scan), however many
columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tablewise.functions.columns import col
from tablewise.functions.missing import is_missing


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None, nan_text: bool = True) -> DataFrame:
    """One row, one bigint column per column under the same name: rows where it is missing.

    See :func:`tablewise.functions.is_missing` for what counts as missing.
    """
    names = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(is_missing(df, n, nan_text)).alias(n) for n in names])


SCHEMA_REPORT = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark short type name and nullability of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL values of every column (HyperLogLog++), one row per column.

    One pass.  Each value is reduced to a 64-bit hash inside the scan and the
    rows are grouped by column name, so every column keeps one compact
    sketch; a single row of many sketches would flatten thousands of buffer
    fields and lose code generation.  ``rsd`` is the relative standard
    deviation of each estimate (2% keeps a 10% error bound at five sigma).
    """
    hashed = long_values_hashed(df)
    return hashed.groupBy("column").agg(F.approx_count_distinct("hash", rsd).alias("approx_distinct"))


def long_values_hashed(df: DataFrame) -> DataFrame:
    """(column, 64-bit hash of the value) per cell; NULL cells hash to NULL."""
    pairs = [
        F.struct(F.lit(n).alias("column"), F.when(col(n).isNotNull(), F.xxhash64(col(n))).alias("hash"))
        for n in df.columns
    ]
    return df.select(F.inline(F.array(*pairs)))
