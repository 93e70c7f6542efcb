"""A table profile that grows with the table: what each part adds is kept as small mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewise.functions.columns import col
from tablewise.functions.missing import is_missing

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
#: Size of the distinct-count sketch (standard error about 1.6%) and of the quantile sketch (rank error about 1%).
DISTINCT_BITS, RANK_SIZE = 12, 400


def profile_parts(df: DataFrame, part: str) -> DataFrame:
    """What the rows of each value of the column ``part`` add to the profile of every column of ``df``.

    Returns ``part, column, rows, missing, distinct_sketch, min, max, sum, rank_sketch``.  The
    table is read once in long form, so a row costs one entry a column, and sketches are
    combined before the shuffle.  A missing value is NULL or NaN.
    """
    def entry(field):
        missing = is_missing(df, field.name, nan_text=False)
        number = F.when(~missing, col(field.name).cast("double")) if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        return F.struct(F.lit(field.name).alias("column"), missing.alias("is_missing"), F.xxhash64(col(field.name)).alias("hash"), number.alias("number"))

    long = df.select(col(part).alias("part"), F.inline(F.array(*[entry(f) for f in df.schema])))
    return long.groupBy("part", "column").agg(
        F.count("*").alias("rows"),
        F.count_if("is_missing").alias("missing"),
        F.hll_sketch_agg(F.when(~F.col("is_missing"), F.col("hash")), DISTINCT_BITS).alias("distinct_sketch"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.sum("number").alias("sum"),
        F.kll_sketch_agg_double("number", RANK_SIZE).alias("rank_sketch"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """The profile of all rows behind ``parts``: one row per column they name, from the sketches alone.

    Columns: ``column, rows, missing, distinct, min, max, mean, p25, p50, p75, p90``; those
    from ``min`` on are NULL unless the column is numeric and has a value.
    """
    merged = parts.groupBy("column").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("sum").alias("sum"),
        F.kll_merge_agg_double("rank_sketch").alias("ranks"),
    )
    some = F.col("min").isNotNull()
    quantile = lambda share: F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(share)))
    return merged.select(
        "column", "rows", "missing", "distinct", "min", "max",
        (F.col("sum") / (F.col("rows") - F.col("missing"))).alias("mean"),
        *[quantile(share).alias(name) for name, share in QUANTILES.items()],
    )
