"""Table profiling: the sections of a data-profile report, each one lazy DataFrame.

Sections follow the usual single-column and multi-column profiling tasks
(Abedjan, Golab and Naumann, "Profiling relational data: a survey", VLDB
Journal 2015): overview, per-column types and counts, numeric summaries,
top values, histograms, correlations and warnings.

Every section reshapes the table to long form inside the scan (one row per
cell of the columns it needs) and aggregates by column name with map-side
combining, so the work grows with the data but the number of scans does not
grow with the number of columns.  Missing means NULL, or NaN in a float or
double column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewise.functions.columns import col
from tablewise.functions.missing import is_missing
from tablewise.operators.binning import bin_bounds, equal_width_bin
from tablewise.operators.quantiles import exact_quantiles
from tablewise.session import saved

INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
FLOAT_TYPES = (FloatType, DoubleType)
DATE_TYPES = (DateType, TimestampType, TimestampNTZType)

# Percentiles of the numeric section.
NUMERIC_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)
NUMERIC_PERCENTILE_NAMES = ("p05", "p25", "p50", "p75", "p95")

# Warning thresholds of profile_warnings.
DEFAULT_THRESHOLDS = {
    "missing_share": 0.2,  # often missing: more than this share of rows
    "zeros_share": 0.5,  # mostly zero: more than this share of the values
    "abs_skewness": 2.0,  # skewed: |skewness| above this
    "distinct_values": 50,  # high cardinality: categorical with more distinct values
    "abs_correlation": 0.9,  # highly correlated: |Pearson r| above this
}


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES)]


def _present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name, nan_text=False)


def numeric_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form (column, value double) of the numeric cells that are present."""
    names = list(columns) if columns is not None else numeric_columns(df)
    pairs = [
        F.struct(F.lit(n).alias("column"), F.when(_present(df, n), col(n).cast("double")).alias("value")) for n in names
    ]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def text_values(df: DataFrame) -> DataFrame:
    """Long form (column, value as text) of every present cell, in Spark's default text form."""
    pairs = [F.struct(F.lit(n).alias("column"), F.when(_present(df, n), col(n).cast("string")).alias("value")) for n in df.columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of different present values per column, as (name, distinct).

    Whole numbers and instants are compared as integers and fractions as doubles, so neither
    rounding nor the session's time zone makes two values one; all else is compared as text.
    """
    forms: dict[str, list[Column]] = {"bigint": [], "double": [], "string": []}
    for field in df.schema:
        value, kind = col(field.name), "string"
        if isinstance(field.dataType, TimestampType):
            value, kind = F.unix_micros(value), "bigint"
        elif isinstance(field.dataType, DateType):
            value, kind = F.unix_date(value), "bigint"
        elif isinstance(field.dataType, INTEGER_TYPES):
            kind = "bigint"
        elif isinstance(field.dataType, FLOAT_TYPES):
            kind = "double"
        forms[kind].append(F.struct(F.lit(field.name).alias("name"), F.when(_present(df, field.name), value.cast(kind)).alias("value")))
    counted = [
        df.select(F.inline(F.array(*cells))).where("value is not null").distinct().groupBy("name").agg(F.count("*").alias("distinct"))
        for cells in forms.values()
        if cells
    ]
    return reduce(DataFrame.unionByName, counted)


def _one_row_to_rows(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def _row_key(df: DataFrame) -> list[Column]:
    """Columns that are equal for equal rows only, and much shorter than the rows.

    They are 128 bits of hash, so among ten billion different rows the chance that any two
    share a key is about one in 10**19.  A hash passes over NULLs, hence each value is hashed with
    whether it is there.  Nested and collated columns stay whole, as their equality is not
    that of their hashes.
    """
    plain = (BooleanType, BinaryType, DecimalType, *INTEGER_TYPES, *FLOAT_TYPES, *DATE_TYPES)
    hashed = [f.name for f in df.schema if isinstance(f.dataType, plain) or f.dataType == StringType()]
    cells = [cell for n in hashed for cell in (col(n).isNull(), col(n))]
    # The number comes first, so that two rows which share one hash do not share the other.
    hashes = [F.xxhash64(F.lit(i), *cells).alias(f"_hash{i}") for i in range(2)]
    return [*hashes, *[col(n) for n in df.columns if n not in hashed]]


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells, and duplicate rows (rows minus distinct rows).

    One scan; of each row, only a short key and its number of missing cells are shuffled.
    """
    missing = reduce(lambda a, b: a + b, [is_missing(df, n, nan_text=False).cast("long") for n in df.columns])
    keyed = df.select(missing.alias("_missing"), *_row_key(df))
    different = keyed.groupBy(*[col(n) for n in keyed.columns[1:]]).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_missing").alias("_cells"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return different.agg(
        total("_rows").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        total("_cells").alias("missing_cells"),
        (total("_rows") - F.count(F.lit(1))).alias("duplicate_rows"),
    )


def _kind(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType
    if isinstance(dtype, INTEGER_TYPES + FLOAT_TYPES):
        return "numeric"
    if isinstance(dtype, DATE_TYPES):
        return "date"
    return "categorical"


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: name, type, missing count, exact distinct present values, and kind.

    kind is ``constant`` (0 or 1 distinct), else ``unique`` (every present
    value distinct), else ``numeric``, ``date`` or ``categorical`` by type.
    """
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, n, nan_text=False)).alias(f"m{i}") for i, n in enumerate(df.columns)],
    )
    base = _one_row_to_rows(
        wide,
        [
            F.struct(
                F.lit(n).alias("name"),
                F.lit(df.schema[n].dataType.simpleString()).alias("type"),
                F.col(f"m{i}").alias("missing"),
                (F.col("_rows") - F.col(f"m{i}")).alias("_present"),
                F.lit(_kind(df, n)).alias("_kind"),
                F.lit(i).alias("_pos"),
            )
            for i, n in enumerate(df.columns)
        ],
    )
    distinct = distinct_counts(df)
    joined = base.join(F.broadcast(distinct), "name", "left").withColumn(
        "distinct", F.coalesce(F.col("distinct"), F.lit(0).cast("long"))
    )
    kind = (
        F.when(F.col("distinct") <= 1, F.lit("constant"))
        .when(F.col("distinct") == F.col("_present"), F.lit("unique"))
        .otherwise(F.col("_kind"))
    )
    return joined.select("name", "type", "missing", "distinct", kind.alias("kind"))


def profile_numeric(df: DataFrame) -> DataFrame:
    """Per numeric column: n, mean, stddev, min, max, sum, zeros, percentiles by rank, iqr, skewness, kurtosis.

    Over present values (NULL and NaN skipped).  Percentiles are the value at
    rank ceil(p * n), never interpolated; skewness and kurtosis are the
    population forms, kurtosis as excess over 3, NULL when the variance is 0.
    """
    values = numeric_values(df)
    v = F.col("value")
    moments = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v).alias("sum"),
        F.count_if(v == 0).alias("zeros"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("kurtosis"),
    )
    pct = exact_quantiles(values, "value", NUMERIC_PROBABILITIES, by=["column"], names=list(NUMERIC_PERCENTILE_NAMES))
    names = df.sparkSession.createDataFrame([(n,) for n in numeric_columns(df)], "column string")
    joined = names.join(moments, "column", "left").join(pct, "column", "left").fillna(0, ["n", "zeros"])
    return joined.select(
        "column", "n", "mean", "stddev", "min", "max", "sum", "zeros", *NUMERIC_PERCENTILE_NAMES,
        (F.col("p75") - F.col("p25")).alias("iqr"), "skewness", "kurtosis",
    )


def profile_top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """Each column's ``k`` commonest present values as text, ties by text; with count and share of all rows.

    The rank filter is planned with a per-partition group limit ahead of the
    shuffle, so a column with millions of distinct values sends only its
    local top ``k`` rows per partition.
    """
    rows = df.agg(F.count(F.lit(1))).scalar()
    counts = text_values(df).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "column", F.col("rank").cast("int").alias("rank"), "value", "count", (F.col("count") / rows).alias("share")
    )


def profile_histograms(df: DataFrame, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per numeric column over its minimum to maximum present value.

    The per-column bounds table has one row per column, so broadcasting it is
    bounded by the schema width, not the data.
    """
    values = numeric_values(df)
    bounds = values.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    binned = values.join(F.broadcast(bounds), "column").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins)
    )
    counted = binned.groupBy("column", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    lower, upper = bin_bounds(F.col("bin"), F.col("_lo"), F.col("_hi"), bins)
    return counted.select("column", "bin", lower.alias("lower"), upper.alias("upper"), "count")


PAIR_MOMENTS_SCHEMA = "column_a string, column_b string, n bigint, mx double, my double, cxx double, cyy double, cxy double"


def _pair_moments(names: list[str]):
    """Per task and pair of columns: the count, means and centred moments of the rows where both are present.

    Each batch is centred on its own means and merged into the task's moments, so
    neither a large offset nor an extreme value elsewhere costs precision.  A side
    that is constant has a moment of exactly 0.
    """
    import numpy as np
    import pandas as pd

    upper = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]

    def run(batches):
        total = np.zeros((len(upper), 6))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            for at, (i, j) in enumerate(upper):
                both = present[:, i] & present[:, j]
                m = int(both.sum())
                if not m:
                    continue
                own = x[both][:, [i, j]]
                # The mean of equal values can be off by a rounding; their first value is exact.
                mean = own[0] + (own - own[0]).mean(axis=0)
                a, b = (own - mean).T
                n, mx, my, cxx, cyy, cxy = total[at]
                dx, dy = (mean - (mx, my)) if n else (0.0, 0.0)
                share, part = m / (n + m), n * m / (n + m)
                total[at] = (
                    n + m,
                    (mx if n else mean[0]) + dx * share,
                    (my if n else mean[1]) + dy * share,
                    cxx + a @ a + dx * dx * part,
                    cyy + b @ b + dy * dy * part,
                    cxy + a @ b + dx * dy * part,
                )
        rows = [(names[i], names[j], int(t[0]), *t[1:]) for (i, j), t in zip(upper, total) if t[0]]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAIR_MOMENTS_SCHEMA.split(", ")])

    return run


def profile_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over rows where both are present.

    Pairs are (column_a, column_b) with column_a first in table order; ``n``
    counts the rows used.  NULL when n < 2 or either side is constant over
    those rows.  Each task turns its rows into centred moments per pair; Spark
    merges one row per task and pair, so the cost is one scan however many
    pairs there are.
    """
    names = numeric_columns(df)
    if len(names) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, correlation double")
    values = df.select(*[F.when(_present(df, n), col(n).cast("double")).alias(n) for n in names])
    partial = values.mapInPandas(_pair_moments(names), PAIR_MOMENTS_SCHEMA)
    pair = Window.partitionBy("column_a", "column_b")
    # Distances from one task's mean keep their digits where the means are large.
    dx, dy = F.col("mx") - F.first("mx").over(pair), F.col("my") - F.first("my").over(pair)
    moved = partial.withColumns({"dx": dx, "dy": dy})
    sums = moved.groupBy("column_a", "column_b").agg(
        F.sum("n").alias("n"),
        *[F.sum(c).alias(c) for c in ("cxx", "cyy", "cxy")],
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("dx", "dy")],
        F.sum(F.col("n") * F.col("dx") * F.col("dx")).alias("dxx"),
        F.sum(F.col("n") * F.col("dy") * F.col("dy")).alias("dyy"),
        F.sum(F.col("n") * F.col("dx") * F.col("dy")).alias("dxy"),
    )
    cov = F.col("cxy") + F.col("dxy") - F.col("dx") * F.col("dy") / F.col("n")
    var_x = F.col("cxx") + F.col("dxx") - F.col("dx") * F.col("dx") / F.col("n")
    var_y = F.col("cyy") + F.col("dyy") - F.col("dy") * F.col("dy") / F.col("n")
    r = F.when((F.col("n") >= 2) & (var_x > 0) & (var_y > 0), cov / (F.sqrt(var_x) * F.sqrt(var_y)))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    all_pairs = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    return F.broadcast(all_pairs).join(sums.select("column_a", "column_b", "n", r.alias("correlation")), ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "correlation"
    )


def profile_warnings(
    columns: DataFrame,
    numeric: DataFrame,
    correlations: DataFrame,
    rows: Column,
    thresholds: dict | None = None,
) -> DataFrame:
    """Flags from the other sections: column, warning, value, detail.

    Warnings: ``constant``, ``often_missing``, ``mostly_zero``, ``skewed``,
    ``high_cardinality`` (categorical only) and ``highly_correlated`` (one
    row per column of the pair, naming the other).
    """
    t = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    null_text = F.lit(None).cast("string")

    def flag(cond: Column, column: str, name: str, value: Column, detail: Column = null_text) -> Column:
        fields = {"column": F.col(column), "warning": F.lit(name), "value": value.cast("double"), "detail": detail}
        return F.when(cond, F.struct(*[v.alias(k) for k, v in fields.items()]))

    def flags(frame: DataFrame, *found: Column) -> DataFrame:
        """One row per warning, from a single pass over the section."""
        return frame.select(F.inline(F.array_compact(F.array(*found))))

    share_missing, share_zero = F.try_divide("missing", "_rows"), F.try_divide("zeros", "n")
    many = (F.col("type") == "string") & (F.col("distinct") > t["distinct_values"])
    strong, r = F.abs(F.col("correlation")) > t["abs_correlation"], F.col("correlation")
    parts = [
        flags(
            columns.withColumn("_rows", rows),
            flag(F.col("kind") == "constant", "name", "constant", F.col("distinct")),
            flag(share_missing > t["missing_share"], "name", "often_missing", share_missing),
            flag(many, "name", "high_cardinality", F.col("distinct")),
        ),
        flags(
            numeric,
            flag(share_zero > t["zeros_share"], "column", "mostly_zero", share_zero),
            flag(F.abs(F.col("skewness")) > t["abs_skewness"], "column", "skewed", F.col("skewness")),
        ),
        flags(
            correlations,
            flag(strong, "column_a", "highly_correlated", r, F.col("column_b")),
            flag(strong, "column_b", "highly_correlated", r, F.col("column_a")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_report(df: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """All sections in one long table: section, column, metric, value (as text).

    The three sections that the warnings also read are computed once, now, and kept in the
    shared folder; they have a row per column or pair of columns.
    """
    rows = df.agg(F.count(F.lit(1))).scalar()
    columns, numeric, correlations = map(saved, (profile_columns(df), profile_numeric(df), profile_correlations(df)))
    sections = {
        "overview": (profile_overview(df), F.lit(None).cast("string")),
        "columns": (columns, F.col("name")),
        "numeric": (numeric, F.col("column")),
        "top_values": (profile_top_values(df), F.concat_ws("#", F.col("column"), F.col("rank").cast("string"))),
        "histograms": (profile_histograms(df), F.concat_ws("#", F.col("column"), F.col("bin").cast("string"))),
        "correlations": (correlations, F.concat_ws("|", F.col("column_a"), F.col("column_b"))),
        "warnings": (
            profile_warnings(columns, numeric, correlations, rows, thresholds),
            F.concat_ws("|", F.col("column"), F.col("warning")),
        ),
    }
    parts = []
    for section, (frame, key) in sections.items():
        metrics = [c for c in frame.columns]
        kv = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
        parts.append(frame.select(F.lit(section).alias("section"), key.alias("column"), F.inline(kv)))
    return reduce(DataFrame.unionByName, parts)
