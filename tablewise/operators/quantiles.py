"""Exact, non-interpolated quantiles that scale to high-cardinality columns.

Spark's ``percentile_disc`` keeps every distinct value of a group in one
task's memory.  This operator instead:

1. counts rows per distinct (group, value) -- a shuffle with map-side
   combining, so a hot value or a hot group collapses before it moves;
2. cuts each group's distinct values into ordered buckets at approximate
   quantiles of those values (a Greenwald-Khanna sketch per group);
3. sums the counts per (group, bucket), a table of groups x buckets rows,
   and turns it into each bucket's starting rank with a small window;
4. ranks values inside each (group, bucket) with a window, so one window
   partition holds only about 1/buckets of a group's distinct values;
5. keeps, for each probability p, the value whose cumulative count first
   reaches rank ceil(p * n), computed in exact decimal arithmetic.

NaN sorts above every number, as in Spark's ordering, so it lands in the
last bucket and ranks last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import col


# Tasks over which the values of one group are spread.
SALTS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group like any other)."""
    if not keys:
        raise ValueError("keys required")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def count_below(edges: Column, v: Column, steps: int) -> Column:
    """How many elements of the sorted array ``edges`` are below ``v``: a binary search of ``steps`` halvings.

    ``steps`` must be at least log2 of the array size.  NaN is above every
    number, so every edge is below it.
    """
    start = F.struct(F.lit(0).alias("lo"), F.coalesce(F.size(edges), F.lit(0)).alias("hi"))

    def halve(acc: Column, _: Column) -> Column:
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        right = F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        left = F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        step = F.when(F.element_at(edges, mid + 1) < v, right).otherwise(left)
        return F.when(acc["lo"] < acc["hi"], step).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["lo"]


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    buckets: int = 1024,
) -> DataFrame:
    """Per group, the value at rank ceil(p * n) of the sorted non-NULL values, for each p.

    Returns the ``by`` columns and one column per probability (named by
    ``names``, default ``q0, q1, ...``).  Without ``by`` the result is exactly
    one row, holding NULLs when there are no values.  Ranks are 1-based and
    values are never interpolated.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = col(value)
    values = df.select(*[col(k) for k in by], v.alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))

    # Bucket edges: approximate quantiles of each group's distinct values.  They
    # only balance the buckets, so a rank error of half a bucket is plenty.
    cuts = [i / buckets for i in range(1, buckets)]
    finite = counts.where(~F.isnan(F.col("_v").cast("double")))
    edges_agg = F.percentile_approx("_v", cuts, 2 * buckets).alias("_edges")
    steps = max(1, math.ceil(math.log2(buckets)))

    if by:
        # A group may hold most of the values: each copy of its edges serves the values of one salt.
        edges = finite.groupBy(*by).agg(edges_agg).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = counts.withColumn("_salt", F.pmod(F.xxhash64("_v"), F.lit(SALTS)).cast("int"))
        with_edges = null_safe_join(salted, edges, [*by, "_salt"], "left")
    else:
        with_edges = counts.withColumn("_edges", finite.agg(edges_agg).scalar())
    bucket = count_below(F.col("_edges"), F.col("_v"), steps)
    # Dealt out by bucket once, for the sums and the ranks, so that each value looks up its bucket once.
    bucketed = with_edges.withColumn("_b", bucket).select(*by, "_v", "_c", "_b").repartition(*[col(k) for k in by], "_b")

    # Starting rank of each bucket and the group size, on the small bucket table.
    per_bucket = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"), F.max("_v").alias("_last"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_last").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
        F.sum("_bc").over(group).alias("_n"),
    )

    ranked = null_safe_join(bucketed, per_bucket, [*by, "_b"])
    local = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_cum", F.col("_off") + F.sum("_c").over(local))

    targets = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.ceil(F.lit(Decimal(str(p))) * F.col("_n")).alias("k"))
            for i, p in enumerate(probs)
        ]
    )
    hits = F.filter(targets, lambda t: (t["k"] > F.col("_cum") - F.col("_c")) & (t["k"] <= F.col("_cum")))
    found = ranked.select(*by, "_v", F.explode(hits).alias("_t"))
    picks = [F.max(F.when(F.col("_t.i") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)]
    return found.groupBy(*by).agg(*picks) if by else found.agg(*picks)
