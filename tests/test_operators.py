"""Operators against brute-force answers computed here in Python, on rows built here (odd rows included)."""

import math
import random
import re

from pyspark.sql import functions as F

from tablewise.operators.binning import histogram
from tablewise.operators.dedupe import first_of_repeats, latest_per_key
from tablewise.operators.quantiles import exact_quantiles
from tablewise.operators.sampling import keyed_split
from tablewise.operators.stats import (
    approx_quantiles,
    correlation,
    covariance,
    crosstab,
    crosstab_long,
    describe_columns,
    frequent_items_approx,
    frequent_values,
)


def brute_rank_value(values, p):
    xs = sorted(values, key=lambda v: (math.isnan(v), v))
    return xs[math.ceil(p * len(xs)) - 1] if xs else None


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = 3000 if g == "hot" else rng.randint(1, 60)
        for _ in range(n):
            v = rng.choice([rng.randint(0, 20) * 1.0, rng.random() * 1e6, float("nan"), None])
            rows.append((g, v))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"], buckets=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        for i, p in enumerate(probs):
            want, have = brute_rank_value(vs, p), got[g][f"q{i}"]
            assert (math.isnan(want) and math.isnan(have)) or want == have, (g, p, want, have)


def test_exact_quantiles_global_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75, 0.9]).collect()
    assert [tuple(r) for r in row] == [(1.0, 2.0, 3.0, 10.0)]
    empty = exact_quantiles(df.where("v > 100"), "v", [0.5]).collect()
    assert [tuple(r) for r in empty] == [(None,)]


def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    xs = sorted(vals)
    for r in approx_quantiles(df, "v", [0.25, 0.5, 0.75, 0.9], 0.05).collect():
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks and min(abs(k - r["probability"] * len(xs)) for k in ranks) <= 0.05 * len(xs)


def test_covariance_and_correlation_null_modes(spark):
    df = spark.createDataFrame([(1, 2), (2, 5), (3, 5), (None, 9), (7, None)], "a int, b int")
    assert math.isclose(covariance(df, "a", "b").collect()[0][0], -6.9)
    assert math.isclose(covariance(df, "a", "b", nulls="pairwise").collect()[0][0], 1.5)
    assert math.isclose(correlation(df, "a", "b").collect()[0][0], -0.746612, abs_tol=1e-6)
    assert math.isclose(correlation(df, "a", "b", nulls="pairwise").collect()[0][0], 0.866025, abs_tol=1e-6)
    const = spark.createDataFrame([(1, 4), (2, 4), (3, 4)], "a int, b int")
    assert correlation(const, "a", "b").collect()[0][0] is None


def test_crosstab_labels_nulls_and_zeros(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "B"), (None, "A"), ("y", None), ("x", "A")], "r string, c string")
    out = crosstab(df, "r", "c")
    assert out.columns == ["r_c", "A", "B", "null"]
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got == {"x": (2, 1, 0), "null": (1, 0, 0), "y": (0, 0, 1)}


def test_frequent_values_exact_and_approx(spark):
    rows = [("a", "x")] * 5 + [("b", "x")] * 3 + [(None, "y")] * 4
    df = spark.createDataFrame(rows, "Purpose string, g string")
    got = {(r["column"], r["value"]): r["count"] for r in frequent_values(df, ["purpose", "g"], 0.3).collect()}
    assert got == {("purpose", "a"): 5, ("purpose", None): 4, ("g", "x"): 8, ("g", "y"): 4}
    approx = frequent_items_approx(df, ["purpose", "g"], 0.3).collect()[0]
    assert "a" in approx["purpose_freqItems"] and "x" in approx["g_freqItems"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, "a"), (10.0, "b"), (5.0, "a"), (None, "a"), (float("nan"), "b")], "v double, s string")
    got = {(r["series"], r["bin"]): r["count"] for r in histogram(df, "v", 2, series=F.col("s")).collect()}
    assert got == {("a", 1): 1, ("a", 2): 1, ("b", 2): 1, ("all", 1): 1, ("all", 2): 2}
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r["bin"], r["count"]) for r in histogram(same, "v", 5).collect()] == [(1, 2)]


def test_keyed_split_is_by_key_and_stable(spark):
    # Made-up customer keys for the test.
    keys = [f"{i:04d}-KEY" for i in range(4000)]
    df = spark.createDataFrame([(k,) for k in keys + keys[:500]], "k string")
    a = {tuple(r) for r in keyed_split(df.repartition(7), "k", 0.7, 24).collect()}
    b = {tuple(r) for r in keyed_split(df.repartition(2), "k", 0.7, 24).collect()}
    assert a == b
    parts = dict(a)
    assert len(parts) == 4000
    share = sum(1 for p in parts.values() if p == "train") / len(parts)
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / len(parts))


def test_first_of_repeats_and_latest_per_key(spark):
    nan = float("nan")
    rows = [
        (1, nan, None, "f2", 2), (1, nan, None, "f1", 2), (1, nan, None, "f3", 1),
        (1, 2.0, "x", "f4", 5), (2, 1.0, "y", "f1", 1),
    ]
    df = spark.createDataFrame(rows, "id int, v double, s string, src string, t int")
    kept = {(r["id"], r["src"], r["t"]) for r in first_of_repeats(df, ["src", "t"], ["t", "src"]).collect()}
    assert kept == {(1, "f3", 1), (1, "f4", 5), (2, "f1", 1)}
    latest = {r["id"]: (r["src"], r["t"]) for r in latest_per_key(df, ["id"], ["t", "src"]).collect()}
    assert latest == {1: ("f4", 5), 2: ("f1", 1)}


def test_first_of_repeats_sends_each_column_once_and_keeps_missing_values_apart(spark):
    rows = [
        ("x", 1, None, "b", None, 0), ("x", 1, None, "a", None, 0), ("x", 1, None, "a", 3, 9), ("x", 1, None, "a", 3, 7),
        (None, 1, "x", "a", 1, 0), (None, None, None, "b", 2, 0), (None, None, None, "b", 2, 0),
    ]
    df = spark.createDataFrame(rows, "s string, n int, u string, src string, t int, more int")
    found = first_of_repeats(df, ["src", "t", "more"], ["t", "src"])
    assert found.columns == df.columns
    # A missing landing time comes first; ties in the order go by the other ignored columns.
    assert {tuple(r) for r in found.collect()} == {("x", 1, None, "a", None, 0), (None, 1, "x", "a", 1, 0), (None, None, None, "b", 2, 0)}
    assert found.count() == 3
    late = first_of_repeats(df.where("t = 3"), ["src", "t", "more"], ["t", "src"])
    assert [r["more"] for r in late.collect()] == [7]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    [picked] = re.findall(r"min\((?:named_)?struct\((.*?)\)\)", plan)
    assert picked.count("src#") == picked.count("t#") == 1


def test_fill_with_mean(spark):
    from tablewise.operators.impute import fill_with_mean

    df = spark.createDataFrame([(10,), (None,), (20,)], "v int")
    assert [r[0] for r in fill_with_mean(df, "v").collect()] == [10.0, 15.0, 20.0]
    kept = fill_with_mean(df, "v", mean_column="m")
    assert kept.columns == ["v", "m"] and {r["m"] for r in kept.collect()} == {15.0}
    empty = spark.createDataFrame([(None,), (None,)], "v int")
    assert [r[0] for r in fill_with_mean(empty, "v").collect()] == [None, None]


def test_crosstab_long_matches_counting(spark):
    rows = [("a", "x", "yes"), ("a", None, "no"), ("null", "y", None), (None, "x", "yes"), (None, "x", "yes")]
    df = spark.createDataFrame(rows, "p string, q string, label string")
    got = {(r.column, r.value, r.label): r["count"] for r in crosstab_long(df, ["p", "q"], "label").collect()}
    expected = {
        (name, value, label): sum(r[at] == value and r[2] == label for r in rows)
        for at, name in enumerate("pq")
        for value in {r[at] for r in rows}
        for label in {r[2] for r in rows}
    }
    assert got == expected


def test_crosstab_tells_null_from_the_text(spark):
    out = crosstab(spark.createDataFrame([("a", None), ("a", "null"), (None, "null")], "r string, c string"), "r", "c")
    assert sorted(tuple(r) for r in out.select("r_c", "null", "null_").collect()) == [("a", 1, 1), ("null", 1, 0)]


def test_describe_leaves_out_other_types(spark):
    days = spark.sql("SELECT current_date() AS d0, " + ", ".join(f"current_date() AS d{i}" for i in range(1, 10)) + ", 5 AS n")
    assert [(r.column, r["count"], r["mean"]) for r in describe_columns(days).collect()] == [("n", 1, 5.0)]
    assert describe_columns(days.drop("n")).count() == 0


def test_quantiles_look_up_the_bucket_of_a_value_once(spark):
    from tablewise.operators.quantiles import exact_quantiles

    values = spark.range(1000).selectExpr("id % 2 AS g", "double(id) AS v")
    found = exact_quantiles(values, "v", [0.5], by=["g"])
    assert sorted(map(tuple, found.collect())) == [(0, 498.0), (1, 499.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert any("ReusedExchange" in line and "_b#" in line for line in plan.splitlines())
