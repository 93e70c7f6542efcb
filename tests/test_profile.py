"""Profile sections against brute-force answers computed here, on made-up rows built for the test."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewise.operators import profile as P

NAN = float("nan")
ROWS = [
    (1, 2.5, "b", 7.0),
    (2, NAN, "a", 7.0),
    (3, 2.5, "a", 7.0),
    (None, 0.0, None, 7.0),
    (5, -1.0, "c", 7.0),
    (5, 10.0, "a", None),
    (7, 0.0, "b", 7.0),
]
SCHEMA = "n int, x double, s string, k double"


def test_top_values_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["column"], r["rank"]): (r["value"], r["count"], r["share"]) for r in P.profile_top_values(df, k=2).collect()}
    for i, name in enumerate(["n", "x", "s", "k"]):
        present = [v for v in (r[i] for r in ROWS) if v is not None and not (isinstance(v, float) and math.isnan(v))]
        counts = Counter(str(v) for v in present)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        for rank, (value, count) in enumerate(ranked, start=1):
            assert got[(name, rank)] == (value, count, count / len(ROWS)), (name, rank)


def test_numeric_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["column"]: r for r in P.profile_numeric(df).collect()}
    for i, name in [(0, "n"), (1, "x"), (3, "k")]:
        v = np.array([r[i] for r in ROWS if r[i] is not None and not math.isnan(r[i])], dtype=float)
        row = got[name]
        assert row["n"] == len(v) and row["zeros"] == int((v == 0).sum())
        assert math.isclose(row["mean"], v.mean()) and math.isclose(row["sum"], v.sum())
        assert math.isclose(row["stddev"], v.std(ddof=1), abs_tol=1e-12)
        ordered = np.sort(v)
        for p, col in zip(P.NUMERIC_PROBABILITIES, P.NUMERIC_PERCENTILE_NAMES):
            assert row[col] == ordered[math.ceil(p * len(v)) - 1], (name, col)
        m2 = ((v - v.mean()) ** 2).mean()
        if m2 == 0:
            assert row["skewness"] is None and row["kurtosis"] is None
        else:
            assert math.isclose(row["skewness"], ((v - v.mean()) ** 3).mean() / m2**1.5, abs_tol=1e-9)
            assert math.isclose(row["kurtosis"], ((v - v.mean()) ** 4).mean() / m2**2 - 3, abs_tol=1e-9)


def test_columns_and_warnings(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cols = {r["name"]: r for r in P.profile_columns(df).collect()}
    assert (cols["k"]["missing"], cols["k"]["distinct"], cols["k"]["kind"]) == (1, 1, "constant")
    assert (cols["x"]["missing"], cols["x"]["distinct"], cols["x"]["kind"]) == (1, 4, "numeric")
    assert cols["s"]["kind"] == "categorical" and cols["n"]["distinct"] == 5
    rows = df.agg(F.count(F.lit(1))).scalar()
    warnings = P.profile_warnings(P.profile_columns(df), P.profile_numeric(df), P.profile_correlations(df), rows)
    flagged = {(r["column"], r["warning"]) for r in warnings.collect()}
    assert ("k", "constant") in flagged
    overview = P.profile_overview(df).collect()[0]
    assert (overview["rows"], overview["columns"], overview["missing_cells"], overview["duplicate_rows"]) == (7, 4, 4, 0)


def test_duplicate_rows_are_those_that_distinct_removes(spark):
    nan = float("nan")
    rows = [
        # A value in one column or in the next, zeros of either sign, blank and missing text.
        (0.0, 1, None, "a", None, [None, 1]), (-0.0, 1, None, "a", None, [None, 1]), (0.0, None, 1, "a", None, [None, 1]),
        (0.0, 1, None, None, "a", [None, 1]), (0.0, 1, None, "a", None, [1, None]), (0.0, 1, None, "a", "", [None, 1]),
        (nan, None, None, "", None, None), (nan, None, None, "", None, None), (None, None, None, "", None, None),
        (None,) * 6, (None,) * 6, (None,) * 6,
    ]
    df = spark.createDataFrame(rows, "v double, m int, n int, `s.t` string, u string, nested array<int>")
    for part in (df, df.drop("nested"), df.select("nested"), df.select("v"), df.where("false")):
        [got] = P.profile_overview(part).collect()
        assert (got["rows"], got["duplicate_rows"]) == (part.count(), part.count() - part.distinct().count())
    assert P.profile_overview(df).first()["missing_cells"] == 44


def test_the_overview_reads_the_table_once_and_shuffles_no_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plan = P.profile_overview(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 and "Subquery" not in plan
    assert [line for line in plan.splitlines() if "hashpartitioning(_hash0" in line and "_hash1" in line]


def test_churn_report_has_every_section(spark, sf001):
    from tablewise.plans.profiles import profile_churn_report

    sections = {r[0] for r in profile_churn_report(spark, sf001).select("section").distinct().collect()}
    assert sections == {"overview", "columns", "numeric", "top_values", "histograms", "correlations", "warnings"}


def test_correlations_keep_precision_with_offsets_and_extremes(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    x = rng.normal(size=300)
    y = x + rng.normal(size=300) * 0.2
    rows = [(float(a), float(b), float(a + 1e9), 7.5) for a, b in zip(x, y)] + [(-1e12, None, None, 7.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double").repartition(5)
    got = {(r.column_a, r.column_b): r.correlation for r in P.profile_correlations(df).collect()}
    assert abs(got["a", "b"] - np.corrcoef(x, y)[0, 1]) < 1e-9
    assert abs(got["b", "c"] - np.corrcoef(y, x + 1e9)[0, 1]) < 1e-6
    assert got["a", "k"] is None


def test_numeric_profile_keeps_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "a int, b double")
    got = {r.column: (r.n, r["sum"], r.zeros, r.p50) for r in P.profile_numeric(df).collect()}
    assert got == {"a": (2, 4.0, 0, 1.0), "b": (0, None, 0, None)}


def test_every_kind_of_warning_is_raised(spark):
    rows = [(7, i, -i, None if i % 2 else 1.0, 0 if i < 95 else i, f"t{i}", 10**6 if i == 50 else 1) for i in range(100)]
    df = spark.createDataFrame(rows, "same int, up int, down int, gaps double, zeros int, words string, tail int")
    frame = P.profile_warnings(
        P.profile_columns(df), P.profile_numeric(df), P.profile_correlations(df), F.lit(100),
        {"missing_share": 0.4, "zeros_share": 0.9, "distinct_values": 50, "abs_skewness": 5, "abs_correlation": 0.99},
    )
    got = {(r.column, r.warning, r.detail) for r in frame.collect()}
    assert {
        ("same", "constant", None), ("gaps", "often_missing", None), ("words", "high_cardinality", None),
        ("zeros", "mostly_zero", None), ("tail", "skewed", None),
        ("up", "highly_correlated", "down"), ("down", "highly_correlated", "up"),
    } <= got
    assert ("up", "mostly_zero", None) not in got
