"""Edge cases of the column functions, on rows built here."""

import math

from pyspark.sql import functions as F

from tablewise.functions import (
    ceil_numeric,
    extract_digits,
    flag_values,
    parse_percent,
    signed_value,
    strip_tokens,
    strip_unit,
    trim_percent,
)
from tablewise.plans.loans import BAD_STATUSES, EMP_LENGTH_TOKENS, clean_loans


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr(df)).collect()]


def test_strip_tokens_keeps_blanks(spark):
    got = values(spark, [("10+ years",), ("< 1 year",), ("n/a",), (None,), ("2 Years",)], "s string",
                 lambda d: strip_tokens(F.col("s"), EMP_LENGTH_TOKENS))
    assert got == ["10 ", " 1 ", "n/a", None, "2 Years"]


def test_strip_unit(spark):
    assert values(spark, [(" 36 months",), (None,)], "s string", lambda d: strip_unit(F.col("s"), "months")) == [" 36 ", None]


def test_extract_digits(spark):
    got = values(spark, [("10+ years",), ("45.7%",), ("-4.9",), ("n/a",), (None,)], "s string",
                 lambda d: extract_digits(F.col("s")))
    assert got == ["10", "45", "4", "", None]


def test_ceil_numeric_buckets(spark):
    got = values(spark, [("45.7",), ("45.0",), ("0",), (None,), ("",), ("abc",)], "s string",
                 lambda d: ceil_numeric(F.col("s")))
    assert got == [46, 45, 0, None, None, None]


def test_trim_and_parse_percent(spark):
    assert values(spark, [("%1%2%%",), (None,)], "s string", lambda d: trim_percent(F.col("s"))) == ["1%2", None]
    got = values(spark, [(" 13.56%",), ("abc",), (None,), ("13.56% ",), ("7",)], "s string",
                 lambda d: parse_percent(F.col("s")))
    assert got == [13.56, None, None, None, 7.0]


def test_flag_values_exact(spark):
    rows = [("Late (16-30 days)",), ("Late(16-30 days)",), ("Default",), (None,), ("charged off",)]
    got = values(spark, rows, "s string", lambda d: flag_values(F.col("s"), BAD_STATUSES, "yes", "No"))
    assert got == ["yes", "No", "No", "No", "No"]


def test_signed_value_widens(spark):
    rows = [("No", 100), ("yes", 100), (None, 100), ("yes", None), ("yes", 300000000)]
    got = values(spark, rows, "l string, v int", lambda d: signed_value(F.col("l"), F.col("v"), "No", -10))
    assert got == [100, -1000, -1000, None, -3000000000]


# Builds made-up loan rows for the test.
def loan_rows(spark, rows):
    cols = ["id", "term", "home_ownership", "installment", "grade", "purpose", "int_rate", "addr_state",
            "loan_status", "application_type", "loan_amnt", "emp_length", "annual_inc", "dti", "delinq_2yrs",
            "revol_bal", "revol_util", "total_acc", "num_tl_90g_dpd_24m", "dti_joint"]
    types = ["bigint", "string", "string", "double", "string", "string", "string", "string", "string", "string",
             "int", "string", "double", "double", "int", "int", "string", "int", "int", "double"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, types))
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def test_clean_loans_fills_mean_of_truncated_values(spark):
    raw = loan_rows(spark, [
        {"id": 1, "loan_status": "Current", "revol_util": "10.9%", "dti": 1.0, "dti_joint": 2.0},
        {"id": 2, "loan_status": "Charged Off", "revol_util": None, "dti": None, "dti_joint": 2.0},
        {"id": 3, "loan_status": "Current", "revol_util": "20%", "dti": None, "dti_joint": None},
        {"id": 4, "loan_status": None, "revol_util": "90%", "dti": float("nan"), "dti_joint": 2.0},
        {"id": 5, "loan_status": "Fully Paid", "revol_util": "n/a", "dti": float("nan"), "dti_joint": 2.0},
    ])
    out = {r["id"]: r for r in clean_loans(raw).collect()}
    assert set(out) == {1, 2, 3, 5}
    assert out[1]["rev_avg"] == 15.0 and out[2]["revolutil_cleaned"] == 15.0 and out[5]["revolutil_cleaned"] == 15.0
    assert out[1]["revolutil_cleaned"] == 10.0
    assert out[1]["dti_cleaned"] == 1.0 and out[2]["dti_cleaned"] == 2.0 and out[3]["dti_cleaned"] is None
    assert math.isnan(out[5]["dti_cleaned"])
    assert out[2]["bad_loan"] == "yes" and out[1]["bad_loan"] == "No"
    assert len(clean_loans(raw).columns) == 26 and len(clean_loans(raw, drop_raw=True).columns) == 23


def test_clean_loans_all_missing_stays_null(spark):
    raw = loan_rows(spark, [{"id": 1, "loan_status": "Current"}, {"id": 2, "loan_status": "Current"}])
    assert [r["revolutil_cleaned"] for r in clean_loans(raw).collect()] == [None, None]
