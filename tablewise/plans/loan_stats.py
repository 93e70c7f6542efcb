"""Statistics, audits and chart data over the loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import leading_integer
from tablewise.operators.audit import approx_distinct_counts as approx_distinct_counts_of
from tablewise.operators.audit import missing_counts, schema_report
from tablewise.operators.binning import grid_counts, histogram
from tablewise.operators.quantiles import exact_quantiles, null_safe_join
from tablewise.operators.stats import (
    approx_quantiles,
    correlation,
    covariance,
    crosstab,
    describe_columns,
    frequent_items_approx as frequent_items_approx_of,
    frequent_values,
)
from tablewise.functions.text import parse_percent
from tablewise.plans.loans import CLEANED_LOANS_SQL, LOAN_TABLE_COLUMNS, cleaned_loans, load_loans
from tablewise.plans.sql_text import bin_sql, box_sql, decimal_sql, describe_sql, frequent_sql, missing_counts_sql

# Probabilities of the loan-amount quantile reports: quartiles and the 90th percentile.
AMOUNT_PROBABILITIES = (0.25, 0.5, 0.75, 0.9)
# Rank error allowed for the approximate quantiles, as a share of the rows.
AMOUNT_QUANTILE_ERROR = 0.05
# Support of the frequent purpose and grade report.
PURPOSE_GRADE_SUPPORT = 0.3
# Bins per axis of the scatter grids, and bins of the amount histogram.
GRID_BINS = 20
HISTOGRAM_BINS = 20
# Box-plot figures: the quartiles, by rank.
BOX_PROBABILITIES = (0.25, 0.5, 0.75)


DESCRIBE_LOANS_SQL = describe_sql("loan_applications", [c for c in LOAN_TABLE_COLUMNS if c[0] != "landed_at"])

INCOME_AMOUNT_COVARIANCE_SQL = """
SELECT covar_samp(COALESCE(CAST(annual_inc AS DOUBLE), 0), COALESCE(CAST(loan_amnt AS DOUBLE), 0)) AS covariance
FROM loan_applications
"""


def _pearson_sql(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


INCOME_AMOUNT_CORRELATION_SQL = f"""
WITH v AS (SELECT COALESCE(CAST(annual_inc AS DOUBLE), 0) AS x, COALESCE(CAST(loan_amnt AS DOUBLE), 0) AS y
           FROM loan_applications)
SELECT {_pearson_sql("x", "y")} AS correlation FROM v
"""

INSTALLMENT_AMOUNT_CORRELATION_SQL = CLEANED_LOANS_SQL + f"""
, v AS (SELECT COALESCE(CAST(installment AS DOUBLE), 0) AS x, COALESCE(CAST(loan_amnt AS DOUBLE), 0) AS y FROM cleaned)
SELECT {_pearson_sql("x", "y")} AS correlation FROM v
"""

_GRADE_CELLS_SQL = ",\n  ".join(f"count(*) FILTER (WHERE grade = '{g}') AS {g}" for g in "ABCDEFG")

CROSSTAB_STATUS_GRADE_SQL = f"""
SELECT COALESCE(loan_status, 'null') AS loan_status_grade,
  {_GRADE_CELLS_SQL}
FROM loan_applications GROUP BY 1
"""

CROSSTAB_LABEL_GRADE_SQL = CLEANED_LOANS_SQL + f"""
SELECT bad_loan AS bad_loan_grade,
  {_GRADE_CELLS_SQL}
FROM cleaned GROUP BY 1
"""

FREQUENT_PURPOSE_GRADE_SQL = frequent_sql("loan_applications", ["purpose", "grade"], PURPOSE_GRADE_SUPPORT)

AMOUNT_QUANTILES_EXACT_SQL = """
WITH r AS (
  SELECT CAST(loan_amnt AS DOUBLE) AS x, row_number() OVER (ORDER BY loan_amnt) AS rn, count(*) OVER () AS n
  FROM loan_applications WHERE loan_amnt IS NOT NULL
),
p AS (SELECT unnest([0.25, 0.5, 0.75, 0.9]) AS p)
SELECT CAST(p.p AS DOUBLE) AS probability, max(r.x) AS value
FROM p LEFT JOIN r ON r.rn = CAST(ceil(p.p * r.n) AS BIGINT)
GROUP BY p.p
"""

MISSING_COUNTS_LOANS_SQL = missing_counts_sql("loan_applications", list(LOAN_TABLE_COLUMNS))

QUERY_LOANS_VIEW_SQL = "SELECT * FROM loan_applications"

INSTALLMENT_AMOUNT_GRID_SQL = CLEANED_LOANS_SQL + f"""
, base AS (
  SELECT bad_loan, CAST(installment AS DOUBLE) AS x, CAST(loan_amnt AS DOUBLE) AS y FROM cleaned
  WHERE installment IS NOT NULL AND NOT isnan(installment) AND loan_amnt IS NOT NULL
),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM base)
SELECT bad_loan, {bin_sql("x", "xl", "xh", GRID_BINS)} AS installment_bin,
       {bin_sql("y", "yl", "yh", GRID_BINS)} AS amount_bin, count(*) AS count
FROM base, b GROUP BY ALL
"""

AMOUNT_HISTOGRAM_SQL = CLEANED_LOANS_SQL + f"""
, base AS (SELECT bad_loan, CAST(loan_amnt AS DOUBLE) AS v FROM cleaned WHERE loan_amnt IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM base),
binned AS (SELECT bad_loan, {bin_sql("v", "lo", "hi", HISTOGRAM_BINS)} AS bin, lo, hi FROM base, b),
series AS (SELECT 'all' AS series, bin, lo, hi FROM binned UNION ALL SELECT bad_loan, bin, lo, hi FROM binned)
SELECT series, bin, lo + (bin - 1) * ((hi - lo) / {float(HISTOGRAM_BINS)}) AS lower,
       lo + bin * ((hi - lo) / {float(HISTOGRAM_BINS)}) AS upper, count(*) AS count
FROM series GROUP BY series, bin, lo, hi
"""

INT_RATE_BOX_SQL = CLEANED_LOANS_SQL + ", rated AS (SELECT bad_loan, " + decimal_sql("trim(int_rate, '%')") + " AS int_rate_float FROM cleaned)\n" + box_sql("rated", "int_rate_float", ["bad_loan"]).replace("WITH v AS", ", v AS", 1)

INSTALLMENT_BOX_SQL = CLEANED_LOANS_SQL + box_sql("cleaned", "installment", ["bad_loan"]).replace("WITH v AS", ", v AS", 1)

AMOUNT_BOX_SQL = CLEANED_LOANS_SQL + box_sql("cleaned", "loan_amnt", ["home_ownership", "bad_loan"]).replace(
    "WITH v AS", ", v AS", 1
)


def describe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric and text loan column."""
    raw = load_loans(spark, data_dir)
    return describe_columns(raw, [c for c in raw.columns if c != "landed_at"])


def income_amount_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of annual income and loan amount, NULL read as 0."""
    return covariance(load_loans(spark, data_dir), "annual_inc", "loan_amnt", nulls="zero")


def income_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of annual income and loan amount, NULL read as 0."""
    return correlation(load_loans(spark, data_dir), "annual_inc", "loan_amnt", nulls="zero")


def installment_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of installment and loan amount over the cleaned loans, NULL read as 0."""
    return correlation(cleaned_loans(spark, data_dir), "installment", "loan_amnt", nulls="zero")


def crosstab_status_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan status against grade."""
    return crosstab(load_loans(spark, data_dir), "loan_status", "grade")


def crosstab_label_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan label against grade over the cleaned loans."""
    return crosstab(cleaned_loans(spark, data_dir), "bad_loan", "grade")


def frequent_purpose_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequent values of purpose and of grade at support 0.3."""
    return frequent_values(load_loans(spark, data_dir), ["purpose", "grade"], PURPOSE_GRADE_SUPPORT)


def frequent_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass candidate frequent purposes and grades at support 0.3."""
    return frequent_items_approx_of(load_loans(spark, data_dir), ["purpose", "grade"], PURPOSE_GRADE_SUPPORT)


def loan_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-amount quartiles and 90th percentile within 5% in rank."""
    return approx_quantiles(load_loans(spark, data_dir), "loan_amnt", AMOUNT_PROBABILITIES, AMOUNT_QUANTILE_ERROR)


def loan_amount_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-amount quartiles and 90th percentile, exact and never interpolated."""
    names = [f"p{i}" for i in range(len(AMOUNT_PROBABILITIES))]
    wide = exact_quantiles(load_loans(spark, data_dir), "loan_amnt", AMOUNT_PROBABILITIES, names=names)
    structs = [
        F.struct(F.lit(float(p)).alias("probability"), F.col(n).cast("double").alias("value"))
        for p, n in zip(AMOUNT_PROBABILITIES, names)
    ]
    return wide.select(F.inline(F.array(*structs)))


def missing_counts_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every loan column, in one pass."""
    return missing_counts(load_loans(spark, data_dir))


def missing_counts_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the cleaned loans, to see that the cleaning left no gaps."""
    return missing_counts(cleaned_loans(spark, data_dir))


def describe_cleaned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revolving utilisation and debt-to-income before and after cleaning, one summary row each."""
    cleaned = cleaned_loans(spark, data_dir).withColumn("revolutil_unfilled", leading_integer(F.col("revol_util")))
    return describe_columns(cleaned, ["revol_util", "revolutil_unfilled", "revolutil_cleaned", "dti", "dti_cleaned"])


def loans_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of every loan column as stored."""
    return schema_report(spark, load_loans(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every loan column, in one pass."""
    return approx_distinct_counts_of(load_loans(spark, data_dir))


LOANS_VIEW = "LoanStats"


def query_loans_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw loans as a session view and read all of it back in SQL.

    The name is quoted and Spark resolves it without regard to case.
    """
    load_loans(spark, data_dir).createOrReplaceTempView(LOANS_VIEW)
    return spark.sql(f"SELECT * FROM `{LOANS_VIEW.lower()}`")


def installment_amount_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point counts on a 20 x 20 grid of installment against amount, per loan label."""
    cleaned = cleaned_loans(spark, data_dir)
    return grid_counts(
        cleaned, F.col("installment"), F.col("loan_amnt"), GRID_BINS,
        x_name="installment_bin", y_name="amount_bin", by=[F.col("bad_loan")],
    )


def loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-amount histogram over all cleaned loans and per label, on shared bins."""
    return histogram(cleaned_loans(spark, data_dir), "loan_amnt", HISTOGRAM_BINS, series=F.col("bad_loan"))


def box_summary(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Box-plot figures per group: n, min, quartiles by rank, max (NaN above every number)."""
    values = df.where(F.col(value).isNotNull())
    stats = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.col(value).cast("double")).alias("min"),
        F.max(F.col(value).cast("double")).alias("max"),
    )
    quart = exact_quantiles(values, value, BOX_PROBABILITIES, by=by, names=["q1", "median", "q3"])
    joined = null_safe_join(stats, quart, by)
    return joined.select(
        *by, "n", "min",
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        "max",
    )


def int_rate_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the numeric interest rate per loan label."""
    cleaned = cleaned_loans(spark, data_dir).withColumn(
        "int_rate_float", parse_percent(F.col("int_rate"), "double")
    )
    return box_summary(cleaned, "int_rate_float", ["bad_loan"])


def installment_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of installment per loan label."""
    return box_summary(cleaned_loans(spark, data_dir), "installment", ["bad_loan"])


def amount_box_by_ownership_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of loan amount per home ownership and loan label."""
    return box_summary(cleaned_loans(spark, data_dir), "loan_amnt", ["home_ownership", "bad_loan"])


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "describe_loans",
    "income_amount_covariance",
    "income_amount_correlation",
    "installment_amount_correlation",
    "crosstab_status_grade",
    "crosstab_label_grade",
    "frequent_purpose_grade",
    "frequent_items_approx",
    "loan_amount_quantiles_approx",
    "loan_amount_quantiles_exact",
    "missing_counts_loans",
    "missing_counts_clean_loans",
    "describe_cleaned_columns",
    "loans_schema_report",
    "approx_distinct_counts",
    "query_loans_view",
    "installment_amount_grid",
    "loan_amount_histogram",
    "int_rate_box_by_label",
    "installment_box_by_label",
    "amount_box_by_ownership_label",
)
