"""Loan cleaning and exploration.

Raw loan lines (``loan_applications``) carry numbers with units as text and
dirty statuses.  :func:`clean_loans` turns them into the cleaned table that
every exploration job reads: rows without a status are dropped, units are
stripped, revolving utilisation is filled with its mean, debt-to-income
falls back to the joint value, and each loan is labelled bad or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.labels import flag_values, signed_value
from tablewise.functions.text import (
    extract_digits,
    leading_integer,
    parse_decimal,
    parse_percent,
    strip_tokens,
    strip_unit,
)
from tablewise.operators.impute import fill_with_mean
from tablewise.plans.sql_text import decimal_sql
from tablewise.session import read_table

LOANS_TABLE = "loan_applications"

# The 19 raw columns the cleaning keeps, in order.
RAW_LOAN_COLUMNS = (
    "term", "home_ownership", "installment", "grade", "purpose", "int_rate", "addr_state",
    "loan_status", "application_type", "loan_amnt", "emp_length", "annual_inc", "dti",
    "delinq_2yrs", "revol_bal", "revol_util", "total_acc", "num_tl_90g_dpd_24m", "dti_joint",
)

# Loan statuses that make a loan bad, matched exactly (case and blanks matter).
BAD_STATUSES = ("Late (31-120 days)", "Charged Off", "In Grace Period", "Late (16-30 days)")
# The two values of the bad_loan label.
BAD, GOOD = "yes", "No"

# Words and symbols removed from employment length in the cleaning preview.
EMP_LENGTH_TOKENS = ("years", "year", "+", "<")

# Columns that the raw table is dropped down to after cleaning, when asked.
RAW_COLUMNS_REPLACED = ("revol_util", "dti", "dti_joint")


# Columns of the raw loan table with their types, in table order (for the reference SQL).
LOAN_TABLE_COLUMNS = (
    ("id", "bigint"), ("term", "string"), ("home_ownership", "string"), ("installment", "double"),
    ("grade", "string"), ("purpose", "string"), ("int_rate", "string"), ("addr_state", "string"),
    ("loan_status", "string"), ("application_type", "string"), ("loan_amnt", "int"),
    ("emp_length", "string"), ("annual_inc", "double"), ("dti", "double"), ("delinq_2yrs", "int"),
    ("revol_bal", "int"), ("revol_util", "string"), ("total_acc", "int"), ("num_tl_90g_dpd_24m", "int"),
    ("dti_joint", "double"), ("issue_d", "string"), ("zip_code", "string"), ("emp_title", "string"),
    ("desc", "string"), ("funded_amnt", "int"), ("sub_grade", "string"),
    ("verification_status", "string"), ("title", "string"), ("earliest_cr_line", "string"),
    ("open_acc", "int"), ("pub_rec", "int"), ("inq_last_6mths", "int"),
    ("mths_since_last_delinq", "int"), ("out_prncp", "double"), ("total_pymnt", "double"),
    ("total_rec_int", "double"), ("last_pymnt_d", "string"), ("source_file", "string"),
    ("landed_at", "timestamp"),
)

BAD_LIST_SQL = ", ".join(f"'{s}'" for s in BAD_STATUSES)

# The cleaned loans as SQL: the CTEs ``kept`` and ``cleaned`` that the loan reports read.
CLEANED_LOANS_SQL = f"""
WITH kept AS (
  SELECT id, {", ".join(RAW_LOAN_COLUMNS)},
         regexp_replace(term, 'months', '', 'g') AS term_cleaned,
         regexp_extract(emp_length, '[0-9]+', 0) AS emplen_cleaned,
         TRY_CAST(NULLIF(regexp_extract(revol_util, '[0-9]+', 0), '') AS DOUBLE) AS util
  FROM loan_applications
  WHERE loan_status IS NOT NULL
),
cleaned AS (
  SELECT kept.* EXCLUDE (util),
         CAST(COALESCE(util, (SELECT avg(util) FROM kept)) AS DOUBLE) AS revolutil_cleaned,
         CAST((SELECT avg(util) FROM kept) AS DOUBLE) AS rev_avg,
         COALESCE(dti, dti_joint) AS dti_cleaned,
         CASE WHEN loan_status IN ({BAD_LIST_SQL}) THEN 'yes' ELSE 'No' END AS bad_loan
  FROM kept
)
"""

CLEANED_LOANS_TABLE_SQL = CLEANED_LOANS_SQL + "SELECT * FROM cleaned"

EXPOSURE_BY_GRADE_SQL = CLEANED_LOANS_SQL + """
SELECT bad_loan, grade,
       CAST(sum(CASE WHEN bad_loan = 'No' THEN CAST(revol_bal AS BIGINT)
                     ELSE -10 * CAST(revol_bal AS BIGINT) END) AS BIGINT) AS sum_exposure
FROM cleaned GROUP BY bad_loan, grade
"""

BAD_LOAN_COUNTS_SQL = CLEANED_LOANS_SQL + "SELECT bad_loan, count(*) AS count FROM cleaned GROUP BY bad_loan"

BAD_LOANS_LIST_SQL = CLEANED_LOANS_SQL + """
SELECT id, loan_status, grade, addr_state, loan_amnt, revol_bal FROM cleaned WHERE bad_loan = 'yes'
"""

DTI_OUTLIERS_SQL = CLEANED_LOANS_SQL + """
SELECT id, application_type, dti, dti_joint, dti_cleaned FROM cleaned WHERE dti_cleaned > 100
"""

LOANS_IN_BAD_STATUSES_SQL = f"SELECT * FROM loan_applications WHERE loan_status IN ({BAD_LIST_SQL})"

LOANS_MISSING_DTI_SQL = "SELECT id, application_type, dti, dti_joint FROM loan_applications WHERE dti IS NULL"

RENT_LOANS_SQL = CLEANED_LOANS_SQL + """
SELECT loan_amnt, home_ownership, purpose FROM cleaned WHERE home_ownership = 'RENT'
"""

HOME_OWNERSHIP_VALUES_SQL = CLEANED_LOANS_SQL + "SELECT DISTINCT home_ownership FROM cleaned"

PURPOSE_COUNTS_SQL = """
SELECT purpose, count(*) AS count FROM loan_applications GROUP BY purpose
ORDER BY count DESC, purpose ASC NULLS FIRST
"""

STATUS_COUNTS_SQL = """
SELECT loan_status, count(*) AS count FROM loan_applications GROUP BY loan_status
ORDER BY count DESC, loan_status ASC NULLS FIRST
"""

GRADE_PURPOSE_COUNTS_SQL = CLEANED_LOANS_SQL + """
SELECT grade, purpose, count(*) AS count FROM cleaned GROUP BY grade, purpose
"""

INCOME_REPORTS_BY_STATE_SQL = CLEANED_LOANS_SQL + """
SELECT addr_state, count(annual_inc) AS count FROM cleaned GROUP BY addr_state
"""

BAD_LOANS_BY_STATE_SQL = CLEANED_LOANS_SQL + """
SELECT addr_state, count(loan_amnt) AS count FROM cleaned WHERE bad_loan = 'yes' GROUP BY addr_state
"""

AMOUNT_BY_STATE_SQL = CLEANED_LOANS_SQL + """
SELECT addr_state, CAST(sum(loan_amnt) AS BIGINT) AS total FROM cleaned GROUP BY addr_state
"""

AMOUNT_BY_GRADE_SQL = CLEANED_LOANS_SQL + """
SELECT grade, CAST(sum(loan_amnt) AS BIGINT) AS tot_loan_amnt FROM cleaned GROUP BY grade
"""

AMOUNT_BY_GRADE_LABEL_SQL = CLEANED_LOANS_SQL + """
SELECT grade, bad_loan, CAST(sum(loan_amnt) AS BIGINT) AS tot_loan_amnt FROM cleaned GROUP BY grade, bad_loan
"""

BAD_RATE_BY_GRADE_SQL = CLEANED_LOANS_SQL + """
SELECT grade,
       count(*) AS loans,
       count(*) FILTER (WHERE bad_loan = 'yes') AS bad_loans,
       count(*) FILTER (WHERE bad_loan = 'yes') / count(*) AS bad_rate,
       CAST(sum(loan_amnt) AS BIGINT) AS amount,
       CAST(COALESCE(sum(loan_amnt) FILTER (WHERE bad_loan = 'yes'), 0) AS BIGINT) AS bad_amount
FROM cleaned GROUP BY grade
"""

ROW_COUNT_SQL = """
SELECT count(*) AS rows, count(loan_status) AS rows_with_status, count(*) - count(loan_status) AS dropped
FROM loan_applications
"""

PREVIEW_SQL = "SELECT * FROM loan_applications ORDER BY id, source_file, landed_at LIMIT 10"

EMP_LENGTH_VALUES_SQL = """
SELECT emp_length FROM (SELECT DISTINCT emp_length FROM loan_applications)
ORDER BY emp_length ASC NULLS FIRST LIMIT 50
"""

EMP_LENGTH_STRIPPED_SQL = r"""
SELECT id, emp_length, regexp_replace(emp_length, 'years|year|\+|<', '', 'g') AS emplength_cleaned
FROM loan_applications
"""

REVOL_UTIL_HISTOGRAM_SQL = f"""
SELECT CAST(ceil({decimal_sql("regexp_replace(revol_util, '%', '', 'g')")}) AS BIGINT) AS bucket, count(*) AS count
FROM loan_applications GROUP BY 1
"""

REVOL_UTIL_MEAN_SQL = """
SELECT avg(TRY_CAST(NULLIF(regexp_extract(revol_util, '[0-9]+', 0), '') AS DOUBLE)) AS avg_revolutil
FROM loan_applications WHERE loan_status IS NOT NULL
"""

INT_RATE_PARSED_SQL = f"""
SELECT int_rate, {decimal_sql("trim(int_rate, '%')", "FLOAT")} AS int_rate_float FROM loan_applications
"""

INT_RATE_BY_LABEL_SQL = CLEANED_LOANS_SQL + f"""
SELECT bad_loan, {decimal_sql("trim(int_rate, '%')", "FLOAT")} AS int_rate_float FROM cleaned
"""


GRADE_STATUS_COUNTS_SQL = CLEANED_LOANS_SQL + """
SELECT grade, loan_status, count(loan_status) AS count FROM cleaned GROUP BY grade, loan_status
"""


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOANS_TABLE)


def bad_loan_label(status: Column | None = None) -> Column:
    """``yes`` for the four bad statuses, else ``No`` (NULL included)."""
    return flag_values(status if status is not None else F.col("loan_status"), BAD_STATUSES, BAD, GOOD)


def dti_cleaned() -> Column:
    """Debt-to-income, else the joint value; NaN is kept."""
    return F.coalesce(F.col("dti"), F.col("dti_joint"))


def exposure() -> Column:
    """``revol_bal`` for good loans, -10 times it for bad ones, in bigint."""
    return signed_value(F.col("bad_loan"), F.col("revol_bal"), GOOD, -10)


def clean_loans(raw: DataFrame, drop_raw: bool = False) -> DataFrame:
    """The cleaning pipeline: ``id``, the 19 raw columns and six derived ones.

    1. keep ``id`` and the 19 working columns;
    2. drop rows with no ``loan_status``;
    3. ``term_cleaned``: ``term`` without ``months`` (blanks kept);
       ``emplen_cleaned``: first run of digits of ``emp_length`` (``''`` if none);
    4. ``revolutil_cleaned``: first run of digits of ``revol_util`` as a number;
    5. ``rev_avg``: its mean over the kept rows, used to fill the gaps;
    6. ``dti_cleaned``: ``dti``, else ``dti_joint``;
    7. ``bad_loan``: ``yes`` or ``No``;
    8. with ``drop_raw``, drop ``revol_util``, ``dti`` and ``dti_joint``.

    The mean is a scalar subquery, evaluated once by the executors and
    inlined, so no value makes a round trip through Python; queries that do
    not read ``rev_avg`` or ``revolutil_cleaned`` never compute it.
    """
    kept = raw.select("id", *RAW_LOAN_COLUMNS).where(F.col("loan_status").isNotNull())
    derived = kept.withColumns(
        {
            "term_cleaned": strip_unit(F.col("term"), "months"),
            "emplen_cleaned": extract_digits(F.col("emp_length")),
            "revolutil_cleaned": leading_integer(F.col("revol_util")),
        }
    )
    filled = fill_with_mean(derived, "revolutil_cleaned", mean_column="rev_avg")
    cleaned = filled.withColumns({"dti_cleaned": dti_cleaned(), "bad_loan": bad_loan_label()})
    return cleaned.drop(*RAW_COLUMNS_REPLACED) if drop_raw else cleaned


def cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loans(load_loans(spark, data_dir))


def exposure_by_grade(cleaned: DataFrame) -> DataFrame:
    """Sum of signed exposure per (bad_loan, grade): how much revolving balance is at risk."""
    return cleaned.groupBy("bad_loan", "grade").agg(F.sum(exposure()).alias("sum_exposure"))


# ---------------------------------------------------------------- jobs


def loan_exposure_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed exposure per loan label and grade over the cleaned loans (the flagship report)."""
    return exposure_by_grade(cleaned_loans(spark, data_dir))


def bad_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans per label."""
    return cleaned_loans(spark, data_dir).groupBy("bad_loan").agg(F.count(F.lit(1)).alias("count"))


def bad_loans_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad loans: cleaned rows labelled ``yes``."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.where(F.col("bad_loan") == BAD).select(
        "id", "loan_status", "grade", "addr_state", "loan_amnt", "revol_bal"
    )


def dti_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans with debt-to-income above 100 (NaN counts as above); reported, not removed."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.where(F.col("dti_cleaned") > 100).select("id", "application_type", "dti", "dti_joint", "dti_cleaned")


def loans_in_bad_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan rows whose status is one of the four bad statuses, spelled exactly."""
    return load_loans(spark, data_dir).where(F.col("loan_status").isin(list(BAD_STATUSES)))


def loans_missing_dti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans with no debt-to-income, to see whether the joint value covers them."""
    raw = load_loans(spark, data_dir)
    return raw.where(F.col("dti").isNull()).select("id", "application_type", "dti", "dti_joint")


def loans_missing_revol_util(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans with no revolving utilisation: those whose gap the cleaning fills with the mean."""
    return load_loans(spark, data_dir).where(F.col("revol_util").isNull())


LOANS_BY_OWNERSHIP_SQL = (
    "SELECT loan_amnt, home_ownership, purpose FROM {loans} WHERE home_ownership = :ownership"
)


def loans_for_home_ownership(spark: SparkSession, data_dir: str, ownership: str = "RENT") -> DataFrame:
    """Amount, ownership and purpose of cleaned loans for one ownership value, bound as a parameter."""
    cleaned = cleaned_loans(spark, data_dir)
    return spark.sql(LOANS_BY_OWNERSHIP_SQL, args={"ownership": ownership}, loans=cleaned)


def home_ownership_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ownership values of the cleaned loans: the choices for the ownership parameter."""
    return cleaned_loans(spark, data_dir).select("home_ownership").distinct()


def purpose_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans per purpose, largest count first, ties by purpose."""
    counts = load_loans(spark, data_dir).groupBy("purpose").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("purpose"))


LOAN_STATUS_COUNTS_SQL = """
SELECT loan_status, count(*) AS count
FROM {loans}
GROUP BY loan_status
ORDER BY 2 DESC, 1 ASC NULLS FIRST
"""


def loan_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loans per status, ordered by count descending (SQL with an ordinal sort)."""
    return spark.sql(LOAN_STATUS_COUNTS_SQL, loans=load_loans(spark, data_dir))


def grade_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans per observed (grade, purpose)."""
    return cleaned_loans(spark, data_dir).groupBy("grade", "purpose").agg(F.count(F.lit(1)).alias("count"))


def grade_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans per (grade, status), counting the status itself (a NULL status counts 0)."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.groupBy("grade", "loan_status").agg(F.count("loan_status").alias("count"))


def income_reports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, cleaned loans that report an annual income."""
    return cleaned_loans(spark, data_dir).groupBy("addr_state").agg(F.count("annual_inc").alias("count"))


def bad_loans_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, bad cleaned loans that have an amount; states without bad loans are absent."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.where(F.col("bad_loan") == BAD).groupBy("addr_state").agg(F.count("loan_amnt").alias("count"))


def loan_amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loan amount per state."""
    return cleaned_loans(spark, data_dir).groupBy("addr_state").agg(F.sum("loan_amnt").alias("total"))


def loan_amount_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loan amount per grade."""
    return cleaned_loans(spark, data_dir).groupBy("grade").agg(F.sum("loan_amnt").alias("tot_loan_amnt"))


def loan_amount_by_grade_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loan amount per grade and label."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.groupBy("grade", "bad_loan").agg(F.sum("loan_amnt").alias("tot_loan_amnt"))


def bad_loan_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bad loans and of bad money per grade."""
    cleaned = cleaned_loans(spark, data_dir)
    bad = F.col("bad_loan") == BAD
    return cleaned.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(bad).alias("bad_loans"),
        (F.count_if(bad) / F.count(F.lit(1))).alias("bad_rate"),
        F.sum("loan_amnt").alias("amount"),
        F.coalesce(F.sum(F.when(bad, F.col("loan_amnt"))), F.lit(0).cast("long")).alias("bad_amount"),
    )


def row_count_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, rows with a status, and the rows the cleaning drops."""
    raw = load_loans(spark, data_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("loan_status").alias("rows_with_status"),
        (F.count(F.lit(1)) - F.count("loan_status")).alias("dropped"),
    )


def preview_loans(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in (id, source_file, landed_at) order, planned as a top-k."""
    return load_loans(spark, data_dir).orderBy("id", "source_file", "landed_at").limit(n)


def emp_length_values(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` distinct raw employment-length texts, NULL first, then by code point."""
    raw = load_loans(spark, data_dir)
    return raw.select("emp_length").distinct().orderBy(F.asc_nulls_first("emp_length")).limit(n)


def emp_length_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment length with the year words and symbols removed, blanks kept."""
    raw = load_loans(spark, data_dir)
    return raw.select("id", "emp_length", strip_tokens(F.col("emp_length"), EMP_LENGTH_TOKENS).alias("emplength_cleaned"))


def revol_util_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revolving utilisation rounded up to whole percent, counted per bucket.

    Bucket k holds (k-1, k]; NULL, empty or unreadable text is a NULL bucket of its own.
    """
    raw = load_loans(spark, data_dir)
    bucket = F.ceil(parse_decimal(strip_unit(F.col("revol_util"), "%")))
    return raw.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def revol_util_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill value for revolving utilisation: mean of the truncated percentages of cleaned loans."""
    raw = load_loans(spark, data_dir).where(F.col("loan_status").isNotNull())
    return raw.agg(F.avg(leading_integer(F.col("revol_util"))).alias("avg_revolutil"))


def int_rate_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-rate text beside its value in percent (``13.56%`` gives 13.56)."""
    raw = load_loans(spark, data_dir)
    return raw.select("int_rate", parse_percent(F.col("int_rate"), "float").alias("int_rate_float"))


def int_rate_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric interest rate beside the loan label."""
    cleaned = cleaned_loans(spark, data_dir)
    return cleaned.select("bad_loan", parse_percent(F.col("int_rate"), "float").alias("int_rate_float"))


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "loan_exposure_by_grade",
    "bad_loan_counts",
    "bad_loans_list",
    "dti_outliers",
    "loans_in_bad_statuses",
    "loans_missing_dti",
    "loans_missing_revol_util",
    "loans_for_home_ownership",
    "home_ownership_values",
    "purpose_counts_sorted",
    "loan_status_counts",
    "grade_purpose_counts",
    "grade_status_counts",
    "income_reports_by_state",
    "bad_loans_by_state",
    "loan_amount_by_state",
    "loan_amount_by_grade",
    "loan_amount_by_grade_label",
    "bad_loan_rate_by_grade",
    "row_count_loans",
    "preview_loans",
    "emp_length_values",
    "emp_length_stripped",
    "revol_util_histogram",
    "revol_util_mean",
    "int_rate_parsed",
    "int_rate_by_label",
)
