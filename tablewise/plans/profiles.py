"""Profile of the raw loan table, section by section and as one report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.dates import utc_month
from tablewise.operators import profile as P
from tablewise.operators.drift import value_drift
from tablewise.operators.running_profile import merge_parts, profile_parts
from tablewise.plans.churn import load_churn
from tablewise.plans.ingest import SOURCE, landed_before, landing_instants, load_listing, read_log
from tablewise.plans.loans import LOAN_TABLE_COLUMNS, load_loans
from tablewise.plans.sql_text import bin_sql, missing_sql
from tablewise.session import run_folder, unique_name
from tablewise.sources.landing import files_to_load

_NUMERIC = [n for n, k in LOAN_TABLE_COLUMNS if k in ("bigint", "int", "double")]
_KINDS = dict(LOAN_TABLE_COLUMNS)


def _present_value_sql(name: str) -> str:
    q = f'CAST("{name}" AS DOUBLE)'
    return f"CASE WHEN NOT isnan({q}) THEN {q} END"


_MISSING_SUM_SQL = " + ".join(f"count(*) FILTER (WHERE {missing_sql(n, k, False)})" for n, k in LOAN_TABLE_COLUMNS)

PROFILE_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, CAST({len(LOAN_TABLE_COLUMNS)} AS INTEGER) AS columns, {_MISSING_SUM_SQL} AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS duplicate_rows
FROM loan_applications
"""


def _column_kind(kind: str) -> str:
    return {"bigint": "numeric", "int": "numeric", "double": "numeric", "timestamp": "date"}.get(kind, "categorical")


PROFILE_COLUMNS_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS name, '{k}' AS type, count(*) FILTER (WHERE {missing_sql(n, k, False)}) AS missing, "
    f"count(DISTINCT CASE WHEN NOT {missing_sql(n, k, False)} THEN \"{n}\" END) AS \"distinct\", "
    f"count(*) - count(*) FILTER (WHERE {missing_sql(n, k, False)}) AS present, '{_column_kind(k)}' AS kind "
    f"FROM loan_applications"
    for n, k in LOAN_TABLE_COLUMNS
) + """
)
SELECT name, type, missing, "distinct",
       CASE WHEN "distinct" <= 1 THEN 'constant' WHEN "distinct" = present THEN 'unique' ELSE kind END AS kind
FROM c
"""

_LONG_NUMERIC_SQL = "\n  UNION ALL\n  ".join(
    f"SELECT '{n}' AS \"column\", {_present_value_sql(n)} AS x FROM loan_applications" for n in _NUMERIC
)

_PERCENTILES_SQL = ",\n  ".join(
    f"max(x) FILTER (WHERE rn = CAST(ceil({p} * n) AS BIGINT)) AS {name}"
    for p, name in zip(P.NUMERIC_PROBABILITIES, P.NUMERIC_PERCENTILE_NAMES)
)

PROFILE_NUMERIC_SQL = f"""
WITH v AS (
  {_LONG_NUMERIC_SQL}
),
p AS (SELECT * FROM v WHERE x IS NOT NULL),
m AS (SELECT "column", count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max,
             sum(x) AS sum, count(*) FILTER (WHERE x = 0) AS zeros FROM p GROUP BY "column"),
c AS (SELECT p."column", avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4
      FROM p JOIN m USING ("column") GROUP BY p."column"),
r AS (SELECT p."column", x, row_number() OVER (PARTITION BY p."column" ORDER BY x) AS rn, m.n
      FROM p JOIN m USING ("column")),
q AS (SELECT "column", {_PERCENTILES_SQL} FROM r GROUP BY "column")
SELECT m."column", n, mean, stddev, min, max, sum, zeros, p05, p25, p50, p75, p95, p75 - p25 AS iqr,
       CASE WHEN m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c USING ("column") JOIN q USING ("column")
"""

PROFILE_HISTOGRAMS_SQL = f"""
WITH v AS (
  {_LONG_NUMERIC_SQL}
),
p AS (SELECT * FROM v WHERE x IS NOT NULL),
b AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM p GROUP BY "column")
SELECT "column", bin, lo + (bin - 1) * ((hi - lo) / 10.0) AS lower, lo + bin * ((hi - lo) / 10.0) AS upper, count(*) AS count
FROM (SELECT "column", {bin_sql("x", "lo", "hi", 10)} AS bin, lo, hi FROM p JOIN b USING ("column"))
GROUP BY "column", bin, lo, hi
"""

PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count(y, x) AS n, "
    f"regr_sxy(y, x) / NULLIF(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS correlation "
    f"FROM (SELECT {_present_value_sql(a)} AS x, {_present_value_sql(b)} AS y FROM loan_applications)"
    for i, a in enumerate(_NUMERIC)
    for b in _NUMERIC[i + 1 :]
)


# Columns whose values are compared from month to month.
DRIFT_COLUMNS = ("term", "home_ownership", "grade", "purpose", "addr_state", "loan_status", "application_type", "emp_length")

PROFILE_DRIFT_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT date_trunc('month', timezone('UTC', landed_at)) AS month, '{c}' AS \"column\", {c} AS value FROM loan_applications"
    for c in DRIFT_COLUMNS
) + """
),
m AS (SELECT month, "column", count(*) AS rows, count(*) - count(value) AS missing,
             lag(month) OVER (PARTITION BY "column" ORDER BY month) AS before FROM v GROUP BY month, "column"),
s AS (SELECT v.month, v."column", value, count(*) / rows AS share FROM v JOIN m USING (month, "column") GROUP BY v.month, v."column", value, rows),
d AS (SELECT m.month, m."column", value, share FROM m JOIN s ON s.month = m.month AND s."column" = m."column"
      UNION ALL
      SELECT m.month, m."column", value, -share FROM m JOIN s ON s.month = m.before AND s."column" = m."column"),
a AS (SELECT month, "column", sum(abs(change)) / 2 AS distance
      FROM (SELECT month, "column", value, sum(share) AS change FROM d GROUP BY month, "column", value) GROUP BY month, "column")
SELECT CAST(month AS DATE) AS month, "column", rows, missing / rows AS missing_share,
       CASE WHEN before IS NOT NULL THEN distance END AS distance
FROM m JOIN a USING (month, "column")
"""


def profile_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the values and gaps of eight loan columns changed from one landing month to the next."""
    return value_drift(load_loans(spark, data_dir), utc_month(F.col("landed_at")), DRIFT_COLUMNS, name="month")


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_overview(load_loans(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_columns(load_loans(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_numeric(load_loans(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_top_values(load_loans(spark, data_dir))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_histograms(load_loans(spark, data_dir))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_correlations(load_loans(spark, data_dir))


def profile_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = load_loans(spark, data_dir)
    rows = loans.agg(F.count(F.lit(1))).scalar()
    return P.profile_warnings(P.profile_columns(loans), P.profile_numeric(loans), P.profile_correlations(loans), rows)


def profile_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile of the churn export as one long table of (section, column, metric, value)."""
    return P.profile_report(load_churn(spark, data_dir))


def profile_loans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole loan profile as one long table of (section, column, metric, value)."""
    return P.profile_report(load_loans(spark, data_dir))


# ------------------------------------------------------------ the running profile

PROFILED_FILES = "run string, path string"


def update_profile(spark: SparkSession, listing: DataFrame, read_files: Callable[[list[str]], DataFrame], folder: str) -> int:
    """Save below ``folder`` what each newly landed file adds to the profile; return how many there were.

    ``read_files`` is called once, with the paths of the new files only.  The files are recorded
    after their parts are written, so a run that was stopped has changed nothing.
    """
    known = read_log(spark, f"{folder}/files", PROFILED_FILES)
    new = [r["path"] for r in files_to_load(listing).join(known, "path", "left_anti").select("path").collect()]
    if new:
        run = unique_name("run")
        profile_parts(read_files(new), SOURCE).write.parquet(f"{folder}/parts/{run}")
        record = spark.createDataFrame([(run, path) for path in new], PROFILED_FILES)
        record.coalesce(1).write.mode("append").parquet(f"{folder}/files")
    return len(new)


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of all recorded files, from their saved parts."""
    runs = [r["run"] for r in read_log(spark, f"{folder}/files", PROFILED_FILES).select("run").distinct().collect()]
    return merge_parts(spark.read.parquet(*[f"{folder}/parts/{run}" for run in runs]))


def update_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every loan column, kept up to date over two nights of landed files."""
    listing, lines = load_listing(spark, data_dir), load_loans(spark, data_dir)
    folder = run_folder(spark, "update_loan_profile")
    read_files = lambda paths: lines.where(F.col(SOURCE).isin(paths))
    for night in landing_instants(listing, [0.5, 1.0]):
        update_profile(spark, landed_before(listing, night), read_files, folder)
    return read_profile(spark, folder)


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "profile_overview",
    "profile_columns",
    "profile_numeric",
    "profile_top_values",
    "profile_histograms",
    "profile_correlations",
    "profile_warnings",
    "profile_loans_report",
    "profile_churn_report",
    "profile_drift_by_month",
    "update_loan_profile",
)
