"""Churn exploration on a telecom customer export, and the repeatable train/test split.

The export keeps ``TotalCharges`` as text with a single blank for new
customers; :func:`prepare_churn` reads it as a number with blanks missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewise.functions.columns import col
from tablewise.functions.text import parse_decimal
from tablewise.operators.audit import missing_counts
from tablewise.operators.binning import grid_counts
from tablewise.operators.reshape import long_values
from tablewise.operators.sampling import split_part
from tablewise.operators.stats import crosstab, crosstab_long, describe_columns, frequent_values
from tablewise.plans.sql_text import bin_sql, decimal_sql, describe_sql, frequent_sql, missing_counts_sql
from tablewise.session import read_table, run_folder, saved

CHURN_TABLE = "churn_customers"
LABEL = "Churn"
KEY = "customerID"
CHURNED = "Yes"

# Customer attributes whose effect on churn is compared.
CHURN_FEATURES = ("gender", "SeniorCitizen", "tenure", "PaperlessBilling", "PaymentMethod")
# Columns that are no attribute of a customer: key, label and amounts.
NOT_ATTRIBUTES = (KEY, "tenure", "MonthlyCharges", "TotalCharges", LABEL)
# The nine service columns of the frequent-values report, and its support.
SERVICE_COLUMNS = (
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
)
SERVICE_SUPPORT = 0.6
# The split: share of customers for training, and the seed.
TRAIN_FRACTION = 0.7
SPLIT_SEED = 24
# Bins per axis of the tenure / total-charges grid.
GRID_BINS = 20


# Columns of the churn export with their types, in table order (for the reference SQL).
CHURN_TABLE_COLUMNS = (
    ("customerID", "string"), ("gender", "string"), ("SeniorCitizen", "int"), ("Partner", "string"),
    ("Dependents", "string"), ("tenure", "int"), ("PhoneService", "string"), ("MultipleLines", "string"),
    ("InternetService", "string"), ("OnlineSecurity", "string"), ("OnlineBackup", "string"),
    ("DeviceProtection", "string"), ("TechSupport", "string"), ("StreamingTV", "string"),
    ("StreamingMovies", "string"), ("Contract", "string"), ("PaperlessBilling", "string"),
    ("PaymentMethod", "string"), ("MonthlyCharges", "double"), ("TotalCharges", "string"), ("Churn", "string"),
)

TOTAL_CHARGES_SQL = f"""
SELECT customerID, tenure, MonthlyCharges, {decimal_sql("TotalCharges")} AS TotalCharges FROM churn_customers
"""

CHURN_LABEL_COUNTS_SQL = "SELECT Churn, count(*) AS count FROM churn_customers GROUP BY Churn"

CHURN_BY_TENURE_REFERENCE_SQL = """
SELECT tenure, Churn, count(Churn) AS count FROM churn_customers GROUP BY tenure, Churn
ORDER BY tenure ASC NULLS FIRST, Churn ASC NULLS FIRST
"""

MISSING_COUNTS_CHURN_SQL = missing_counts_sql("churn_customers", list(CHURN_TABLE_COLUMNS))

DESCRIBE_CHURN_CHARGES_SQL = describe_sql(
    "churn_customers", [("tenure", "int"), ("TotalCharges", "string"), ("MonthlyCharges", "double")]
)

_FEATURE_PAIRS_SQL = "\n  UNION ALL\n  ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, Churn FROM churn_customers"
    for f in ("gender", "SeniorCitizen", "tenure", "PaperlessBilling", "PaymentMethod")
)

TARGET_BREAKDOWN_SQL = f"""
WITH pairs AS (
  {_FEATURE_PAIRS_SQL}
)
SELECT feature, value, Churn, count(*) AS count FROM pairs GROUP BY feature, value, Churn
"""

CHURN_RATE_SQL = f"""
WITH pairs AS (
  {_FEATURE_PAIRS_SQL}
)
SELECT feature, value, count(*) AS customers, count(*) FILTER (WHERE Churn = 'Yes') AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM pairs GROUP BY feature, value
"""

FREQUENT_SERVICES_SQL = frequent_sql(
    "churn_customers",
    ["PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
     "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"],
    0.6,
)

TENURE_CHARGES_GRID_SQL = f"""
WITH base AS (
  SELECT CAST(tenure AS DOUBLE) AS x, {decimal_sql("TotalCharges")} AS y FROM churn_customers
),
used AS (SELECT * FROM base WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM used)
SELECT {bin_sql("x", "xl", "xh", 20)} AS tenure_bin, {bin_sql("y", "yl", "yh", 20)} AS charges_bin, count(*) AS count
FROM used, b GROUP BY ALL
"""

_PART_SQL = (
    "CASE WHEN CAST(('0x' || substr(md5('24:' || customerID), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 "
    "THEN 'train' ELSE 'test' END"
)

SPLIT_COUNTS_SQL = f"SELECT {_PART_SQL} AS part, count(*) AS rows FROM churn_customers GROUP BY 1"

TRAIN_TEST_SPLIT_SQL = f"SELECT customerID, {_PART_SQL} AS part FROM churn_customers"


_ATTRIBUTES = [n for n, _ in CHURN_TABLE_COLUMNS if n not in NOT_ATTRIBUTES]

CHURN_DRIVERS_SQL = "WITH c AS (SELECT DISTINCT ON (customerID) * FROM churn_customers),\nv AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, Churn AS label FROM c" for a in _ATTRIBUTES
) + """
),
p AS (SELECT * FROM v WHERE value IS NOT NULL AND label IS NOT NULL),
r AS (SELECT attribute, value, count(*) AS rn FROM p GROUP BY attribute, value),
l AS (SELECT attribute, label, count(*) AS ln FROM p GROUP BY attribute, label),
t AS (SELECT attribute, count(*) AS n, least(count(DISTINCT value), count(DISTINCT label)) AS k FROM p GROUP BY attribute),
o AS (SELECT attribute, value, label, count(*) AS seen FROM p GROUP BY attribute, value, label),
e AS (SELECT attribute, n, k, rn * ln / n AS expected, COALESCE(seen, 0) AS seen
      FROM t JOIN r USING (attribute) JOIN l USING (attribute) LEFT JOIN o USING (attribute, value, label)),
x AS (SELECT attribute, n, k, sum(power(seen - expected, 2) / expected) AS chi FROM e GROUP BY attribute, n, k)
SELECT attribute, COALESCE(n, 0) AS customers, CASE WHEN k > 1 THEN chi END AS chi_square,
       CASE WHEN k > 1 THEN sqrt(chi / (n * (k - 1))) END AS cramers_v
FROM (SELECT DISTINCT attribute FROM v) LEFT JOIN x USING (attribute)
"""

CHURN_SURVIVAL_SQL = """
WITH c AS (SELECT DISTINCT ON (customerID) * FROM churn_customers),
m AS (SELECT Contract, tenure, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS churned
      FROM c WHERE tenure IS NOT NULL AND Churn IS NOT NULL GROUP BY Contract, tenure),
r AS (SELECT *, sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS at_risk FROM m)
SELECT Contract, tenure, CAST(at_risk AS BIGINT) AS at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival
FROM r
"""

CROSSTAB_SENIOR_INTERNET_SQL = """
SELECT COALESCE(CAST(SeniorCitizen AS VARCHAR), 'null') AS SeniorCitizen_InternetService,
  count(*) FILTER (WHERE InternetService = 'DSL') AS DSL,
  count(*) FILTER (WHERE InternetService = 'Fiber optic') AS "Fiber optic",
  count(*) FILTER (WHERE InternetService = 'No') AS No
FROM churn_customers GROUP BY 1
"""


def load_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHURN_TABLE)


def blank_as_null(df: DataFrame) -> DataFrame:
    """Text fields that are empty or only blanks become NULL; other columns are unchanged."""
    return df.select(
        *[
            F.when(F.trim(col(f.name)) != "", col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else col(f.name)
            for f in df.schema.fields
        ]
    )


def total_charges_number() -> Column:
    """``TotalCharges`` text as a double; blank or unreadable text is NULL."""
    return parse_decimal(F.col("TotalCharges"), "double")


def prepare_churn(df: DataFrame) -> DataFrame:
    """The export with ``TotalCharges`` as a number (blank or unreadable text missing)."""
    return df.withColumn("TotalCharges", total_charges_number())


def churn_total_charges_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, tenure, monthly and total charges, the total read as a number."""
    churn = load_churn(spark, data_dir)
    return churn.select(KEY, "tenure", "MonthlyCharges", total_charges_number().alias("TotalCharges"))


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per churn label."""
    return load_churn(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))


CHURN_BY_TENURE_SQL = """
SELECT tenure, Churn, count(Churn) AS count
FROM {churn}
GROUP BY tenure, Churn
ORDER BY tenure ASC NULLS FIRST, Churn ASC NULLS FIRST
"""


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label counts per tenure month, by ascending tenure."""
    return spark.sql(CHURN_BY_TENURE_SQL, churn=load_churn(spark, data_dir))


def missing_counts_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every churn column (NULL, NaN, or the text NaN)."""
    return missing_counts(load_churn(spark, data_dir))


def describe_churn_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of tenure, TotalCharges and MonthlyCharges as exported."""
    return describe_columns(load_churn(spark, data_dir), ["tenure", "TotalCharges", "MonthlyCharges"])


def feature_values(churn: DataFrame) -> DataFrame:
    """One row per (customer row, feature): feature name, its value as text, and the label."""
    return long_values(churn, CHURN_FEATURES, "string", keep=[LABEL], label="feature", value="value")


def churn_target_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the churn label against five attributes, from one scan in one long table."""
    pairs = feature_values(load_churn(spark, data_dir))
    return pairs.groupBy("feature", "value", LABEL).agg(F.count(F.lit(1)).alias("count"))


def churn_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churned customers per value of each of five attributes."""
    pairs = feature_values(load_churn(spark, data_dir))
    churned = F.count_if(F.col(LABEL) == CHURNED)
    return pairs.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        churned.alias("churned"),
        (churned / F.count(F.lit(1))).alias("churn_rate"),
    )


def churn_crosstab_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value of each service column and churn label, as one long table."""
    return crosstab_long(load_churn(spark, data_dir), SERVICE_COLUMNS, "Churn", names=("service", "value"))


def crosstab_senior_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table of SeniorCitizen against InternetService."""
    return crosstab(load_churn(spark, data_dir), "SeniorCitizen", "InternetService")


def frequent_churn_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequent values of the nine service columns at support 0.6."""
    return frequent_values(load_churn(spark, data_dir), SERVICE_COLUMNS, SERVICE_SUPPORT)


def tenure_charges_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenure / total-charges scatter plot as counts on a 20 x 20 grid."""
    churn = load_churn(spark, data_dir)
    return grid_counts(
        churn, F.col("tenure"), total_charges_number(), GRID_BINS, x_name="tenure_bin", y_name="charges_bin"
    )


def assign_parts(churn: DataFrame) -> DataFrame:
    """Each row's part, ``train`` or ``test``, decided by its customer id alone."""
    return churn.withColumn("part", split_part(F.col(KEY), TRAIN_FRACTION, SPLIT_SEED))


def churn_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the training and test parts of the churn export.

    The export is read with blank fields as missing, audited for missing
    values per column (the audit is written as a one-row table in the run
    folder), split 70/30 by customer id with seed 24, and each part counted.
    """
    churn = blank_as_null(load_churn(spark, data_dir))
    missing_counts(churn).write.mode("errorifexists").parquet(f"{run_folder(spark, 'churn_split_counts')}/audit")
    parts = [F.struct(F.lit(p).alias("part"), F.count_if(F.col("part") == p).alias("rows")) for p in ("train", "test")]
    return assign_parts(churn).agg(F.array(*parts).alias("parts")).select(F.inline("parts"))


def churn_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every customer row to its training or test part and read the assignment back.

    The parts are stored partitioned by ``part``; the assignment depends only
    on the customer id, so every run writes the same parts.
    """
    folder = f"{run_folder(spark, 'churn_train_test_split')}/parts"
    assign_parts(load_churn(spark, data_dir)).write.partitionBy("part").mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).select(KEY, "part")


def customers_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with each customer once; rows of one customer are copies."""
    return load_churn(spark, data_dir).dropDuplicates([KEY])


def association(df: DataFrame, attributes: list[str], label: str) -> DataFrame:
    """How strongly each attribute goes with ``label``: ``attribute, customers, chi_square, cramers_v``.

    Pearson's statistic of the contingency table of the rows where both are present, and
    Cramer's V, which scales it to 0 to 1.  Both are NULL where the attribute or the label
    has fewer than two values.  All tables come from one scan, counted before the shuffle.
    """
    pairs = long_values(df.withColumn("_label", F.col(label)), attributes, "string", keep=["_label"], label="attribute")
    cells = pairs.where("value is not null and _label is not null").groupBy("attribute", "value", "_label").agg(F.count("*").alias("n"))
    by = lambda *keys: F.sum("n").over(Window.partitionBy("attribute", *keys))
    cells = cells.withColumns({"_row": by("value"), "_column": by("_label")})
    tables = cells.groupBy("attribute").agg(
        F.sum("n").alias("customers"),
        F.sum(F.col("n").cast("double") * F.col("n") / F.col("_row") / F.col("_column")).alias("_sum"),
        F.least(F.count_distinct("value"), F.count_distinct("_label")).alias("_k"),
    )
    chi = F.when(F.col("_k") > 1, F.greatest(F.col("customers") * (F.col("_sum") - 1), F.lit(0.0)))
    named = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, attributes))).alias("attribute"))
    return named.join(tables, "attribute", "left").select(
        "attribute",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        chi.alias("chi_square"),
        F.when(F.col("_k") > 1, F.least(F.sqrt(chi / F.col("customers") / (F.col("_k") - 1)), F.lit(1.0))).alias("cramers_v"),
    )


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer attributes go with churn, by Cramer's V."""
    customers = customers_once(spark, data_dir)
    return association(customers, [c for c in customers.columns if c not in NOT_ATTRIBUTES], LABEL)


def churn_survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of customers still there after each month of tenure, per contract type (Kaplan-Meier)."""
    known = customers_once(spark, data_dir).where(F.col("tenure").isNotNull() & F.col(LABEL).isNotNull())
    months = known.groupBy("Contract", "tenure").agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == CHURNED).alias("churned"))
    # One row per contract type and month from here on.
    contract = Window.partitionBy("Contract")
    months = months.withColumn("at_risk", F.sum("n").over(contract.orderBy(F.desc("tenure"))))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(contract.orderBy("tenure"))
    return months.select("Contract", "tenure", "at_risk", "churned", stayed.alias("survival"))


def service_bundles(customers: DataFrame, services: Sequence[str] = SERVICE_COLUMNS, support: float = 0.1) -> DataFrame:
    """Combinations of service values that more than ``support`` of all customers have: ``(bundle, customers, churned)``.

    A bundle to which all of its customers add the same further value is left out for the larger
    one.  Customers are first counted per set of services, so the cube over all choices of
    columns grows with the number of such sets, not of customers.
    """
    counted = customers.groupBy(*services).agg(F.count("*").alias("customers"), F.count_if(F.col(LABEL) == CHURNED).alias("churned"))
    total = customers.agg(F.count("*")).scalar()
    cells = counted.cube(*services).agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"), *[F.grouping(c).alias(f"_{c}") for c in services])
    for c in services:
        cells = cells.where(F.col(c).isNotNull() | (F.col(f"_{c}") == 1))
    parts = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), c)) for c in services]))
    often = cells.select(parts.alias("parts"), "customers", "churned").where((F.size("parts") > 0) & (F.col("customers") > support * total))
    named = saved(often.withColumn("bundle", F.array_join("parts", ", ")))
    smaller = F.transform("parts", lambda _, i: F.array_join(F.filter("parts", lambda _, k: k != i), ", "))
    within = named.select(F.explode(smaller).alias("bundle"), "customers").distinct()
    return named.join(within, ["bundle", "customers"], "left_anti").select("bundle", "customers", "churned")


def churn_service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The services that more than a tenth of the customers have together, and how many of these left."""
    return service_bundles(customers_once(spark, data_dir))


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "churn_total_charges_parse",
    "churn_label_counts",
    "churn_by_tenure",
    "missing_counts_churn",
    "describe_churn_charges",
    "churn_target_breakdown",
    "churn_rate_by_feature",
    "churn_crosstab_grid",
    "crosstab_senior_internet",
    "frequent_churn_services",
    "tenure_charges_grid",
    "churn_split_counts",
    "churn_train_test_split",
    "churn_drivers",
    "churn_survival_by_contract",
    "churn_service_bundles",
)
