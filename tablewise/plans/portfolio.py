"""The loan book over time: versions of each loan, status moves, month ends, vintages, and the nightly refresh.

Landed files restate loans.  All jobs here read the lines of the files a loader takes
(visible CSV files that are not a copy of an earlier one) and order a loan's lines by
``landed_at``, ties by ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import month_text_start, utc_month
from tablewise.plans.ingest import (
    LANDED,
    LOADED_SCHEMA,
    SOURCE,
    TAKEN_FILES_SQL,
    check_cleaned,
    failed_checks,
    landed_before,
    landing_instants,
    lines_of,
    load_listing,
    load_new_files,
    merge_latest,
    read_log,
)
from tablewise.plans.loans import BAD, BAD_LIST_SQL, BAD_STATUSES, LOAN_TABLE_COLUMNS, bad_loan_label, clean_loans, exposure, load_loans
from tablewise.session import run_folder, unique_name
from tablewise.sources.buckets import read_buckets
from tablewise.sources.landing import files_to_load

# An issue month as the files write it.
ISSUE_MONTH = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}"

_USED_SQL = TAKEN_FILES_SQL + """,
used AS (SELECT * FROM loan_applications WHERE source_file IN (SELECT path FROM taken)),
lines AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, source_file) AS rn FROM used) WHERE rn = 1
)"""

_CONTENT_SQL = ", ".join(f'"{n}"' for n, _ in LOAN_TABLE_COLUMNS if n not in ("id", "source_file", "landed_at"))

LOAN_HISTORY_SQL = _USED_SQL + f""",
marked AS (
  SELECT *, row({_CONTENT_SQL}) AS content, lag(row({_CONTENT_SQL})) OVER w AS before, row_number() OVER w AS place
  FROM lines WINDOW w AS (PARTITION BY id ORDER BY landed_at, source_file)
)
SELECT * EXCLUDE (content, before, place), CAST(row_number() OVER w AS INTEGER) AS version,
       lead(landed_at) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM marked WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY landed_at, source_file)
"""

STATUS_MOVES_SQL = _USED_SQL + """,
moves AS (
  SELECT lag(loan_status) OVER w AS from_status, loan_status AS to_status, row_number() OVER w AS place
  FROM lines WINDOW w AS (PARTITION BY id ORDER BY landed_at, source_file)
)
SELECT from_status, to_status, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves WHERE place > 1 GROUP BY from_status, to_status
"""

EXPOSURE_BY_MONTH_END_SQL = _USED_SQL + f""",
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(timezone('UTC', landed_at))),
                                     date_trunc('month', max(timezone('UTC', landed_at))), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM used
),
known AS (
  SELECT month, grade, loan_status, revol_bal, loan_status IN ({BAD_LIST_SQL}) AS bad,
         row_number() OVER (PARTITION BY month, id ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM months JOIN lines ON timezone('UTC', landed_at) < month + INTERVAL 1 MONTH
)
SELECT last_day(month) AS month_end, grade, count(*) AS loans, count(*) FILTER (WHERE bad) AS bad_loans,
       CAST(sum(CASE WHEN bad THEN -10 ELSE 1 END * CAST(revol_bal AS BIGINT)) AS BIGINT) AS sum_exposure
FROM known WHERE rn = 1 AND loan_status IS NOT NULL GROUP BY month, grade
"""

VINTAGE_BAD_RATES_SQL = _USED_SQL + f""",
loans AS (
  SELECT arg_max(COALESCE(issue_d, ''), (landed_at, source_file)) AS issue_d,
         min(landed_at) FILTER (WHERE loan_status IN ({BAD_LIST_SQL})) AS turned
  FROM lines GROUP BY id
),
aged AS (
  SELECT issue_month, date_diff('month', issue_month, CAST(timezone('UTC', turned) AS DATE)) AS age
  FROM (SELECT CAST(strptime('01-' || issue_d, '%d-%b-%Y') AS DATE) AS issue_month, turned
        FROM loans WHERE regexp_full_match(issue_d, '{ISSUE_MONTH}'))
),
sizes AS (SELECT issue_month, count(*) AS loans FROM aged GROUP BY issue_month)
SELECT issue_month, CAST(age AS INTEGER) AS age, count(*) AS turned_bad, loans,
       sum(count(*)) OVER (PARTITION BY issue_month ORDER BY age) / loans AS bad_rate
FROM aged JOIN sizes USING (issue_month) WHERE age IS NOT NULL GROUP BY issue_month, age, loans
"""

PORTFOLIO_SQL = _USED_SQL + f""",
latest AS (
  SELECT *, CASE WHEN loan_status IN ({BAD_LIST_SQL}) THEN 'yes' ELSE 'No' END AS bad_loan,
         row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM lines
)
SELECT bad_loan, grade, count(*) AS loans,
       CAST(sum(CASE WHEN bad_loan = 'yes' THEN -10 ELSE 1 END * CAST(revol_bal AS BIGINT)) AS BIGINT) AS sum_exposure
FROM latest WHERE rn = 1 AND loan_status IS NOT NULL GROUP BY bad_loan, grade
"""


def used_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan lines of the files a loader takes."""
    return lines_of(load_loans(spark, data_dir), files_to_load(load_listing(spark, data_dir)))


# ------------------------------------------------------------ versions of a loan

VERSION_COLUMNS = "version int, valid_to timestamp, is_current boolean"
HISTORY_LOG = "batch int, run string"


def loan_versions(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Versions that ``lines`` open or close, given the ``known`` current version of each loan.

    A line opens a version if it is the loan's first or differs from the line before it in
    any column but file and landing time (NULL equals NULL, NaN equals NaN).  Lines that did
    not land after the start of the current version are known already and change nothing.
    A loan has at most one line per landed file here, so no loan's window grows with copies.
    """
    content = F.struct(*[F.col(c) for c in lines.columns if c not in ("id", SOURCE, LANDED)])
    rows = lines.withColumn("version", F.lit(None).cast("int")).unionByName(known.select(*lines.columns, "version"))
    # All of a loan's rows meet once, for dropping copies as well as for the windows.
    rows = rows.repartition("id").dropDuplicates(["id", SOURCE, "version"]).withColumn("_at", F.struct(LANDED, SOURCE))
    loan = Window.partitionBy("id")
    ordered = loan.orderBy("_at", F.col("version").asc_nulls_last())
    started = F.max(F.when(F.col("version").isNotNull(), F.col("_at"))).over(loan)
    rows = rows.withColumn("_started", started).where("version is not null or _started is null or _at > _started")
    rows = rows.withColumns({"_content": content, "_before": F.lag(content).over(ordered)})
    opened = rows.where(F.col("_before").isNull() | ~F.col("_content").eqNullSafe(F.col("_before")))
    first = F.coalesce(F.max("version").over(loan), F.lit(1))
    return opened.select(
        *lines.columns,
        (first + F.row_number().over(ordered) - 1).alias("version"),
        F.lead(LANDED).over(ordered).alias("valid_to"),
        F.lead("id").over(ordered).isNull().alias("is_current"),
    )


def merge_history(spark: SparkSession, target_path: str, lines: DataFrame, batch: int) -> None:
    """Add newly landed ``lines`` to the saved history; batches come in the order of landing.

    Closed versions are only ever appended.  Each merge writes the current versions and
    those it closed under a new run name and then records the run, so a stopped merge is
    never read, and merging the same lines again changes nothing.
    """
    run = unique_name("run")
    current = read_history(spark, target_path, lines).where("is_current")
    versions = loan_versions(lines, current).withColumn("run", F.lit(run))
    versions.write.mode("append").partitionBy("run", "is_current").parquet(f"{target_path}/versions")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(run).alias("run")).write.mode("append").parquet(f"{target_path}/log")


def read_history(spark: SparkSession, target_path: str, lines: DataFrame) -> DataFrame:
    """All versions saved by :func:`merge_history`, for lines with the columns of ``lines``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
    # One log row per merge.
    runs = [r["run"] for r in read_log(spark, f"{target_path}/log", HISTORY_LOG).orderBy("batch").collect()]
    saved = read_log(spark, f"{target_path}/versions", f"{columns}, {VERSION_COLUMNS}, run string")
    valid = (F.col("run") == (runs[-1] if runs else "")) | (F.col("run").isin(runs) & ~F.col("is_current"))
    return saved.where(valid).select(*lines.columns, "version", "valid_to", "is_current")


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every loan with the time it was valid.

    Lines arrive in two steps (the earlier half of the landing times, then the rest); each
    is merged into the saved history.
    """
    lines, folder = used_lines(spark, data_dir), run_folder(spark, "loan_history")
    landed = F.unix_micros(LANDED)
    for half in landing_instants(load_listing(spark, data_dir), [0.5]):
        merge_history(spark, folder, lines.where(landed <= half), 1)
        merge_history(spark, folder, lines.where(landed > half), 2)
    return read_history(spark, folder, lines)


def loan_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a restated loan moves from one status to another, and the share of each move."""
    lines = used_lines(spark, data_dir).select("id", SOURCE, LANDED, "loan_status").dropDuplicates(["id", SOURCE])
    before = F.lag(F.struct("loan_status")).over(Window.partitionBy("id").orderBy(LANDED, SOURCE))
    moves = lines.withColumn("_before", before).where(F.col("_before").isNotNull())
    counted = moves.groupBy(F.col("_before.loan_status").alias("from_status"), F.col("loan_status").alias("to_status"))
    counted = counted.agg(F.count("*").alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))


# ------------------------------------------------------------ the book over time


def exposure_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, bad loans and signed exposure per grade, as known at the end of each month.

    A loan's last line of a month counts until the month of its next one.  Each is entered
    once and taken out once, and running totals per grade give the months between, so the
    work does not grow with loans times months.
    """
    used = used_lines(spark, data_dir)
    month = utc_month(F.col(LANDED))
    state = F.struct("loan_status", "grade", "revol_bal")
    monthly = used.groupBy("id", month.alias("month")).agg(F.max_by(state, F.struct(LANDED, SOURCE)).alias("now"))
    monthly = monthly.withColumn("until", F.lead("month").over(Window.partitionBy("id").orderBy("month")))
    known = monthly.where("now.loan_status is not null").select("month", "until", "now.*").withColumn("bad_loan", bad_loan_label())

    entries = F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    amounts = {
        "loans": F.lit(1),
        "bad_loans": (F.col("bad_loan") == BAD).cast("int"),
        "exposure": F.coalesce(exposure(), F.lit(0)),
        "balances": F.col("revol_bal").isNotNull().cast("int"),
    }
    changes = known.select("grade", *[v.alias(k) for k, v in amounts.items()], F.inline(entries)).where("month is not null")
    changes = changes.groupBy("grade", "month").agg(*[F.sum(F.col("sign") * F.col(k)).alias(k) for k in amounts])
    # From here on there is at most one row per grade and month.
    ordered = Window.partitionBy("grade").orderBy("month")
    last = used.agg(F.max(month)).scalar()
    totals = changes.select(
        "grade",
        *[F.sum(k).over(ordered).alias(k) for k in amounts],
        F.sequence("month", F.coalesce(F.add_months(F.lead("month").over(ordered), -1), last), F.expr("interval 1 month")).alias("months"),
    )
    return totals.where("loans > 0").select(F.explode("months").alias("month"), "*").select(
        F.last_day("month").alias("month_end"),
        "grade",
        "loans",
        "bad_loans",
        F.when(F.col("balances") > 0, F.col("exposure")).alias("sum_exposure"),
    )


def vintage_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each issue month's loans that had turned bad by each age in months.

    A loan turns bad when its first line with a bad status lands; recovery does not count.
    """
    loans = used_lines(spark, data_dir).groupBy("id").agg(
        F.max_by("issue_d", F.struct(LANDED, SOURCE)).alias("issue_d"),
        F.min(F.when(F.col("loan_status").isin(list(BAD_STATUSES)), F.col(LANDED))).alias("turned"),
    )
    issued = loans.where(F.col("issue_d").rlike(rf"\A{ISSUE_MONTH}\z")).select(month_text_start(F.col("issue_d")).alias("issue_month"), "turned")
    number = lambda day: F.year(day) * 12 + F.month(day)
    age = number(utc_month(F.col("turned"))) - number(F.col("issue_month"))
    counted = issued.groupBy("issue_month", age.alias("age")).agg(F.count("*").alias("turned_bad"))
    # Loans that never turned bad have no age; they sort last and count in the whole only.
    month = Window.partitionBy("issue_month")
    by_age = month.orderBy(F.col("age").asc_nulls_last())
    rated = counted.withColumn("loans", F.sum("turned_bad").over(month))
    return rated.withColumn("bad_rate", F.sum("turned_bad").over(by_age) / F.col("loans")).where("age is not null")


# ------------------------------------------------------------ the nightly refresh


def exposure_report(cleaned: DataFrame) -> DataFrame:
    """Loans and signed exposure per label and grade."""
    return cleaned.groupBy("bad_loan", "grade").agg(F.count("*").alias("loans"), F.sum(exposure()).alias("sum_exposure"))


def refresh_portfolio(spark: SparkSession, listing: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Bring the tables below ``folder`` up to date with the landed files and report the exposure.

    New files are loaded once; of each loaded batch, the lines that fail a check go to the
    quarantine table and all lines are merged into the current loans; these are cleaned,
    checked and saved.  A batch is recorded when it is through.  A run that was stopped
    takes the unrecorded batches again, which gives the same tables.
    """
    load_new_files(spark, listing, lines, f"{folder}/raw", f"{folder}/manifest")
    done = read_log(spark, f"{folder}/refreshed", "batch int, quarantine string")
    waiting = read_log(spark, f"{folder}/manifest/loaded", LOADED_SCHEMA).join(done, "batch", "left_anti")
    for batch, loaded in waiting.select("batch", "folder").orderBy("batch").collect():
        rows, quarantine = spark.read.schema(lines.schema).parquet(loaded), f"{folder}/quarantine/{unique_name('batch')}"
        failed_checks(rows).write.parquet(quarantine)
        merge_latest(f"{folder}/current", rows)
        record = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(quarantine).alias("quarantine"))
        record.write.mode("append").parquet(f"{folder}/refreshed")
    loans = read_buckets(f"{folder}/current", lines)
    cleaned = f"{folder}/cleaned/{unique_name('loans')}"
    clean_loans(loans).write.parquet(cleaned)
    check_cleaned(loans, spark.read.parquet(cleaned))
    return exposure_report(spark.read.parquet(cleaned))


def refresh_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run from landed files to exposure per label and grade, for two nights."""
    listing, lines = load_listing(spark, data_dir), load_loans(spark, data_dir)
    folder = run_folder(spark, "refresh_loan_portfolio")
    for night in landing_instants(listing, [0.5]):
        refresh_portfolio(spark, landed_before(listing, night), lines, folder)
    return refresh_portfolio(spark, listing, lines, folder)


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "loan_history",
    "loan_status_moves",
    "exposure_by_month_end",
    "vintage_bad_rates",
    "refresh_loan_portfolio",
)
