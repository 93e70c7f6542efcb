"""Landing loan files into tables: load once, keep the latest version, drop repeats, quarantine.

Loan lines arrive in CSV files in a landing folder.  The same content can
land twice (a line written twice in a file, or a whole file uploaded again
under a new name), and a later file can restate a loan with a newer status.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.dates import month_text_start, utc_date
from tablewise.operators.dedupe import first_of_repeats
from tablewise.plans.loans import LOAN_TABLE_COLUMNS, clean_loans, dti_cleaned, load_loans
from tablewise.session import read_table, run_folder, unique_name
from tablewise.sources.buckets import merge_buckets, read_buckets
from tablewise.sources.landing import data_files, duplicate_files, files_to_load, is_loadable, mark_copies
from tablewise.sources.tables import append_json_lines, read_json_lines

LANDING_TABLE = "landing_files"
# Where a loan line came from and when that file landed.
SOURCE, LANDED = "source_file", "landed_at"


class DataQualityError(RuntimeError):
    """A cleaning check failed; nothing was published."""


_FILE_NAME_SQL = "regexp_extract(path, '([^/]*)$', 1)"

LIST_LANDING_FILES_SQL = f"""
SELECT path, length, modification_time FROM landing_files
WHERE length > 0 AND NOT starts_with({_FILE_NAME_SQL}, '.') AND NOT starts_with({_FILE_NAME_SQL}, '_')
"""

DUPLICATE_LANDING_FILES_SQL = """
WITH g AS (
  SELECT path, content_md5, length, modification_time,
         first_value(path) OVER (PARTITION BY content_md5 ORDER BY modification_time, path) AS first_path,
         count(*) OVER (PARTITION BY content_md5) AS copies
  FROM landing_files WHERE content_md5 IS NOT NULL AND length > 0
)
SELECT path, content_md5, length, modification_time, first_path, path = first_path AS is_first
FROM g WHERE copies >= 2
"""

TAKEN_FILES_SQL = f"""
WITH firsts AS (
  SELECT path FROM (
    SELECT path, row_number() OVER (PARTITION BY content_md5 ORDER BY modification_time, path) AS rn
    FROM landing_files WHERE content_md5 IS NOT NULL) WHERE rn = 1
),
taken AS (
  SELECT path FROM landing_files
  WHERE path LIKE '%.csv' AND NOT starts_with({_FILE_NAME_SQL}, '.') AND NOT starts_with({_FILE_NAME_SQL}, '_')
    AND (content_md5 IS NULL OR path IN (SELECT path FROM firsts))
)"""

RECONCILED_FILES_SQL = TAKEN_FILES_SQL + f""",
counted AS (SELECT source_file AS path, count(*) AS rows FROM loan_applications GROUP BY source_file)
SELECT path, length, COALESCE(rows, 0) AS rows,
       CASE WHEN modification_time IS NULL THEN 'unlisted'
            WHEN path NOT LIKE '%.csv' OR starts_with({_FILE_NAME_SQL}, '.') OR starts_with({_FILE_NAME_SQL}, '_') THEN 'ignored'
            WHEN path NOT IN (SELECT path FROM taken) THEN 'copy'
            WHEN rows IS NULL THEN 'no rows' ELSE 'loaded' END AS state
FROM landing_files FULL JOIN counted USING (path)
"""

LOAD_ONCE_SQL = TAKEN_FILES_SQL + " SELECT * FROM loan_applications WHERE source_file IN (SELECT path FROM taken)"

LATEST_LOANS_SQL = TAKEN_FILES_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM loan_applications WHERE source_file IN (SELECT path FROM taken)
) WHERE rn = 1
"""

_CONTENT_COLUMNS_SQL = ", ".join(f'"{n}"' for n, _ in LOAN_TABLE_COLUMNS if n not in ("source_file", "landed_at"))

DEDUPE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT_COLUMNS_SQL} ORDER BY landed_at, source_file) AS rn
  FROM loan_applications
) WHERE rn = 1
"""

QUARANTINE_SQL = """
SELECT id, source_file, 'missing_status' AS reason, COALESCE(dti, dti_joint) AS dti_cleaned
FROM loan_applications WHERE loan_status IS NULL
UNION ALL
SELECT id, source_file, 'missing_dti', COALESCE(dti, dti_joint) FROM loan_applications
WHERE dti IS NULL AND dti_joint IS NULL
UNION ALL
SELECT id, source_file, 'dti_over_100', COALESCE(dti, dti_joint) FROM loan_applications
WHERE COALESCE(dti, dti_joint) > 100
"""


# Days after the end of its issue month beyond which a landed loan line counts as late.
LATE_AFTER_DAYS = 60

LANDING_LAG_SQL = f"""
WITH l AS (
  SELECT source_file, landed_at,
         date_diff('day', last_day(CAST(try_strptime('01-' || issue_d, '%d-%b-%Y') AS DATE)),
                   CAST(timezone('UTC', landed_at) AS DATE)) AS lag
  FROM loan_applications
)
SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE lag > {LATE_AFTER_DAYS}) AS late_lines,
       count(*) FILTER (WHERE lag > {LATE_AFTER_DAYS}) / count(*) AS late_share,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY source_file
"""


def load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)


# ------------------------------------------------------------ the landing folder


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files of the landing folder, as a folder read sees them: path, size and time."""
    return data_files(load_listing(spark, data_dir))


def duplicate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content equals another file's, with the first copy of each."""
    return duplicate_files(load_listing(spark, data_dir))


def landing_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each landed file's lines arrived: lines landed more than 60 days after their issue month.

    The lag of a line is the days from the last day of its issue month
    (``issue_d``, ``Mon-YYYY``) to the UTC date its file landed; an
    unreadable issue month gives no lag.  One row per landed file.
    """
    lines = load_loans(spark, data_dir)
    lag = F.datediff(utc_date(F.col(LANDED)), F.last_day(month_text_start(F.col("issue_d"))))
    late = F.count_if(lag > LATE_AFTER_DAYS)
    return lines.groupBy(SOURCE).agg(
        F.min(LANDED).alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        late.alias("late_lines"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.max(lag).alias("max_lag_days"),
    )


def reconcile_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of each file: its size, its loan lines and its state.

    States, the first that applies: ``unlisted`` (lines name a file that the listing lacks),
    ``ignored`` (no visible CSV file), ``copy`` (of an earlier file), ``no rows``, ``loaded``.
    """
    counted = lines.groupBy(F.col(SOURCE).alias("path")).agg(F.count("*").alias("rows"))
    both = mark_copies(listing).join(counted, "path", "full_outer")
    state = (
        F.when(F.col("is_copy").isNull(), "unlisted")
        .when(~is_loadable(F.col("path")), "ignored")
        .when(F.col("is_copy"), "copy")
        .when(F.col("rows").isNull(), "no rows")
        .otherwise("loaded")
    )
    return both.select("path", "length", F.coalesce("rows", F.lit(0)).alias("rows"), state.alias("state"))


def reconcile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder against the loaded loan lines, file by file."""
    return reconcile_files(load_listing(spark, data_dir), load_loans(spark, data_dir))


# ------------------------------------------------------------ load once


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose source file is in ``files`` (a semi-join on the file path)."""
    return lines.join(files.select(F.col("path").alias(SOURCE)), SOURCE, "left_semi").select(*lines.columns)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log table, empty as long as nothing has been written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


PLANNED_SCHEMA, LOADED_SCHEMA = "batch int, path string", "batch int, folder string"


def load_new_files(spark: SparkSession, listing: DataFrame, lines: DataFrame, raw_path: str, manifest_path: str) -> int:
    """Append the lines of every taken, not yet loaded file to the raw table; return the file count.

    All new files form one batch.  Its list of files is recorded first, then its lines are
    written to a new folder, then the folder is recorded.  A run stopped in between loads the
    same batch again on restart; lines in a folder that was never recorded are not read.
    """
    planned = read_log(spark, f"{manifest_path}/planned", PLANNED_SCHEMA)
    loaded = read_log(spark, f"{manifest_path}/loaded", LOADED_SCHEMA)
    last = planned.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    new = files_to_load(listing).select("path").join(planned, "path", "left_anti")
    new.select(F.lit(last + 1).alias("batch"), "path").write.mode("append").parquet(f"{manifest_path}/planned")
    waiting = read_log(spark, f"{manifest_path}/planned", PLANNED_SCHEMA).join(loaded, "batch", "left_anti")
    paths = [F.count("*").alias("files"), F.min("path").alias("low"), F.max("path").alias("high")]
    batches = sorted(waiting.groupBy("batch").agg(*paths).collect())
    for batch, _, low, high in batches:
        folder = f"{raw_path}/{unique_name('batch')}"
        # Where the lines are stored file by file, the range lets Parquet skip those of other batches.
        near = lines.where(F.col(SOURCE).between(low, high))
        lines_of(near, waiting.where(F.col("batch") == batch)).write.parquet(folder)
        done = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(folder).alias("folder"))
        done.write.mode("append").parquet(f"{manifest_path}/loaded")
    return sum(r["files"] for r in batches)


def read_loaded(spark: SparkSession, manifest_path: str, lines: DataFrame) -> DataFrame:
    """The rows loaded by :func:`load_new_files`, in the columns of ``lines``."""
    folders = [r["folder"] for r in read_log(spark, f"{manifest_path}/loaded", LOADED_SCHEMA).select("folder").collect()]
    return spark.read.schema(lines.schema).parquet(*folders) if folders else lines.where("false")


def landed_before(listing: DataFrame, micros: int) -> DataFrame:
    """Files that landed by an instant, given in microseconds since 1970 so that no time zone matters."""
    return listing.where(F.unix_micros("modification_time") <= micros)


def landing_instants(listing: DataFrame, shares: list[float]) -> list[int]:
    """The instants by which about these shares of the files had landed, in microseconds since 1970."""
    return listing.agg(F.percentile_approx(F.unix_micros("modification_time"), shares)).first()[0] or []


def load_landing_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed loan file into a raw table exactly once, as files arrive.

    The listing is replayed in three arrivals (files landed by the first and
    second thirds of the landing period, then all); each arrival loads only
    the files not yet recorded.
    """
    listing = load_listing(spark, data_dir)
    lines = load_loans(spark, data_dir)
    folder = run_folder(spark, "load_landing_files_once")
    for files in [*(landed_before(listing, at) for at in landing_instants(listing, [1 / 3, 2 / 3])), listing]:
        load_new_files(spark, files, lines, f"{folder}/raw", f"{folder}/manifest")
    return read_loaded(spark, f"{folder}/manifest", lines)


# ------------------------------------------------------------ latest version per loan


def merge_latest(target_path: str, lines: DataFrame) -> list[int]:
    """Merge loan ``lines`` into the table at ``target_path``: one row per id, the latest landed.

    Ties in ``landed_at`` go to the greatest ``source_file``.  The order of merges does not
    matter, and only the buckets with newer lines are written again; their numbers are returned.
    """
    return merge_buckets(target_path, lines, ["id"], [LANDED, SOURCE])


def upsert_latest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per loan id, merging restatements from later files, ignoring re-uploads.

    Files arrive in two steps (the earlier half of the landing times, then
    all); each step merges the lines of the taken files into the table.
    """
    listing = load_listing(spark, data_dir)
    lines = load_loans(spark, data_dir)
    folder = run_folder(spark, "upsert_latest_loans")
    taken = files_to_load(listing).select("path", "modification_time")
    for half in landing_instants(listing, [0.5]):
        early = F.unix_micros("modification_time") <= half
        merge_latest(folder, lines_of(lines, taken.where(early)))
        merge_latest(folder, lines_of(lines, taken.where(~early)))
    return read_buckets(folder, lines)


# ------------------------------------------------------------ repeats


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per repeated content (all columns but source and landing time), the earliest landed."""
    return first_of_repeats(lines, ignore=[SOURCE, LANDED], order=[LANDED, SOURCE])


def dedupe_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan lines with repeats removed: the same content landed twice keeps its first landing."""
    return dedupe_lines(load_loans(spark, data_dir))


# ------------------------------------------------------------ quarantine

# Names of the cleaning checks a loan line can fail.
MISSING_STATUS, MISSING_DTI, DTI_OVER_100 = "missing_status", "missing_dti", "dti_over_100"


def failed_checks(lines: DataFrame) -> DataFrame:
    """One row per (line, failed check): id, source_file, reason, dti_cleaned.

    Checks: no status (the cleaning drops such lines); no dti and no joint
    dti; dti (else joint dti) above 100, NaN counting as above.  One scan,
    no shuffle: each line carries the array of its failures, exploded.
    """
    dti = dti_cleaned()
    reasons = F.array_compact(
        F.array(
            F.when(F.col("loan_status").isNull(), F.lit(MISSING_STATUS)),
            F.when(F.col("dti").isNull() & F.col("dti_joint").isNull(), F.lit(MISSING_DTI)),
            F.when(dti > 100, F.lit(DTI_OVER_100)),
        )
    )
    return lines.select("id", SOURCE, F.explode(reasons).alias("reason"), dti.alias("dti_cleaned"))


def validate_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean loans and, beside them, the lines that fail a cleaning check with the reason.

    The checks only report: the clean table is exactly the cleaning
    pipeline's output (it drops lines without a status and nothing else).
    Returns the quarantine table.
    """
    lines = load_loans(spark, data_dir)
    folder = run_folder(spark, "validate_loan_rows")
    clean_loans(lines).write.mode("errorifexists").parquet(f"{folder}/clean")
    failed_checks(lines).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


# ------------------------------------------------------------ publish


def check_cleaned(raw: DataFrame, published: DataFrame) -> None:
    """Rows lost equal the NULL statuses; no NULL left in loan_status or revolutil_cleaned."""
    expected = raw.agg(F.count("loan_status").alias("n")).collect()[0]["n"]
    got = published.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("loan_status").isNull()).alias("no_status"),
        F.count_if(F.col("revolutil_cleaned").isNull()).alias("no_util"),
    ).collect()[0]
    problems = []
    if got["n"] != expected:
        problems.append(f"{got['n']} rows kept, {expected} rows have a status")
    if got["no_status"]:
        problems.append(f"{got['no_status']} rows without loan_status")
    if got["no_util"]:
        problems.append(f"{got['no_util']} rows without revolutil_cleaned")
    if problems:
        raise DataQualityError("; ".join(problems))


def clean_loans_to_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Clean the raw loan lines and save them as a new Parquet table (failing if it exists)."""
    raw = load_loans(spark, data_dir)
    name = name or unique_name("loans_clean")
    folder = run_folder(spark, "clean_loans_to_table")
    clean_loans(raw).write.parquet(f"{folder}/{name}")
    check_cleaned(raw, spark.read.parquet(f"{folder}/{name}"))
    return spark.catalog.createTable(name, path=f"{folder}/{name}", source="parquet")


def export_clean_loans_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned loans as JSON Lines to a folder and read the folder back."""
    cleaned = clean_loans(load_loans(spark, data_dir))
    folder = f"{run_folder(spark, 'export_clean_loans_json')}/landing"
    append_json_lines(cleaned, folder)
    return read_json_lines(spark, folder, cleaned.schema)


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "list_landing_files",
    "duplicate_landing_files",
    "landing_lag_by_file",
    "reconcile_landing_files",
    "load_landing_files_once",
    "upsert_latest_loans",
    "dedupe_loan_rows",
    "validate_loan_rows",
    "clean_loans_to_table",
    "export_clean_loans_json",
)
