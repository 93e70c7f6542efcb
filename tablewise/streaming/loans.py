"""Loan lines as a stream: clean continuously, keep running counts per state and per landing day.

The source is a folder that landed Parquet (or CSV-converted) loan files
arrive in; Spark's file source records which files each micro-batch took in
its checkpoint, so a stopped job resumes where it left off.  Nothing is
dropped for lateness: no watermark is set, and the running aggregates keep
one state row per key (states, landing days), which stays small.

Sinks are exactly-once:

* cleaned rows go to Spark's Parquet file sink, whose commit log makes a
  replayed batch invisible twice;
* running counts go through ``foreachBatch`` into an upsert log: each batch
  overwrites its own ``batch_id=N`` folder with the new totals of the keys it
  changed, so a replay rewrites the same folder, and the current table is the
  latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewise.functions.dates import utc_date
from tablewise.functions.text import extract_digits, leading_integer, strip_unit
from tablewise.operators.dedupe import latest_per_key
from tablewise.plans.loans import BAD, BAD_STATUSES, bad_loan_label, dti_cleaned
from tablewise.sources.landing import files_to_load

BATCH_COLUMN = "batch_id"
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State partitions of counts with few keys (states, landing days).
FEW_KEYS = 8


def read_loan_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Landed loan files in ``folder`` as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def clean_stream(lines: DataFrame) -> DataFrame:
    """Row-by-row cleaning of a stream of lines, without the global mean fill.

    A running mean is never final, so ``revolutil_cleaned`` is left NULL
    where the text has no digits; rows with no status are dropped.
    """
    return lines.where(F.col("loan_status").isNotNull()).select(
        "id",
        "source_file",
        "landed_at",
        strip_unit(F.col("term"), "months").alias("term_cleaned"),
        extract_digits(F.col("emp_length")).alias("emplen_cleaned"),
        leading_integer(F.col("revol_util")).alias("revolutil_cleaned"),
        dti_cleaned().alias("dti_cleaned"),
        bad_loan_label().alias("bad_loan"),
    )


def state_counts(lines: DataFrame) -> DataFrame:
    """Running loans and bad loans per state, rows with a status only."""
    kept = lines.where(F.col("loan_status").isNotNull())
    return kept.groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(bad_loan_label() == BAD).alias("bad_loans")
    )


def day_counts(lines: DataFrame) -> DataFrame:
    """Running rows, distinct files and bad loans per UTC landing day.

    The files of a day are kept as a set in the state (a handful per day), as
    distinct aggregates are not available on streams.
    """
    return lines.groupBy(utc_date(F.col("landed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("source_file").alias("_files"),
        F.count_if(bad_loan_label() == BAD).alias("bad_loans"),
    )


def turning_bad(lines: DataFrame) -> DataFrame:
    """Per loan, the lines at which its status turned bad: ``(id, alerts)``, brought up to date with every line.

    A loan's lines are ordered by ``landed_at``, then ``source_file``.  An alert is a line with
    a bad status that is the first or follows one without.  The state keeps a loan's lines (file,
    time and status, copies once), so a late line can add, change or withdraw alerts.
    """
    line = F.struct("landed_at", "source_file", "loan_status")
    is_bad = lambda status: F.coalesce(status.isin(list(BAD_STATUSES)), F.lit(False))
    before = lambda i: F.when(i > 0, F.get("_lines", i - 1)["loan_status"])
    alerts = F.transform(
        "_lines",
        lambda r, i: F.when(
            is_bad(r["loan_status"]) & ~is_bad(before(i)),
            F.struct(
                r["source_file"].alias("source_file"),
                r["landed_at"].alias("turned_bad_at"),
                before(i).alias("old_status"),
                r["loan_status"].alias("new_status"),
            ),
        ),
    )
    return lines.groupBy("id").agg(F.array_sort(F.collect_set(line)).alias("_lines")).select("id", F.array_compact(alerts).alias("alerts"))


def upsert_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's updated rows to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def _snapshots(path: str) -> str:
    return f"{path}.snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    try:
        found = spark.read.parquet(_snapshots(path)).agg(F.max("upto")).collect()[0][0]
    except Exception as err:  # no snapshot yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None
    return found


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the latest batch.

    When a snapshot exists, only it and the batches after it are read.
    """
    log = spark.read.parquet(path)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(path)}/upto={upto}").withColumn(BATCH_COLUMN, F.lit(upto))
        log = log.where(F.col(BATCH_COLUMN) > upto).unionByName(snapshot)
    latest = latest_per_key(log, keys, [BATCH_COLUMN])
    return latest.drop(BATCH_COLUMN)


def compact_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """Write the current table as a snapshot covering every batch so far; return that batch id.

    Rewriting the same snapshot again is harmless, so a stopped compaction
    can simply be rerun.
    """
    upto = spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).collect()[0][0]
    current = read_upsert_log(spark, path, keys)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={upto}")
    return upto


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_clean(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned rows to the Parquet table at ``sink``, processing what is available."""
    return (
        clean_stream(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    )


def start_upsert(counts: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the counts table at ``sink`` up to date with the changed keys of each batch.

    Every batch saves every state partition in files of its own, however few rows changed, so
    the state is held in ``state_partitions``, or the session's shuffle partitions if those are
    fewer or none are given.  A checkpoint keeps the number that it began with.
    """
    conf = counts.sparkSession.conf
    usual = conf.get(PARTITIONS_KEY)
    conf.set(PARTITIONS_KEY, str(min(int(usual), state_partitions or int(usual))))
    try:  # the stream takes the session's settings as they are when it starts
        return (
            counts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        conf.set(PARTITIONS_KEY, usual)


def stream_clean_loans(
    spark: SparkSession, source: str, schema: StructType, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Clean the lines landed in ``source`` into ``folder``/clean and read the table back."""
    run_available(start_clean(read_loan_stream(spark, source, schema, files_per_batch), f"{folder}/clean", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/clean")


def stream_bad_loans_by_state(
    spark: SparkSession, source: str, schema: StructType, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Running loans and bad loans per state over the lines landed in ``source``."""
    counts = state_counts(read_loan_stream(spark, source, schema, files_per_batch))
    run_available(start_upsert(counts, f"{folder}/counts", f"{folder}/checkpoint", FEW_KEYS))
    return read_upsert_log(spark, f"{folder}/counts", ["addr_state"])


def stream_rows_by_landing_day(
    spark: SparkSession, source: str, schema: StructType, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Rows, files and bad loans per landing day over the lines landed in ``source``."""
    counts = day_counts(read_loan_stream(spark, source, schema, files_per_batch))
    run_available(start_upsert(counts, f"{folder}/days", f"{folder}/checkpoint", FEW_KEYS))
    table = read_upsert_log(spark, f"{folder}/days", ["day"])
    return table.select("day", "rows", F.size("_files").cast("long").alias("files"), "bad_loans")


def stream_loans_turning_bad(
    spark: SparkSession, source: str, schema: StructType, listing: DataFrame, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Every time a loan turned bad, over the lines landed in ``source`` from the files that a loader takes.

    ``listing`` tells copies of earlier files, whose lines do not count.  One row per alert:
    ``id, source_file, turned_bad_at, old_status, new_status``.
    """
    taken = files_to_load(listing).select(F.col("path").alias("source_file"))
    lines = read_loan_stream(spark, source, schema, files_per_batch).join(taken, "source_file", "left_semi")
    spread = 3 * spark.sparkContext.defaultParallelism
    run_available(start_upsert(turning_bad(lines), f"{folder}/alerts", f"{folder}/checkpoint", spread))
    return read_upsert_log(spark, f"{folder}/alerts", ["id"]).select("id", F.inline("alerts"))
