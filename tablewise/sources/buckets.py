"""A keyed Parquet table in hash buckets, in which a merge rewrites only the buckets it changes.

The table's folder holds data files below ``data/<write>/_bucket=<n>`` and a log that names,
for each merge, the folder of every bucket it wrote.  A bucket's newest entry is its current
content, so a merge that stopped before its log entry has changed nothing.  One merge runs
at a time; readers may read meanwhile.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import col
from tablewise.operators.dedupe import latest_per_key
from tablewise.session import unique_name

BUCKETS = 32
#: Partition column of the data files, which the table itself lacks.
BUCKET = "_bucket"
#: Tasks that share the writing of one bucket.  Up to 200 tasks in all, a shuffle writes each row straight
#: to its task's part; beyond that it first sorts all rows, which spills them on large tables.
PIECES = 6
_PIECE, _STORED = "_piece", "_stored"


def _log(spark: SparkSession, path: str) -> dict[int, Row]:
    """The newest log entry ``(bucket, folder, merge)`` of each bucket; empty before the first merge."""
    try:
        log = spark.read.parquet(f"{path}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = log.groupBy(BUCKET).agg(F.max_by("folder", "merge").alias("folder"), F.max("merge").alias("merge"))
    return {r[BUCKET]: r for r in newest.collect()}


def _read(like: DataFrame, entries: Iterable[Row]) -> DataFrame:
    folders = [r["folder"] for r in entries]
    return like.sparkSession.read.schema(like.schema).parquet(*folders) if folders else like.where("false")


def read_buckets(path: str, like: DataFrame) -> DataFrame:
    """The current rows of the table at ``path``, which has the columns of ``like``."""
    return _read(like, _log(like.sparkSession, path).values())


def merge_buckets(path: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS) -> list[int]:
    """Merge ``updates`` into the table at ``path``: one row per key, the greatest in ``order``.

    The stored row stays if an update is equal in ``order``.  A bucket is rewritten if an update
    is newer than what it holds, which the keys and ``order`` alone tell; the numbers of these
    buckets are returned.  Merging the same or older rows again therefore writes nothing.  Whole
    rows are shuffled once, straight to the tasks that write them.  ``updates`` is read twice.
    ``buckets`` must be the same in every merge of a table.
    """
    spark, stored = updates.sparkSession, _log(updates.sparkSession, path)
    hashed = F.xxhash64(*[col(k) for k in keys])
    bucket, part = F.pmod(hashed, F.lit(buckets)), F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(PIECES))
    places = {BUCKET: bucket.cast("int"), _PIECE: (bucket * PIECES + part).cast("int")}
    rows = updates.withColumns({**places, _STORED: F.lit(False)})
    if stored:
        at, nothing = F.struct(*[col(c) for c in order]), F.lit(None)
        place = [places[BUCKET].alias(BUCKET), *[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]]
        held = _read(updates, stored.values()).select(*place, nothing.alias("_new"), at.alias("_held"))
        both = updates.select(*place, at.alias("_new"), nothing.alias("_held")).unionByName(held)
        newer = both.groupBy(*both.columns[: len(place)]).agg(F.max("_new").alias("_new"), F.max("_held").alias("_held"))
        newer = newer.where("_new IS NOT NULL AND (_held IS NULL OR _new > _held)")
        changed = [r[0] for r in newer.select(BUCKET).distinct().collect()]
        if not changed:
            return []
        others = _read(updates, [stored[b] for b in changed if b in stored])
        rows = rows.where(F.col(BUCKET).isin(changed)).unionByName(others.withColumns({**places, _STORED: F.lit(True)}))
    # The rows of a key are in one piece of one bucket, so they are compared where they are written.
    placed = rows.repartitionById(buckets * PIECES, _PIECE)
    rows = latest_per_key(placed, [BUCKET, _PIECE, *keys], [*order, _STORED]).drop(_PIECE, _STORED)
    write = f"{path}/data/{unique_name('merge')}"
    rows.write.partitionBy(BUCKET).parquet(write)
    # The names of the files tell which buckets were written; no row is read again.
    files = spark.read.schema(rows.schema).parquet(write).inputFiles()
    changed = sorted({int(f.rsplit("/", 2)[1].removeprefix(f"{BUCKET}=")) for f in files})
    if changed:
        merge = max((r["merge"] for r in stored.values()), default=0) + 1
        entries = [(b, f"{write}/{BUCKET}={b}", merge) for b in changed]
        # One file, so that the entries of a merge appear together.
        spark.createDataFrame(entries, f"{BUCKET} int, folder string, merge long").coalesce(1).write.mode("append").parquet(f"{path}/log")
    return changed
