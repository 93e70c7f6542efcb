"""Loading landed files once, merging the latest rows, and the quarantine, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tablewise.plans import ingest
from tablewise.plans.ingest import failed_checks, landed_before, landing_instants, lines_of, load_new_files, merge_latest, read_loaded
from tablewise.session import run_folder
from tablewise.sources.buckets import read_buckets
from tablewise.sources.landing import duplicate_files, files_to_load

T0 = dt.datetime(2018, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp, content_md5 string")


def lines(spark, rows):
    return spark.createDataFrame(rows, "id bigint, loan_status string, source_file string, landed_at timestamp")


# Made-up landing files and loan lines for the test.
FILES = [
    ("in/a.csv", 10, T0, "h1"),
    ("in/_SUCCESS", 0, T0 + dt.timedelta(minutes=1), None),
    ("in/.part.csv.tmp", 5, T0 + dt.timedelta(minutes=2), None),
    ("in/b.csv", 10, T0 + dt.timedelta(days=1), "h2"),
    ("in/a (1).csv", 10, T0 + dt.timedelta(days=2), "h1"),
    ("in/c.csv", 10, T0 + dt.timedelta(days=3), None),
    ("in/note.txt", 3, T0 + dt.timedelta(days=3), "h3"),
]
LINES = [
    (1, "Current", "in/a.csv", T0), (1, "Current", "in/a.csv", T0), (2, "Current", "in/a.csv", T0),
    (1, "Charged Off", "in/b.csv", T0 + dt.timedelta(days=1)),
    (1, "Current", "in/a (1).csv", T0 + dt.timedelta(days=2)), (2, "Current", "in/a (1).csv", T0 + dt.timedelta(days=2)),
    (3, "Current", "in/c.csv", T0 + dt.timedelta(days=3)),
]


def test_files_to_load_skips_copies_and_hidden(spark):
    taken = sorted(r["path"] for r in files_to_load(listing(spark, FILES)).collect())
    assert taken == ["in/a.csv", "in/b.csv", "in/c.csv"]


def test_duplicate_files(spark):
    got = {(r["path"], r["first_path"], r["is_first"]) for r in duplicate_files(listing(spark, FILES)).collect()}
    assert got == {("in/a.csv", "in/a.csv", True), ("in/a (1).csv", "in/a.csv", False)}


def test_load_once_survives_a_stop_between_write_and_record(spark):
    folder = run_folder(spark, "test_load_once")
    all_files, data = listing(spark, FILES), lines(spark, LINES)
    first = all_files.where(F.col("modification_time") <= F.lit(T0 + dt.timedelta(days=1)))
    assert load_new_files(spark, first, data, f"{folder}/raw", f"{folder}/manifest") == 2
    # A stop after a batch was planned and its rows were written, but before its folder was recorded.
    plan = spark.createDataFrame([(2, "in/c.csv")], "batch int, path string")
    plan.write.mode("append").parquet(f"{folder}/manifest/planned")
    data.where(F.col("source_file") == "in/c.csv").write.parquet(f"{folder}/raw/stopped")
    assert load_new_files(spark, all_files, data, f"{folder}/raw", f"{folder}/manifest") == 1
    assert load_new_files(spark, all_files, data, f"{folder}/raw", f"{folder}/manifest") == 0
    got = sorted(tuple(r) for r in read_loaded(spark, f"{folder}/manifest", data).select("id", "source_file").collect())
    assert got == [(1, "in/a.csv"), (1, "in/a.csv"), (1, "in/b.csv"), (2, "in/a.csv"), (3, "in/c.csv")]


def test_a_load_lets_parquet_skip_the_lines_of_other_batches(spark, monkeypatch):
    folder, files = run_folder(spark, "test_load_range"), listing(spark, FILES)
    lines(spark, LINES).write.parquet(f"{folder}/lines")
    data, plans = spark.read.parquet(f"{folder}/lines"), []

    def noted(near, batch):
        plans.append(near._jdf.queryExecution().executedPlan().toString())
        return lines_of(near, batch)

    monkeypatch.setattr(ingest, "lines_of", noted)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        for night in (files.where(F.col("modification_time") <= F.lit(T0)), files):
            load_new_files(spark, night, data, f"{folder}/raw", f"{folder}/manifest")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    first, second = plans
    assert "LessThanOrEqual(source_file,in/a.csv)" in first and "GreaterThanOrEqual(source_file,in/b.csv)" in second
    # The copy of a.csv is in neither; empty nights load nothing.
    got = sorted(r["source_file"] for r in read_loaded(spark, f"{folder}/manifest", data).collect())
    assert got == ["in/a.csv"] * 3 + ["in/b.csv", "in/c.csv"]
    assert load_new_files(spark, files.where("false"), data, f"{folder}/raw", f"{folder}/manifest") == 0


def test_merge_latest_is_idempotent(spark):
    folder = run_folder(spark, "test_merge")
    data = lines(spark, LINES).where(F.col("source_file") != "in/a (1).csv")
    merge_latest(folder, data.where(F.col("landed_at") <= F.lit(T0)))
    merge_latest(folder, data)
    merge_latest(folder, data.where(F.col("landed_at") <= F.lit(T0)))
    got = {r["id"]: r["loan_status"] for r in read_buckets(folder, data).collect()}
    assert got == {1: "Charged Off", 2: "Current", 3: "Current"}


def test_failed_checks_reasons(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, "f"), (2, "Current", 100.0, None, "f"), (3, "Current", float("nan"), 1.0, "f"),
         (4, "Current", None, 150.0, "f")],
        "id bigint, loan_status string, dti double, dti_joint double, source_file string",
    )
    got = sorted((r["id"], r["reason"]) for r in failed_checks(df).collect())
    assert got == [(1, "missing_dti"), (1, "missing_status"), (3, "dti_over_100"), (4, "dti_over_100")]


def test_arrivals_do_not_depend_on_the_time_zone(spark):
    # The two hours of an autumn night that share their wall-clock time in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = "VALUES ('a.csv', 1541309400), ('b.csv', 1541313000) AS t(path, seconds)"
        files = spark.sql(f"SELECT path, 1L AS length, timestamp_seconds(seconds) AS modification_time, path AS content_md5 FROM {rows}")
        first, last = landing_instants(files, [0.5, 1.0])
        assert (landed_before(files, first).count(), landed_before(files, last).count()) == (1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merging_the_same_version_again_keeps_the_table(spark):
    folder, data = run_folder(spark, "test_merge_again"), lines(spark, LINES)
    for _ in range(2):
        merge_latest(folder, data)
    assert read_buckets(folder, data).count() == 3
