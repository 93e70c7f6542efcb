"""Streaming jobs resume from their checkpoint and count every landed row exactly once."""

import datetime as dt
import os

from tablewise.session import run_folder
from tablewise.streaming import loans as S

SCHEMA = (
    "id bigint, term string, emp_length string, revol_util string, dti double, dti_joint double, "
    "loan_status string, addr_state string, source_file string, landed_at timestamp"
)


# Made-up loan lines for the test.
def batch(spark, file_name, day, statuses):
    ts = dt.datetime(2018, 1, day, 23, 30)
    rows = [(i, " 36 months", "3 years", "12.5%", 1.0, None, s, "CA" if i % 2 else "NY", file_name, ts)
            for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, SCHEMA)


def test_streams_resume_without_loss_or_doubles(spark):
    root = run_folder(spark, "test_streams")
    source = f"{root}/landed"
    first = batch(spark, "f1.csv", 1, ["Current", "Charged Off", None, "Current"])
    second = batch(spark, "f2.csv", 2, ["In Grace Period", "Current", "Late(16-30 days)"])
    first.write.parquet(source)
    schema = first.schema
    S.stream_clean_loans(spark, source, schema, f"{root}/clean")
    S.stream_bad_loans_by_state(spark, source, schema, f"{root}/state")
    S.stream_rows_by_landing_day(spark, source, schema, f"{root}/day")
    second.write.mode("append").parquet(source)
    # The second runs resume from the saved progress and only take the new file.
    clean = S.stream_clean_loans(spark, source, schema, f"{root}/clean")
    states = S.stream_bad_loans_by_state(spark, source, schema, f"{root}/state")
    days = S.stream_rows_by_landing_day(spark, source, schema, f"{root}/day")
    assert clean.count() == 6
    assert clean.where("bad_loan = 'yes'").count() == 2
    assert {tuple(r) for r in states.collect()} == {("NY", 3, 1), ("CA", 3, 1)}
    assert sorted(tuple(r) for r in days.collect()) == [
        (dt.date(2018, 1, 1), 4, 1, 1), (dt.date(2018, 1, 2), 3, 1, 1)
    ]
    # Running again with nothing new changes nothing.
    assert S.stream_clean_loans(spark, source, schema, f"{root}/clean").count() == 6


def test_state_is_held_in_few_partitions_whatever_the_session_shuffles_with(spark):
    root, usual = run_folder(spark, "test_state_partitions"), spark.conf.get(S.PARTITIONS_KEY)
    lines = batch(spark, "f1.csv", 1, ["Current", "Charged Off", None, "Current"])
    lines.write.parquet(f"{root}/landed")
    listing = spark.createDataFrame(
        [("f1.csv", 1, dt.datetime(2018, 1, 1), "h1")], "path string, length long, modification_time timestamp, content_md5 string"
    )
    most = 3 * spark.sparkContext.defaultParallelism
    spark.conf.set(S.PARTITIONS_KEY, str(most + 20))
    try:
        S.stream_bad_loans_by_state(spark, f"{root}/landed", lines.schema, f"{root}/state")
        S.stream_rows_by_landing_day(spark, f"{root}/landed", lines.schema, f"{root}/day")
        S.stream_loans_turning_bad(spark, f"{root}/landed", lines.schema, listing, f"{root}/alerts")
        assert spark.conf.get(S.PARTITIONS_KEY) == str(most + 20)
    finally:
        spark.conf.set(S.PARTITIONS_KEY, usual)
    for job, expected in (("state", S.FEW_KEYS), ("day", S.FEW_KEYS), ("alerts", most)):
        saved = [p for p in os.listdir(f"{root.removeprefix('file:')}/{job}/checkpoint/state/0") if p.isdigit()]
        assert len(saved) == expected


def test_upsert_log_snapshot(spark):
    root = run_folder(spark, "test_snapshot")
    log = f"{root}/log"
    write = S.upsert_log_writer(log)
    write(spark.createDataFrame([("CA", 1), ("NY", 2)], "k string, n int"), 0)
    write(spark.createDataFrame([("CA", 5)], "k string, n int"), 1)
    assert S.compact_upsert_log(spark, log, ["k"]) == 1
    write(spark.createDataFrame([("NY", 7), ("TX", 1)], "k string, n int"), 2)
    got = {tuple(r) for r in S.read_upsert_log(spark, log, ["k"]).collect()}
    assert got == {("CA", 5), ("NY", 7), ("TX", 1)}


def test_late_lines_add_change_and_withdraw_alerts(spark):
    root, day = run_folder(spark, "test_turning_bad"), [dt.datetime(2018, 1, d) for d in range(1, 9)]
    # Made-up loan lines: (id, landed on day, status); file 6 is a copy of file 2.
    arrivals = [
        [(1, 3, "Default"), (1, 5, "Charged Off"), (2, 2, "Charged Off"), (2, 2, "Charged Off"), (3, 4, None)],
        [(1, 4, "In Grace Period"), (2, 1, "Charged Off"), (2, 6, "Charged Off"), (3, 5, "Charged Off")],
        [(1, 2, "Late (16-30 days)"), (3, 3, "Charged Off"), (2, 3, "Current"), (2, 7, "Late (31-120 days)")],
    ]
    listing = spark.createDataFrame(
        [(f"f{d}.csv", 1, day[d], "same" if d in (2, 6) else f"h{d}") for d in range(1, 8)],
        "path string, length long, modification_time timestamp, content_md5 string",
    )
    for rows in arrivals:
        lines = spark.createDataFrame([(i, f"f{d}.csv", day[d], s) for i, d, s in rows], "id long, source_file string, landed_at timestamp, loan_status string")
        lines.write.mode("append").parquet(f"{root}/landed")
        for _ in range(2):
            alerts = S.stream_loans_turning_bad(spark, f"{root}/landed", lines.schema, listing, root)
    assert sorted((r.id, r.source_file, r.old_status or "", r.new_status) for r in alerts.collect()) == [
        (1, "f2.csv", "", "Late (16-30 days)"), (1, "f4.csv", "Default", "In Grace Period"), (2, "f1.csv", "", "Charged Off"),
        (2, "f7.csv", "Current", "Late (31-120 days)"), (3, "f3.csv", "", "Charged Off"), (3, "f5.csv", "", "Charged Off"),
    ]
