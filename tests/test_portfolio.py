"""Saved loan versions and the nightly refresh, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tablewise.operators.drift import value_drift
from tablewise.plans import churn, portfolio
from tablewise.plans.ingest import load_listing, load_new_files, landed_before, landing_instants
from tablewise.plans.loans import load_loans
from tablewise.session import run_folder

DAY = [dt.datetime(2018, 1, 1) + dt.timedelta(days=k) for k in range(6)]


def test_history_is_the_same_in_one_or_many_merges_and_after_a_rerun(spark):
    nan = float("nan")
    rows = [
        (1, "Current", nan, "a", DAY[0]), (1, "Current", nan, "a", DAY[0]), (1, "Current", nan, "b", DAY[1]),
        (1, "Default", nan, "c", DAY[2]), (1, "Current", nan, "d", DAY[3]), (1, "Current", None, "e", DAY[4]),
        (2, None, None, "b", DAY[1]), (2, None, None, "e", DAY[4]), (3, "x", 0.5, "e", DAY[4]), (3, "y", 0.5, "f", DAY[4]),
    ]
    lines = spark.createDataFrame(rows, "id long, loan_status string, dti double, source_file string, landed_at timestamp")
    pick = ["id", "version", "loan_status", "source_file", "valid_to", "is_current"]
    expected = [
        (1, 1, "Current", "a", DAY[2], False), (1, 2, "Default", "c", DAY[3], False), (1, 3, "Current", "d", DAY[4], False),
        (1, 4, "Current", "e", None, True), (2, 1, None, "b", None, True), (3, 1, "x", "e", DAY[4], False), (3, 2, "y", "f", None, True),
    ]
    for ends in ([4], [0, 2, 4], [1, 1, 4, 4]):
        folder = run_folder(spark, "test_history")
        for batch, end in enumerate(ends):
            portfolio.merge_history(spark, folder, lines.where(F.col("landed_at") <= F.lit(DAY[end])), batch)
        # A merge that stopped before it was recorded.
        stray = portfolio.loan_versions(lines, portfolio.read_history(spark, folder, lines).where("false"))
        stray.withColumn("run", F.lit("stopped")).write.mode("append").partitionBy("run", "is_current").parquet(f"{folder}/versions")
        got = portfolio.read_history(spark, folder, lines).select(*pick).orderBy("id", "version").collect()
        assert [tuple(r) for r in got] == expected


def test_a_refresh_goes_on_after_a_stop_and_repeats_nothing(spark, odd):
    listing, lines = load_listing(spark, odd), load_loans(spark, odd)
    whole, folder = run_folder(spark, "test_refresh"), run_folder(spark, "test_refresh")
    report = lambda df: sorted(map(str, df.collect()))
    expected = report(portfolio.refresh_portfolio(spark, listing, lines, whole))
    [half] = landing_instants(listing, [0.5])
    # Stopped after loading: the files are in the raw table, but in none of the others.
    load_new_files(spark, landed_before(listing, half), lines, f"{folder}/raw", f"{folder}/manifest")
    for _ in range(2):
        assert report(portfolio.refresh_portfolio(spark, listing, lines, folder)) == expected
    assert spark.read.parquet(f"{folder}/refreshed").count() == 2


def test_drift_skips_empty_periods(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (1, None), (3, "a"), (3, "b"), (3, "b"), (3, "b"), (4, "c")]
    df = spark.createDataFrame(rows, "p int, v string")
    got = [tuple(r) for r in value_drift(df, F.col("p"), ["v"]).orderBy("period").collect()]
    assert got == [(1, "v", 4, 0.5, None), (3, "v", 4, 0.0, 0.5), (4, "v", 1, 0.0, 1.0)]


def test_association_of_constant_empty_and_perfect_attributes(spark):
    rows = [("x", "c", None, "Yes"), ("x", "c", None, "Yes"), ("y", "c", None, "No"), ("y", None, None, None)]
    df = spark.createDataFrame(rows, "perfect string, constant string, nothing string, Churn string")
    got = {r.attribute: tuple(r)[1:] for r in churn.association(df, ["perfect", "constant", "nothing"], "Churn").collect()}
    assert got["perfect"][0] == 3 and abs(got["perfect"][1] - 3) < 1e-12 and abs(got["perfect"][2] - 1) < 1e-12
    assert got["constant"] == (3, None, None) and got["nothing"] == (0, None, None)


def test_versions_shuffle_whole_rows_once(spark, capsys):
    # Loan lines made up for the test.
    lines = spark.createDataFrame([(1, "Current", "a", DAY[0])], "id long, loan_status string, source_file string, landed_at timestamp")
    portfolio.loan_versions(lines, lines.selectExpr("*", "1 AS version")).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
