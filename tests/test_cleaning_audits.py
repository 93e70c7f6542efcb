"""Audits of the cleaned loans, on the input tables."""

from pyspark.sql import functions as F

from tablewise.plans import churn, loan_stats, loans


def test_cleaning_leaves_no_gaps(spark, odd):
    gaps = loan_stats.missing_counts_clean_loans(spark, odd).first().asDict()
    assert len(gaps) == 26
    assert [gaps[c] for c in ("id", "bad_loan", "loan_status", "revolutil_cleaned", "rev_avg")] == [0] * 5
    assert gaps["dti_cleaned"] <= gaps["dti"]


def test_summary_before_and_after_cleaning(spark, sf001):
    rows = {r["column"]: r for r in loan_stats.describe_cleaned_columns(spark, sf001).collect()}
    assert list(rows) == ["revol_util", "revolutil_unfilled", "revolutil_cleaned", "dti", "dti_cleaned"]
    unfilled, filled = rows["revolutil_unfilled"], rows["revolutil_cleaned"]
    assert unfilled["count"] < filled["count"] and abs(unfilled["mean"] - filled["mean"]) < 1e-6
    assert rows["revol_util"]["min_value"] is None and rows["revol_util"]["max_text"] is not None


def test_loans_without_utilisation_are_whole_rows(spark, odd):
    raw = loans.load_loans(spark, odd)
    found = loans.loans_missing_revol_util(spark, odd)
    assert found.columns == raw.columns
    assert found.count() == raw.agg(F.count("*") - F.count("revol_util")).first()[0] > 0


def test_crosstab_grid_sums_to_the_rows(spark, odd):
    total = churn.load_churn(spark, odd).count()
    sums = churn.churn_crosstab_grid(spark, odd).groupBy("service").agg(F.sum("count").alias("n")).collect()
    assert len(sums) == 9 and {r.n for r in sums} == {total}
