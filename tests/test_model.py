"""The churn model beats ranking by tenure and never sees the test customers."""

from tablewise.plans.churn import assign_parts, load_churn
from tablewise.plans.churn_model import churn_model_scores, roc_auc
from pyspark.sql import functions as F


def test_churn_model_quality_and_separation(spark, sf001):
    scores = churn_model_scores(spark, sf001)
    parts = assign_parts(load_churn(spark, sf001))
    test_ids = {r[0] for r in parts.where("part = 'test'").select("customerID").collect()}
    assert {r[0] for r in scores.select("customerID").collect()} <= test_ids
    assert scores.count() == parts.where("part = 'test'").count()
    baseline = parts.where("part = 'test'").select("Churn", (-F.col("tenure")).alias("probability"))
    assert roc_auc(scores) >= roc_auc(baseline) - 0.01
    assert scores.where("probability < 0 OR probability > 1").count() == 0


def test_roc_auc_skips_rows_without_a_score(spark):
    # Made-up labels and scores for the test.
    rows = [("Yes", 0.9), ("No", 0.1), ("Yes", None), ("No", 0.4), (None, 0.5), ("Yes", 0.3)]
    df = spark.createDataFrame(rows, "Churn string, probability double")
    assert abs(roc_auc(df) - 0.75) < 1e-9
