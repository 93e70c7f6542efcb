"""Looking ahead from the current loan book: what it will pay, and which new loans turn bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import month_text_start
from tablewise.functions.text import parse_percent
from tablewise.operators.dedupe import latest_per_key
from tablewise.plans.churn_model import churn_pipeline
from tablewise.plans.ingest import LANDED, SOURCE
from tablewise.plans.loans import BAD, bad_loan_label
from tablewise.plans.portfolio import ISSUE_MONTH, used_lines
from tablewise.session import run_folder

MONTHS = 60

# What is known when a loan is granted.
TEXT_FEATURES = ["term", "grade", "sub_grade", "purpose", "home_ownership", "addr_state", "application_type", "emp_length", "verification_status"]
AMOUNT_FEATURES = ["loan_amnt", "installment", "annual_inc", "revol_bal"]
NUMBER_FEATURES = ["dti", "dti_joint", "delinq_2yrs", "total_acc", "open_acc", "pub_rec", "inq_last_6mths", "num_tl_90g_dpd_24m", "mths_since_last_delinq"]
PERCENT_FEATURES = ["int_rate", "revol_util"]
TEST_SHARE = 0.3


def current_loans(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The last landed line of each loan, with ``columns``."""
    lines = used_lines(spark, data_dir).select("id", *columns, LANDED, SOURCE)
    return latest_per_key(lines, ["id"], [LANDED, SOURCE])


def _due_by_group(months: int):
    """Per batch of loans: the sums of each grade and status for every month, not a row per loan and month."""
    group = ["grade", "loan_status"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for loans in batches:
            number = loans.groupby(group, dropna=False, sort=False).ngroup().to_numpy()
            pairs = loans[group].drop_duplicates()
            owed, installment, rate = (loans[c].to_numpy() for c in ("out_prncp", "installment", "rate"))
            for month in range(1, months + 1):
                interest = owed * rate / 1200
                paid = np.fmin(installment, owed + interest)
                owed = owed + interest - paid
                sums = {k: np.bincount(number, v, len(pairs)) for k, v in {"interest": interest, "paid": paid, "owed": owed}.items()}
                yield pairs.assign(month=month, **sums)

    return run


def payment_plan(loans: DataFrame, months: int = MONTHS) -> DataFrame:
    """Interest, payments and remaining debt per grade, status and month, if every loan keeps to its installment.

    Each month a twelfth of the yearly interest is added to what a loan owes; then it pays its
    installment, or all it owes if that is less.  Loans count that owe something and whose debt,
    installment and rate are finite numbers.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rate = parse_percent(F.btrim("int_rate", F.lit(" %")))
    loans = loans.select("grade", "loan_status", "out_prncp", "installment", rate.alias("rate"))
    loans = loans.where(finite(F.col("out_prncp")) & finite(F.col("installment")) & finite(F.col("rate")) & (F.col("out_prncp") > 0))
    due = loans.mapInPandas(_due_by_group(months), "grade string, loan_status string, month int, interest double, paid double, owed double")
    return due.groupBy("grade", "loan_status", "month").agg(*[F.round(F.sum(c), 2).alias(c) for c in ("interest", "paid", "owed")])


def forecast_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the current loan book pays in each of the next 60 months, the longest term."""
    return payment_plan(current_loans(spark, data_dir, "grade", "loan_status", "out_prncp", "installment", "int_rate"))


def split_by_issue_month(loans: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """``loans`` with ``is_test``: the loans of the latest issue months, the fewest that hold ``test_share`` of all."""
    months = loans.groupBy("issue_month").agg(F.count("*").alias("n"))
    # One row per month: those after a test month hold less than the share.
    later = F.sum("n").over(Window.orderBy(F.desc("issue_month"))) - F.col("n")
    cut = months.select("issue_month", (later < test_share * F.sum("n").over(Window.partitionBy())).alias("is_test"))
    return loans.join(F.broadcast(cut), "issue_month")


def model_inputs(loans: DataFrame) -> DataFrame:
    """The features as text and doubles, amounts as logarithms, each number with a flag for missing values."""
    numbers = {n: F.col(n).cast("double") for n in NUMBER_FEATURES}
    numbers |= {n: F.log1p(F.greatest(F.col(n).cast("double"), F.lit(0.0))) for n in AMOUNT_FEATURES}
    numbers |= {n: parse_percent(F.btrim(n, F.lit(" %"))) for n in PERCENT_FEATURES}
    flags = {f"{n}_missing": (F.col(n).isNull() | F.isnan(n)).cast("double") for n in numbers}
    return loans.withColumns(numbers).withColumns(flags).withColumn("label", (F.col("bad_loan") == BAD).cast("double"))


def bad_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a recently issued loan turns bad, learned from loans issued earlier.

    Only what was known when a loan was granted is used.  The scores are saved with a table of
    metrics beside them: the test AUC, and that of the grade alone.  The current loans are saved
    first, since every step of the training reads them.
    """
    folder = run_folder(spark, "bad_loan_scores")
    features = [*TEXT_FEATURES, *AMOUNT_FEATURES, *NUMBER_FEATURES, *PERCENT_FEATURES]
    loans = current_loans(spark, data_dir, "loan_status", "issue_d", *features)
    loans = loans.where(F.col("loan_status").isNotNull() & F.col("issue_d").rlike(rf"\A{ISSUE_MONTH}\z"))
    loans = loans.withColumns({"bad_loan": bad_loan_label(), "issue_month": month_text_start(F.col("issue_d"))})
    loans.drop("loan_status", LANDED, SOURCE).write.parquet(f"{folder}/loans")
    inputs = model_inputs(split_by_issue_month(spark.read.parquet(f"{folder}/loans")))
    model = churn_pipeline(TEXT_FEATURES, [*AMOUNT_FEATURES, *NUMBER_FEATURES, *PERCENT_FEATURES]).fit(inputs.where("not is_test"))
    scored = model.transform(inputs.where("is_test")).select("id", "bad_loan", vector_to_array("probability")[1].alias("probability"), "label", "grade")
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    auc = lambda score: BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored.select("label", score.cast("double").alias("score")))
    metrics = scored.agg(F.count("*").alias("test_loans")).withColumns(
        {"auc": F.lit(auc(F.col("probability"))), "grade_auc": F.lit(auc(F.coalesce(F.ascii("grade"), F.lit(0))))}
    )
    metrics.write.parquet(f"{folder}/metrics")
    return scored.select("id", "bad_loan", "probability")


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "forecast_loan_payments",
    "bad_loan_scores",
)
