"""When the monthly figures of the loan book changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.dates import month_text_start
from tablewise.functions.text import parse_percent
from tablewise.operators.levels import level_stretches
from tablewise.plans.loans import BAD, bad_loan_label
from tablewise.plans.outlook import current_loans


def monthly_figures(loans: DataFrame) -> DataFrame:
    """``(grade, measure, month, value)`` of the loans issued in each month; the grade ``all`` takes them together.

    ``loans`` and ``amount`` are 0 in months without loans between a grade's first and last one;
    the other measures are means over a month's loans and skip such months.
    """
    rate = parse_percent(F.btrim("int_rate", F.lit(" %")))
    rows = loans.select(
        F.explode(F.array(F.coalesce("grade", F.lit("none")), F.lit("all"))).alias("grade"),
        month_text_start(F.col("issue_d")).alias("month"),
        F.col("loan_amnt").cast("long").alias("amount"),
        F.when(~F.isnan(rate), rate).alias("rate"),
        (bad_loan_label() == BAD).cast("double").alias("bad"),
    ).where("month is not null")
    figures = rows.groupBy("grade", "month").agg(
        F.count("*").alias("loans"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.avg("rate").alias("int_rate"), F.avg("bad").alias("bad_share")
    )
    spans = figures.groupBy("grade").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    figures = spans.join(figures, ["grade", "month"], "left").fillna(0, ["loans", "amount"])
    return figures.unpivot(["grade", "month"], [F.col(c).cast("double").alias(c) for c in ("loans", "amount", "int_rate", "bad_share")], "measure", "value")


def loan_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of months over which a figure of the loan book kept its level, per grade and measure.

    Each stretch but a series' first starts at a break; ``change`` tells by how much the level moved there.
    """
    loans = current_loans(spark, data_dir, "grade", "loan_status", "issue_d", "loan_amnt", "int_rate")
    return level_stretches(monthly_figures(loans), ["grade", "measure"], "month", "value")


# Jobs of this module that take (spark, data_dir), by name.
JOBS = ("loan_series_breaks",)
