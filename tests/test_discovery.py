"""Repaired spellings, borrowers, payments and bundles against plain Python over the same rows."""

import math
from itertools import combinations, product

import pandas as pd
import pytest
from tablewise.plans import churn, outlook
from tablewise.plans.portfolio import used_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_payments_follow_each_loan_month_by_month(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("A", "Current", 1000.0, 100.0, " 12.0%"), ("A", "Current", 50.0, 80.0, "6%"), (None, None, 900.0, 5.0, "24.5 %"), ("B", "x", 10.0, 10.0, "0")]
    odd_rows = [("C", "x", 0.0, 1.0, "1%"), ("C", "x", nan, 1.0, "1%"), ("C", "x", inf, 1.0, "1%"), ("C", "x", 5.0, None, "1%"), ("C", "x", 5.0, 1.0, "n/a"), ("C", "x", 5.0, 1.0, None)]
    df = spark.createDataFrame(rows + odd_rows, "grade string, loan_status string, out_prncp double, installment double, int_rate string")
    expected = {}
    for grade, status, owed, installment, rate in rows:
        for month in range(1, 61):
            interest = owed * float(rate.strip(" %")) / 1200
            paid = min(installment, owed + interest)
            owed = owed + interest - paid
            total = expected.setdefault((grade, status, month), [0, 0, 0])
            total[:] = [a + b for a, b in zip(total, (interest, paid, owed))]
    got = {(r.grade, r.loan_status, r.month): (r.interest, r.paid, r.owed) for r in outlook.payment_plan(df).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(a, b, abs_tol=0.0051) for k in got for a, b in zip(got[k], expected[k]))


def test_bundles_are_the_largest_that_their_customers_share(spark):
    services = ["s", "t", "u"]
    rows = [(*values, "Yes" if k % 3 else "No") for k, values in enumerate(product(["a", "b", None], ["x", "y"], ["p", "q"])) for _ in range(k % 5 + 1)]
    rows += [("a", "z", "p", None)] * 9
    df = spark.createDataFrame(rows, "s string, t string, u string, Churn string")
    holders = {}
    for size in (1, 2, 3):
        for own in combinations(range(3), size):
            for values in {tuple(r[c] for c in own) for r in rows} :
                if None not in values:
                    holders[tuple(zip(own, values))] = [r for r in rows if all(r[c] == v for c, v in zip(own, values))]
    often = {k: v for k, v in holders.items() if 10 * len(v) > len(rows)}
    closed = {k: v for k, v in often.items() if not any(set(k) < set(o) and len(w) == len(v) for o, w in often.items())}
    expected = {(", ".join(f"{services[c]}={v}" for c, v in k), len(v), sum(r[3] == "Yes" for r in v)) for k, v in closed.items()}
    assert {tuple(r) for r in churn.service_bundles(df, services).collect()} == expected


@pytest.mark.parametrize("data", ["sf0.01"])
def test_scores_rank_new_loans_about_as_well_as_their_grade(spark, data_root, data):
    scores = outlook.bad_loan_scores(spark, f"{data_root}/{data}").toPandas()
    loans = {r.id: r for r in used_lines(spark, f"{data_root}/{data}").select("id", "grade").collect()}

    def auc(values):
        ranks = values.rank()
        bad = scores["bad_loan"] == "yes"
        return (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())

    grades = scores["id"].map(lambda i: loans[i].grade).fillna("D")
    assert scores["id"].is_unique and scores["probability"].between(0, 1).all()
    assert auc(scores["probability"]) >= auc(grades) - 0.02
    share = (scores["bad_loan"] == "yes").mean()
    assert (((scores["bad_loan"] == "yes") - scores["probability"]) ** 2).mean() <= share * (1 - share) + 0.01


def test_a_forecast_carries_sums_per_group_instead_of_a_row_per_loan_and_month():
    # Loans made up for the test: each owes 100 without interest and pays 60 a month.
    loans = pd.DataFrame({"grade": ["A", None] * 500, "loan_status": "Current", "out_prncp": 100.0, "installment": 60.0, "rate": 0.0})
    due = pd.concat(outlook._due_by_group(3)([loans]))
    assert len(due) == 2 * 3 and due["paid"].tolist() == [30_000.0, 30_000.0, 20_000.0, 20_000.0, 0.0, 0.0]


def test_the_current_loans_are_worked_out_once_for_all_steps_of_the_training(spark, data_root, monkeypatch):
    seen, current = spark.sparkContext.accumulator(0), outlook.current_loans

    def counted(*args):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        loans = current(*args)
        return loans.mapInArrow(count, loans.schema)

    monkeypatch.setattr(outlook, "current_loans", counted)
    outlook.bad_loan_scores(spark, f"{data_root}/sf0.01")
    assert seen.value == current(spark, f"{data_root}/sf0.01").count()
