"""Level stretches against every possible division, and the monthly figures of loans against plain Python."""

import datetime
from itertools import combinations

import numpy as np

from tablewise.operators.levels import break_cost, level_stretches, split_levels
from tablewise.plans import trends
from tablewise.plans.outlook import current_loans


def cheapest(values, cost, shortest):
    """The best of all divisions, tried one by one."""
    n = len(values)
    divisions = [(0, *cut, n) for k in range(n) for cut in combinations(range(1, n), k)]
    whole = [d for d in divisions if min(np.diff(d)) >= shortest] or [(0, n)]
    price = lambda d: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + cost for a, b in zip(d, d[1:]))
    return list(min(whole, key=price)[:-1])


def test_the_best_division_is_found():
    rng = np.random.default_rng(3)
    for n in [1, 2, 5, 6, *range(7, 13)] * 3:
        values = rng.normal(size=n) + 5 * (np.arange(n) > n // 2) + 1e6
        for cost in (0.1, 1.0, 8.0):
            assert split_levels(values, cost, 2) == cheapest(values, cost, 2)


def test_planted_breaks_are_found_and_steady_series_stay_whole(spark):
    rng = np.random.default_rng(4)
    days = [datetime.date(2001, 1, 1) + datetime.timedelta(days=30 * i) for i in range(120)]
    level = lambda i: 10.0 if i < 40 else 14.0 if i < 90 else 3.0
    rows = [("noisy", d, level(i) + float(rng.normal()) / 2) for i, d in enumerate(days)]
    rows += [("exact", d, level(i)) for i, d in enumerate(days)] + [("steady", d, 0.1) for d in days]
    rows += [(None, days[0], 7.0), ("steady", None, 9.0), ("steady", days[5], None), ("steady", days[6], float("nan")), ("gone", days[0], float("inf"))]
    df = spark.createDataFrame(rows, "first string, time date, value double").repartition(3)
    found = level_stretches(df.withColumnRenamed("first", "name"), ["name"], "time", "value").collect()
    starts = {}
    for r in sorted(found, key=lambda r: r["first"]):
        starts.setdefault(r["name"], []).append(days.index(r["first"]))
    assert starts == {"noisy": [0, 40, 90], "exact": [0, 40, 90], "steady": [0], None: [0]}
    exact = sorted((r for r in found if r["name"] == "exact"), key=lambda r: r["first"])
    assert [(r["points"], r["level"], r["change"]) for r in exact] == [(40, 10.0, None), (50, 14.0, 4.0), (30, 3.0, -11.0)]
    assert level_stretches(df.where("false").withColumnRenamed("first", "name"), ["name"], "time", "value").count() == 0
    assert break_cost(np.full(9, 2.0), 4.0) < 1e-9


def test_monthly_figures_count_every_loan(spark, odd):
    loans = current_loans(spark, odd, "grade", "loan_status", "issue_d", "loan_amnt", "int_rate")
    expected = {}
    for r in loans.collect():
        if r["issue_d"]:
            for grade in (r["grade"] or "none", "all"):
                own = expected.setdefault((grade, datetime.datetime.strptime(r["issue_d"], "%b-%Y").date()), [0, 0])
                own[0] += 1
                own[1] += r["loan_amnt"] or 0
    found = {(r["grade"], r["month"], r["measure"]): r["value"] for r in trends.monthly_figures(loans).collect()}
    for (grade, month), (count, amount) in expected.items():
        assert (found[grade, month, "loans"], found[grade, month, "amount"]) == (count, amount)
    assert sum(v for (g, _, m), v in found.items() if g == "all" and m == "loans") == sum(c for (g, _), (c, _) in expected.items() if g == "all")
