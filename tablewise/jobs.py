"""The jobs by name, and a command line to run one.

    python -m tablewise.jobs JOB DATA_DIR [--show N] [--out FOLDER]

DATA_DIR holds the input Parquet tables (loan_applications, churn_customers,
landing_files).  The result is shown, or written as Parquet to FOLDER.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans import churn, churn_model, discovery, ingest, loan_stats, loans, outlook, portfolio, profiles, trends


def _public_jobs(*modules) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the loan and churn recipes, by name."""
    return _public_jobs(loans, loan_stats, ingest, churn, churn_model, profiles, portfolio, discovery, outlook, trends)


def main(argv: list[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(description="Run a tablewise job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablewise-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
