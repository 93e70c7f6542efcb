"""Functions for Spark SQL text, defined in SQL so they run in the JVM (no Python worker)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name of the SQL function stripping '%' from both ends of a text.
TRIM_PERCENT = "trimperct"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``trimperct(s)``: ``s`` with ``%`` removed from both ends only; NULL stays NULL.

    ``CAST(trimperct(int_rate) AS FLOAT)`` then gives 13.56 for ``13.56%``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {TRIM_PERCENT}(s STRING) RETURNS STRING RETURN btrim(s, '%')"
    )
