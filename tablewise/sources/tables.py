"""Catalog tables and JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_parquet_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as an unpartitioned Parquet table ``name`` stored at ``path``.

    The default mode fails if the table already exists, so a rerun cannot
    silently replace a published table.  Returns the table read back.
    """
    df.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append ``df`` as JSON Lines under ``path``; fields holding NULL are left out of each line.

    A rerun appends the same rows again.
    """
    df.write.mode("append").option("ignoreNullFields", True).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines written by :func:`append_json_lines`; absent fields read as NULL."""
    return spark.read.schema(schema).json(path)
