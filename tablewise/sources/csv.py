"""Reading headered CSV files and folders.

Type inference reads the data an extra time; pass ``schema`` to skip it on
large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class HeaderMismatchError(ValueError):
    """A file in a folder lists the columns in another order than the rest."""


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    sep: str = ",",
    schema: StructType | None = None,
    null_value: str | None = None,
    nan_value: str | None = None,
    multiline: bool = False,
    enforce_schema: bool = True,
) -> DataFrame:
    """Read a CSV file or a folder of them with a header line.

    Without ``schema`` the types are inferred from the data.  ``null_value``
    is the text read as NULL (an empty unquoted field is always NULL);
    ``nan_value`` the text read as NaN.  ``multiline=True`` lets quoted fields span lines, at the
    price of one task per file.
    With ``enforce_schema=False`` each file's header is checked against the
    schema instead of being skipped by position.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", multiline)
    reader = reader.option("escape", '"')
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if nan_value is not None:
        reader = reader.option("nanValue", nan_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", enforce_schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file of a folder: ``(file, header)``, without quotes around names."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    ).withColumn("line", F.monotonically_increasing_id())
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return first.withColumn("header", F.regexp_replace("header", '["\\r\ufeff]', ""))


def read_csv_strict(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read a folder of CSV files, refusing one whose header differs from the others.

    Spark's default merges files by column position, so a file listing the
    same columns in another order would silently shift values.  Here the whole
    header lines of all files are compared now, as text: where they differ,
    :class:`HeaderMismatchError` names a file of each of two kinds.
    """
    kinds = header_lines(spark, path).groupBy("header").agg(F.min("file").alias("file")).orderBy("file").take(2)
    if len(kinds) > 1:
        raise HeaderMismatchError("; ".join(f"{k['file']} has the header {k['header']}" for k in kinds))
    return read_csv(spark, path, schema=schema, enforce_schema=schema is None, **options)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV files, keeping leading and trailing blanks of text."""
    (
        df.write.option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode(mode)
        .csv(path)
    )
