"""The landing folder: which objects are data files, which are re-uploaded copies.

A landing listing has one row per object: ``path``, ``length``,
``modification_time`` and, where the store knows it, ``content_md5``.  It can
come from the store's inventory or from :func:`list_folder`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_visible(path: Column) -> Column:
    """A name not starting with ``.`` or ``_`` (hidden partial uploads, markers)."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def is_data_file(path: Column, length: Column) -> Column:
    """What a folder read picks up: a visible, non-empty file."""
    return is_visible(path) & (length > 0)


def list_folder(spark: SparkSession, uri: str) -> DataFrame:
    """Files directly in ``uri`` as a folder read sees them: path, length, modification_time.

    Only file metadata is read.  Hidden files, empty files and subfolders are
    left out, as Spark's own readers leave them out.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", False).load(uri)
    return listing.select("path", "length", F.col("modificationTime").alias("modification_time"))


def data_files(listing: DataFrame) -> DataFrame:
    """The listing rows a folder read would pick up."""
    return listing.where(is_data_file(F.col("path"), F.col("length"))).select("path", "length", "modification_time")


def duplicate_files(listing: DataFrame) -> DataFrame:
    """Files whose content equals another file's, each with the first copy of its group.

    Groups are files with the same non-NULL ``content_md5`` and a length
    above 0, with two or more paths.  The first copy is the earliest landed,
    ties by smallest path.
    """
    hashed = listing.where(F.col("content_md5").isNotNull() & (F.col("length") > 0))
    group = Window.partitionBy("content_md5")
    first = F.min_by(F.col("path"), F.struct("modification_time", "path")).over(group)
    marked = hashed.select(
        "path", "content_md5", "length", "modification_time",
        first.alias("first_path"), F.count(F.lit(1)).over(group).alias("_copies"),
    )
    return marked.where(F.col("_copies") >= 2).select(
        "path", "content_md5", "length", "modification_time", "first_path",
        (F.col("path") == F.col("first_path")).alias("is_first"),
    )


def is_loadable(path: Column, suffix: str = ".csv") -> Column:
    """Whether a loader takes a file of this name: visible and ending in ``suffix``."""
    return path.endswith(suffix) & is_visible(path)


def mark_copies(listing: DataFrame) -> DataFrame:
    """The listing with ``is_copy``: a listed file with the same content landed earlier.

    Content is the same if the non-NULL ``content_md5`` is; of files landed at the same
    time, the one with the smallest path is the first.  The first file per hash is an
    aggregate (one row per hash), so files without a hash never gather in one task.
    """
    place = F.struct("modification_time", "path")
    first = listing.where(F.col("content_md5").isNotNull()).groupBy(F.col("content_md5").alias("_md5")).agg(F.min(place).alias("_first"))
    joined = listing.join(first, listing["content_md5"] == first["_md5"], "left")
    return joined.select(*listing.columns, F.coalesce(F.col("_first") != place, F.lit(False)).alias("is_copy"))


def files_to_load(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Files a loader takes: visible, ending in ``suffix``, and not a copy of an earlier file."""
    return mark_copies(listing).where(is_loadable(F.col("path"), suffix) & ~F.col("is_copy")).drop("is_copy")
