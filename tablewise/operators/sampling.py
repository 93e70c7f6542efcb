"""Repeatable splits decided by a key, not by partition layout.

``DataFrame.randomSplit`` draws per partition, so the same seed gives other
parts on another layout and can split repeated rows of one key.  Here a row's
part depends only on a hash of (seed, key): any engine that has MD5 gives
the same parts, and reruns are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fraction(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def split_part(key: Column, fraction: float, seed: int, names: tuple[str, str] = ("train", "test")) -> Column:
    """``names[0]`` for about ``fraction`` of the keys, else ``names[1]``."""
    return F.when(key_fraction(key, seed) < F.lit(float(fraction)), F.lit(names[0])).otherwise(F.lit(names[1]))


def keyed_split(df: DataFrame, key: str, fraction: float, seed: int, part: str = "part") -> DataFrame:
    """``df`` with a ``part`` column: ``train`` or ``test`` by key, ``fraction`` to train."""
    return df.withColumn(part, split_part(F.col(key), fraction, seed))


def hashed_sample(df: DataFrame, rows: int, total: int, *keys: str) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, all if there are no more: those with a low hash of ``keys``.

    No task returns more than its share, unlike with a sorted limit, so the sample can be collected.
    """
    share = int(min(1.0, rows / max(total, 1)) * 2**31)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(2**31)) <= share)
