"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def month_text_start(text: Column) -> Column:
    """First day of a month written as ``Mon-YYYY`` (``Dec-2018``); NULL when it does not parse."""
    return F.to_date(F.try_to_timestamp(F.concat(F.lit("01-"), text), F.lit("dd-MMM-yyyy")))
