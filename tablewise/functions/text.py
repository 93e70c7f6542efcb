"""Text cleaning and number parsing, all as native Spark expressions.

These stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with blanks allowed around it:
# "12", "-4.5", ".5", " 13.56 ".  Exponents, "NaN" and "Infinity" are not decimals.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def strip_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """Remove every occurrence of each token; longer tokens are tried first.

    Blanks are kept, so ``"< 1 year"`` with ``["years", "year", "+", "<"]``
    gives ``" 1 "``.  NULL stays NULL.
    """
    ordered = sorted(tokens, key=len, reverse=True)
    pattern = "|".join(re.escape(t) for t in ordered)
    return F.regexp_replace(c, pattern, "")


def strip_unit(c: Column, unit: str) -> Column:
    """Remove every occurrence of ``unit`` (``"months"``, ``"%"``); the result stays text."""
    return F.regexp_replace(c, re.escape(unit), "")


def extract_digits(c: Column) -> Column:
    """First run of ASCII digits, ``''`` when there is none, NULL for NULL.

    Sign and fraction are lost: ``"45.7%"`` gives ``"45"``, ``"-4.9"`` gives ``"4"``.
    """
    return F.regexp_extract(c, "[0-9]+", 0)


def leading_integer(c: Column) -> Column:
    """The first run of digits as a double; NULL when the text has none."""
    return F.nullif(extract_digits(c), F.lit("")).try_cast("double")


def parse_decimal(c: Column, dtype: str = "double") -> Column:
    """Text that is wholly a decimal number (blanks around allowed) as ``dtype``; else NULL."""
    text = c.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast(dtype))


def trim_percent(c: Column) -> Column:
    """Strip ``%`` from both ends only; inner ones stay (``"%1%2%%"`` gives ``"1%2"``)."""
    return F.btrim(c, F.lit("%"))


def parse_percent(c: Column, dtype: str = "double") -> Column:
    """A percentage text as a number of percent: ``"13.56%"`` gives 13.56, not 0.1356."""
    return parse_decimal(trim_percent(c), dtype)


def ceil_numeric(c: Column) -> Column:
    """Round a numeric text up to a bigint; unreadable text gives NULL."""
    return F.ceil(parse_decimal(c, "double"))
