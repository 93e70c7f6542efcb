"""Column expressions: text cleaning, number parsing, missing-value tests, labels."""

from tablewise.functions.columns import col, resolve_column, resolve_columns
from tablewise.functions.text import (
    ceil_numeric,
    extract_digits,
    leading_integer,
    parse_decimal,
    parse_percent,
    strip_tokens,
    strip_unit,
    trim_percent,
)
from tablewise.functions.labels import flag_values, signed_value

__all__ = [
    "col",
    "resolve_column",
    "resolve_columns",
    "ceil_numeric",
    "extract_digits",
    "leading_integer",
    "parse_decimal",
    "parse_percent",
    "strip_tokens",
    "strip_unit",
    "trim_percent",
    "flag_values",
    "signed_value",
]
