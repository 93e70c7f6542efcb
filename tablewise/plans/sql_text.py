"""Shared fragments of the reference SQL that states what the recipes return.

The reference SQL is plain DuckDB-compatible SQL over the input tables
registered under their own names; tests run it beside the Spark jobs and
compare the results.
"""

from __future__ import annotations

# A decimal number with blanks around allowed, as in tablewise.functions.text.DECIMAL_PATTERN.
DECIMAL_REGEX = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def decimal_sql(expr: str, dtype: str = "DOUBLE") -> str:
    """SQL reading ``expr`` as a number when it is wholly a decimal, else NULL."""
    return f"CASE WHEN regexp_matches({expr}, '{DECIMAL_REGEX}') THEN TRY_CAST(trim({expr}) AS {dtype}) END"


def bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    """SQL for equal-width bin k of ``bins`` (the maximum in the last bin; bin 1 when lo = hi)."""
    return (
        f"CAST(CASE WHEN {hi} = {lo} THEN 1 ELSE least(floor(({v} - {lo}) * {float(bins)} / ({hi} - {lo})) + 1, {bins}) END AS INTEGER)"
    )


def missing_sql(name: str, kind: str, nan_text: bool = True) -> str:
    """SQL true where a column is missing: NULL, NaN for doubles, the text NaN for strings."""
    q = f'"{name}"'
    if kind == "double":
        return f"({q} IS NULL OR isnan({q}))"
    if kind == "string" and nan_text:
        return f"({q} IS NULL OR lower({q}) = 'nan')"
    return f"({q} IS NULL)"


def missing_counts_sql(table: str, columns: list[tuple[str, str]], nan_text: bool = True) -> str:
    """One row: per column, the rows where it is missing."""
    parts = ",\n  ".join(f'count(*) FILTER (WHERE {missing_sql(n, k, nan_text)}) AS "{n}"' for n, k in columns)
    return f"SELECT\n  {parts}\nFROM {table}"


def describe_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per numeric or text column: count, mean, sample stddev, min and max (see describe_columns)."""
    selects = []
    for name, kind in columns:
        q = f'"{name}"'
        if kind in ("bigint", "int", "double"):
            x = f"CAST({q} AS DOUBLE)"
            selects.append(
                f"SELECT '{name}' AS \"column\", count({q}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
                f"min({x}) AS min_value, max({x}) AS max_value, CAST(NULL AS VARCHAR) AS min_text, "
                f"CAST(NULL AS VARCHAR) AS max_text FROM {table}"
            )
        elif kind == "string":
            x = decimal_sql(q)
            selects.append(
                f"SELECT '{name}' AS \"column\", count({q}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
                f"CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min({q}) AS min_text, "
                f"max({q}) AS max_text FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


def frequent_sql(table: str, columns: list[str], support: float) -> str:
    """Exact frequent values of each column at ``support`` (count strictly above support x rows)."""
    pairs = "\n  UNION ALL\n  ".join(f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS value FROM {table}" for c in columns)
    return (
        f"WITH pairs AS (\n  {pairs}\n)\n"
        f"SELECT \"column\", value, count(*) AS count FROM pairs GROUP BY \"column\", value\n"
        f"HAVING count(*) > {support} * (SELECT count(*) FROM {table})"
    )


def box_sql(source: str, value: str, by: list[str]) -> str:
    """Box-plot figures per group: n, min, quartiles at ranks ceil(p n), max; NaN above every number."""
    keys = ", ".join(by)
    ranks = ",\n  ".join(
        f"max(x) FILTER (WHERE rn = CAST(ceil({p} * n) AS BIGINT)) AS {name}"
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))
    )
    return (
        f"WITH v AS (SELECT {keys}, CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),\n"
        f"r AS (SELECT {keys}, x, row_number() OVER (PARTITION BY {keys} ORDER BY x) AS rn,\n"
        f"      count(*) OVER (PARTITION BY {keys}) AS n FROM v)\n"
        f"SELECT {keys}, max(n) AS n, min(x) AS min,\n  {ranks},\n  max(x) AS max\nFROM r GROUP BY {keys}"
    )
