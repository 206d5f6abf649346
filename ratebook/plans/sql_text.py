"""Building blocks for the plain-SQL statements of each job's result.

The statements are written for DuckDB and in the most direct form (real joins,
brute-force ranking) so they are independent of the Spark plans they check.
DuckDB divides decimals in binary floating point, so exact reciprocals and
means are spelled out in 128-bit integer units of 1e-18 here.
"""

from __future__ import annotations

_E18 = "CAST('1000000000000000000' AS HUGEINT)"
_TWO_E36 = "CAST('2000000000000000000000000000000000000' AS HUGEINT)"


def units(expr: str) -> str:
    """|expr| (a decimal with 18 places) as integer units of 1e-18."""
    return f"CAST(replace(CAST(abs({expr}) AS VARCHAR), '.', '') AS HUGEINT)"


def from_units(q: str, negative: str) -> str:
    """Integer units back to DECIMAL(27,18) with a sign."""
    return (f"CAST((CASE WHEN {negative} THEN '-' ELSE '' END) || CAST(({q}) // {_E18} AS VARCHAR)"
            f" || '.' || lpad(CAST(({q}) % {_E18} AS VARCHAR), 18, '0') AS DECIMAL(27,18))")


def reciprocal(expr: str) -> str:
    """1 / expr rounded half up to 18 places; NULL stays NULL."""
    u = units(expr)
    q = f"(({_TWO_E36} + {u}) // (2 * {u}))"
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE {from_units(q, f'{expr} < 0')} END)"


def exact_mean(total: str, count: str) -> str:
    """total / count rounded half up to 18 places (NULL for no values)."""
    u = units(total)
    n = f"CAST({count} AS HUGEINT)"
    q = f"((2 * {u} + {n}) // (2 * {n}))"
    return (f"(CASE WHEN {count} = 0 OR {total} IS NULL THEN NULL "
            f"ELSE {from_units(q, f'{total} < 0')} END)")


def mean(expr: str) -> str:
    """Aggregate: exact mean of a DECIMAL(27,18) column."""
    return exact_mean(f"sum({expr})", f"count({expr})")


# Day-first export dates (d/m/yyyy with an optional h:m or h:m:s), NULL unless real.
DAY_FIRST_REGEX = (r"^(\d{1,2})/(\d{1,2})/(\d{4})"
                   r"( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)?$")


def day_first(expr: str) -> str:
    """Day-first text to DATE, NULL for anything that is not a real calendar date."""
    parts = [f"regexp_extract({expr}, '{DAY_FIRST_REGEX}', {i})" for i in (3, 2, 1)]
    text = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return (f"(CASE WHEN regexp_full_match({expr}, '{DAY_FIRST_REGEX}') "
            f"THEN TRY_CAST({text} AS DATE) END)")
