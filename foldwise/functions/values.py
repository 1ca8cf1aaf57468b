"""Helpers for building numeric SQL expressions.

Expressions are built as strings, so a table with one expression per feature needs only one JVM call per feature.
"""

import math
from collections.abc import Iterable

# Values are rounded to this many decimals before ranking, so that summation order cannot break a tie.
TIE_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a full-precision SQL double literal. None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(null)"
    return f"double('{value}')" if math.isinf(value) else f"({float(value)!r}D)"


def double_array_sql(values: Iterable[float | None]) -> str:
    """Return a SQL array literal of doubles."""
    return f"array({', '.join(map(number, values))})"


def string_array_sql(values: Iterable[str]) -> str:
    """Return a SQL array literal of strings."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def double_at(values: Iterable[float], index: str) -> str:
    """Like `int_at`, but for full-precision doubles."""
    return f"get(cast(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>), {index})"


def int_at(values: Iterable[int], index: str) -> str:
    """Return SQL for the integer at a 0-based index, or null. A single literal keeps planning fast for long lists."""
    return (
        f"get(cast(split('{','.join(map(str, values))}', ',') AS array<int>), {index})"
    )


def finite_or_null(expression: str) -> str:
    """Return SQL that casts to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({expression})) < double('inf'), double({expression}), null)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that evaluates to 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_for_ties(expression: str) -> str:
    """Return SQL that rounds to the precision used to detect ties."""
    return f"round({expression}, {TIE_DECIMALS})"


def sigmoid(expression: str) -> str:
    """Return SQL for the logistic function, which converts log-odds to a probability."""
    return f"1D / (1D + exp(-({expression})))"


def polynomial(coefficients: Iterable[float], x: str) -> str:
    """Return SQL for a polynomial in Horner form. Coefficients start with the constant term."""
    first, *rest = coefficients
    return (
        f"({number(first)} + ({x}) * {polynomial(rest, x)})" if rest else number(first)
    )
