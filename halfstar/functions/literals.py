"""Format Python values as SQL literals.

Models with a column per penalty are built from SQL strings, because every Column operation is a
call into the JVM and there would be thousands.
"""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float | None) -> str:
    """Format a number as a SQL DOUBLE literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def double_array_sql(values: Iterable[float]) -> str:
    """Format numbers as a SQL array of doubles."""
    return f"array({', '.join(map(double, values))})"
