"""Regularization penalties that shrink effects towards zero, and their search grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def penalty_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced penalties from ``start`` to ``stop``, inclusive."""
    steps = round((stop - start) / step)
    return tuple(round(float(start + i * step), 10) for i in range(steps + 1))


# The study's search grids: wide for single-effect models, narrow for multi-effect models.
SINGLE_GRID = penalty_grid(0, 10, 0.25)
STAGED_GRID = penalty_grid(4, 6, 0.1)

# Midpoint of the narrow grid, used by jobs that don't tune the penalty.
DEFAULT_PENALTY = 5.0


def regularized_mean(
    resid_sum: Column, n: Column, lam: float | Column = DEFAULT_PENALTY
) -> Column:
    """Return the mean of ``n`` residuals, regularized with ``lam`` pseudo-observations at zero."""
    return resid_sum / (n + lam)


def penalty_label(lam: Column) -> Column:
    """Format a penalty as a short label, such as '5' or '4.75'. Null becomes an empty string."""
    return F.coalesce(F.regexp_replace(lam.cast("string"), r"\.0$", ""), F.lit(""))
