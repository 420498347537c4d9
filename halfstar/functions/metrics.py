"""Aggregate metrics for evaluating predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study aims for a validation RMSE below this value.
TARGET_RMSE = 0.8649

# Decimal places for reported error metrics.
ERROR_DECIMALS = 5

# Decimal places for comparing scores, so that floating-point summation order can't break a tie.
RANKING_DECIMALS = 9


def rmse(error: Column) -> Column:
    """Return the root mean squared error, or null if there are no rows or any error is null.

    A plain average would skip rows without a prediction and overstate the model's accuracy.
    """
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def round_for_ranking(score: Column) -> Column:
    """Round a score for deterministic ranking."""
    return F.round(score, RANKING_DECIMALS)
