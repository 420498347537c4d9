"""Prediction intervals based on the variances of a fit with estimated penalties.

The prediction error is the rating's noise plus the estimation error of each effect. An effect's
error variance decreases with its level's row count. For an unseen level, it is the variance of the
factor's effects. Errors are assumed to be normal and independent across stages.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.operators.factors import add_factor_columns
from halfstar.operators.joins import join_lookups
from halfstar.operators.variances import EstimatedFit

COVERAGE = 0.95


def predict_with_intervals(
    fit: EstimatedFit, rows: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Add ``pred``, its ``std_error``, and the prediction interval bounds ``low`` and ``high``.

    ``coverage`` is the approximate fraction of new ratings inside the interval, which is not
    clipped to the rating scale. An unseen level adds 0 to the prediction and widens the interval.
    If the training data was empty, all four columns are null. A single join per stage fetches
    both the effect and its standard error.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
    lookups, variances = [], []
    for factor, stage in fit.stages.items():
        lookup_exprs = (
            f"effect AS b_{factor.name}",
            f"std_error * std_error AS _var_{factor.name}",
        )
        lookups.append(factor.lookup(stage.table, *lookup_exprs))
        variances.append(
            f"coalesce(_var_{factor.name}, {double(stage.effect_variance)})"
        )
    scored = fit.model.add_up(
        join_lookups(add_factor_columns(rows, fit.stages), lookups), "zero"
    )
    variance = F.expr(" + ".join(variances) or double(None))
    noise_sql = double(estimate_noise_variance(fit))
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
        variance + F.expr(noise_sql)
    )
    return scored.select(
        *rows.columns,
        "pred",
        F.sqrt(variance).alias("std_error"),
        (F.col("pred") - margin).alias("low"),
        (F.col("pred") + margin).alias("high"),
    )


def estimate_noise_variance(fit: EstimatedFit) -> float | None:
    """Estimate the variance of a new rating around the sum of its true effects.

    The last stage underestimates it, because every earlier stage has fitted a fraction of the
    noise. Returns None if the fit has no stages.
    """
    if not fit.stages:
        return None
    *earlier_stages, last_stage = fit.stages.values()
    return last_stage.noise_variance / math.prod(
        1 - stage.fitted_share for stage in earlier_stages
    )
