"""Estimate each stage's penalty by maximum likelihood, without a grid search or a test set.

If effects and noise are both normally distributed, the optimal penalty is the ratio of noise
variance to effect variance. The likelihood depends only on a few sufficient statistics per level
size, so one pass over the ratings is enough to evaluate every candidate penalty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import ConvergenceError
from halfstar.functions.literals import double
from halfstar.operators.effects import EffectModel, build_effect_table
from halfstar.operators.factors import Factor, HotLevels, add_factor_columns
from halfstar.operators.passes import get_block_columns, get_pass_runner
from halfstar.operators.profiles import mean_rating

LOWEST_PENALTY, HIGHEST_PENALTY = 0.01, 100_000.0

# The likelihood may have several local maxima. Bracket them on a log scale, then bisect.
NUM_BRACKETS = 280
MAX_BISECTIONS = 60
PRECISION = 1e-12

# Residuals this small are floating-point rounding error from identical ratings.
NEGLIGIBLE_RESIDUAL = 1e-12


@dataclass(frozen=True)
class Likelihood:
    """The likelihood of a stage's residuals as a function of the penalty.

    For each row count ``n``, ``levels`` is the number of levels of that size and ``squared_sums``
    is the total of their squared residual sums. ``within`` is the within-level sum of squares.
    """

    n: np.ndarray
    levels: np.ndarray
    squared_sums: np.ndarray
    within: float

    @classmethod
    def of(cls, level_stats_df: DataFrame) -> Likelihood:
        """Build the likelihood from per-level ``(n, resid_sum, squares)`` statistics.

        The collected result is small: N ratings yield at most sqrt(2 N) distinct values of ``n``.
        """
        size_stats_df = level_stats_df.groupBy("n").agg(
            F.count("*"),
            F.expr("sum(resid_sum * resid_sum)"),
            F.expr("sum(squares - resid_sum * resid_sum / n)"),
        )
        *columns, within_ss = (
            np.asarray(column, float) for column in size_stats_df.toArrow().sort_by("n")
        )
        return cls(*columns, max(within_ss.sum(), 0.0))

    @property
    def n_rows(self) -> float:
        return self.n @ self.levels

    def noise_variance(self, lam: float) -> float:
        """Return the maximum likelihood variance of a rating around its level's true effect."""
        return (
            self.within + self.squared_sums @ (lam / (self.n * (self.n + lam)))
        ) / self.n_rows

    def fitted_levels(self, lam: float) -> float:
        """Return the effective degrees of freedom. Each shrunken level counts as less than one."""
        return self.levels @ (self.n / (self.n + lam))

    def likeliest_penalty(self) -> float:
        """Return the maximum likelihood penalty, breaking ties by the larger penalty."""
        if not math.isfinite(max_variance := self.noise_variance(HIGHEST_PENALTY)):
            raise ConvergenceError(
                "no penalty can settle, because the residuals aren't finite"
            )
        if max_variance <= NEGLIGIBLE_RESIDUAL**2:
            return HIGHEST_PENALTY
        candidates = np.geomspace(LOWEST_PENALTY, HIGHEST_PENALTY, NUM_BRACKETS + 1)
        brackets = pairwise((lam, self._improves_above(lam)) for lam in candidates)
        maxima = [
            self._peak(low, high)
            for (low, rising_at_low), (high, rising_at_high) in brackets
            if rising_at_low > rising_at_high
        ]
        deviances = {
            lam: self._deviance(lam)
            for lam in [LOWEST_PENALTY, *maxima, HIGHEST_PENALTY]
        }
        min_deviance = min(deviances.values())
        return max(
            lam
            for lam, deviance in deviances.items()
            if deviance <= min_deviance + PRECISION
        )

    def _deviance(self, lam: float) -> float:
        """Return -2 times the log-likelihood per row, up to a constant."""
        complexity = self.levels @ np.log1p(self.n / lam)
        return math.log(self.noise_variance(lam)) + complexity / self.n_rows

    def _improves_above(self, lam: float) -> bool:
        """Return whether the likelihood is increasing at ``lam``.

        The derivative's sign stays reliable even when deviance differences are lost to rounding.
        """
        squared_effects = self.squared_sums @ (self.n + lam) ** -2
        return lam * squared_effects < self.noise_variance(lam) * self.fitted_levels(
            lam
        )

    def _peak(self, low: float, high: float) -> float:
        for _ in range(MAX_BISECTIONS):
            mid = math.sqrt(low * high)
            if high - low <= PRECISION * low:
                return mid
            low, high = (mid, high) if self._improves_above(mid) else (low, mid)
        raise ConvergenceError(f"the penalty didn't settle between {low} and {high}")


@dataclass(frozen=True)
class EstimatedStage:
    """A stage's penalty and noise variance, and its effect table with a ``std_error`` per level.

    ``fitted_share`` is the stage's effective degrees of freedom per row, which is below 1.
    """

    lam: float
    noise_variance: float
    fitted_share: float
    table: DataFrame

    @property
    def effect_variance(self) -> float:
        """The estimated variance of the true effects across levels."""
        return self.noise_variance / self.lam


@dataclass(frozen=True)
class EstimatedFit:
    """The stages in fitting order, each with its own penalty. Empty input yields no stages."""

    mu: float | None
    stages: dict[Factor, EstimatedStage]

    @property
    def model(self) -> EffectModel:
        return EffectModel(
            self.mu, None, {f: stage.table for f, stage in self.stages.items()}
        )


def fit_with_estimated_penalties(
    df: DataFrame, factors: Sequence[Factor]
) -> EstimatedFit:
    """Fit each factor on the previous stages' residuals, using its maximum likelihood penalty.

    Once only low-cardinality factors remain, rows are pre-aggregated by those factors to avoid
    rejoining the item and user effects. For block-partitioned input, rejoining is cheaper.
    """
    mu = mean_rating(df)
    stages = {}
    hot_levels = HotLevels()
    if mu is None:
        return EstimatedFit(None, {})
    residual = f"(rating - {double(mu)})"
    remaining = list(factors)
    stat_exprs = (
        "1L AS n",
        f"{residual} AS resid_sum",
        f"{residual} * {residual} AS squares",
    )
    block_cols = get_block_columns(df)
    stats_df = add_factor_columns(df, factors).selectExpr(
        *block_cols, *(f.column for f in factors), *stat_exprs
    )
    while remaining:
        factor = remaining.pop(0)
        stages[factor] = _estimate_stage(_aggregate_cells(stats_df, [factor]), factor)
        if remaining:
            runner = get_pass_runner(stats_df, hot_levels)
            stats_df = runner.join(
                [runner.lookup(factor, stages[factor].table, "effect")]
            ).selectExpr(
                *block_cols,
                *(f.column for f in remaining),
                "n",
                "resid_sum - n * effect AS resid_sum",
                "squares - effect * (2 * resid_sum - n * effect) AS squares",
            )
        if (
            not block_cols
            and len(remaining) > 1
            and not any(f.grows for f in remaining)
        ):
            stats_df = _aggregate_cells(stats_df, remaining)
    return EstimatedFit(mu, stages)


def _aggregate_cells(stats_df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("n", "resid_sum", "squares"))
    runner = get_pass_runner(stats_df)
    group_cols = [column for factor in factors for column in runner.key(factor)]
    return runner.store(stats_df.groupBy(*group_cols).agg(*agg_exprs))


def _estimate_stage(level_stats_df: DataFrame, factor: Factor) -> EstimatedStage:
    likelihood = Likelihood.of(level_stats_df)
    lam = float(likelihood.likeliest_penalty())
    noise_variance = float(likelihood.noise_variance(lam))
    effects_df = build_effect_table(
        level_stats_df, factor, "resid_sum", lam, get_block_columns(level_stats_df)
    )
    std_error = F.sqrt(noise_variance / (F.col("n") + lam))
    dof_per_row = float(likelihood.fitted_levels(lam) / likelihood.n_rows)
    return EstimatedStage(
        lam, noise_variance, dof_per_row, effects_df.withColumn("std_error", std_error)
    )
