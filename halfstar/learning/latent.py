"""Latent factor model: alternating least squares (ALS) on the residuals of the additive effects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import clip_to_scale
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import BASELINE_STAGES, ITEM, USER, HotLevels
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import join_lookups
from halfstar.operators.passes import repeated_passes
from halfstar.operators.tastes import pair_residuals
from halfstar.sources.scratch import release

# Tuned on a train/test split of the dev set.
RANK = 4
REGULARIZATION = 0.15
ITERATIONS = 10


@dataclass(frozen=True)
class LatentModel:
    """Baseline item and user effects, plus a latent factor vector (``taste``) per user and item."""

    baseline: EffectModel
    users: DataFrame
    items: DataFrame
    rank: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, clipped to the rating scale. Unseen ids get zero effects and factors."""
        lookups = [
            USER.lookup(self.users, "taste AS p"),
            ITEM.lookup(self.items, "taste AS q"),
        ]
        dot_product = F.expr(" + ".join(f"p[{i}] * q[{i}]" for i in range(self.rank)))
        pred = clip_to_scale(F.col("pred") + F.coalesce(dot_product, F.lit(0.0)))
        scored = self.baseline.predict(join_lookups(df, lookups), "zero")
        return scored.select(*df.columns, pred.alias("pred"))


def fit_latent(
    ratings: DataFrame,
    rank: int = RANK,
    regularization: float = REGULARIZATION,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> LatentModel:
    """Fit item and user effects, then fit latent factors on the residuals.

    User and item factors are solved alternately, initialized from hashes of the item ids. Each id
    gets one exact solve per iteration, from sums over all of its ratings. The sums are partially
    aggregated, so hot keys don't cause task skew, and the model is independent of partitioning.
    """
    baseline = fit_effects(ratings, BASELINE_STAGES)
    hot_levels = HotLevels()
    residuals = pair_residuals(ratings, baseline, hot_levels)
    init_sql = ", ".join(
        f"xxhash64({seed}, {i}, item_id) / pow(2, 64)" for i in range(rank)
    )
    factors = {
        ITEM: baseline.tables[ITEM].selectExpr(
            "item_id", "n", f"array({init_sql}) AS taste"
        )
    }
    with repeated_passes(residuals, hot_levels) as passes:
        for target, fixed in [(USER, ITEM), (ITEM, USER)] * iterations:
            joined = passes.join([passes.lookup(fixed, factors[fixed], "taste")])
            stale = [factors[target]] if target in factors else []
            factors[target] = passes.store(
                _solve_factors(joined, passes.key(target), rank, regularization)
            )
            release(*stale)
    release(residuals)
    return LatentModel(
        baseline, factors[USER].select("user_id", "n", "taste"), factors[ITEM], rank
    )


def _solve_factors(
    joined: DataFrame, key: list[str], rank: int, regularization: float
) -> DataFrame:
    """Solve a ridge regression of ``residual`` on the fixed factors (``taste``) for each key."""
    row_idx, col_idx = np.triu_indices(rank)
    terms = [f"taste[{i}] * taste[{j}]" for i, j in zip(row_idx, col_idx)]
    terms += [f"taste[{i}] * residual" for i in range(rank)]

    def solve(n: pa.Array, totals: pa.Array) -> pa.Array:
        values = totals.flatten().to_numpy().reshape(len(n), len(terms))
        gram = np.empty((len(n), rank, rank))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = values[:, :-rank]
        gram += regularization * n.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(gram, values[:, -rank:, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(factors) + 1, rank, np.int32), factors
        )

    totals = F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS totals")
    normal_equations = joined.groupBy(*key).agg(F.count("*").alias("n"), totals)
    factor_vector = F.arrow_udf(solve, "array<double>")("n", "totals")
    return normal_equations.select(*key, "n", factor_vector.alias("taste"))
