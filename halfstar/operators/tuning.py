"""Penalty grid search, error curves and the leaderboard for the study's nine models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double, double_array_sql
from halfstar.functions.metrics import round_for_ranking, rmse
from halfstar.functions.penalties import SINGLE_GRID, STAGED_GRID
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import (
    ALL_STAGES,
    FINAL_STAGES,
    HOUR,
    ITEM,
    USER,
    Factor,
)
from halfstar.operators.fitting import GridFit, fit_effects, fit_grid, fit_separately
from halfstar.operators.joins import union_all
from halfstar.operators.passes import parts_in_blocks
from halfstar.operators.splits import SplitsWithDropped, StudySplits
from halfstar.session import run_concurrently
from halfstar.sources.tables import create_summary_df


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to evaluate. An empty grid means the model is unpenalized.

    A ``staged`` model fits each factor on the residuals of the previous stages. An unstaged model
    sums independently fitted effects.
    """

    name: str
    factors: tuple[Factor, ...]
    grid: tuple[float, ...] = ()
    staged: bool = False

    @property
    def penalties(self) -> tuple[float, ...]:
        """The candidate penalties, or just 0 for an unpenalized model."""
        return self.grid or (0.0,)

    def fit(
        self, df: DataFrame, penalties: Sequence[float], mu: float | None = None
    ) -> GridFit:
        """Fit the model's effects for each penalty."""
        return (fit_grid if self.staged else fit_separately)(
            df, self.factors, penalties, mu
        )


UNPENALIZED_MODELS = (
    ModelSpec("item", (ITEM,)),
    ModelSpec("user", (USER,)),
    ModelSpec("item_user", (ITEM, USER)),
)
SINGLE_EFFECT_MODELS = (
    ModelSpec("reg_item", (ITEM,), SINGLE_GRID),
    ModelSpec("reg_user", (USER,), SINGLE_GRID),
)
FINAL_MODEL = ModelSpec("reg_date", FINAL_STAGES, STAGED_GRID, staged=True)
STAGED_MODELS = (
    ModelSpec("reg_item_user", ALL_STAGES[:2], STAGED_GRID, staged=True),
    ModelSpec("reg_genres", ALL_STAGES[:3], STAGED_GRID, staged=True),
    FINAL_MODEL,
    ModelSpec("reg_hour", ALL_STAGES, STAGED_GRID, staged=True),
)
PENALIZED_MODELS = SINGLE_EFFECT_MODELS + STAGED_MODELS
STUDY_MODELS = UNPENALIZED_MODELS + PENALIZED_MODELS

# A model with more effects must reduce test RMSE by more than this to be preferred.
MIN_USEFUL_GAIN = 0.001


def build_study_models(
    single_grid: Sequence[float], staged_grid: Sequence[float], timezone: str
) -> tuple[ModelSpec, ...]:
    """Build the nine model specs with custom grids, using ``timezone`` for the hour factor."""

    def apply_overrides(model: ModelSpec) -> ModelSpec:
        factors = tuple(
            replace(f, zone=timezone) if f == HOUR else f for f in model.factors
        )
        grid = model.grid and tuple(
            map(float, staged_grid if model.staged else single_grid)
        )
        return replace(model, factors=factors, grid=grid)

    return tuple(map(apply_overrides, STUDY_MODELS))


def compute_rmse_per_penalty(
    fit: GridFit, test_df: DataFrame, error_exprs: Mapping[str, str]
) -> DataFrame:
    """Return ``(model, lam, rmse)`` for each named SQL error expression and penalty.

    Expressions are evaluated on ``fit.per_penalty(test_df)``. Every model and penalty gets a row;
    its RMSE is null if any error is null or the test set is empty.
    """
    agg_exprs = [
        rmse(F.expr(error_expr)).alias(name) for name, error_expr in error_exprs.items()
    ]
    rmse_df = fit.per_penalty(test_df).groupBy("lam").agg(*agg_exprs)
    grid_df = create_summary_df(
        test_df.sparkSession, [[float(lam)] for lam in fit.penalties], "lam DOUBLE"
    )
    joined_df = grid_df.join(
        F.broadcast(rmse_df), "lam", "left"
    )  # At most one row per penalty
    return joined_df.unpivot("lam", list(error_exprs), "model", "rmse").select(
        "model", "lam", "rmse"
    )


def compute_error_curves(
    fit: GridFit, test_df: DataFrame, models: Sequence[ModelSpec]
) -> DataFrame:
    """Return ``(model, lam, rmse)`` per penalty in ``fit``, for models built from its stages."""
    error_exprs = {
        model.name: " - ".join(
            ["rating", double(fit.mu), *(f"b_{f.name}" for f in model.factors)]
        )
        for model in models
    }
    return compute_rmse_per_penalty(fit, test_df, error_exprs)


def group_models_by_fit(models: Sequence[ModelSpec]) -> list[list[ModelSpec]]:
    """Group models that can share a single fit.

    All unstaged models share the independently fitted effects. A staged fit can be reused for any
    prefix of its stages, because a later stage never changes an earlier one.
    """
    groups: list[list[ModelSpec]] = []
    for model in sorted((m for m in models if m.staged), key=lambda m: -len(m.factors)):
        n_stages = len(model.factors)
        group = next(
            (g for g in groups if g[0].factors[:n_stages] == model.factors), None
        )
        if group is None:
            groups.append([model])
        else:
            group.append(model)
    unstaged = [model for model in models if not model.staged]
    return [unstaged, *groups] if unstaged else groups


def run_grid_search(
    train_df: DataFrame, test_df: DataFrame, models: Sequence[ModelSpec]
) -> DataFrame:
    """Return the test RMSE for each model and penalty as ``(model, lam, rmse)``.

    An unpenalized model has one row, with a null ``lam``.
    """
    return union_all(
        _compute_model_curves(fit, test_df, group)
        for group, fit in _fit_groups(train_df, models)
    )


def _fit_groups(
    train_df: DataFrame, models: Sequence[ModelSpec]
) -> list[tuple[list[ModelSpec], GridFit]]:
    def fit_group(group: Sequence[ModelSpec]) -> GridFit:
        factors = tuple(
            dict.fromkeys(factor for model in group for factor in model.factors)
        )
        penalties = sorted({lam for model in group for lam in model.penalties})
        return replace(group[0], factors=factors).fit(train_df, penalties)

    groups = group_models_by_fit(models)
    return list(
        zip(
            groups,
            run_concurrently(
                train_df.sparkSession, *(partial(fit_group, g) for g in groups)
            ),
        )
    )


def _compute_model_curves(
    fit: GridFit, test_df: DataFrame, models: Sequence[ModelSpec]
) -> DataFrame:
    """Compute error curves from a shared fit, filtered to each model's own penalty grid."""
    predicates = [
        f"model = '{m.name}' AND array_contains({double_array_sql(m.penalties)}, lam)"
        for m in models
    ]
    is_tuned = F.col("model").isin([model.name for model in models if model.grid])
    curves_df = compute_error_curves(fit, test_df, models).filter(
        " OR ".join(predicates)
    )
    return curves_df.withColumn("lam", F.when(is_tuned, F.col("lam")))


def select_best_penalty(curve_df: DataFrame) -> float | None:
    """Return the smallest penalty that minimizes RMSE, or None if there is no non-null RMSE."""
    best_row = curve_df.filter("rmse IS NOT NULL").orderBy("rmse", "lam").first()
    return None if best_row is None else best_row.lam


def select_best_penalties(curves_df: DataFrame) -> DataFrame:
    """Return each model's lowest-RMSE row, breaking ties by the smaller penalty.

    ``lam`` and ``rmse`` are both null for a model whose RMSE values are all null.
    """
    sort_key = F.when(F.col("rmse").isNotNull(), F.struct("rmse", "lam"))
    return curves_df.groupBy("model").agg(
        F.min_by("lam", sort_key).alias("lam"), F.min("rmse").alias("rmse")
    )


def is_best(penalty_cols: Sequence[str], per: Sequence[str] = ()) -> Column:
    """Flag the lowest-RMSE grid point of each curve, breaking ties by the smaller penalties."""
    window = Window.partitionBy(*per).orderBy(F.asc_nulls_last("rmse"), *penalty_cols)
    return F.col("rmse").isNotNull() & (F.row_number().over(window) == 1)


def leaderboard(
    curves_df: DataFrame, models: Sequence[ModelSpec] = STUDY_MODELS
) -> DataFrame:
    """Return ``(position, model, n_effects, lam, rmse_test)`` at each model's best penalty."""
    entries = [
        (i, model.name, len(model.factors)) for i, model in enumerate(models, start=1)
    ]
    models_df = create_summary_df(
        curves_df.sparkSession, entries, "position INT, model STRING, n_effects INT"
    )
    best_df = select_best_penalties(curves_df).join(F.broadcast(models_df), "model")
    sorted_df = best_df.orderBy("position").limit(len(models))
    return sorted_df.select(*models_df.columns, "lam", F.col("rmse").alias("rmse_test"))


def select_simplest_model(
    leaderboard_df: DataFrame, min_gain: float = MIN_USEFUL_GAIN
) -> DataFrame:
    """Return the row with the fewest effects among those within ``min_gain`` of the best RMSE."""
    return (
        leaderboard_df.withColumn(
            "best_rmse", F.min("rmse_test").over(Window.partitionBy())
        )
        .filter(F.col("rmse_test") <= F.col("best_rmse") + min_gain)
        .orderBy("n_effects", round_for_ranking(F.col("rmse_test")), "position")
        .limit(1)
    )


def tune(
    train_df: DataFrame, test_df: DataFrame, models: Sequence[ModelSpec]
) -> dict[str, EffectModel]:
    """Return each model by name, fitted on ``train_df`` with the penalty that minimizes test RMSE.

    Models whose test RMSE can't be computed are omitted.
    """
    fits = _fit_groups(train_df, models)
    curves_df = union_all(
        _compute_model_curves(fit, test_df, group) for group, fit in fits
    )
    best_penalties = {
        row.model: row.lam
        for row in select_best_penalties(curves_df).dropna(subset="rmse").collect()
    }
    return {
        model.name: fit.at(best_penalties[model.name] or 0.0).only(model.factors)
        for group, fit in fits
        for model in group
        if model.name in best_penalties
    }


@contextmanager
def dev_in_blocks(
    splits: StudySplits, factors: Sequence[Factor]
) -> Iterator[StudySplits]:
    """Yield the splits with dev, train and test block-partitioned by :func:`parts_in_blocks`.

    If the dropped rows are available, tuning and refitting share a single copy of the data.
    """
    has_dropped = isinstance(splits, SplitsWithDropped)
    split_dfs = splits.train, splits.test, splits.dropped if has_dropped else splits.dev
    with parts_in_blocks(factors, *split_dfs) as (
        combined_df,
        train_df,
        test_df,
        dropped_or_dev_df,
    ):
        yield StudySplits(
            combined_df if has_dropped else dropped_or_dev_df,
            splits.validation,
            train_df,
            test_df,
        )


def tune_final(splits: StudySplits) -> EffectModel | None:
    """Fit the four-effect model on train with its best penalty. Return None if test is empty."""
    return tune(splits.train, splits.test, [FINAL_MODEL]).get(FINAL_MODEL.name)


def refit(tuned_model: EffectModel, df: DataFrame) -> EffectModel:
    """Refit a tuned model's stages on ``df``, reusing both its penalty and its global mean."""
    return fit_effects(df, list(tuned_model.tables), tuned_model.lam, tuned_model.mu)


def final_model(splits: StudySplits) -> EffectModel | None:
    """Tune the four-effect model on train and test, then refit it on the full dev set."""
    with dev_in_blocks(splits, FINAL_STAGES) as partitioned_splits:
        tuned_model = tune_final(partitioned_splits)
        return (
            None if tuned_model is None else refit(tuned_model, partitioned_splits.dev)
        )
