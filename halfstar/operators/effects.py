"""Additive rating models: a global mean plus one effect per factor.

Factors are fitted sequentially, each on the residuals of the earlier ones. A level with n rows
gets the effect ``sum(rating - mu - earlier effects) / (n + lam)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.operators.factors import Factor, HotLevels, add_factor_columns
from halfstar.operators.joins import union_all
from halfstar.operators.passes import PassRunner, get_pass_runner
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize


def build_effect_table(
    sums: DataFrame,
    factor: Factor,
    resid_sum: str,
    lam: float,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a factor's :class:`EffectModel` table from its row counts and residual sums."""
    return sums.selectExpr(
        *extra_cols,
        factor.column,
        "n",
        f"{resid_sum} AS resid_sum",
        f"({resid_sum}) / (n + {double(lam)}) AS effect",
    )


def join_effects(
    df: DataFrame,
    tables: Mapping[Factor, DataFrame],
    hot_levels: HotLevels | None = None,
) -> DataFrame:
    """Add a ``b_<factor>`` column from each effect table, with null for unseen levels.

    Pass ``hot_levels`` if the tables were fitted on ``df``.
    """
    runner = get_pass_runner(add_factor_columns(df, tables), hot_levels)
    lookups = [
        runner.lookup(f, table, f"effect AS b_{f.name}") for f, table in tables.items()
    ]
    return runner.join(lookups)


def effect_or_zero(factor: Factor) -> Column:
    """Return a factor's joined effect column, defaulting to 0 for unseen levels."""
    return F.expr(f"coalesce(b_{factor.name}, 0D)")


@dataclass(frozen=True)
class EffectModel:
    """A fitted additive model.

    ``mu`` is None if the training set was empty, and ``lam`` is None if each stage used its own
    penalty. ``tables`` holds one effect table per stage, in fitting order. Each has the factor's
    column, ``n``, ``resid_sum`` and ``effect``, and stays distributed.
    """

    mu: float | None
    lam: float | None
    tables: Mapping[Factor, DataFrame]

    def predict(
        self, df: DataFrame, on_unseen: Literal["zero", "null"] = "null"
    ) -> DataFrame:
        """Add ``b_<factor>`` per stage, ``n_unseen`` (the number of null effects) and ``pred``.

        Depending on ``on_unseen``, an unseen level either makes the prediction null or contributes
        0. Predictions aren't clipped.
        """
        return self.add_up(join_effects(df, self.tables), on_unseen)

    def add_up(
        self, with_effects: DataFrame, on_unseen: Literal["zero", "null"]
    ) -> DataFrame:
        """Like :meth:`predict`, for a DataFrame that already has every stage's effect column."""
        if on_unseen not in ("zero", "null"):
            raise ValueError(f"on_unseen must be 'zero' or 'null', not {on_unseen!r}")
        effect_cols = [f"b_{factor.name}" for factor in self.tables]
        terms = (
            effect_cols
            if on_unseen == "null"
            else [f"coalesce({b}, 0D)" for b in effect_cols]
        )
        return with_effects.withColumns(
            {
                "n_unseen": F.expr(
                    " + ".join(["0", *(f"int({b} IS NULL)" for b in effect_cols)])
                ),
                "pred": F.expr(" + ".join([double(self.mu), *terms])),
            }
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Add ``residual``, the rating minus the prediction. Unseen levels contribute 0."""
        return self.predict(df, "zero").withColumn("residual", F.expr("rating - pred"))

    def only(self, factors: Sequence[Factor]) -> EffectModel:
        """Return a model restricted to ``factors``, without refitting."""
        return EffectModel(
            self.mu, self.lam, {factor: self.tables[factor] for factor in factors}
        )

    def n_rows(self) -> int:
        """Return the number of training rows."""
        *_, last_stage = self.tables.values()
        return last_stage.agg(F.sum("n")).first()[0] or 0

    def to_frame(self) -> DataFrame:
        """Return all effects as ``(factor, level, n, effect)``, with ``level`` cast to string."""
        return union_all(
            table.selectExpr(
                f"'{f.name}' AS factor", f"string({f.column}) AS level", "n", "effect"
            )
            for f, table in self.tables.items()
        )


class ModelSet:
    """Scores the same rows with several named models, using one join per factor.

    ``effects`` holds one table per factor, with the level and one effect column per model.
    """

    def __init__(self, spark: SparkSession, models: Mapping[str, EffectModel]) -> None:
        self.models = models
        factors = list(
            dict.fromkeys(f for model in models.values() for f in model.tables)
        )
        merge_jobs = [partial(self._side_by_side, factor) for factor in factors]
        self.effects = dict(zip(factors, run_concurrently(spark, *merge_jobs)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column named after each model. Unseen levels contribute 0."""
        joined = self.predict_in(PassRunner(add_factor_columns(df, self.effects)))
        return joined.select(*df.columns, *self.models)

    def predict_in(self, runner: PassRunner) -> DataFrame:
        """Like :meth:`predict`, for ``runner.rows``, which must have a column for each factor."""
        lookups = [
            runner.lookup(
                f, table, *(f"{m} AS b_{f.name}_of_{m}" for m in table.columns[1:])
            )
            for f, table in self.effects.items()
        ]
        predictions = []
        for name, model in self.models.items():
            effects = [
                f"coalesce(b_{factor.name}_of_{name}, 0D)" for factor in model.tables
            ]
            predictions.append(
                F.expr(" + ".join([double(model.mu), *effects])).alias(name)
            )
        return runner.join(lookups).select(*runner.rows.columns, *predictions)

    def _side_by_side(self, factor: Factor) -> DataFrame:
        tables = {
            name: model.tables[factor].selectExpr(factor.column, f"effect AS {name}")
            for name, model in self.models.items()
            if factor in model.tables
        }
        unioned = union_all(tables.values())
        if len(tables) == 1:
            return unioned
        effects = [F.expr(f"max({name}) AS {name}") for name in tables]
        return materialize(unioned.groupBy(factor.column).agg(*effects))
