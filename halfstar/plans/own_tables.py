"""Run the study on any table with a numeric target and categorical factors, with audited splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.functions.metrics import rmse
from halfstar.functions.penalties import STAGED_GRID
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import Factor
from halfstar.operators.sampling import SamplingColumns
from halfstar.operators.splits import SplitRule, labelled
from halfstar.operators.tuning import ModelSpec, refit, tune
from halfstar.plans.auditing import write_splits
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.scratch import resolve_output_folder, scratch_scope
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import conform_to_schema


class Field(NamedTuple):
    """A source column name and the SQL type to cast it to."""

    name: str
    type: str


@dataclass(frozen=True)
class TableStudyResult:
    """The persisted study results. Splits have the schema ``(row_id, rating, level_0, ...)``.

    The target is renamed to ``rating``. ``model`` is None if there were no test rows to tune on.
    """

    splits: dict[str, DataFrame]
    model: EffectModel | None
    validation_error: DataFrame

    def rows(self) -> DataFrame:
        """Return ``(row_id, target, split, lam, pred)`` rows. Only validation rows are scored."""
        splits = {name: df for name, df in self.splits.items() if name != "dev"}
        splits["validation"] = _add_predictions(self.model, splits["validation"])
        lam = f"{double(self.model and self.model.lam)} AS lam"
        return labelled(**splits).selectExpr(
            "row_id", "rating AS target", "split", lam, "pred"
        )


def run_table_study(
    df: DataFrame,
    row_id: Field,
    target: Field,
    factors: Sequence[Field],
    output: Location,
    grid: Sequence[float] = STAGED_GRID,
) -> TableStudyResult:
    """Split a table, tune one effect per factor in the given order, refit on dev and validate.

    Values that fail to cast become null. Rows with a null or non-finite target are dropped, and
    null is treated as its own factor level. The row id is the only sampling key, so it should be
    unique.
    """
    stages = [
        Factor(f"level_{i}", f"level_{i}", True, grows=True)
        for i in range(len(factors))
    ]
    levels = tuple(stage.column for stage in stages)
    fields = {"row_id": row_id, "rating": target, **dict(zip(levels, factors))}
    schema = ", ".join(f"{name} {field.type}" for name, field in fields.items())
    typed = conform_to_schema(
        df, schema, **{name: field.name for name, field in fields.items()}
    )
    numeric = typed.withColumn("rating", F.col("rating").try_cast("double"))
    valid = numeric.filter(F.abs("rating") < float("inf"))

    rule = SplitRule(
        SamplingColumns("rating", ("row_id",)), levels, levels, null_is_key=True
    )
    splits = {
        name: table.read() for name, table in write_splits(valid, output, rule).items()
    }
    spec = ModelSpec("staged", tuple(stages), tuple(map(float, grid)), staged=True)
    with scratch_scope():
        model = tune(splits["train"], splits["test"], [spec]).get(spec.name)
        if model is not None:
            model = ModelStore(output / "model").save(
                refit(model, splits["dev"]), columns=fields
            )
    error_aggs = F.count("*").alias("n"), rmse(F.expr("rating - pred")).alias("rmse")
    summary = _add_predictions(model, splits["validation"]).agg(*error_aggs)
    return TableStudyResult(
        splits, model, SnapshotTable(output / "validation_error").replace(summary)
    )


def own_table_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the orders table, predicting total price from customer and priority."""
    return run_table_study(
        spark.read.parquet(f"{data_dir}/orders.parquet"),
        row_id=Field("o_orderkey", "BIGINT"),
        target=Field("o_totalprice", "DOUBLE"),
        factors=[Field("o_custkey", "BIGINT"), Field("o_orderpriority", "STRING")],
        output=resolve_output_folder(spark, output_dir),
    ).rows()


def _add_predictions(model: EffectModel | None, df: DataFrame) -> DataFrame:
    return (model or EffectModel(None, None, {})).predict(df)
