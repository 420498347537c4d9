"""Jobs that train, save and validate the final model and run batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.evaluation import summarize_validation
from halfstar.operators.factors import FINAL_STAGES
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import enrich
from halfstar.operators.tuning import final_model
from halfstar.plans.inputs import read_ratings_with_genres, read_holdout, read_splits
from halfstar.sources.models import ModelStore
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import read_table, create_summary_df

EFFECTS_SCHEMA = (
    "factor STRING, level STRING, n BIGINT, effect DOUBLE, mu DOUBLE, lam DOUBLE"
)
VALIDATION_SCHEMA = "lam DOUBLE, mu DOUBLE, n BIGINT, n_unseen BIGINT, rmse DOUBLE, meets_target BOOLEAN"
PREDICTIONS_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, "
    "b_item DOUBLE, b_user DOUBLE, b_genres DOUBLE, b_date DOUBLE, pred DOUBLE"
)


def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the four-effect model, refit it on all dev rows, save it and return its effects.

    If the test split is empty, the penalty can't be tuned: nothing is saved or returned as rows.
    """
    model = final_model(read_splits(spark, data_dir, genres=True))
    if model is None:
        return create_summary_df(spark, [], EFFECTS_SCHEMA)
    stored = ModelStore(resolve_output_folder(spark, output_dir) / "model").save(model)
    return stored.to_frame().withColumns(
        {"mu": F.lit(stored.mu), "lam": F.lit(stored.lam)}
    )


def validate_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the final model's validation RMSE with the target and save the result.

    Uses the model that :func:`train_final_model` saved in ``output_dir``, or trains one first.
    """
    output = resolve_output_folder(spark, output_dir)
    store = ModelStore(output / "model")
    result_table = SnapshotTable(output / "validation_result")
    if store.exists():
        validation = read_holdout(spark, data_dir, genres=True).held
    else:
        splits = read_splits(spark, data_dir, genres=True)
        validation = splits.validation
        model = final_model(splits)
        if model is None:
            empty_summary = (None, None, 0, 0, None, None)
            return result_table.replace(
                create_summary_df(spark, [empty_summary], VALIDATION_SCHEMA)
            )
        store.save(model)

    *summary, n_cold_start = summarize_validation(store.load(), validation).first()
    if n_cold_start:
        raise DataCheckError(
            f"{n_cold_start} validation rows have a user or item without an effect"
        )
    return result_table.replace(create_summary_df(spark, [summary], VALIDATION_SCHEMA))


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's prediction and its component effects for each validation rating."""
    splits = read_splits(spark, data_dir, genres=True)
    model = final_model(splits)
    if model is None:
        return create_summary_df(spark, [], PREDICTIONS_SCHEMA)
    effect_columns = [f"b_{factor.name}" for factor in model.tables]
    return model.predict(splits.validation, "zero").select(
        *RATING_COLUMNS, *effect_columns, "pred"
    )


def batch_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the four-effect model on the full history, save it and write a prediction per request."""
    output = resolve_output_folder(spark, output_dir)
    fitted = fit_effects(read_ratings_with_genres(spark, data_dir), FINAL_STAGES)
    model = ModelStore(output / "model").save(fitted)
    requests, movies = (
        read_table(spark, data_dir, name) for name in ("score_requests", "movies")
    )
    scored = model.predict(enrich(requests, movies, "genres"), "zero")
    return SnapshotTable(output / "predictions").replace(
        scored.select("request_id", "pred", "n_unseen")
    )
