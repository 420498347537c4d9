"""Diagnostic jobs for the additive models: error analysis and uncertainty estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.penalties import DEFAULT_PENALTY
from halfstar.operators import evaluation
from halfstar.operators.backtest import run_yearly_backtest
from halfstar.operators.factors import ALL_STAGES, BASELINE_STAGES, FINAL_STAGES
from halfstar.operators.fitting import fit_effects, fit_separately
from halfstar.operators.joins import union_all
from halfstar.operators.tuning import refit, tune_final
from halfstar.plans.inputs import read_holdout, read_splits
from halfstar.session import run_concurrently
from halfstar.sources.tables import create_summary_df, read_valid_ratings


def unseen_key_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE of four policies for unseen levels and out-of-range predictions."""
    split = read_holdout(spark, data_dir, genres=True)
    return evaluation.evaluate_unseen_policies(
        fit_effects(split.fit, FINAL_STAGES), split.held
    )


def refit_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned model's validation RMSE before and after refitting on dev.

    The refit is evaluated with both the train mean and the dev mean.
    """
    splits = read_splits(spark, data_dir, genres=True)
    tuned_model = tune_final(splits)
    if tuned_model is None:
        schema = "variant STRING, n_fit BIGINT, mu DOUBLE, n_unseen BIGINT, rmse DOUBLE"
        return create_summary_df(spark, [], schema)
    train_mean_model, dev_mean_model = run_concurrently(
        spark,
        lambda: refit(tuned_model, splits.dev),
        lambda: fit_effects(splits.dev, FINAL_STAGES, tuned_model.lam),
    )
    variants = {
        "train": tuned_model,
        "dev_train_mean": train_mean_model,
        "dev_own_mean": dev_mean_model,
    }
    return union_all(
        model.residuals(splits.validation).agg(
            F.lit(name).alias("variant"),
            F.lit(model.n_rows()).cast("long").alias("n_fit"),
            F.lit(model.mu).alias("mu"),
            F.count_if(F.col("n_unseen") > 0).alias("n_unseen"),
            rmse(F.col("residual")).alias("rmse"),
        )
        for name, model in variants.items()
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE with and without shrinkage, by item or user rating count."""
    splits = read_splits(spark, data_dir)
    unstaged_model = fit_separately(splits.train, BASELINE_STAGES).at(DEFAULT_PENALTY)
    return evaluation.compute_errors_by_support(unstaged_model, splits.test)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the item-user model's predictions with validation ratings, by prediction bucket."""
    split = read_holdout(spark, data_dir)
    model = fit_effects(split.fit, BASELINE_STAGES)
    return evaluation.compute_calibration(model.predict(split.held, "zero"))


def stage_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each of the five effects significantly reduces the test error."""
    splits = read_splits(spark, data_dir, genres=True)
    return evaluation.evaluate_stage_gains(
        fit_effects(splits.train, ALL_STAGES), splits.test
    )


def rolling_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the item-user model on each year, training only on earlier years."""
    return run_yearly_backtest(read_valid_ratings(spark, data_dir))


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the item-user model's validation RMSE.

    The interval is bootstrapped by resampling users.
    """
    split = read_holdout(spark, data_dir)
    return evaluation.compute_rmse_interval(
        fit_effects(split.fit, BASELINE_STAGES).residuals(split.held)
    )
