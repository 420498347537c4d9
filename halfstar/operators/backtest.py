"""Expanding-window backtest: score each year with an item and user model fitted on prior years.

All years are fitted in the same passes. Item effects for every test year are derived from yearly
item totals and attached to the ratings in a single join. Ratings are exploded only after they are
partitioned by user, into one row for each test year that they precede or fall in.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.penalties import DEFAULT_PENALTY, regularized_mean
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import HotKeys, choose_num_partitions
from halfstar.operators.profiles import MIN_SUPPORT, aggregate_ratings, roll_up
from halfstar.sources.scratch import materialize

# Limit the ratings per task, since each task holds aggregation state per user and year.
RATINGS_PER_TASK = 500_000


def run_yearly_backtest(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY, min_rows: int = MIN_SUPPORT
) -> DataFrame:
    """Return ``(year, n_fit, n_scored, n_unseen, rmse, rmse_mean)`` for each test year.

    ``rmse_mean`` is the RMSE of the mean-only baseline. A test year needs at least ``min_rows``
    ratings, and at least as many before it. Unseen users and items have an effect of 0.
    """
    ratings = ratings.withColumn("rated_in", calendar.year(F.col("ts")))
    totals = materialize(aggregate_ratings(ratings, "item_id", "rated_in"))
    yearly_stats = materialize(
        _compute_yearly_stats(totals).filter(
            f"n_fit >= {min_rows} AND n_scored >= {min_rows}"
        )
    )
    test_years = yearly_stats.select("year", "mu").toArrow().to_pydict()
    mean_by_year = F.map_from_arrays(*map(F.lit, test_years.values())).cast(
        "map<int, double>"
    )
    exploded_years = F.explode(mean_by_year).alias("year", "mu")

    train_totals = totals.select("*", exploded_years).filter("rated_in < year")
    effect = regularized_mean(
        F.sum(F.expr("rating_sum - n * mu")), F.sum("n"), lam
    ).alias("effect")
    effects_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", "effect"))
    ).alias("effects")
    item_effects = (
        train_totals.groupBy("item_id", "year")
        .agg(effect)
        .groupBy("item_id")
        .agg(effects_by_year)
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        exploded = df.select("*", exploded_years).filter("rated_in <= year")
        columns = (
            "rated_in < year AS fitted",
            "rating - mu AS centred",
            "effects[year] AS b_item",
        )
        return _compute_user_sums(exploded.selectExpr("year", "user_id", *columns))

    pruned_effects = F.map_filter("effects", lambda year, _: year >= F.col("rated_in"))
    joined = lookup(ratings, materialize(item_effects), "item_id").withColumn(
        "effects", pruned_effects
    )
    (hot_keys,) = HotKeys.in_rows(ratings, [["user_id"]])
    user_sums = hot_keys.per_key(
        joined, choose_num_partitions(ratings, RATINGS_PER_TASK), aggregate_by_user
    )
    errors = _sum_squared_errors(user_sums, lam)
    return errors.join(yearly_stats, "year").selectExpr(
        "year",
        "n_fit",
        "n_scored",
        "n_unseen",
        "sqrt(squares / n_scored) AS rmse",
        "sqrt(centred_squares / n_scored) AS rmse_mean",
    )


def _compute_yearly_stats(totals: DataFrame) -> DataFrame:
    """Compute each year's row count, and the row count and mean rating of all prior years.

    The unpartitioned window holds only one row per year.
    """
    prior_years = Window.orderBy("rated_in").rowsBetween(Window.unboundedPreceding, -1)
    n_fit = F.sum("n").over(prior_years)
    return roll_up(totals, "rated_in").select(
        F.col("rated_in").alias("year"),
        n_fit.alias("n_fit"),
        F.col("n").alias("n_scored"),
        (F.sum("rating_sum").over(prior_years) / n_fit).alias("mu"),
    )


def _compute_user_sums(exploded: DataFrame) -> DataFrame:
    """Aggregate training and test residuals separately for each year and user."""
    return (
        exploded.withColumn("rest", F.expr("centred - coalesce(b_item, 0D)"))
        .groupBy("year", "user_id")
        .agg(
            F.expr("count_if(fitted) AS n"),
            F.expr("sum(if(fitted, rest, 0D)) AS resid_sum"),
            F.expr("count_if(NOT fitted) AS m"),
            F.expr("count_if(b_item IS NULL) AS new_items"),
            F.expr("sum(if(fitted, 0D, rest)) AS rest_sum"),
            F.expr("sum(if(fitted, 0D, rest * rest)) AS rest_squares"),
            F.expr("sum(if(fitted, 0D, centred * centred)) AS centred_squares"),
        )
    )


def _sum_squared_errors(user_sums: DataFrame, lam: float) -> DataFrame:
    """Fit the user effects and sum the squared errors for each year.

    The sum of ``(rest - b)^2`` expands into aggregates of ``rest``, which avoids joining the user
    effect ``b`` back to the ratings.
    """
    n = F.col("n")
    return (
        user_sums.withColumn(
            "b",
            F.when(n > 0, regularized_mean(F.col("resid_sum"), n, lam)).otherwise(0.0),
        )
        .groupBy("year")
        .agg(
            F.expr("sum(if(n = 0, m, new_items)) AS n_unseen"),
            F.expr(
                "greatest(sum(rest_squares - 2 * b * rest_sum + m * b * b), 0D) AS squares"
            ),
            F.expr("sum(centred_squares) AS centred_squares"),
        )
    )
