"""Jobs that fit item, user and movie attribute effects on the full rating history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.catalogue import lead_actor, log_budget, release_year
from halfstar.functions.metrics import correlation
from halfstar.functions.penalties import regularized_mean
from halfstar.operators.factors import ALL_STAGES, BASELINE_STAGES, ITEM
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import build_group_profile
from halfstar.operators.tastes import genre_affinities, movie_tags
from halfstar.plans.inputs import read_ratings_with_genres
from halfstar.sources.tables import read_table, read_valid_ratings

# The partial correlation is undefined if a correlation with the control is this close to 1 or -1.
PERFECT_CORRELATION = 1 - 1e-12


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw and regularized effect, with the sums needed to apply any penalty."""
    items = build_group_profile(read_valid_ratings(spark, data_dir), "item_id").drop(
        "rating_sum"
    )
    return items.withColumn(
        "shrunk_effect", regularized_mean(F.col("resid_sum"), F.col("n"))
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and regularized effect, both alone and net of the item effect."""
    ratings = read_valid_ratings(spark, data_dir)
    model = fit_effects(ratings, [ITEM])
    items = model.tables[ITEM].selectExpr(
        "item_id", "resid_sum / n AS raw", "effect AS shrunk"
    )
    centred = F.col("rating") - F.lit(model.mu)
    n = F.count("*")
    return (
        lookup(ratings, items, "item_id")
        .groupBy("user_id")
        .agg(
            n.alias("n"),
            F.avg(centred).alias("raw_effect"),
            regularized_mean(F.sum(centred), n).alias("shrunk_effect"),
            F.avg(centred - F.col("raw")).alias("net_effect"),
            regularized_mean(F.sum(centred - F.col("shrunk")), n).alias(
                "shrunk_net_effect"
            ),
        )
    )


def five_stage_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized item, user, genres, date and hour effects sequentially on the residuals."""
    return fit_effects(read_ratings_with_genres(spark, data_dir), ALL_STAGES).to_frame()


def release_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effects of release year and movie age when rated, net of item and user effects."""
    release_years = read_table(spark, data_dir, "movies").select(
        "item_id", release_year(F.col("title")).alias("release_year")
    )
    year = calendar.year(F.col("ts")).alias("year")
    return (
        _compute_baseline_residual_totals(spark, data_dir, "item_id", year)
        .join(release_years.dropna(), "item_id")
        .withColumn("age", F.col("year") - F.col("release_year"))
        .unpivot(
            ["n", "rating_sum", "resid_sum"], ["release_year", "age"], "factor", "level"
        )
        .groupBy("factor", "level")
        .agg(*_build_pooled_effect_aggs())
    )


def genre_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each individual genre tag, net of item and user effects."""
    return (
        _compute_baseline_residual_totals(spark, data_dir, "item_id")
        .join(movie_tags(read_table(spark, data_dir, "movies")), "item_id")
        .groupBy("tag")
        .agg(F.count("*").alias("n_items"), *_build_pooled_effect_aggs())
        .select("tag", "n", "n_items", "mean_rating", "effect")
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's affinity for each genre tag they rated, net of item and user effects."""
    movies = read_table(spark, data_dir, "movies")
    return genre_affinities(read_valid_ratings(spark, data_dir), movies).filter(
        "tag IS NOT NULL"
    )


def lead_actor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and regularized effect of each lead actor."""
    lead_actors = read_table(spark, data_dir, "movie_details").select(
        "item_id", lead_actor(F.col("actors")).alias("actor")
    )
    return (
        build_group_profile(read_valid_ratings(spark, data_dir), "item_id")
        .join(lead_actors.dropna(), "item_id")
        .groupBy("actor")
        .agg(F.count("*").alias("n_items"), *_build_pooled_effect_aggs())
    )


def budget_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between a movie's budget and its effect, adjusted for popularity.

    Uses their partial correlation, controlling for the log of the rating count.
    """
    budgets = read_table(spark, data_dir, "movie_details").filter("budget > 0")
    budget = log_budget(F.col("budget"))
    log_count = F.log("n")
    effect = F.col("shrunk_effect")
    correlations = (
        item_effects(spark, data_dir)
        .join(budgets, "item_id")
        .agg(
            F.count("*").alias("n_items"),
            correlation(budget, log_count).alias("budget_count"),
            correlation(budget, effect).alias("budget_effect"),
            correlation(log_count, effect).alias("count_effect"),
        )
    )
    a = F.col("budget_count")
    b = F.col("budget_effect")
    c = F.col("count_effect")
    is_defined = (F.abs(a) < PERFECT_CORRELATION) & (F.abs(c) < PERFECT_CORRELATION)
    partial_corr = F.when(is_defined, (b - a * c) / F.sqrt((1 - a * a) * (1 - c * c)))
    return correlations.withColumn("budget_effect_net", partial_corr)


def _compute_baseline_residual_totals(
    spark: SparkSession, data_dir: str, *keys: Column | str
) -> DataFrame:
    """Pre-aggregate baseline residuals by ``keys`` so the catalogue join has few rows per item."""
    ratings = read_valid_ratings(spark, data_dir)
    return (
        fit_effects(ratings, BASELINE_STAGES)
        .residuals(ratings)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.sum("residual").alias("resid_sum"),
        )
    )


def _build_pooled_effect_aggs() -> list[Column]:
    n = F.sum("n")
    return [
        n.alias("n"),
        (F.sum("rating_sum") / n).alias("mean_rating"),
        regularized_mean(F.sum("resid_sum"), n).alias("effect"),
    ]
