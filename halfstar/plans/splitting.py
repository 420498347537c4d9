"""Jobs that split the rating history and audit the resulting splits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators import splits
from halfstar.operators.joins import enrich, filter_known
from halfstar.operators.sampling import (
    compute_sample_size,
    compute_quartile_strata,
    flag_stratified_sample,
)
from halfstar.plans.inputs import read_ratings_for_split, read_holdout
from halfstar.sources.tables import read_table, read_valid_ratings


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating range, row count and sample size of each quartile stratum."""
    ratings = read_valid_ratings(spark, data_dir)
    stratum = compute_quartile_strata(ratings).number()
    return (
        ratings.groupBy(stratum.alias("stratum"))
        .agg(
            F.min("rating").alias("lo"),
            F.max("rating").alias("hi"),
            F.count("*").alias("n"),
        )
        .withColumn("n_draw", compute_sample_size(F.col("n")))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a stratum and flag a deterministic 10% stratified sample."""
    return flag_stratified_sample(
        read_ratings_for_split(spark, data_dir), splits.HOLDOUT_SEED
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating 'dev' or 'validation'. All validation users and items occur in dev."""
    split = read_holdout(spark, data_dir)
    return splits.labelled(dev=split.fit, validation=split.held)


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dev rating 'train', 'test' or 'dropped' (user, item or date unseen in train)."""
    _, inner = splits.build_nested_splits(read_ratings_for_split(spark, data_dir))
    dropped = inner.unseen.select(*inner.fit.columns)
    return splits.labelled(train=inner.fit, test=inner.held, dropped=dropped)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile holdout and tuning split row counts with independent counts of their inputs."""
    outer, inner = splits.build_nested_splits(read_ratings_for_split(spark, data_dir))
    datasets = {
        "whole": read_valid_ratings(spark, data_dir),
        "dev": outer.fit,
        "validation": outer.held,
        "returned": outer.unseen,
        "train": inner.fit,
        "test": inner.held,
        "dropped": inner.unseen,
    }
    counts = splits.labelled(**datasets).selectExpr(
        *(f"count_if(split = '{name}') AS {name}" for name in datasets)
    )
    return counts.selectExpr("""stack(2,
            'holdout', whole, validation + returned, dev, validation, returned, 0L,
            'tuning', dev, test + dropped, train, test, 0L, dropped
        ) AS (stage, n_parent, n_drawn, n_fit, n_held, n_returned, n_dropped)""")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's half-star rating distribution with that of the full history."""
    outer, inner = splits.build_nested_splits(read_ratings_for_split(spark, data_dir))
    reported_splits = {"train": inner.fit, "test": inner.held, "validation": outer.held}
    counts = (
        splits.labelled(**reported_splits, dropped=inner.unseen)
        .groupBy(F.ceil(2 * F.col("rating")).cast("int").alias("half_stars"))
        .agg(
            F.count("*").alias("whole"),
            *(
                F.count_if(F.col("split") == name).alias(name)
                for name in reported_splits
            ),
        )
        .unpivot(["half_stars", "whole"], list(reported_splits), "split", "n")
    )
    split_window = Window.partitionBy("split")
    return counts.select(
        "split",
        "half_stars",
        "n",
        F.try_divide("n", F.sum("n").over(split_window)).alias("share"),
        F.try_divide("whole", F.sum("whole").over(split_window)).alias("whole_share"),
    )


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled ratings moved back to dev because their user or item would be unseen."""
    cold_start = enrich(
        read_holdout(spark, data_dir).unseen, read_table(spark, data_dir, "movies")
    )
    return cold_start.selectExpr(
        *RATING_COLUMNS,
        "title",
        "genres",
        "new_user_id AS new_user",
        "new_item_id AS new_item",
    )


def known_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose user, item and UTC date each occur in the history."""
    date = calendar.date(F.col("ts"))
    requests = read_table(spark, data_dir, "score_requests").withColumn("date", date)
    history = read_valid_ratings(spark, data_dir).withColumn("date", date)
    return filter_known(requests, history, ["date", "item_id", "user_id"]).drop("date")
