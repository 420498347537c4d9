"""Tests that sums over user blocks match plain joins without reshuffling the ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.learning.latent import fit_latent
from halfstar.operators import passes
from halfstar.operators.factor_search import evaluate_factor_orders
from halfstar.operators.factors import GENRES, ITEM, USER
from halfstar.sources.scratch import materialize
from tests.support import assert_rows


def ratings(session, user_expr="id % 500"):
    item_expr = "id % 97 AS item_id"
    rating_expr = "1 + pmod(hash(id), 400000) / 1e5 AS rating"
    return materialize(
        session.range(40_000).selectExpr(
            f"{user_expr} AS user_id", item_expr, rating_expr
        )
    )


@pytest.mark.parametrize("user", ["id % 500", "if(id % 3 = 0, 7, id % 500)"])
def test_block_aggregation_shuffles_only_effects(
    spark_without_broadcasts, traffic, user
):
    ratings_df = ratings(spark_without_broadcasts, user)
    with passes.repeated_passes(ratings_df) as blocks, traffic() as metrics:
        item_sums_df = blocks.sums([], {ITEM: ["rating"]})[ITEM]
        user_sums_df = blocks.sums(
            [blocks.lookup(ITEM, item_sums_df, "sum_0 / n AS x")], {USER: ["x"]}
        )[USER]
        actual_df = blocks.sums(
            [blocks.lookup(USER, user_sums_df, "sum_0 / n AS y")], {ITEM: ["y"]}
        )[ITEM]
    assert metrics.shuffled < 5 * ratings_df.count()
    ratings_pdf = ratings_df.toPandas()
    x = ratings_pdf.groupby("item_id").rating.transform("mean")
    y = x.groupby(ratings_pdf.user_id).transform("mean")
    assert_rows(
        actual_df.select("item_id", "sum_0"),
        y.groupby(ratings_pdf.item_id).sum().items(),
    )
    assert (
        spark_without_broadcasts.conf.get(passes.REQUIRE_ALL_CLUSTER_KEYS_CONF)
        == "true"
    )


def test_blocks_have_bounded_size_and_preserve_latent_factors(
    spark, spark_without_broadcasts, monkeypatch
):
    monkeypatch.setattr(passes, "ROWS_PER_BLOCK", 4_000)
    ratings_df = ratings(spark_without_broadcasts)
    with passes.repeated_passes(ratings_df) as blocks:
        user_counts_df = blocks.rows.groupBy(*blocks.key(USER)).count()
        partition_counts_df = user_counts_df.groupBy(F.spark_partition_id()).sum(
            "count"
        )
        assert max(n for _, n in partition_counts_df.collect()) < 6_000
    actual, expected = (
        np.stack(fit_latent(df, iterations=1).items.orderBy("item_id").toPandas().taste)
        for df in (ratings_df, ratings(spark))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_factor_order_search_shuffles_ratings_once(spark_without_broadcasts, traffic):
    session = spark_without_broadcasts.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5kb")
    ratings_df = ratings(session, "id DIV 8").withColumn("genres", F.lit("Drama"))
    with traffic() as metrics:
        evaluate_factor_orders(
            ratings_df, ratings_df.where("user_id < 9"), [ITEM, USER, GENRES]
        ).collect()
    assert metrics.shuffled < 28 * ratings_df.count()
