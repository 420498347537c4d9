"""Recommend each user's top unrated items from shared ranked lists, without a user-item cross join.

Lists are split into pages of 64 positions, and a user's rated items on a page form one 64-bit mask.
Almost every user has enough unrated items on the first page, which is small enough to broadcast.
The remaining users fall back to the fully ranked list. Both paths give exact results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import round_for_ranking
from halfstar.functions.ratings import is_liked
from halfstar.operators.joins import semi_join, lookup, union_all
from halfstar.operators.partitioning import prepare_for_join
from halfstar.operators.ranking import (
    TOP_K,
    get_top_k_per_group,
    add_exclusive_prefix_sums,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

PAGE_SIZE = 64

USER_LIST_KEY = ["user_id", "list"]


def get_top_unrated(
    users_df: DataFrame, lists_df: DataFrame, rated_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` unrated items for each ``(user_id, list)`` in ``users_df``.

    ``lists_df`` has one row per ``(list, item_id)`` with a ``score``; ties go to the lowest item ID.
    ``rated_df`` has the ``(user_id, item_id)`` pairs to exclude and may contain duplicates. The
    result has the columns of ``users_df``, whose keys must be unique, plus ``rank``, ``item_id``
    and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    lists_df = lists_df.select(
        "list", "item_id", "score", (-round_for_ranking(F.col("score"))).alias("_order")
    )
    rated_df = rated_df.select("user_id", "item_id")
    first_pages_df = materialize(
        get_top_k_per_group(
            lists_df, ["list"], ["_order", "item_id"], PAGE_SIZE
        ).selectExpr("list", "item_id", "score", "bigint(rank - 1) AS place")
    )
    masks_df = _build_rated_bitmasks(rated_df, first_pages_df).drop("page")
    user_masks_df = materialize(
        users_df.join(masks_df, USER_LIST_KEY, "left").fillna(0, "mask")
    )

    has_k_unrated = F.bit_count("mask") <= PAGE_SIZE - k
    # Repartition by user before exploding to avoid a larger shuffle in later per-user steps.
    fast_path_df = user_masks_df.filter(has_k_unrated).repartition(
        get_shuffle_partitions(rated_df.sparkSession), "user_id"
    )
    recs_df = _explode_unset_bits(fast_path_df, k).withColumn(
        "place", F.col("bit").cast("long")
    )
    result_dfs = [lookup(recs_df, first_pages_df, "list", "place")]
    fallback_df = user_masks_df.filter(~has_k_unrated).drop("mask")
    if not fallback_df.isEmpty():
        result_dfs.append(
            _recommend_from_full_lists(fallback_df, lists_df, rated_df, k)
        )
    # Positions with no matching item are past the end of their list.
    matched_df = union_all(result_dfs).filter("item_id IS NOT NULL")
    return matched_df.select(*users_df.columns, "rank", "item_id", "score")


def _build_rated_bitmasks(rated_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return ``(user_id, list, page, mask)`` for each page on which a user has rated an item."""
    # An item has one position per list, so array length is bounded by the number of lists.
    item_positions_df = positions_df.groupBy("item_id").agg(
        F.collect_list(F.struct("list", "place")).alias("at")
    )
    return (
        lookup(rated_df, prepare_for_join(item_positions_df), "item_id")
        .select("user_id", F.inline("at"))
        .groupBy(*USER_LIST_KEY, F.expr(f"place DIV {PAGE_SIZE} AS page"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(place % {PAGE_SIZE}))) AS mask"))
    )


def _explode_unset_bits(masks_df: DataFrame, k: int) -> DataFrame:
    """Emit a row with ``bit`` and ``rank`` for each of the first ``k`` unset bits of ``mask``."""
    return (
        masks_df.selectExpr(
            "*",
            f"explode(sequence(0, least({k} + bit_count(mask), {PAGE_SIZE}) - 1)) AS bit",
        )
        .filter("bit_get(mask, bit) = 0")
        .selectExpr("*", "bit + 1 - bit_count(mask & ~shiftleft(-1L, bit)) AS rank")
        .filter(f"rank <= {k}")
    )


def _recommend_from_full_lists(
    users_df: DataFrame, lists_df: DataFrame, rated_df: DataFrame, k: int
) -> DataFrame:
    """Search only pages with ratings, plus enough pages for ``k`` after each and at the start."""
    positions_df = materialize(
        add_exclusive_prefix_sums(
            lists_df, ["list"], ["_order", "item_id"], {"place": F.lit(1)}
        )
    )
    masks_df = _build_rated_bitmasks(
        semi_join(rated_df, prepare_for_join(users_df.select("user_id").distinct())),
        positions_df,
    )
    start_pages_df = masks_df.drop("mask").unionByName(
        users_df.selectExpr(*USER_LIST_KEY, "-1L AS page")
    )
    next_pages_sql = (
        f"explode(sequence(page + 1, page + {math.ceil(k / PAGE_SIZE)})) AS page"
    )
    next_pages_df = start_pages_df.selectExpr(
        *USER_LIST_KEY, next_pages_sql, "0L AS mask"
    )
    combined_df = masks_df.unionByName(next_pages_df)
    pages_df = combined_df.groupBy(*USER_LIST_KEY, "page").agg(
        F.bit_or("mask").alias("mask")
    )
    unrated_df = _explode_unset_bits(pages_df, k).selectExpr(
        *USER_LIST_KEY, f"page * {PAGE_SIZE} + bit AS place"
    )
    recs_df = materialize(
        get_top_k_per_group(unrated_df, USER_LIST_KEY, ["place"], k).join(
            users_df, USER_LIST_KEY
        )
    )
    return lookup(recs_df, positions_df, "list", "place")


def get_newly_liked_pairs(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, item_id)`` liked in ``later_df`` and unrated in ``earlier_df``."""
    liked_df = prepare_for_join(
        later_df.filter(is_liked()).select("user_id", "item_id").distinct()
    )
    already_rated_df = semi_join(
        earlier_df.select(*liked_df.columns), liked_df
    ).distinct()
    return liked_df.join(already_rated_df, liked_df.columns, "left_anti")


def compute_ranking_metrics(recs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Evaluate :func:`get_top_unrated` output per ``list`` against users' distinct target items.

    ``recs_df`` must include each user's ``n_targets``. Returns ``n_users``, ``hit_rate``,
    ``recall``, ``mrr`` (mean reciprocal rank) and ``n_items`` (distinct items recommended).
    """
    labelled_df = recs_df.join(
        targets_df.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left"
    )
    metrics_df = (
        labelled_df.groupBy(*USER_LIST_KEY)
        .agg(
            F.expr("count(hit) / max(n_targets) AS recall"),
            F.expr("max(if(hit, 1 / rank, 0D)) AS reciprocal_rank"),
        )
        .groupBy("list")
        .agg(
            F.count("*").alias("n_users"),
            F.expr("avg(int(recall > 0)) AS hit_rate"),
            F.avg("recall").alias("recall"),
            F.avg("reciprocal_rank").alias("mrr"),
        )
    )
    coverage_df = labelled_df.groupBy("list").agg(
        F.count_distinct("item_id").alias("n_items")
    )
    return metrics_df.join(coverage_df, "list")
