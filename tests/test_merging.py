"""Tests that upserting a batch into the current ratings shuffles existing rows only once."""

from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.plans.upkeep import merge_ratings
from halfstar.sources.files import Location
from halfstar.sources.partitioned import KeyedTable, partition_by_hash


def test_merge_shuffles_existing_ratings_once(
    spark_without_broadcasts, tmp_path, traffic
):
    pairs_df = spark_without_broadcasts.range(30_000).selectExpr(
        "id AS user_id", "xxhash64(id) AS item_id", "xxhash64(id, 1) AS ts"
    )
    location = Location(spark_without_broadcasts, str(tmp_path / "current"))
    target_table = KeyedTable(
        location, USER_ITEM_KEY, partition_by_hash(*USER_ITEM_KEY, count=3)
    )
    with traffic() as write_metrics:
        target_table.replace(
            pairs_df.selectExpr("*", "bigint(NULL) AS event_id", "3D AS rating")
        )
    events_df = pairs_df.filter("user_id < 50").selectExpr(
        "*", "user_id AS event_id", "1D AS rating"
    )
    with traffic() as merge_metrics:
        merge_ratings(target_table, events_df)
    assert merge_metrics.shuffled < 1.5 * write_metrics.shuffled
    assert dict(target_table.read().groupBy("rating").count().collect()) == {
        1.0: 50,
        3.0: 29_950,
    }
