"""Forward as-of join of each request to the next rating, by default within a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.calendar import SECONDS_PER_DAY
from halfstar.operators.joins import lookup, union_all
from halfstar.sources.scratch import materialize

PAIR_TIME_KEY = ["user_id", "item_id", "ts"]


def join_next_rating(
    requests: DataFrame, events: DataFrame, tolerance_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Add ``answer``: the user-item pair's earliest event 0 to ``tolerance_seconds`` later.

    It is a struct ``(ts, event_id, rating)``, or null if no event matches. A range join would pair
    every request of a user and item with every event. Instead, rows are aggregated per second and
    look ahead within a time bucket of twice the tolerance, which bounds the size of each window
    partition even for a hot pair.
    """
    inputs = [
        requests.selectExpr(*PAIR_TIME_KEY, "true AS asked").dropna(),
        events.selectExpr(*PAIR_TIME_KEY, "event_id", "rating"),
    ]
    per_second = (
        union_all(inputs)
        .groupBy(*PAIR_TIME_KEY)
        .agg(
            F.max("asked").alias("asked"),
            F.min("event_id").alias("event_id"),
            F.min_by("rating", "event_id").alias("rating"),
        )
        # Replicate each event into the previous time bucket, whose last requests it may match.
        .withColumn(
            "back", F.expr("explode(if(event_id IS NULL, array(0), array(0, 1)))")
        )
        .withColumn("stretch", F.floor(F.col("ts") / tolerance_seconds) - F.col("back"))
    )
    lookahead_window = (
        Window.partitionBy("user_id", "item_id", "stretch")
        .orderBy(F.desc("ts"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    event = F.when(F.col("event_id").isNotNull(), F.struct("ts", "event_id", "rating"))
    matches = (
        per_second.withColumn(
            "next", F.last(event, ignorenulls=True).over(lookahead_window)
        )
        .filter(f"asked AND back = 0 AND next.ts - ts <= {tolerance_seconds}")
        .select(*PAIR_TIME_KEY, F.col("next").alias("answer"))
    )
    return lookup(requests, materialize(matches), *PAIR_TIME_KEY)
