"""Idempotent jobs that incrementally update stored tables from new batches.

Each job first backfills its target table from the history, unless it exists in ``output_dir``. The
merge functions accept any batch and never read the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.penalties import regularized_mean
from halfstar.functions.ratings import (
    USER_ITEM_KEY,
    RATING_COLUMNS,
    is_valid_rating_row,
)
from halfstar.operators.factors import BASELINE_STAGES, ITEM, USER
from halfstar.operators.fitting import fit_effects
from halfstar.operators.profiles import aggregate_ratings, add_mean_rating
from halfstar.plans.loading import (
    MOVIE_COLUMNS,
    deduplicate_catalogue,
    write_quarantine,
)
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.ledger import EventLedger
from halfstar.sources.models import ModelStore
from halfstar.sources.partitioned import KeyedTable, partition_by_period
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import read_table, read_valid_ratings

# History rows have a null ``event_id``, which sorts below every event.
PRECEDENCE_COLUMNS = ("ts", "event_id", "rating")


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the newer export into the stored catalogue and return each row with its status."""
    output = resolve_output_folder(spark, output_dir)
    catalogue_table = KeyedTable(output / "movies", ["item_id"])
    existing_df, (export_df, rejected_df) = run_concurrently(
        spark,
        lambda: catalogue_table.read_or_build(
            lambda: read_table(spark, data_dir, "movies")
        ),
        lambda: deduplicate_catalogue(read_table(spark, data_dir, "movie_lines")),
    )
    attributes = F.struct("title", "genres")
    diff_df = export_df.join(
        existing_df.select("item_id", attributes.alias("old")), "item_id", "left"
    )
    status = F.when(F.isnull("old"), "inserted").when(
        F.col("old") == attributes, "unchanged"
    )
    diff_df = diff_df.withColumn("status", status.otherwise("updated"))
    run_concurrently(
        spark,
        lambda: catalogue_table.upsert(
            diff_df.filter("status != 'unchanged'").select(*MOVIE_COLUMNS)
        ),
        lambda: write_quarantine(rejected_df, output, "movie_lines"),
    )
    merged_df = catalogue_table.read().join(
        diff_df.select("item_id", "status"), "item_id", "left"
    )
    return merged_df.fillna("kept", "status")


def merge_ratings(ratings_table: KeyedTable, events_df: DataFrame) -> None:
    """Upsert valid feed events into a table of each user's current rating per item.

    Precedence goes to the later ``ts``, then feed events over history, then the higher
    ``event_id``, so the merge is order-independent and idempotent. Only partitions containing the
    events' user-item keys are rewritten.
    """
    ratings_table.keep_highest(
        events_df.select(*USER_ITEM_KEY, *PRECEDENCE_COLUMNS), PRECEDENCE_COLUMNS
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed and return each user's current rating per item, with its source."""
    output = resolve_output_folder(spark, output_dir)
    history_df = read_valid_ratings(spark, data_dir).withColumn(
        "event_id", F.lit(None).cast("long")
    )
    feed_df = read_table(spark, data_dir, "rating_feed")
    ratings_table = KeyedTable(output / "current_ratings", USER_ITEM_KEY)
    quarantine_table = SnapshotTable(output / "quarantine" / "rating_feed")
    run_concurrently(
        spark,
        lambda: ratings_table.exists()
        or ratings_table.keep_highest(history_df, PRECEDENCE_COLUMNS),
        lambda: quarantine_table.replace(feed_df.filter(~is_valid_rating_row())),
    )
    merge_ratings(ratings_table, feed_df.filter(is_valid_rating_row()))
    source = F.when(F.isnull("event_id"), "history").otherwise("feed")
    return ratings_table.read().select(*RATING_COLUMNS, source.alias("source"))


def upsert_exactly_once(
    feed_df: DataFrame,
    target: KeyedTable,
    build_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the result of ``build_updates`` for valid feed events not yet applied to ``target``.

    New events are first recorded as a batch in a write-ahead ledger inside the target, then applied
    under the batch's label. If a run is interrupted between the two steps, the next call applies
    that batch first. Events redelivered in any batch are deduplicated against the ledger.
    """
    ledger = EventLedger(target.location / "ledger")
    last_label = ledger.last_label()
    if last_label is not None and not target.has(last_label):
        target.upsert(build_updates(ledger.written(last_label)), last_label)
    batch_label = f"delivery-{ledger.versions.count()}"
    target.upsert(build_updates(ledger.admit(feed_df, batch_label)), batch_label)


def daily_profile_table(output: Location) -> KeyedTable:
    """Return the daily totals table. Each partition spans a year, as a day is only one row."""
    yearly_partitioning = partition_by_period(F.col("date"), calendar.DAYS_PER_YEAR)
    return KeyedTable(output / "daily_profile", ["date"], yearly_partitioning)


def add_to_daily_profile(profile_table: KeyedTable, feed_df: DataFrame) -> None:
    """Add a batch to the stored daily totals, regardless of how late its events arrive."""
    upsert_exactly_once(
        feed_df,
        profile_table,
        lambda events_df: profile_table.totals_with(
            _with_added_count(_aggregate_daily_totals(events_df))
        ),
    )


def _aggregate_daily_totals(ratings_df: DataFrame) -> DataFrame:
    return aggregate_ratings(
        ratings_df.withColumn("date", calendar.date(F.col("ts"))), "date"
    )


def refresh_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed and return each day's count, mean rating, added event count and status."""
    profile_table = daily_profile_table(resolve_output_folder(spark, output_dir))
    profile_table.read_or_build(
        lambda: _aggregate_daily_totals(read_valid_ratings(spark, data_dir))
    )
    add_to_daily_profile(profile_table, read_table(spark, data_dir, "rating_feed"))
    daily_df = _with_status(add_mean_rating(profile_table.read()))
    return daily_df.select("date", "n", "mean_rating", "n_added", "status")


def fold_in_users(store: ModelStore, feed_df: DataFrame) -> None:
    """Update a stored item and user model's user effects. Its mean and item effects stay frozen."""
    model = store.load()
    user_table = store.table(USER)
    item_model = model.only([ITEM])

    def build_user_updates(events_df: DataFrame) -> DataFrame:
        batch_totals_df = (
            item_model.residuals(events_df)
            .groupBy("user_id")
            .agg(F.count("*").alias("n"), F.sum("residual").alias("resid_sum"))
        )
        effect = regularized_mean(F.col("resid_sum"), F.col("n"), model.lam)
        return user_table.totals_with(_with_added_count(batch_totals_df)).withColumn(
            "effect", effect
        )

    upsert_exactly_once(feed_df, user_table, build_user_updates)


def fold_in_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold the feed into the model and return every user's effect and upsert status."""
    store = ModelStore(resolve_output_folder(spark, output_dir) / "model")
    store.load_or_fit(
        lambda: fit_effects(read_valid_ratings(spark, data_dir), BASELINE_STAGES)
    )
    fold_in_users(store, read_table(spark, data_dir, "rating_feed"))
    return _with_status(store.table(USER).read()).select(
        "user_id", "n", "effect", "status"
    )


def _with_added_count(totals_df: DataFrame) -> DataFrame:
    """Add ``n_added``, each key's feed event count, which is persisted so it survives replays."""
    return totals_df.withColumn("n_added", F.col("n"))


def _with_status(totals_df: DataFrame) -> DataFrame:
    status_sql = (
        "CASE n_added WHEN 0 THEN 'kept' WHEN n THEN 'inserted' ELSE 'updated' END"
    )
    return totals_df.fillna(0, "n_added").withColumn("status", F.expr(status_sql))
