"""Streaming jobs that make a prediction for every incoming request or rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.errors import DataCheckError
from halfstar.functions.calendar import (
    DAYS_PER_WEEK,
    SECONDS_PER_DAY,
    date,
    unix_micros,
)
from halfstar.functions.penalties import regularized_mean
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import ITEM
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import semi_join, lookup, union_all
from halfstar.operators.outcomes import join_next_rating
from halfstar.operators.partitioning import prepare_for_join
from halfstar.operators.ranking import add_exclusive_prefix_sums
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.ledger import EventLedger
from halfstar.sources.models import ModelStore
from halfstar.sources.partitioned import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    partition_by_period,
)
from halfstar.sources.scratch import materialize, resolve_output_folder
from halfstar.sources.stored import VersionLog
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.monitoring import load_or_fit_baseline
from halfstar.streaming.replay import (
    replay_feed,
    replay_requests,
    run_on_feed,
    run_to_completion,
)
from halfstar.streaming.runtime import (
    read_parquet_stream,
    start_foreach_batch,
    start_event_query,
)


class RequestOutcomes:
    """Scores requests and joins each to the user's next rating of that item within a day.

    Either side may arrive first, with unbounded delay. New requests are joined to stored events
    from the same day and the next. New events are joined to stored requests from the same day and
    the previous one, and each request keeps its earliest match. Only the weekly partitions
    covering those days are read.
    """

    def __init__(self, output: Location, model: EffectModel) -> None:
        self.output, self.model = output, model
        weekly_partitioning = partition_by_period(date(F.col("ts")), DAYS_PER_WEEK)
        self.ledger = EventLedger(output / "ledger")
        self.events = AppendTable(output / "events", weekly_partitioning)
        self.outcomes = KeyedTable(
            output / "outcomes", ["request_id"], weekly_partitioning
        )

    def start(self, requests_df: DataFrame, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the request stream and the rating feed."""
        return start_foreach_batch(
            union_all([requests_df, feed_df]), self._settle, self.output
        )

    def _settle(self, batch_df: DataFrame, batch_label: str) -> None:
        requests_df = batch_df.filter("request_id IS NOT NULL").select(
            "request_id", *USER_ITEM_KEY, "ts"
        )
        events_df = self.ledger.admit(
            batch_df.filter("request_id IS NULL"), batch_label
        ).drop("received_at")
        self.events.append(events_df, batch_label)
        tasks = [lambda: self._answered(requests_df)]
        if self.outcomes.exists():
            tasks.append(lambda: self._improved(events_df))
        self.outcomes.upsert(
            union_all(run_concurrently(batch_df.sparkSession, *tasks)), batch_label
        )

    def _answered(self, requests_df: DataFrame) -> DataFrame:
        scored_df = materialize(
            self.model.predict(requests_df, "zero").select(*requests_df.columns, "pred")
        )
        return join_next_rating(
            scored_df, _read_matching_pairs(self.events, scored_df, SECONDS_PER_DAY)
        )

    def _improved(self, events_df: DataFrame) -> DataFrame:
        existing_df = materialize(
            _read_matching_pairs(self.outcomes, events_df, -SECONDS_PER_DAY)
        )
        candidates_df = join_next_rating(
            existing_df.withColumnRenamed("answer", "stored"), events_df
        )
        return candidates_df.filter(
            "coalesce(answer < stored, answer IS NOT NULL)"
        ).drop("stored")

    def result(self) -> DataFrame:
        """Return ``(request_id, pred, event_id, rating)``; the last two are null if unmatched."""
        return self.outcomes.read().select(
            "request_id", "pred", "answer.event_id", "answer.rating"
        )


def _read_matching_pairs(
    table: PartitionedTable, df: DataFrame, offset_seconds: int
) -> DataFrame:
    """Read the stored rows that match the user-item keys in ``df``.

    Only the partitions covering ``ts`` and ``ts + offset_seconds`` are scanned.
    """
    timestamps_df = df.selectExpr(
        *USER_ITEM_KEY, f"explode(array(ts, try_add(ts, {offset_seconds}))) AS ts"
    )
    return semi_join(
        table.near(timestamps_df),
        prepare_for_join(df.select(*USER_ITEM_KEY).distinct()),
    )


class OnlinePredictions:
    """Predicts each event from its item's earlier ratings, then updates the model with it.

    The historical global mean stays fixed. Events are ordered by ``received_at`` and ``event_id``.
    A new event that sorts before an already predicted one fails the job with a DataCheckError.
    """

    def __init__(self, output: Location, history_df: DataFrame) -> None:
        self.output = output
        store = ModelStore(output / "model")
        self.mu = store.load_or_fit(lambda: fit_effects(history_df, [ITEM])).mu
        self.items = store.table(ITEM)
        self.predictions = AppendTable(output / "predictions")
        self.reached = VersionLog(output / "reached")

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._predict_and_learn, self.output)

    def _advance(self, events_df: DataFrame, batch_label: str) -> None:
        """Advance the high-water mark, raising DataCheckError if the batch starts before it."""
        sort_key = F.array(unix_micros(F.col("received_at")), "event_id")
        min_key, max_key = events_df.agg(F.min(sort_key), F.max(sort_key)).first()
        if min_key is None or self.reached.labelled(batch_label):
            return
        if self.reached.count() and min_key < self.reached.newest().facts["place"]:
            raise DataCheckError(
                f"event {min_key[1]} arrived after later ones had been predicted"
            )
        VersionLog.commit(
            self.reached.begin(batch_label).make_folder(), {"place": max_key}
        )

    def _predict_and_learn(self, events_df: DataFrame, batch_label: str) -> None:
        self._advance(events_df, batch_label)
        mu = F.lit(self.mu).cast("double")
        residual = F.col("rating") - mu
        batch_totals_df = events_df.groupBy("item_id").agg(
            F.count("*").alias("n"), F.sum(residual).alias("resid_sum")
        )
        sum_exprs = {"batch_n": F.lit(1), "batch_sum": residual}
        prefix_sums_df = add_exclusive_prefix_sums(
            events_df, ["item_id"], ["received_at", "event_id"], sum_exprs
        )
        n_before = F.expr("coalesce(n, 0) + batch_n")
        pred = mu + regularized_mean(
            F.expr("coalesce(resid_sum, 0D) + batch_sum"), n_before
        )
        predictions_df = lookup(
            prefix_sums_df,
            prepare_for_join(self.items.matching(batch_totals_df)),
            "item_id",
        ).select(
            "event_id",
            "item_id",
            "rating",
            n_before.alias("n_before"),
            pred.alias("pred"),
        )
        # Write predictions first: they depend on the item state from before this batch.
        self.predictions.append(predictions_df, batch_label)
        effect = regularized_mean(F.col("resid_sum"), F.col("n"))
        self.items.upsert(
            self.items.totals_with(batch_totals_df).withColumn("effect", effect),
            batch_label,
        )

    def result(self) -> DataFrame:
        """Return ``(event_id, item_id, rating, n_before, pred)`` for every processed event."""
        return self.predictions.read()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream requests and the feed, and return each request's prediction and subsequent rating."""
    output = resolve_output_folder(spark, output_dir)
    model, request_replay, feed_replay = run_concurrently(
        spark,
        lambda: load_or_fit_baseline(data_dir, output),
        lambda: replay_requests(data_dir, output),
        lambda: replay_feed(data_dir, output),
    )
    job = RequestOutcomes(output, model)
    requests_df = read_parquet_stream(
        spark, request_replay.inbox.path, "score_requests"
    )
    run_to_completion(
        job.start(
            requests_df,
            read_parquet_stream(spark, feed_replay.inbox.path, "rating_feed"),
        ),
        request_replay,
        feed_replay,
    )
    return job.result()


def stream_online_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return a prediction per event, based on its item's earlier ratings."""
    output = resolve_output_folder(spark, output_dir)
    history_df = read_valid_ratings(spark, data_dir)
    return run_on_feed(lambda: OnlinePredictions(output, history_df), data_dir, output)
