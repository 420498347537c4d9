"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.joins import union_all
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.partitioned import AppendTable
from halfstar.sources.scratch import materialize, resolve_output_folder
from halfstar.sources.text import split_valid_and_rejected, parse_ratings, stream_lines
from halfstar.streaming.replay import replay_rating_files, run_to_completion
from halfstar.streaming.runtime import start_foreach_batch


class LineLoader:
    """Appends each line exactly once: to ``ratings`` if valid, otherwise to quarantine."""

    def __init__(self, output: Location) -> None:
        self.output = output
        self.good = AppendTable(output / "ratings")
        self.rejected = AppendTable(output / "quarantine" / "rating_lines")

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of ``(file_name, line)`` rows."""
        return start_foreach_batch(lines_df, self._append, self.output)

    def _append(self, lines_df: DataFrame, batch_label: str) -> None:
        valid_df, rejected_df = split_valid_and_rejected(
            materialize(parse_ratings(lines_df))
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.good.append(valid_df, batch_label),
            lambda: self.rejected.append(rejected_df, batch_label),
        )

    def result(self) -> DataFrame:
        """Return each file's current valid and rejected line counts and sum of valid ratings."""
        return (
            union_all([self.good.read(), self.rejected.read()])
            .groupBy("file_name")
            .agg(
                F.count("rating").alias("n_good"),
                F.count("reason").alias("n_rejected"),
                F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
            )
        )


def stream_load_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archived rating files into a typed table and return per-file load statistics."""
    output = resolve_output_folder(spark, output_dir)
    loader = LineLoader(output)
    replay = replay_rating_files(data_dir, output)
    run_to_completion(
        loader.start(stream_lines(spark, replay.inbox.path, in_parts=True)), replay
    )
    return loader.result()
