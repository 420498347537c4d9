"""Jobs that parse raw '::'-delimited files into typed tables and quarantine invalid lines.

The ``ingest_*`` functions take any archive. The other jobs take a directory of tables that store
the archive as one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.joins import enrich, lookup
from halfstar.session import run_concurrently
from halfstar.sources.archive import Archive
from halfstar.sources.audit import AuditMetrics, materialize_with_metrics, row_checksum
from halfstar.sources.files import Location
from halfstar.sources.scratch import materialize, resolve_output_folder, scratch_scope
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import read_table
from halfstar.sources.text import split_valid_and_rejected, parse_ratings, parse_movies

MOVIE_COLUMNS = ("item_id", "title", "genres")


def ingest_ratings(archive: Archive, output: Location) -> DataFrame:
    """Write valid lines to ``ratings`` and the rest to ``quarantine``, partitioned by reason."""
    with scratch_scope():
        valid, metrics = _extract_valid_ratings(archive, output)
        return make_rating_table(output / "ratings").replace(valid, expected=metrics)


def make_rating_table(location: Location) -> SnapshotTable:
    """Return a snapshot table that checksums the four rating columns on write."""
    return SnapshotTable(location, row_checksum(*RATING_COLUMNS))


def valid_line_checksum() -> Column:
    """Return the :func:`make_rating_table` checksum for valid lines, and null for rejected ones."""
    return F.when(F.isnull("reason"), row_checksum(*RATING_COLUMNS))


def _extract_valid_ratings(
    archive: Archive, output: Location
) -> tuple[DataFrame, AuditMetrics]:
    parsed, metrics = materialize_with_metrics(
        parse_ratings(archive.rating_lines()), valid_line_checksum()
    )
    valid, rejected = split_valid_and_rejected(parsed)
    write_quarantine(rejected, output, "rating_lines")
    return valid.select(*RATING_COLUMNS), metrics


def load_valid_catalogue(archive: Archive, output: Location) -> DataFrame:
    """Return the archive's catalogue deduplicated by id, and quarantine the rejected lines."""
    movies, rejected = deduplicate_catalogue(archive.movie_lines())
    write_quarantine(rejected, output, "movie_lines")
    return movies


def deduplicate_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one catalogue row per id (the first by title, then genres) and the rejected lines.

    Rejected lines have a ``copies`` count and a ``reason`` of 'no_id' or 'duplicate'.
    """
    parsed = parse_movies(lines)
    entry = F.struct("title", "genres", "file_name", "line")
    deduped = (
        parsed.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.min(entry).alias("entry"))
    )
    deduped = materialize(deduped)
    rejected = (
        lookup(parsed, deduped, "item_id")
        .withColumn(
            "reason", F.when(F.isnull("item_id"), "no_id").otherwise("duplicate")
        )
        .groupBy("file_name", "line", "reason")
        .agg(
            (F.count("*") - F.max(entry.eqNullSafe(F.col("entry")).cast("int"))).alias(
                "copies"
            )
        )
        .filter("copies > 0")
    )
    return deduped.select("item_id", "entry.title", "entry.genres"), rejected


def ingest_archive(archive: Archive, output: Location) -> DataFrame:
    """Write every valid rating with its title and genres to ``enriched``.

    The snapshot is committed only if the catalogue join neither added nor dropped a rating.
    """
    with scratch_scope():
        (ratings, metrics), movies = run_concurrently(
            output.spark,
            lambda: _extract_valid_ratings(archive, output),
            lambda: load_valid_catalogue(archive, output),
        )
        return make_rating_table(output / "enriched").replace(
            enrich(ratings, movies), expected=metrics
        )


def load_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating files into a typed table. Invalid lines never fail the job."""
    return ingest_ratings(
        Archive.in_tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def load_movie_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue files into a typed table with one row per line, valid or not."""
    movies = parse_movies(Archive.in_tables(spark, data_dir).movie_lines())
    table = SnapshotTable(resolve_output_folder(spark, output_dir) / "movies")
    return table.replace(movies.select(*MOVIE_COLUMNS))


def load_enriched_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating and catalogue files into the study's six-column input table."""
    return ingest_archive(
        Archive.in_tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rating lines with their file and reason, for the data provider to fix."""
    output = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "rating_lines")
    with scratch_scope():
        _, rejected = split_valid_and_rejected(materialize(parse_ratings(lines)))
        return write_quarantine(rejected, output, "rating_lines")


def write_quarantine(rejected: DataFrame, output: Location, name: str) -> DataFrame:
    """Write rejected lines to ``quarantine/<name>``, partitioned by ``reason``."""
    return SnapshotTable(output / "quarantine" / name).replace(
        rejected, partition_by=["reason"]
    )
