"""Access to a study's raw text inputs: ratings and the movie catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.origin import fingerprint
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.text import read_lines, unpack_archive


@dataclass(frozen=True)
class Archive:
    """Two directories of text files or, if ``packed``, two Parquet tables with one row per line.

    A packed archive is unpacked lazily, when its lines are requested.
    """

    spark: SparkSession
    ratings_path: str
    movies_path: str
    packed: bool = False

    @classmethod
    def in_tables(cls, spark: SparkSession, data_dir: str) -> Archive:
        """Return a packed archive backed by the Parquet tables in ``data_dir``."""
        paths = (
            f"{data_dir}/{name}.parquet" for name in ("rating_lines", "movie_lines")
        )
        return cls(spark, *paths, packed=True)

    def rating_lines(self) -> DataFrame:
        return self._lines(self.ratings_path)

    def movie_lines(self) -> DataFrame:
        return self._lines(self.movies_path)

    def fingerprint(self) -> dict[str, int]:
        """Return a fingerprint that identifies this archive's files."""
        return fingerprint(self.spark, self.ratings_path, self.movies_path)

    def _lines(self, path: str) -> DataFrame:
        if self.packed:
            packed_df = self.spark.read.schema(SCHEMAS["rating_lines"]).parquet(path)
            path = unpack_archive(packed_df).path
        return read_lines(self.spark, path)
