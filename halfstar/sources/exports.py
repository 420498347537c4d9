"""Export sets of tables as text files for other tools, and read them back with their schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.stored import VersionLog
from halfstar.sources.tables import read_exported, write_table

TEXT_FORMATS = ("csv", "json")


class Export:
    """A set of named tables in multiple formats, replaced atomically on each run."""

    def __init__(self, location: Location) -> None:
        self.spark = location.spark
        self._versions = VersionLog(location)

    def replace(
        self, tables: Mapping[str, DataFrame], formats: Sequence[str] = TEXT_FORMATS
    ) -> Location:
        """Write each table to ``<format>/<name>`` in a new directory, and return that directory.

        Each table is computed once per format, so it should be cheap to scan.
        """
        version_dir = self._versions.begin("export")
        write_actions = (
            partial(
                write_table, df, (version_dir / file_format / name).path, file_format
            )
            for file_format in formats
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *write_actions)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        VersionLog.commit(version_dir, {"schemas": schemas})
        return version_dir

    def folder(self) -> Location:
        """Return the directory of the latest committed export."""
        return self._versions.newest().folder

    def read(self, name: str, file_format: str) -> DataFrame:
        """Read a table from the latest committed export using its original schema."""
        _, version_dir, metadata = self._versions.newest()
        schema = StructType.fromJson(metadata["schemas"][name])
        return read_exported(
            self.spark, (version_dir / file_format / name).path, schema, file_format
        )
