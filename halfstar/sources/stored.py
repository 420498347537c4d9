"""Versioned Parquet outputs that interrupted or retried jobs can't leave partial or duplicated.

Each write goes to a new directory and becomes visible only once it is committed to the table's log.
Nothing is modified in place or deleted, so readers keep a consistent snapshot during writes.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from halfstar.operators.partitioning import build_partitioned_writer
from halfstar.sources.audit import AuditMetrics, ObservedRows
from halfstar.sources.files import Location

LOG_DIR = "_log"

# Label for versions that contain a full snapshot of the table.
SNAPSHOT_LABEL = "snapshot"


class Version(NamedTuple):
    """A committed write and its metadata."""

    number: int
    folder: Location
    facts: dict[str, Any]


class VersionLog:
    """Commit log for a location whose versions are stored in ``<label>/<number>-<attempt>``.

    Entries are numbered consecutively, so the latest can be found without a directory listing.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self._known = 0

    def count(self) -> int:
        """Return the number of committed versions."""
        num_committed, stride = self._known, 1
        while stride:
            if _log_entry_path(self.location, num_committed + stride - 1).exists():
                num_committed = num_committed + stride
                stride = 2 * stride
            else:
                stride //= 2
        self._known = num_committed
        return num_committed

    def begin(self, label: str) -> Location:
        """Return the directory path for the next version. Write to it, then call :meth:`commit`."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return self.location / label / f"{self.count():08d}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def commit(version_dir: Location, metadata: dict[str, Any]) -> None:
        """Commit a version. Fails if another writer already committed the same version number."""
        root, label, name = version_dir.path.rsplit("/", 2)
        log_entry = _log_entry_path(
            Location(version_dir.spark, root), _parse_version_number(name)
        )
        log_entry.write_json({"folder": f"{label}/{name}", **metadata})

    def at(self, version_number: int) -> Version:
        metadata = _log_entry_path(self.location, version_number).read_json()
        return Version(version_number, self.location / metadata["folder"], metadata)

    def newest(self) -> Version:
        """Return the latest committed version."""
        if not (count := self.count()):
            raise FileNotFoundError(f"nothing complete at {self.location.path}")
        return self.at(count - 1)

    def labelled(self, label: str) -> Version | None:
        """Return the latest committed version with this label, if any."""
        label_dir = self.location / label
        count = self.count()
        version_numbers = map(
            _parse_version_number, reversed(label_dir.names(f"{'[0-9]' * 8}-*"))
        )
        committed = (self.at(number) for number in version_numbers if number < count)
        return next(
            (
                version
                for version in committed
                if version.facts["folder"].startswith(f"{label}/")
            ),
            None,
        )


class SnapshotTable:
    """A table fully replaced on each run. Writes record audit metrics if given ``checksum_col``."""

    def __init__(self, location: Location, checksum_col: Column | None = None) -> None:
        self.location, self._mark = location, checksum_col
        self._versions = VersionLog(location)

    def exists(self) -> bool:
        return self._versions.count() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version. The result remains valid after later writes."""
        _, version_dir, metadata = self._versions.newest()
        return _scan(version_dir, StructType.fromJson(metadata["schema"]))

    def tally(self) -> AuditMetrics:
        """Return the audit metrics of the latest committed version without scanning its data."""
        return AuditMetrics(**self._versions.newest().facts["tally"])

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        expected: AuditMetrics | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read it back.

        ``check`` validates the written data before the commit and can abort it by raising. The
        commit is also aborted if the audit metrics don't match ``expected``.
        """
        version_dir = self._versions.begin(SNAPSHOT_LABEL)
        metadata = {"schema": df.schema.jsonValue()}
        observed = None if self._mark is None else ObservedRows(df, self._mark)
        build_partitioned_writer(
            observed.rows if observed else df, *partition_by
        ).parquet(version_dir.path)
        if observed:
            metadata["tally"] = vars(observed.tally())
        if expected is not None:
            observed.tally().confirm(expected, self.location.name)
        written_df = _scan(version_dir, df.schema)
        if check is not None:
            check(written_df)
        VersionLog.commit(version_dir, metadata)
        return written_df

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if no committed version exists."""
        return self.read() if self.exists() else self.replace(build_fn())


def _log_entry_path(location: Location, version_number: int) -> Location:
    return location / LOG_DIR / f"{version_number:08d}.json"


def _parse_version_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _scan(version_dir: Location, schema: StructType) -> DataFrame:
    return (
        version_dir.spark.read.schema(schema)
        .parquet(version_dir.path)
        .select(*schema.names)
    )
