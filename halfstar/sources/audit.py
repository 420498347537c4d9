"""Audit metrics collected during a write, so reconciliation needs no extra scan.

Each row's checksum is a short hash of its values. The count and sum of the checksums are
order-independent and additive across subsets, and detect missing, duplicated and modified rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.sources.scratch import materialize

# Small enough to sum the checksums of 8 trillion rows without overflowing 64 bits.
CHECKSUM_BITS = 20


def row_checksum(*columns: str) -> Column:
    """Return a per-row checksum of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - CHECKSUM_BITS)


@dataclass(frozen=True)
class AuditMetrics:
    """The count and sum of non-null row checksums."""

    n: int
    checksum: int

    def __sub__(self, other: AuditMetrics) -> AuditMetrics:
        return AuditMetrics(self.n - other.n, self.checksum - other.checksum)

    def confirm(self, expected: AuditMetrics, table_name: str) -> None:
        """Raise a DataCheckError if the row count or checksum differs from ``expected``."""
        if self.n != expected.n:
            raise DataCheckError(
                f"{table_name} got {self.n} rows where {expected.n} were due"
            )
        if self.checksum != expected.checksum:
            raise DataCheckError(
                f"{table_name} got other rows than the {expected.n} that were due"
            )


class ObservedRows:
    """Wraps ``rows`` with an Observation that collects audit metrics during the first action.

    That action should write the rows without further transformations, because Spark only avoids
    double-counting retried tasks in the final stage.
    """

    def __init__(self, rows: DataFrame, checksum_col: Column) -> None:
        self._observation = Observation()
        agg_exprs = F.count(checksum_col).alias("n"), F.coalesce(
            F.sum(checksum_col), F.lit(0)
        ).alias("checksum")
        self.rows = rows.observe(self._observation, *agg_exprs)

    def tally(self) -> AuditMetrics:
        """Return the audit metrics of the completed action."""
        return AuditMetrics(**self._observation.get)


def materialize_with_metrics(
    rows: DataFrame, checksum_col: Column
) -> tuple[DataFrame, AuditMetrics]:
    """Materialize ``rows`` as a scratch table, collecting audit metrics during the write."""
    observed = ObservedRows(rows, checksum_col)
    return materialize(observed.rows), observed.tally()
