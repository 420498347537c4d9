"""Versioned storage for fitted additive models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import Any

from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import Factor
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.partitioned import KeyedTable, partition_by_hash
from halfstar.sources.stored import VersionLog


class ModelStore:
    """A directory of model versions, where the latest committed version is the active one.

    A version consists of one table per stage plus a log entry with mu, lam and the stages. The
    entry is written last, so an interrupted run never publishes a partial model.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self.versions = VersionLog(location)

    def exists(self) -> bool:
        return self.versions.count() > 0

    def save(self, model: EffectModel, **metadata: Any) -> EffectModel:
        """Save ``model`` as the active version and read it back. ``metadata`` is its provenance."""
        version_dir = self.versions.begin("model")
        write_actions = [
            partial(_table(version_dir, f).replace, df)
            for f, df in model.tables.items()
        ]
        tables = run_concurrently(self.location.spark, *write_actions)
        stages = [asdict(factor) for factor in model.tables]
        VersionLog.commit(
            version_dir,
            {"mu": model.mu, "lam": model.lam, "stages": stages, **metadata},
        )
        return EffectModel(model.mu, model.lam, dict(zip(model.tables, tables)))

    def load(self, version: int | None = None) -> EffectModel:
        """Load the given model version, defaulting to the active one."""
        _, version_dir, metadata = (
            self.versions.newest() if version is None else self.versions.at(version)
        )
        factors = [Factor(**stage) for stage in metadata["stages"]]
        tables = {factor: _table(version_dir, factor).read() for factor in factors}
        return EffectModel(metadata["mu"], metadata["lam"], tables)

    def load_or_fit(self, fit_fn: Callable[[], EffectModel]) -> EffectModel:
        """Load the active model, or fit and save one if none exists."""
        return self.load() if self.exists() else self.save(fit_fn())

    def table(self, factor: Factor) -> KeyedTable:
        """Return the active version's table for ``factor``, so its effects can be updated."""
        return _table(self.versions.newest().folder, factor)


def _table(version_dir: Location, factor: Factor) -> KeyedTable:
    partition_spec = partition_by_hash(factor.column, count=None if factor.grows else 1)
    return KeyedTable(version_dir / factor.name, [factor.column], partition_spec)
