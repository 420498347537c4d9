"""Provenance checks that prevent a job from resuming with different inputs or settings."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from halfstar.operators.joins import union_all
from halfstar.sources.files import Location


def fingerprint(spark: SparkSession, *paths: str) -> dict[str, int]:
    """Return the file count, total size, and a digest of names, sizes and modification times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = union_all(
        reader.load(path).selectExpr(
            "length",
            f"xxhash64({index}, _metadata.file_name, length, modificationTime) AS mark",
        )
        for index, path in enumerate(paths)
    )
    agg_exprs = "count(*) AS files", "sum(length) AS bytes", "bit_xor(mark) AS digest"
    return files_df.selectExpr(*agg_exprs).first().asDict()


def validate_provenance(manifest: Location, **provenance: Any) -> None:
    """Write ``provenance`` to a JSON manifest, or raise a ValueError if an existing one differs."""
    if not manifest.exists():
        manifest.write_json(provenance)
    for name, recorded_value in manifest.read_json().items():
        if recorded_value != provenance[name]:
            raise ValueError(
                f"{manifest.path} records a run with other {name}; use a new folder"
            )
