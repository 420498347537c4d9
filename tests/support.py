"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from halfstar.sources.stored import VersionLog
from halfstar.sources.tables import SCHEMAS, create_summary_df

TOLERANCE = 1e-8

# Tables in a test data directory: the rating service tables plus one user-supplied table.
TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderpriority STRING",
}

# The tests run many tiny jobs, so compilation and startup dominate the runtime.
QUICK_START_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.driver.memory": "6g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "ratings"
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a table name or a DDL string."""
    return create_summary_df(spark, list(rows), TABLE_SCHEMAS.get(schema, schema))


def write_tables(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write every table to ``folder`` as Parquet; tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(spark, folder / f"{name}.parquet", tables.get(name, []), name)
    return str(folder)


def write_rows(
    spark: SparkSession, path: Path, rows: Iterable[Sequence], table: str
) -> None:
    schema = to_arrow_schema(create_df(spark, [], table).schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


@contextmanager
def stop_at_commit(path_part: str, after: bool = False) -> Iterator[None]:
    """Interrupt the enclosed job just before (or just ``after``) it commits a matching table."""
    original_commit = VersionLog.commit

    def commit_or_interrupt(folder, metadata):
        if after or path_part not in folder.path:
            original_commit(folder, metadata)
        if path_part in folder.path:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "commit", staticmethod(commit_or_interrupt))
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert_same_tables(actual, run_sql(query, data_dir))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    records = [dict(zip(schema.names, row, strict=True)) for row in expected]
    assert_same_tables(actual, pa.Table.from_pylist(records, schema))


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(
        expected.cast(schema)
    )
    for name in schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = (
            pc.is_null(actual_col).to_numpy() == pc.is_null(expected_col).to_numpy()
        )
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-10,
                TOLERANCE,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:2]
        assert matches.all(), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error can't reorder rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
