"""Table schemas for the rating service, plus file read and write helpers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.ratings import is_valid_rating_row

SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "movie_details": "item_id BIGINT, budget BIGINT, actors ARRAY<STRING>",
    "rating_lines": "file_name STRING, line STRING",
    "movie_lines": "file_name STRING, line STRING",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, ts BIGINT",
}

# The CSV options preserve whitespace around titles and distinguish empty strings from nulls.
EXPORT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def conform_to_schema(
    rows: DataFrame, schema: str, /, **column_mapping: str
) -> DataFrame:
    """Select and cast columns to match a schema. Values that fail the cast become null.

    ``schema`` is a known table name or a DDL string. ``column_mapping`` maps target columns to
    source columns where the names differ, e.g. ``item_id="movie"``.
    """
    columns = []
    for field in StructType.fromDDL(SCHEMAS.get(schema, schema)):
        source_name = column_mapping.get(field.name, field.name).replace("`", "``")
        columns.append(
            rows[f"`{source_name}`"].try_cast(field.dataType).alias(field.name)
        )
    return rows.select(*columns)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, dropping incomplete and out-of-range rows. Duplicates are kept."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating_row())


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Export a DataFrame to ``path``, which must not already exist."""
    rows.write.format(file_format).options(**EXPORT_OPTIONS[file_format]).save(path)


def read_exported(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read :func:`write_table` output back losslessly. A malformed record fails the job."""
    options = {**EXPORT_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # By default a quoted empty string would be null, and a quoted CRLF would lose its CR.
        options |= {"nullValue": uuid.uuid4().hex, "multiLine": "true", "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).load(path, file_format)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from aggregates already collected to the driver."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
