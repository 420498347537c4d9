"""Readers and parsers for headerless '::'-delimited rating and movie files.

Lines are read as plain text and parsed with column expressions. The format has no quoting, and a
CSV reader would drop extra fields without reporting why a line is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.ratings import RATING_COLUMNS, is_in_rating_range
from halfstar.operators.partitioning import build_partitioned_writer
from halfstar.sources.files import Location
from halfstar.sources.scratch import create_scratch_folder

SEPARATOR = "::"

# Prefix and terminator for each line in an unpacked part file. Readers strip a byte order mark at
# the start of a file, so without the prefix a line could parse differently depending on position.
PART_LINE_START, PART_LINE_END = "|", "\n"

# Patterns for well-formed fields. Leading and trailing spaces are allowed.
_ID_PATTERN = " *-?[0-9]+ *"
_RATING_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"
_TIMESTAMP_PATTERN = " *-?[0-9]{1,10} *"

# The placeholder Spark writes in a folder name when the partition value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, as ``(file_name, line)`` rows.

    Supports all common line endings. Also reads :func:`unpack_archive` output, where each source
    file is stored as part files in a ``file_name=<name>`` partition.
    """
    return _lines(spark.read, path, Location(spark, path).holds("file_name=*"))


def stream_lines(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in a folder."""
    return _lines(spark.readStream, path, in_parts)


def _lines(
    reader: DataFrameReader | DataStreamReader, path: str, in_parts: bool
) -> DataFrame:
    line_sep = PART_LINE_END if in_parts else None
    raw_df = reader.schema("line STRING").text(
        path, lineSep=line_sep, recursiveFileLookup=True
    )
    line = (
        F.substr("line", F.lit(1 + len(PART_LINE_START))) if in_parts else F.col("line")
    )
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Paths are percent-encoded on top of the partition value's own encoding, so decode it twice.
    partition_value = F.replace(
        F.substring_index("folder", "=", -1), F.lit(_HIVE_DEFAULT_PARTITION)
    )
    file_name = F.when(
        F.col("folder").startswith("file_name="),
        _url_decode(_url_decode(partition_value)),
    )
    file_name = file_name.otherwise(_url_decode(F.col("_metadata.file_name")))
    return raw_df.withColumn("folder", folder).select(
        file_name.alias("file_name"), line.alias("line")
    )


def _url_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def escape_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line)`` with each line prefixed for writing to part files."""
    return lines_df.select(
        "file_name", F.concat(F.lit(PART_LINE_START), "line").alias("line")
    )


def unpack_archive(lines_df: DataFrame) -> Location:
    """Write an archive table of ``(file_name, line)`` to text files partitioned by file name."""
    folder = create_scratch_folder(lines_df.sparkSession, "archive") / "files"
    build_partitioned_writer(escape_lines(lines_df), "file_name").text(folder.path)
    return folder


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse and validate ``user_id::item_id::rating::ts`` lines, returning one row per line.

    Valid rows contain ``file_name`` and the four numeric fields. Rejected rows keep the raw
    ``line`` and get the first matching ``reason``: 'blank', 'field_count', 'bad_number' or
    'off_scale'.
    """
    line = F.col("line")
    data_types = ("long", "long", "double", "long")
    checked_df = lines_df.withColumn(
        "formed",
        _full_match(
            line,
            SEPARATOR.join(
                [_ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, _TIMESTAMP_PATTERN]
            ),
        ),
    )
    fields = {
        name: F.when(F.col("formed"), _extract_field(line, position, data_type))
        for position, (name, data_type) in enumerate(
            zip(RATING_COLUMNS, data_types), start=1
        )
    }
    has_valid_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    reason = (
        F.when(has_valid_ids, F.when(~is_in_rating_range(F.col("rating")), "off_scale"))
        .when(F.trim(line) == "", "blank")
        .when(F.size(F.split(line, SEPARATOR)) != 4, "field_count")
        .otherwise("bad_number")
    )
    parsed_df = checked_df.withColumns(fields).withColumn("reason", reason)
    return parsed_df.selectExpr(
        "file_name", *RATING_COLUMNS, "if(reason IS NULL, NULL, line) AS line", "reason"
    )


def split_valid_and_rejected(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized :func:`parse_ratings` output into valid and rejected rows.

    Every line appears in exactly one of the two DataFrames.
    """
    valid_df = parsed_df.filter("reason IS NULL").drop("line", "reason")
    return valid_df, parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line", "reason"
    )


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse ``item_id::title::genres`` lines, adding ``item_id``, ``title`` and ``genres``.

    Extra separators stay in ``genres``, missing fields become empty strings, and an ID that isn't
    a 64-bit integer becomes null.
    """
    fields = F.split("line", SEPARATOR, 3)
    raw_id, title, genres = (F.coalesce(F.get(fields, i), F.lit("")) for i in range(3))
    item_id = F.when(_full_match(raw_id, _ID_PATTERN), raw_id.try_cast("long"))
    return lines_df.withColumns({"item_id": item_id, "title": title, "genres": genres})


def _extract_field(line: Column, position: int, data_type: str) -> Column:
    """Extract and cast a field (1-based) from a well-formed line without using a regex."""
    raw_value = F.substring_index(
        F.substring_index(line, SEPARATOR, position), SEPARATOR, -1
    )
    return raw_value.try_cast(data_type)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
