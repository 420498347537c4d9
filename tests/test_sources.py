import csv
import gzip
import json
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.plans.upkeep import (
    add_to_daily_profile,
    daily_profile_table,
    refresh_daily_profile,
)
from halfstar.session import run_concurrently
from halfstar.sources.exports import TEXT_FORMATS, Export
from halfstar.sources.files import Location
from halfstar.sources.ledger import EventLedger
from halfstar.sources.partitioned import AppendTable, KeyedTable, partition_by_hash
from halfstar.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
)
from halfstar.sources.stored import SnapshotTable, VersionLog
from halfstar.sources.tables import (
    EXPORT_OPTIONS,
    conform_to_schema,
    read_exported,
    read_table,
    write_table,
)
from halfstar.sources.text import (
    split_valid_and_rejected,
    parse_ratings,
    parse_movies,
    read_lines,
    unpack_archive,
)
from tests.brute_force import to_utc_datetime
from tests.odd_tables import (
    INVALID_RATING_LINES,
    SECONDS_PER_DAY,
    VALID_RATING_LINES,
    MOVIE_LINES,
    YEAR_START_TS,
)
from tests.support import assert_rows, create_df, get_query_plan, stop_at_commit

COUNTS_SCHEMA = "key BIGINT, n BIGINT"


def create_rating_lines_df(spark, cases):
    return create_df(spark, [("a.dat", line) for line, _ in cases], "rating_lines")


def on_disk(rows):
    return all(Path(urlparse(uri).path).exists() for uri in rows.inputFiles())


def get_scanned_partitions(rows):
    return {
        Path(uri).parent.name for (uri,) in rows.select(F.input_file_name()).collect()
    }


def has_partition_filter(rows):
    return (
        re.search(r"PartitionFilters: \[[^]]*part#", get_query_plan(rows)) is not None
    )


def create_failing_df(spark):
    return spark.range(4).select(
        F.col("id").alias("key"), F.raise_error("lost").cast("long")
    )


def test_rating_lines_are_parsed_or_rejected_with_first_error(spark):
    lines_df = create_rating_lines_df(spark, VALID_RATING_LINES + INVALID_RATING_LINES)
    valid_df, rejected_df = split_valid_and_rejected(parse_ratings(lines_df))
    assert_rows(valid_df.drop("file_name"), [row for _, row in VALID_RATING_LINES])
    assert_rows(rejected_df.drop("file_name"), INVALID_RATING_LINES)


def test_movie_lines_are_split_on_first_two_delimiters(spark):
    movies_df = parse_movies(create_rating_lines_df(spark, MOVIE_LINES)).select(
        "item_id", "title", "genres"
    )
    assert_rows(movies_df, [row for _, row in MOVIE_LINES])


def test_read_lines_handles_nested_directories_gzip_and_crlf(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "a b+%41.dat").write_bytes(b"1::2\r\n\r\nlast")
    (tmp_path / "more" / "c.dat.gz").write_bytes(gzip.compress("é\n".encode()))
    first_file_rows = [("a b+%41.dat", line) for line in ["1::2", "", "last"]]
    assert_rows(read_lines(spark, str(tmp_path)), [*first_file_rows, ("c.dat.gz", "é")])


def test_unpack_archive_round_trips(spark):
    rows = [
        (name, line)
        for name in ["007", "a/b=c d%20+.dat", ""]
        for line, _ in MOVIE_LINES
    ]
    assert_rows(
        read_lines(spark, unpack_archive(create_df(spark, rows, "movie_lines")).path),
        rows,
    )


@pytest.mark.parametrize("order", [1, -1])
def test_unpack_archive_preserves_byte_order_mark_on_any_line(spark, order):
    rows = [("a.dat", "\ufeff1::2::3::4"), ("a.dat", "|1"), ("b.dat", "\ufeff")][
        ::order
    ]
    lines_df = create_df(spark, rows, "rating_lines").coalesce(1)
    assert_rows(read_lines(spark, unpack_archive(lines_df).path), rows)


def test_conform_to_schema_renames_columns_and_casts_invalid_values_to_null(spark):
    rows = [("7", "x", "3.5", 0, "web"), (None, "9", "NA", -1, "app")]
    source_df = create_df(
        spark, rows, "user_id STRING, movie STRING, stars STRING, ts INT, via STRING"
    )
    ratings_df = conform_to_schema(
        source_df, "ratings", item_id="movie", rating="stars"
    )
    assert ratings_df.dtypes == create_df(spark, []).dtypes
    assert_rows(ratings_df, [(7, None, 3.5, 0), (None, 9, None, -1)])


@pytest.mark.parametrize("file_format", EXPORT_OPTIONS)
def test_exports_round_trip_and_never_overwrite(spark, tmp_path, file_format):
    rows = [(1, ' "Padded", The ', "A|B"), (2, None, "雲")]
    movies_df = create_df(spark, rows, "movies")
    path = str(tmp_path / "export")
    write_table(movies_df, path, file_format)
    with pytest.raises(PySparkException, match="already exists"):
        write_table(movies_df.limit(0), path, file_format)
    assert_rows(read_exported(spark, path, movies_df.schema, file_format), rows)


def test_text_exports_round_trip_through_spark_and_stdlib_parsers(spark, output):
    texts = [
        "",
        None,
        " ",
        '""',
        '"',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\rb",
        "\r\n",
        "end\r",
        "\n",
    ]
    texts += [
        "\tpad ",
        "#remark",
        "null",
        "\\N",
        "\ufeffmark",
        "nul\0",
        "雲 🎬",
        "x" * 9_000,
    ]
    rows = list(zip(texts, range(99), texts))
    export = Export(output)
    export_dir = Path(
        export.replace({"t": create_df(spark, rows, "a STRING, n INT, b STRING")}).path
    )
    for file_format in TEXT_FORMATS:
        assert_rows(export.read("t", file_format), rows)
    files = {
        f: [p.open(newline="") for p in export_dir.glob(f"{f}/t/part-*")]
        for f in TEXT_FORMATS
    }
    records = [record for file in files["csv"] for record in csv.DictReader(file)]
    assert {(r["a"], int(r["n"]), r["b"]) for r in records} == {
        (text or "", n, text or "") for text, n, _ in rows
    }
    assert {
        tuple(json.loads(line).values()) for f in files["json"] for line in f
    } == set(rows)


def test_export_replace_is_atomic(spark, output):
    export = Export(output)
    export.replace({"t": create_df(spark, [(1, 1)], COUNTS_SCHEMA)})
    with stop_at_commit("/export/"):
        export.replace({"t": create_df(spark, [(2, 2)], COUNTS_SCHEMA)})
    assert_rows(export.read("t", "csv"), [(1, 1)])
    assert (
        export.replace({"t": create_df(spark, [(3, 3)], COUNTS_SCHEMA)})
        == export.folder()
    )
    assert_rows(export.read("t", "json"), [(3, 3)])


def test_snapshot_replace_is_atomic(spark, output):
    table = SnapshotTable(output)
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(create_df(spark, [(1, 1)], COUNTS_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert_rows(table.read(), [(1, 1)])
    assert_rows(table.replace(create_df(spark, [(2, 2)], COUNTS_SCHEMA)), [(2, 2)])
    assert_rows(previous_df, [(1, 1)])


def test_snapshot_is_not_committed_when_validation_fails(spark, output):
    def fail_validation(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="1"):
        SnapshotTable(output).replace(
            create_df(spark, [(1, 1)], COUNTS_SCHEMA), check=fail_validation
        )
    assert not SnapshotTable(output).exists()


def test_empty_partitioned_snapshot_preserves_columns(spark, output):
    df = SnapshotTable(output).replace(
        create_df(spark, [], COUNTS_SCHEMA), partition_by=["key"]
    )
    assert (df.columns, df.count()) == (["key", "n"], 0)


def test_append_is_idempotent_per_batch_label(spark, output):
    table = AppendTable(output)
    for label, n in [("batch-1", 1), ("batch-11", 2), ("batch-1", 3)]:
        table.append(create_df(spark, [(1, n)], COUNTS_SCHEMA), label)
    assert table.last_label() == "batch-11"
    assert_rows(table.read(), [(1, 1), (1, 2)])


@pytest.mark.parametrize("count", [1, 3])
def test_upsert_keeps_latest_value_per_key(spark, output, count):
    table = KeyedTable(output, ["key"], partition_by_hash("key", count=count))
    expected = {}
    for rows in [
        [],
        [(1, 1), (2, 2)],
        [(2, 20), (3, 30)],
        [(3, None)],
        [(1, 100)],
        [],
        [(4, 4)],
    ]:
        table.upsert(create_df(spark, rows, COUNTS_SCHEMA))
        expected.update(rows)
        assert_rows(table.read(), expected.items())
    assert "Join" not in get_query_plan(table.read())


def test_small_batch_reads_and_rewrites_only_affected_partitions(spark, output):
    expected = {key: key for key in range(3_000)}
    history_df = create_df(spark, expected.items(), COUNTS_SCHEMA)
    KeyedTable(output, ["key"], partition_by_hash("key", count=16)).upsert(
        history_df, "history"
    )
    table = KeyedTable(output, ["key"])
    assert len(get_scanned_partitions(table.read())) == 16
    for batch_id, key in enumerate([7, 8, 7, 9_999]):
        batch_df = create_df(spark, [(key, 1)], COUNTS_SCHEMA)
        assert len(get_scanned_partitions(table.near(batch_df))) == 1
        assert has_partition_filter(table.matching(batch_df))
        table.add(batch_df, f"delivery-{batch_id}")
        assert len(get_scanned_partitions(table.written(f"delivery-{batch_id}"))) == 1
        expected[key] = expected.get(key, 0) + 1
    assert_rows(table.read(), expected.items())
    unused_paths = [f"{folder.path}/" for folder in table.unused_folders()]
    assert len(unused_paths) == 4
    assert not any(
        path in uri for path in unused_paths for uri in table.read().inputFiles()
    )


def test_late_event_rewrites_one_partition_and_replay_is_noop(spark, odd_dir, output):
    refresh_daily_profile(spark, odd_dir, output.path)
    profile = daily_profile_table(output)
    late_df = create_df(
        spark,
        [
            (
                9_000,
                1,
                1,
                4.0,
                YEAR_START_TS[2022] + 3 * SECONDS_PER_DAY,
                to_utc_datetime(0),
            )
        ],
        "rating_feed",
    )
    snapshots = [profile.read()]
    for _ in range(2):
        add_to_daily_profile(profile, late_df)
        snapshots.append(profile.read())
    before, after, replayed = (
        {Path(uri).parent for uri in df.inputFiles()} for df in snapshots
    )
    assert len(before) > 3 and len(after - before) == len(before - after) == 1
    assert replayed == after
    initial_total, *updated_totals = (
        snapshot.agg(F.sum("n")).first()[0] for snapshot in snapshots
    )
    assert updated_totals == [initial_total + 1, initial_total + 1]


def test_event_deduplication_scans_only_matching_date_partitions(spark, output):
    ledger = EventLedger(output)
    events = [(i, 1, 1, 3.0, 0, to_utc_datetime(i * 900)) for i in range(960)]
    assert (
        ledger.admit(create_df(spark, events * 2, "rating_feed"), "first").count()
        == 960
    )
    new_event = (5_000, 1, 1, 3.0, 0, to_utc_datetime(3 * SECONDS_PER_DAY))
    batch_df = create_df(
        spark,
        [events[0], new_event, new_event, (5_001, 1, 1, 9.0, 0, to_utc_datetime(0))],
        "rating_feed",
    )
    assert (
        len(get_scanned_partitions(ledger.read())),
        len(get_scanned_partitions(ledger.near(batch_df))),
    ) == (10, 2)
    for _ in range(2):
        assert_rows(ledger.admit(batch_df, "second"), [new_event])


def test_version_log_finds_latest_without_listing_and_rejects_conflicts(
    output, monkeypatch
):
    monkeypatch.delattr(Location, "_list")
    version_log = VersionLog(output)
    for version in range(11):
        conflicting_write = version_log.begin("rival")
        VersionLog.commit(version_log.begin("own"), {"n": version})
        assert VersionLog(output).newest().facts["n"] == version
    with pytest.raises(OSError, match="cannot move"):
        VersionLog.commit(conflicting_write, {})


def test_keyed_table_add_is_idempotent_per_batch_label(spark, output):
    table = KeyedTable(output, ["key"])
    for label, rows in [
        ("a", [(1, 1), (2, 2)]),
        ("b", [(2, 5), (3, 3)]),
        ("b", [(2, 5), (3, 3)]),
    ]:
        table.add(create_df(spark, rows, COUNTS_SCHEMA), label)
    assert_rows(table.read(), [(1, 1), (2, 7), (3, 3)])
    assert_rows(table.written("a"), [(1, 1), (2, 2)])


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        AppendTable(output).append(create_df(spark, [], COUNTS_SCHEMA), "../elsewhere")


def test_scratch_scope_releases_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(on_disk, inner_dfs))
    assert on_disk(outer_df) and not any(map(on_disk, inner_dfs))


def test_release_deletes_only_scratch_tables(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "movies")
    scratch_df = materialize(source_df)
    release(source_df, scratch_df)
    assert on_disk(source_df) and not on_disk(scratch_df)


def test_scratch_tables_are_written_under_session_scratch_root(spark):
    root = urlparse(get_scratch_root(spark)).path
    assert all(root in uri for uri in materialize(spark.range(3)).inputFiles())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    settings = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert (
        get_scratch_root(SimpleNamespace(conf=settings, sparkContext=context))
        == "hdfs:///scratch"
    )
