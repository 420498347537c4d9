import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import pytest

from halfstar.session import build_session
from halfstar.sources.files import Location
from tests import odd_tables
from tests.support import QUICK_START_SETTINGS, write_tables
from tests.traffic import UNLOGGED_EVENTS, measured_traffic


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="compare every job with its SQL on every input",
    )


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_folder):
    settings = {
        **QUICK_START_SETTINGS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        # On a local filesystem, the default manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def traffic(spark, event_folder):
    """``with traffic() as metrics`` measures the bytes transferred by Spark jobs in the block."""
    return partial(measured_traffic, spark, event_folder)


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the external test datasets, required only by tests that read them."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), **odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def no_history_dir(spark, tmp_path_factory):
    """A dataset with a feed and requests, but no valid ratings or rating lines to train on."""
    tables = odd_tables.build_tables()
    tables["ratings"] = odd_tables.INVALID_RATINGS
    tables["rating_lines"] = [
        ("only.dat", line) for line, _ in odd_tables.INVALID_RATING_LINES
    ]
    return write_tables(spark, tmp_path_factory.mktemp("no_history"), **tables)


@pytest.fixture(scope="session")
def strangers_dir(spark, tmp_path_factory):
    """A cold-start dataset with one rating per user, so no sampled row can be held out."""
    tables = odd_tables.build_tables()
    tables["ratings"] = [
        (user, user % 3, 1.0 + user % 5, user * 9_000) for user in range(40)
    ]
    tables["rating_lines"] = [
        ("a.dat", "::".join(map(str, row))) for row in tables["ratings"]
    ]
    tables["orders"] = [(user, user, 9.5 * user, "LOW") for user in range(40)]
    return write_tables(spark, tmp_path_factory.mktemp("strangers"), **tables)


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def run_once():
    """A job runner that caches results by job, session and data directory."""
    return cache(lambda job, session, data_dir: job(session, data_dir).toArrow())


@pytest.fixture(scope="module")
def pool():
    """A thread pool for concurrent jobs, since one job on small inputs leaves most cores idle."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)
