"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_tables
from tests.builders import write_warehouse
from waitmark.cli import SPARK_CONF
from waitmark.sources.storage import Transaction


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF | test_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data():
    """Return the path to an optional sample dataset with more nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(folder := _sample_data_path("odd")):
        pytest.skip("the sample data has no odd tables")
    return folder


@pytest.fixture
def warehouse_of(tmp_path_factory):
    """Return a factory that writes a small warehouse to a new temporary directory."""
    return lambda *args, **kwargs: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), *args, **kwargs
    )


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def set_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            changed_keys.add(key)

    yield set_conf
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins, as if the hospital table exceeded the broadcast threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that interrupts the job just before or just after its nth non-empty commit."""
    original_commit = Transaction.commit

    @contextmanager
    def inject_failure(nth, after=False):
        commit_counter = count(1)

        def commit_or_fail(txn):
            should_fail = (
                any(Path(txn.folder).glob("_draft-*/**/part-*"))
                and next(commit_counter) == nth
            )
            if after or not should_fail:
                original_commit(txn)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Transaction, "commit", commit_or_fail)
            yield

    return inject_failure
