"""Check that commits are atomic: readers always see a consistent snapshot of a table, even if a commit fails."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count, islice

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from waitmark.analyses.provinces import province_tiers
from waitmark.reporting.catalog import publish_bi_views
from waitmark.sources import storage
from waitmark.sources.layout import make_plain
from waitmark.sources.storage import (
    FIRST_FILE,
    READER_GRACE_CONF,
    Transaction,
    Location,
    VersionedTable,
    read_table,
)


@pytest.fixture
def killed_at_rename(monkeypatch):
    """Return a context manager that lets a given number of renames succeed and fails all later ones."""
    original_move = Location.move_to

    @contextmanager
    def fail_after(max_renames):
        rename_counter = count()

        def move_or_raise(source, destination):
            if next(rename_counter) >= max_renames:
                raise InterruptedError
            original_move(source, destination)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_or_raise)
            yield

    return fail_after


def replace(spark, data_dir, value, files=4):
    """Overwrite the test table with 100 rows of the given value in one transaction."""
    with Transaction(spark, str(data_dir)) as txn:
        spark.range(0, 100, 1, files).select(lit(value).alias("value")).write.parquet(
            txn.draft("table.parquet")
        )


def total(spark, data_dir):
    return (
        spark.read.parquet(f"{data_dir}/table.parquet").agg(F.sum("value")).first()[0]
    )


def test_commit_interrupted_at_any_rename_is_atomic_and_preserves_existing_files(
    spark, tmp_path, settings, killed_at_rename
):
    settings({READER_GRACE_CONF: "0"})
    old = {"whole": {"a"}, "part": {"b", "c"}, "single": {""}}
    new = {"whole": {"x"}, "part": {"c", "x"}, "single": {FIRST_FILE, "x"}}

    def list_visible_files(data_dir):
        return {
            table: set(VersionedTable(spark, data_dir / table).files()) for table in old
        }

    outcomes = []
    for max_renames in count():
        data_dir = tmp_path / str(max_renames)
        for name in ("whole/a", "part/b", "part/c", "single"):
            (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (data_dir / name).write_text(name)
        try:
            with killed_at_rename(max_renames), Transaction(
                spark, str(data_dir)
            ) as txn:
                for table, replaced_files in {
                    "whole": None,
                    "part": ["b"],
                    "single": [],
                }.items():
                    (
                        Location(spark, txn.draft(table, replaced_files)) / "x"
                    ).create_file(b"new")
            break
        except InterruptedError:
            assert all(
                list_visible_files(data_dir)[table] in (old[table], new[table])
                for table in ("whole", "part")
            )
            with Transaction(spark, str(data_dir)):
                outcomes.append([old, new].index(list_visible_files(data_dir)))
    assert (
        len(outcomes) > 5
        and outcomes == sorted(outcomes)
        and list_visible_files(data_dir) == new
    )
    assert {path.read_text() for path in data_dir.glob("_retired/*/*/[a-z]")} == {
        "whole/a",
        "part/b",
    }


def test_in_progress_read_is_isolated_from_later_commits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    replace(spark, tmp_path, 1)
    rows = spark.read.parquet(f"{tmp_path}/table.parquet").toLocalIterator()
    first_rows = list(islice(rows, 10))
    for value in (2, 3):
        replace(spark, tmp_path, value)
    assert [row.value for row in (*first_rows, *rows)] == [1] * 100 and total(
        spark, tmp_path
    ) == 300


def test_reads_during_concurrent_writes_see_only_complete_versions(spark, tmp_path):
    replace(spark, tmp_path, 1)
    totals = []
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [
                replace(spark, tmp_path, 1000**power, files=10) for power in (1, 2, 3)
            ]
        )
        while not write_future.done():
            totals.append(total(spark, tmp_path))
    write_future.result()
    assert totals == sorted(totals) and set(totals) <= {
        100 * 1000**power for power in range(4)
    }


def test_replaced_files_are_cleaned_up_only_after_grace_period(
    spark, tmp_path, settings, monkeypatch
):
    replace(spark, tmp_path, 1)
    # Treat the first version as written by an earlier run, whose files must not be deleted.
    monkeypatch.setattr(storage, "_own_files", set())
    replace(spark, tmp_path, 2)
    assert len(list(tmp_path.glob("table.parquet/part-*"))) == 8

    settings({READER_GRACE_CONF: "0"})
    for value in range(3, 14):
        replace(spark, tmp_path, value, files=1)
        assert total(spark, tmp_path) == 100 * value
    assert len(list(tmp_path.glob("table.parquet/part-*"))) == 1
    assert len(VersionedTable(spark, tmp_path / "table.parquet").versions()) == 2
    assert len(list(tmp_path.glob("_retired/*/table.parquet/part-*"))) == 4


def test_next_transaction_repairs_manifests_after_directory_move(spark, tmp_path):
    for value in (1, 2):
        replace(spark, tmp_path / "here", value)
    moved_dir = (tmp_path / "here").rename(tmp_path / "there")
    with Transaction(spark, str(moved_dir)):
        assert total(spark, moved_dir) == 200
