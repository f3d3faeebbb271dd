"""Tests for scratch tables and for the storage layouts that enable data skipping."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.metrics import count_scanned_rows
from waitmark.analyses.procedures import long_waits
from waitmark.operators.z_order import with_z_value
from waitmark.schema import HOSPITALS, TABLES, WAITS
from waitmark.sources import layout
from waitmark.sources.storage import (
    SHUFFLE_CLEANUP_CONF,
    Location,
    VersionedTable,
    materialize,
    scratch_scope,
)


def assert_same_tables(spark, *warehouses):
    for table in TABLES:
        dfs = (
            spark.read.schema(table.schema).parquet(f"{warehouse}/{table.name}.parquet")
            for warehouse in warehouses
        )
        assert_same_rows(
            *(
                collect_rows(df.fillna("", table.divided_by), *table.columns)
                for df in dfs
            )
        )


def test_clustered_copy_is_complete_partitioned_and_sorted(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        layout.write_clustered(spark, awkward_data, target=str(tmp_path))
    assert_same_tables(spark, tmp_path, awkward_data)
    for table, sort_columns in layout.SORT_KEYS.items():
        table_dir = tmp_path / f"{table.name}.parquet"
        for file in map(table_dir.joinpath, VersionedTable(spark, table_dir).files()):
            assert file.parent.name.startswith(f"{table.divided_by}=")
            keys = [
                tuple(row[column] for column in sort_columns)
                for row in pq.ParquetFile(file).read().to_pylist()
            ]
            assert keys == sorted(keys)


def test_warehouse_can_be_clustered_in_place(spark, small_data, tmp_path):
    warehouse = str(tmp_path / "ware house 100%")
    for source in (small_data, warehouse):
        layout.write_clustered(spark, source, target=warehouse)
    assert_same_tables(spark, warehouse, small_data)


def test_partition_filter_prunes_other_partitions(spark, small_data, tmp_path):
    layout.write_clustered(spark, small_data, target=str(tmp_path))
    for file in tmp_path.glob("*/*=*/part-*"):
        if file.parent.name not in ("period_id=35", "province_code=ON"):
            file.write_bytes(b"not Parquet")
    for table, condition in (
        (WAITS, col("period_id") == 35),
        (HOSPITALS, col("province_code") == "ON"),
    ):
        clustered_count, source_count = (
            spark.read.schema(table.schema)
            .parquet(f"{warehouse}/{table.name}.parquet")
            .filter(condition)
            .count()
            for warehouse in (tmp_path, small_data)
        )
        assert clustered_count == source_count > 0


@pytest.mark.parametrize(
    ("extract", "column"),
    [(layout.covid_subset, "p90_wait_days"), (layout.rural_subset, "hospital_id")],
)
def test_extract_files_are_range_partitioned_and_sorted(
    spark, medium_data, tmp_path, settings, extract, column
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    extract(spark, medium_data, target=str(tmp_path))
    values_by_file = [
        pq.read_table(file)[column].drop_null().to_pylist()
        for file in sorted(tmp_path.rglob("part-*"))
    ]
    assert len(values_by_file) > 1 and all(
        low <= high
        for low, high in pairwise(
            value for values in values_by_file for value in values
        )
    )


def test_z_order_skips_most_row_groups_for_either_key(spark, medium_data, tmp_path):
    report = layout.compare_layouts(
        spark, medium_data, target=str(tmp_path), group_rows=64
    )
    read_pct = {
        (row.layout, row.read_by): row.groups_read_pct for row in report.collect()
    }
    assert (
        max(read_pct["z_order", key] for key in layout.Z_ORDER_KEYS)
        < 25
        < 50
        < read_pct["sorted", "procedure_id"]
    )
    assert_same_tables(spark, tmp_path / "z_order", medium_data)

    sorted_df, z_ordered_df = (
        spark.read.parquet(f"{tmp_path}/{name}/fact_wait_times.parquet")
        for name in ("sorted", "z_order")
    )
    total_rows = sorted_df.count()
    procedure_filter = col("procedure_id") == 106
    hospital_filter = col("hospital_id") == 500
    assert count_scanned_rows(sorted_df.filter(procedure_filter)) > 0.8 * total_rows
    for condition in (procedure_filter, hospital_filter):
        assert (
            0 < count_scanned_rows(z_ordered_df.filter(condition)) < 0.25 * total_rows
        )


def test_z_order_on_measure_enables_data_skipping_for_range_filters(
    spark, medium_data, tmp_path
):
    keys = ["hospital_id", "p90_wait_days", "pct_within_benchmark"]
    layout.write_clustered(
        spark,
        medium_data,
        target=str(tmp_path),
        z_order=True,
        z_keys=keys,
        group_rows=64,
    )
    total_rows = spark.read.parquet(f"{medium_data}/fact_wait_times.parquet").count()
    assert (
        0
        < count_scanned_rows(result := long_waits(spark, str(tmp_path), days=400))
        < 0.45 * total_rows
    )
    assert_same_rows(
        result.collect(), long_waits(spark, medium_data, days=400).collect()
    )


def test_z_value_orders_by_quadrant_regardless_of_key_scale(spark):
    points = [(x, y) for x in (-(2**63), -5, 7, 2**63 - 1) for y in (1, 2, 3, 4)]
    ordered = collect_rows(
        with_z_value(spark.createDataFrame(points, "x long, y long"), "xy").orderBy(
            "z_value"
        ),
        "x",
        "y",
    )
    assert [points.index(point) for point in ordered] == [
        0,
        1,
        4,
        5,
        2,
        3,
        6,
        7,
        8,
        9,
        12,
        13,
        10,
        11,
        14,
        15,
    ]


def test_z_order_handles_empty_tables(spark, empty_data):
    assert layout.write_clustered(spark, empty_data, z_order=True).collect() == []


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert (
        materialized_df.count() == 3
        and spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    )
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_its_tables_unless_kept(spark):
    def exists(df):
        return Location(spark, df.inputFiles()[0]).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        with scratch_scope() as inner_scope:
            temp_df = materialize(unscoped_df)
            retained_df = inner_scope.keep(materialize(unscoped_df))
        assert (exists(temp_df), exists(retained_df)) == (False, True)
    assert (exists(unscoped_df), exists(retained_df)) == (True, False)


def test_discard_does_not_delete_non_scratch_directory(spark, tmp_path):
    Location(spark, tmp_path).discard()
    assert tmp_path.exists()
