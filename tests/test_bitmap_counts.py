"""Check that bitmap-based distinct hospital counts are exact for any hospital ID."""

import random

import pytest

from tests.builders import hospital, wait, write_warehouse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from waitmark.reporting.reporters import (
    count_reporters,
    exact_reporting_hospitals,
    load_reporter_bitmaps,
    reporter_turnover,
)
from waitmark.reporting.views import vw_urban_rural_equity
from waitmark.specification import expected_sql


@pytest.fixture(scope="module")
def scattered(tmp_path_factory):
    """Write a warehouse with sparse 64-bit IDs, a province too large for one bitmap, and more than 64 procedures."""
    rng = random.Random(0)
    ids = [-(2**63), -32_768, -1, 0, 1, 32_768, 2**32 + 1, 2**63 - 1]
    ids += [rng.getrandbits(64) - 2**63 for _ in range(36_000)]
    hospitals = [
        hospital(hospital_id, "ON" if i % 20 else "QC")
        for i, hospital_id in enumerate(ids)
    ]
    procedures = [
        {
            "procedure_id": -i,
            "name": f"Procedure {i // 2}",
            "category": f"Category {i // 50}",
        }
        for i in range(150)
    ]
    waits = [
        wait(hospital_id, rng.randint(2014, 2023), procedure_id=-rng.randrange(150))
        for hospital_id in ids + ids[:50] * 200
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("scattered"),
        waits,
        hospitals,
        dim_procedures=procedures,
    )


@pytest.mark.parametrize(
    "query", [vw_urban_rural_equity, exact_reporting_hospitals, reporter_turnover]
)
def test_counts_are_exact_for_any_64_bit_ids(spark, scattered, query):
    assert_matches_sql(query(spark, scattered), expected_sql(query), scattered)


def test_stored_bitmaps_are_dense_and_roll_up_to_exact_counts(spark, scattered):
    bitmaps_df = load_reporter_bitmaps(spark, scattered)
    assert set(collect_rows(bitmaps_df, "province_code", "bucket")) == {
        ("ON", 1),
        ("ON", 2),
        ("QC", 1),
    }
    view_df = vw_urban_rural_equity(spark, scattered).withColumnRenamed(
        "procedure_name", "name"
    )
    group_columns = [
        "province_code",
        "urban_rural",
        "name",
        "category",
        "fiscal_year_label",
    ]
    assert_same_rows(
        count_reporters(bitmaps_df, group_columns).collect(),
        collect_rows(view_df, *group_columns, "hospital_count"),
    )


def test_reporter_turnover_matches_hand_computed_values(spark, warehouse_of):
    ids_by_year = {2014: [1, 2, 3, 3], 2015: [2, 3, 4, 5], 2017: [2]}
    data_dir = warehouse_of(
        [
            wait(hospital_id, year)
            for year, ids in ids_by_year.items()
            for hospital_id in ids
        ]
    )
    assert sorted(collect_rows(reporter_turnover(spark, data_dir))) == [
        ("ON", 2014, 3, 0, 3, 0, None),
        ("ON", 2015, 4, 2, 2, 1, 66.7),
        ("ON", 2017, 1, 0, 1, 0, None),
    ]
