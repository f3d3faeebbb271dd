"""Check that key filters, lookups and searches return the right rows, using scan metrics to verify data skipping."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length
from tests.builders import make_df, hospital, wait
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.metrics import count_first_shuffle_rows, count_scanned_rows
from waitmark.analyses.hospitals import recent_long_waits
from waitmark.analyses.provinces import province_wait
from waitmark.cli import main
from waitmark.operators import key_filters
from waitmark.operators.key_filters import build_approx_key_filter
from waitmark.reporting import name_search
from waitmark.reporting.dashboard import search_hospitals
from waitmark.reporting.name_search import (
    index_hospital_names,
    find_name_candidates,
    similar_hospital_names,
)
from waitmark.schema import HOSPITALS, WAITS
from waitmark.sources.lookups import arrange_by_place, lookup_wait_records
from waitmark.specification import expected_sql

INT64_EDGE_VALUES = [-(2**63), -1, 0, 2**63 - 1]


@pytest.fixture(scope="module")
def by_place(spark, large_data, tmp_path_factory):
    arrange_by_place(
        spark,
        large_data,
        target=(warehouse := str(tmp_path_factory.mktemp("by_place"))),
    )
    return warehouse


@pytest.mark.parametrize(("size", "strangers"), [(0, 0), (300, 0), (30_000, 3_000)])
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, size, strangers
):
    edge_keys = spark.createDataFrame(zip([*INT64_EDGE_VALUES, None]), "id long")
    keys = spark.range(0, 7 * size, 7).union(edge_keys.limit(size))
    filtered_df = (
        spark.range(1, 210_000)
        .union(edge_keys)
        .filter(build_approx_key_filter(keys, "id"))
    )
    assert (
        keys.dropna().subtract(filtered_df).count() == 0
        and filtered_df.subtract(keys).count() <= strangers
    )


def test_key_filter_keeps_all_keys_when_over_capacity(spark, monkeypatch):
    for name, value in {"LISTED_KEYS": 10, "FILTER_WORDS": 2}.items():
        monkeypatch.setattr(key_filters, name, value)
    assert collect_rows(
        spark.range(2_000).filter(build_approx_key_filter(spark.range(500, 700), "id"))
    ) == list(zip(range(500, 700)))


@pytest.mark.parametrize("listed_keys", [10_000, 10], ids=["listed", "Bloom filter"])
@pytest.mark.parametrize("query", [province_wait, recent_long_waits])
def test_province_filter_applies_before_first_shuffle_without_broadcasts(
    spark, warehouse_of, without_broadcasts, monkeypatch, query, listed_keys
):
    monkeypatch.setattr(key_filters, "LISTED_KEYS", listed_keys)
    hospitals = [
        hospital(hospital_id, "ON" if hospital_id % 20 == 0 else "XX")
        for hospital_id in range(4_000)
    ]
    warehouse = warehouse_of(
        [wait(hospital_id, 2021, 101 + hospital_id) for hospital_id in range(4_000)],
        hospitals,
    )
    assert (
        200
        <= count_first_shuffle_rows(result := query(spark, warehouse), WAITS.name)
        < 260
    )
    assert_matches_sql(result, expected_sql(query), warehouse)


@pytest.mark.parametrize(
    ("column", "value", "share"),
    [
        ("record_id", 77_777, 0.06),
        ("hospital_id", 4_321, 0.06),
        ("province_code", "WZ", 0.1),
    ],
)
def test_lookup_skips_most_fact_rows(
    spark, large_data, by_place, without_broadcasts, column, value, share
):
    waits, hospitals = (
        spark.read.parquet(f"{large_data}/{table.name}.parquet")
        for table in (WAITS, HOSPITALS)
    )
    lookup_kwargs = (
        {"record_ids": [value, value, -5]} if column == "record_id" else {column: value}
    )
    result = lookup_wait_records(spark, by_place, **lookup_kwargs).drop("lookup")
    assert 0 < count_scanned_rows(result, WAITS.name) < share * waits.count()
    expected = waits.join(hospitals, "hospital_id").filter(col(column) == value)
    assert_same_rows(result.collect(), collect_rows(expected, *result.columns))


def test_lookup_ignores_unknown_keys_and_keeps_orphan_records(
    spark, warehouse_of, capsys
):
    warehouse = warehouse_of([wait(1), wait(2)], [hospital(1)])
    assert (
        lookup_wait_records(
            spark, warehouse, record_ids=[None, 9], hospital_id=9, province_code="on"
        ).collect()
        == []
    )
    result = lookup_wait_records(spark, warehouse, record_ids=[], hospital_id=2)
    assert collect_rows(result, "lookup", "record_id", "hospital_name") == [
        ("hospital", 2, None)
    ]
    main(["lookup_wait_records", warehouse, "--record-ids", "1", "7"])
    assert "Hospital 1" in capsys.readouterr().out


def test_single_province_analysis_scans_only_its_files(spark, large_data, by_place):
    result = province_wait(spark, by_place, province_code="WZ")
    assert count_scanned_rows(result, WAITS.name) < 60_000
    assert (
        result.collect()
        == province_wait(spark, large_data, province_code="WZ").collect()
    )


def test_search_results_match_with_and_without_trigram_index(
    spark, warehouse_of, tmp_path
):
    names = [
        "Hôpital Nord",
        "HOPITAL",
        "St. Ann",
        "Anna",
        "ab",
        "a",
        "",
        "100% _care_",
        "abcxbcd",
        "abcd",
        "İz 🙂",
    ]
    hospitals = [
        hospital(hospital_id, hospital_name=name)
        for hospital_id, name in enumerate(names)
    ]
    warehouse = warehouse_of(
        [wait(hospital_id) for hospital_id in range(len(names))], hospitals
    )
    index_hospital_names(spark, warehouse, index=str(tmp_path))
    for text in ["", "A", "d", "nn", "HÔP", "abcd", "% _", "İ", "🙂", "absent"]:
        expected = [
            (hospital_id,)
            for hospital_id, name in enumerate(names)
            if text.lower() in name.lower()
        ]
        for index in (str(tmp_path), None):
            assert_same_rows(
                collect_rows(
                    search_hospitals(spark, warehouse, text=text, index=index),
                    "hospital_id",
                ),
                expected,
            )


def test_search_skips_most_index_entries_and_fact_rows(
    spark, by_place, tmp_path, monkeypatch
):
    monkeypatch.setattr(name_search, "GROUP_ROWS", 2_048)
    entry_count = (
        index_hospital_names(spark, by_place, index=str(tmp_path))
        .agg(F.sum("hospitals"))
        .first()[0]
    )
    name_counts = (
        spark.read.parquet(f"{by_place}/dim_hospitals.parquet")
        .groupBy("hospital_name")
        .count()
    )
    text = name_counts.orderBy(
        "count", desc(length("hospital_name")), "hospital_name"
    ).first()[0]
    (index_dir,) = tmp_path.iterdir()
    assert (
        0
        < count_scanned_rows(
            find_name_candidates(spark, str(index_dir), text), "name_trigrams"
        )
        < entry_count / 10
    )
    result = search_hospitals(spark, by_place, text=text, index=str(tmp_path))
    assert 0 < count_scanned_rows(result, WAITS.name) < 100_000


def test_search_ignores_stale_trigram_index(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of([wait(1)], [hospital(1, hospital_name="Lakeside")])
    index_hospital_names(spark, warehouse, index=str(tmp_path))
    renamed_df = make_df(spark, HOSPITALS.name, [hospital(1, hospital_name="Hilltop")])
    renamed_df.write.parquet(f"{warehouse}/dim_hospitals.parquet", mode="overwrite")
    assert (
        search_hospitals(spark, warehouse, text="hill", index=str(tmp_path)).count()
        == 1
    )


def test_name_similarity_matches_hand_computed_scores(spark, warehouse_of):
    names = ["Mercy", "MERCI", "Mercy West", "General"]
    warehouse = warehouse_of(
        [],
        [
            hospital(hospital_id, hospital_name=name)
            for hospital_id, name in enumerate(names)
        ],
    )
    result = similar_hospital_names(spark, warehouse, text="mercy")
    assert collect_rows(result, "hospital_name", "similarity") == [
        ("Mercy", 1.0),
        ("MERCI", 2 / 4),
        ("Mercy West", 3 / 8),
    ]
    assert similar_hospital_names(spark, warehouse, text="me").collect() == []
