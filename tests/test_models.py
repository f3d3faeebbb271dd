"""Tests for the models, using NumPy reference results and holdout data."""

import numpy as np
import pytest

from tests import by_hand
from tests.awkward import write_tables
from tests.builders import make_financial_record, hospital, wait
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from waitmark.models.hospitals import (
    PEER_FEATURES,
    expected_spend_model,
    reseed_empty_clusters,
    hospital_peer_groups,
)
from waitmark.models.waits import (
    benchmark_miss_error,
    benchmark_miss_model,
    case_mix_wait_index,
    wait_trend_forecast,
)
from waitmark.schema import TABLES

STAR_JOIN = """fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
               JOIN dim_periods USING (period_id)"""


def test_wait_index_adjusts_for_case_mix(spark, warehouse_of):
    waits = [
        wait(1, p90=10),
        wait(2, p90=10),
        wait(2, p90=1_000, procedure_id=2),
        wait(3, p90=2_000, procedure_id=2),
    ]
    index = dict(
        collect_rows(
            case_mix_wait_index(spark, warehouse_of(waits), passes=12),
            "hospital_id",
            "wait_index",
        )
    )
    assert index[2] / index[1] == pytest.approx(1, rel=1e-3)
    assert index[3] / index[1] == pytest.approx(2, rel=1e-3)


def test_trend_forecast_excludes_pandemic_years_and_clamps_at_zero(spark, warehouse_of):
    series = {
        1: {2017: 10, 2018: 12, 2020: 500, 2022: 20},
        2: {2014: 5.5, 2015: 5.5, 2019: 5.5},
        3: {2014: 21, 2015: 11, 2016: 1},
        4: {2014: 1, 2015: 2, 2021: 3},
    }
    data_dir = warehouse_of(
        [
            wait(hospital_id, year, days)
            for hospital_id, by_year in series.items()
            for year, days in by_year.items()
        ]
    )
    expected = [
        (1, 1, 3, 2.0, 2023, 22.0),
        (2, 1, 3, 0.0, 2020, 5.5),
        (3, 1, 3, -10.0, 2017, 0.0),
    ]
    assert_same_rows(wait_trend_forecast(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_spend_model_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = connect_duckdb(data_dir).sql(
        """SELECT hospital_id, period_id, actual_spend_cad, dim_periods.fiscal_year - 2014, bed_count, nursing_fte,
                  physician_fte, admin_fte, or_rooms, coalesce(sum(patient_count), 0)
           FROM fact_financials JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
           LEFT JOIN fact_wait_times USING (hospital_id, period_id)
           WHERE actual_spend_cad > 0 AND nursing_fte >= 0 AND physician_fte >= 0 AND admin_fte >= 0 AND or_rooms >= 0
           GROUP BY ALL ORDER BY ALL"""
    )
    table = np.array(rows.fetchall(), dtype=float)
    design_matrix = np.column_stack(
        [np.ones(len(table)), table[:, 3], np.log1p(table[:, 4:])]
    )
    expected = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(table[:, 2]))[0]
    )
    fitted = np.array(
        sorted(expected_spend_model(spark, data_dir).collect()), dtype=float
    )
    np.testing.assert_allclose(
        fitted,
        np.column_stack([table[:, :3], expected, table[:, 2] / expected]),
        rtol=1e-9,
    )


@pytest.mark.parametrize("staff_sizes", [(), (5,), (5, 5, 5), (1, 3, 7, 15)])
def test_spend_model_handles_constant_and_collinear_features(
    spark, warehouse_of, staff_sizes
):
    financials = [
        make_financial_record(
            hospital_id,
            actual_spend_cad=100 * (1 + fte),
            nursing_fte=fte,
            physician_fte=fte,
            admin_fte=2,
            or_rooms=0,
        )
        for hospital_id, fte in enumerate(staff_sizes)
    ]
    ratios = collect_rows(
        expected_spend_model(spark, warehouse_of([], financials=financials)),
        "spend_ratio",
    )
    assert_same_rows(ratios, [(1.0,)] * len(staff_sizes))


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_miss_model_beats_base_rate_on_holdout_year(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    predictions_df = benchmark_miss_model(spark, data_dir, target=str(tmp_path)).dropna(
        subset="missed"
    )
    labels, probabilities = np.array(
        collect_rows(predictions_df, "missed", "miss_probability"), dtype=float
    ).T
    base_rate_sql = f"SELECT avg((pct_within_benchmark < 70)::INT) FROM {STAR_JOIN} WHERE fiscal_year < 2023"
    ((base_rate,),) = connect_duckdb(data_dir).sql(base_rate_sql).fetchall()
    brier = float(np.mean((probabilities - labels) ** 2))
    baseline_brier = float(np.mean((base_rate - labels) ** 2))
    assert brier <= 0.8 * baseline_brier
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/miss_error.parquet").collect(),
        [(2023, len(labels), brier, baseline_brier)],
    )


def test_miss_model_scores_every_record_without_data_leakage(
    spark, awkward_data, tmp_path
):
    predictions = benchmark_miss_model(spark, awkward_data, year=2022).collect()
    holdout_sql = f"""SELECT record_id, hospital_id, procedure_id, pct_within_benchmark < 70
                  FROM {STAR_JOIN} WHERE fiscal_year = 2022"""
    assert_same_rows(
        [row[:4] for row in predictions],
        connect_duckdb(awkward_data).sql(holdout_sql).fetchall(),
    )
    assert all(0 <= row.miss_probability <= 1 for row in predictions)
    assert len({row[1:3] for row in predictions}) == len(
        {(*row[1:3], row.miss_probability) for row in predictions}
    )

    tables = {table.name: by_hand.read(awkward_data, table.name) for table in TABLES}
    holdout_period_ids = {
        period["period_id"]
        for period in tables["dim_periods"]
        if period["fiscal_year"] >= 2022
    }
    for record in tables["fact_wait_times"]:
        if record["period_id"] in holdout_period_ids:
            record.update(
                pct_within_benchmark=None, p90_wait_days=None, patient_count=0
            )
    masked_predictions_df = benchmark_miss_model(
        spark, write_tables(tmp_path, **tables), year=2022
    )
    assert dict(
        collect_rows(masked_predictions_df, "record_id", "miss_probability")
    ) == {row[0]: row.miss_probability for row in predictions}


def test_miss_probability_defaults_to_one_half_without_history(spark, warehouse_of):
    assert collect_rows(
        benchmark_miss_error(spark, warehouse_of([wait(year=2023, pct=50)]))
    ) == [(2023, 1, 0.25, 0.25)]


@pytest.mark.parametrize("data", ["small_data", "medium_data", "awkward_data"])
def test_peer_groups_have_low_inertia_and_match_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = hospital_peer_groups(spark, data_dir).collect()
    profiles_sql = """SELECT hospital_id, bed_count, sum(patient_count), count(DISTINCT procedure_id),
                         avg(pct_within_benchmark)
                  FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
                  GROUP BY ALL HAVING count(pct_within_benchmark) > 0"""
    assert_same_rows(
        [row[:5] for row in rows], connect_duckdb(data_dir).sql(profiles_sql).fetchall()
    )

    _, beds, patients, procedures, compliance, labels = np.array(rows, dtype=float).T
    points = np.column_stack([np.log(beds), np.log1p(patients), procedures, compliance])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4, 5, 6}
    distances = np.column_stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(1, 7)
        ]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert (
        distances[np.arange(len(labels)), labels.astype(int) - 1].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "sizes", [(), (10,), (10, 10, 20), (10,) * 200 + (11, 12, 13, 14, 9_000)], ids=len
)
def test_up_to_six_distinct_profiles_get_separate_clusters(spark, warehouse_of, sizes):
    hospitals = [
        hospital(hospital_id, bed_count=beds) for hospital_id, beds in enumerate(sizes)
    ]
    data_dir = warehouse_of(
        [wait(hospital_id, pct=80) for hospital_id in range(len(sizes))], hospitals
    )
    groups = set(
        collect_rows(hospital_peer_groups(spark, data_dir), "bed_count", "peer_group")
    )
    assert sorted(group for _, group in groups) == list(range(1, len(set(sizes)) + 1))


def test_empty_cluster_is_reseeded_at_furthest_point(spark):
    points_df = spark.createDataFrame(
        [(size, 0.0, 0.0, 0.0) for size in (0.0, 1.0, 5.0)], PEER_FEATURES
    )
    centroids = reseed_empty_clusters(
        points_df, [[0.0, 0.0, 0.0, 0.0], [99.0, 0.0, 0.0, 0.0]], 2
    )
    assert sorted(centroid[0] for centroid in centroids) == [0.0, 5.0]
