"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from tests.compare import connect_duckdb
from waitmark.analyses.procedures import approx_wait_percentiles
from waitmark.reporting.dashboard import approx_reporting_hospitals


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data):
    groups = connect_duckdb(data).sql(
        """SELECT procedure_id, province_code, fiscal_year, list(p90_wait_days::DOUBLE ORDER BY p90_wait_days)
           FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) JOIN dim_periods USING (period_id)
           WHERE p90_wait_days IS NOT NULL GROUP BY ALL"""
    )
    waits_by_group = {row[:3]: row[3] for row in groups.fetchall()}
    estimates = approx_wait_percentiles(spark, data).collect()
    assert sorted(row[:3] for row in estimates) == sorted(waits_by_group)
    for row in estimates:
        waits = waits_by_group[row[:3]]
        assert row.observations == len(waits) and list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), row[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * len(waits)))
            max_rank = min(len(waits), math.ceil((quantile + 0.01) * len(waits) + 1))
            assert waits[min_rank - 1] <= estimate <= waits[max_rank - 1]


def test_approx_hospital_counts_are_within_five_percent(spark, data):
    slices = connect_duckdb(data).sql(
        """SELECT province_code, sliced_by, if(sliced_by IN ('year', 'both'), fiscal_year::VARCHAR, 'All'),
                  if(sliced_by IN ('category', 'both'), category, 'All'), count(*), count(DISTINCT hospital_id)
           FROM (SELECT *, unnest(['none', 'year', 'category', 'both']) AS sliced_by FROM fact_wait_times)
           JOIN dim_hospitals USING (hospital_id) JOIN dim_procedures USING (procedure_id)
           JOIN dim_periods USING (period_id) GROUP BY ALL"""
    )
    exact_counts = {row[:4]: row[4:] for row in slices.fetchall()}
    estimates = approx_reporting_hospitals(spark, data).collect()
    assert sorted(row[:4] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        n_records, n_hospitals = exact_counts[row[:4]]
        assert (row.record_count, row.hospitals_estimate) == (
            n_records,
            pytest.approx(n_hospitals, rel=0.05, abs=2),
        )
