"""Scalability tests for shuffle volume, output size and per-task data size on large tables."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_financial_record, hospital, wait
from tests.compare import assert_matches_sql, assert_same_rows
from tests.metrics import get_executed_nodes, get_metric, collect_stage_metrics
from waitmark.analyses import finance, procedures, provinces
from waitmark.models import hospitals as hospital_models
from waitmark.models import waits as wait_models
from waitmark.operators import skew
from waitmark.plans import bucketed
from waitmark.reporting import dashboard
from waitmark.sources.layout import compare_layouts
from waitmark.sources.storage import read_table
from waitmark.specification import expected_sql


@pytest.fixture
def assert_gathers(spark, warehouse_of, monkeypatch, settings):
    """Return a check that a job repartitions a large table before aggregating, without changing its result."""
    waits = [
        wait(
            hospital_id,
            year,
            p90=hospital_id * year % 97 + hospital_id * 99,
            pct=hospital_id * year % 101,
            procedure_id=procedure_id,
        )
        for year in range(2014, 2024)
        for hospital_id in range(1, 21)
        for procedure_id in (1, 2, 3)
    ]
    data_dir = warehouse_of(
        waits,
        [hospital(n, setting="Urban" if n % 2 else "Rural") for n in range(1, 21)],
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def assert_repartitions(job):
        expected = job(spark, data_dir).collect()
        actual = []
        monkeypatch.setattr(skew, "UNGATHERED_BYTES", 0)
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(job(spark, data_dir).collect())
        )
        assert expected
        assert_same_rows(actual, expected)
        assert len(waits) in [stage.shuffleWriteRecords() for stage in stages]

    return assert_repartitions


def test_trend_forecast_repartitions_before_aggregating(assert_gathers):
    assert_gathers(wait_models.wait_trend_forecast)


def test_bucket_count_scales_with_table_size(
    spark, warehouse_of, monkeypatch, tmp_path
):
    monkeypatch.setattr(bucketed, "estimated_bytes", lambda df: 600 * 1024 * 1024)
    bucketed.load_bucketed_facts(
        spark, warehouse_of([wait()]), str(tmp_path), "multiplied"
    )
    details = {
        name: value
        for name, value, _ in spark.sql(
            "DESC EXTENDED multiplied.bucketed_wait_times"
        ).collect()
    }
    assert int(details["Num Buckets"]) >= 40


def test_skewed_hospital_years_are_detected_without_full_shuffle(spark):
    hospital_id = when(col("id") % 5 == 0, 0).otherwise(col("id"))
    waits_df = spark.range(160_000).select(
        col("id").alias("record_id"), hospital_id.alias("hospital_id")
    )
    waits_df = waits_df.withColumn("period_id", lit(1))
    financials_df = waits_df.select("hospital_id", "period_id").filter(
        col("record_id") < 2
    )
    salted_dfs = []
    stages = collect_stage_metrics(
        spark,
        lambda: salted_dfs.extend(
            bucketed._salt_facts(financials_df, waits_df, buckets=1)
        ),
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 16_000
    assert sorted((row.hospital_id, row.share) for row in salted_dfs[0].collect()) == [
        *((0, n) for n in range(4)),
        (1, 0),
    ]


def test_correlations_sort_distinct_values_instead_of_all_pairs(
    spark, warehouse_of, without_broadcasts, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hospital_ids = range(1, 2_001)
    waits = [
        wait(n, p90=n % 89 if n % 7 else None, pct=n % 53 if n % 5 else None)
        for n in hospital_ids
    ]
    financials = [
        make_financial_record(
            n,
            **{
                name: n % (i * 40 + 3)
                for i, name in enumerate(finance.RESOURCE_COLUMNS)
                if n % (i + 4)
            },
        )
        for n in hospital_ids
    ]
    data_dir = warehouse_of(waits, financials=financials)
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.append(
            finance.resources_vs_waits(spark, data_dir).localCheckpoint()
        ),
    )
    assert_matches_sql(results[0], expected_sql(finance.resources_vs_waits), data_dir)
    assert sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    ) < 24 * len(hospital_ids)


def test_row_groups_are_identified_without_shuffling_file_paths(
    spark, warehouse_of, tmp_path
):
    report_df = compare_layouts(
        spark,
        warehouse_of([wait(n) for n in range(1, 641)]),
        target=str(tmp_path),
        group_rows=64,
    )
    exchanges = [
        node for node in get_executed_nodes(report_df) if node.nodeName() == "Exchange"
    ]
    largest_exchange = max(exchanges, key=lambda node: get_metric(node, "dataSize"))
    assert get_metric(largest_exchange, "dataSize") <= 48 * get_metric(
        largest_exchange, "shuffleRecordsWritten"
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (layout, key, 10, pct)
        for layout in ("sorted", "z_order")
        for key, pct in (("hospital_id", 10.0), ("procedure_id", 100.0))
    ]


@pytest.mark.parametrize(
    "job",
    [
        dashboard.province_category_summary,
        procedures.procedure_equity_gap,
        provinces.province_category_pivot,
        provinces.rural_urban_gap,
    ],
)
def test_location_and_procedure_summaries_repartition_before_aggregating(
    assert_gathers, job
):
    assert_gathers(job)


def test_benchmark_miss_error_repartitions_before_aggregating(assert_gathers):
    assert_gathers(wait_models.benchmark_miss_error)


def test_benchmark_miss_model_repartitions_before_aggregating(assert_gathers):
    assert_gathers(wait_models.benchmark_miss_model)


def test_large_feature_table_is_not_broadcast_even_if_highly_compressible(
    spark, warehouse_of, settings
):
    series_keys = [
        (hospital_id, procedure_id)
        for hospital_id in range(1, 3_001)
        for procedure_id in (1, 2, 3)
    ]
    history = [
        wait(hospital_id, year, pct=hospital_id * year % 101)
        for hospital_id in range(1, 21)
        for year in (2021, 2022)
    ]
    latest = [
        wait(hospital_id, 2023, pct=pct, procedure_id=procedure_id)
        for hospital_id, procedure_id in series_keys
        for pct in (60, 80)
    ]
    data_dir = warehouse_of(history + latest)
    actual = []
    expected = wait_models.benchmark_miss_model(spark, data_dir).collect()

    settings({"spark.sql.autoBroadcastJoinThreshold": "128KB"})
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            wait_models.benchmark_miss_model(spark, data_dir).collect()
        ),
    )
    assert_same_rows(actual, expected)
    (prediction_stage,) = (
        stage for stage in stages if stage.outputRecords() == len(latest)
    )
    assert prediction_stage.shuffleReadRecords() >= len(latest) + len(series_keys)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.dashboard_refresh,
        dashboard.urban_rural_waits,
    ],
)
def test_dashboard_repartitions_before_aggregating(assert_gathers, job):
    assert_gathers(job)


def test_worst_province_procedures_repartitions_before_aggregating(assert_gathers):
    assert_gathers(procedures.worst_province_procedures)


def test_volume_vs_compliance_repartitions_before_aggregating(assert_gathers):
    assert_gathers(procedures.procedure_volume_vs_compliance)


def test_peer_profiles_repartition_before_aggregating(assert_gathers):
    assert_gathers(
        lambda spark, data_dir: hospital_models.hospital_peer_groups(
            spark, data_dir
        ).drop("peer_group")
    )
