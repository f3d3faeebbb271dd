"""Check that the physical query plans have the properties needed to scale."""

import re

import pytest

from tests.metrics import count_shuffled_rows
from waitmark.analyses import hospitals, procedures, provinces, trends
from waitmark.cli import discover_jobs
from waitmark.ingest.validation import validate_lines
from waitmark.operators.skew import prefilter_by_batch_keys, spread
from waitmark.reporting.dashboard import province_slice
from waitmark.schema import TABLES
from waitmark.sources.csv_files import read_landing
from waitmark.sources.layout import write_clustered

WRITE_JOBS = {
    "publish_bi_views",
    "publish_table_functions",
    "warehouse_catalog",
    "dashboard_refresh",
}
READ_ONLY_JOBS = {
    name: job
    for name, job in discover_jobs(["analyses", "reporting"]).items()
    if name not in WRITE_JOBS
}

# These jobs join individual wait records to their hospitals, so they cannot pre-aggregate.
RECORD_LEVEL_JOIN_JOBS = {"wait_record_detail", "approx_wait_percentiles"}

# These jobs group at such a fine grain that pre-aggregating would barely reduce the rows. AQE handles their join skew.
JOIN_BEFORE_AGG_JOBS = {"vw_procedure_year_detail", "vw_urban_rural_equity"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_fact_scan_ancestors(plan):
    """Yield the ancestor operators of each fact table scan, nearest first."""
    ancestors = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if operator.startswith("FileScan") and "fact_wait_times" in operator:
            yield [name for _, name in reversed(ancestors)]
        ancestors.append((depth, operator))


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS.keys() - JOIN_BEFORE_AGG_JOBS))
def test_facts_are_aggregated_or_salted_before_first_shuffle(
    spark, small_data, without_broadcasts, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(READ_ONLY_JOBS[name](spark, small_data))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas|Arrow", plan
    )
    for operators in get_fact_scan_ancestors(plan):
        exchange_indices = [
            index
            for index, operator in enumerate(operators)
            if "Exchange" in operator.split()[0]
        ]
        if exchange_indices and name in RECORD_LEVEL_JOIN_JOBS:
            assert "_salt" in operators[exchange_indices[0]]
        elif exchange_indices:
            assert any(
                "Aggregate" in operator for operator in operators[: exchange_indices[0]]
            )


@pytest.mark.parametrize(
    ("name", "share"),
    [
        ("vw_procedure_year_detail", 0.02),
        ("vw_urban_rural_equity", 0.2),
        ("vw_province_year_summary", 0.3),
        ("province_tiers", 0.05),
        ("province_wait", 0.02),
    ],
)
def test_shuffles_only_a_small_fraction_of_fact_rows(spark, large_data, name, share):
    fact_count = spark.read.parquet(f"{large_data}/fact_wait_times.parquet").count()
    assert (
        count_shuffled_rows(READ_ONLY_JOBS[name](spark, large_data))
        < share * fact_count
    )


@pytest.mark.parametrize("name", sorted(JOIN_BEFORE_AGG_JOBS))
def test_join_before_agg_view_shuffles_facts_once_and_splits_skewed_partition(
    spark, large_data, without_broadcasts, settings, name
):
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "advisoryPartitionSizeInBytes": "64KB",
    }
    settings(
        {f"spark.sql.adaptive.{setting}": size for setting, size in aqe_conf.items()}
    )
    settings({"spark.sql.shuffle.partitions": "100"})
    fact_count = spark.read.parquet(f"{large_data}/fact_wait_times.parquet").count()
    view = READ_ONLY_JOBS[name](spark, large_data)
    assert count_shuffled_rows(view) < 1.7 * fact_count
    assert "skew=true" in get_physical_plan(view) and not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow", get_physical_plan(view)
    )


def test_hospitals_are_broadcast_only_below_threshold(spark, small_data, settings):
    assert "BroadcastHashJoin" in get_physical_plan(
        provinces.province_wait(spark, small_data)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in get_physical_plan(
        provinces.province_wait(spark, small_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        procedures.long_waits,
        procedures.long_waits_rounded,
        hospitals.hospitals_with_extreme_wait,
    ],
)
def test_wait_threshold_filters_are_pushed_down(spark, small_data, query):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(p90_wait_days",
        get_physical_plan(query(spark, small_data)),
    )


def test_batch_key_ranges_are_pushed_down_to_large_table_scan(
    spark, small_data, without_broadcasts, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    batch = spark.range(50, 60).union(spark.range(5_000, 5_010)).toDF("record_id")
    plan = get_physical_plan(
        prefilter_by_batch_keys(
            spark.read.parquet(f"{small_data}/fact_wait_times.parquet"),
            batch,
            "record_id",
        )
    )
    for lower_bound in (50, 5_000):
        assert (
            f"And(GreaterThanOrEqual(record_id,{lower_bound}),LessThanOrEqual(record_id,{lower_bound + 9}))"
            in plan
        )


def test_province_slice_filters_and_prunes_columns_before_first_shuffle(
    spark, small_data, without_broadcasts, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        province_slice(spark, small_data, fiscal_year=2020, category="Cardiac")
    )
    (operators,) = get_fact_scan_ancestors(plan)
    pre_shuffle_plan = " ".join(operators).partition("Exchange")[0]
    assert (
        "BroadcastHashJoin [period_id" in pre_shuffle_plan
        and "BroadcastHashJoin [procedure_id" in pre_shuffle_plan
    )
    assert "EqualTo(fiscal_year,2020)" in plan and "EqualTo(category,Cardiac)" in plan
    assert not re.search("p50_wait_days|data_completeness", plan)


def test_salted_join_reads_no_extra_columns_for_salt(
    spark, small_data, without_broadcasts
):
    assert not re.search(
        "p50_wait_days|data_completeness",
        get_physical_plan(procedures.wait_record_detail(spark, small_data)),
    )


def test_join_to_province_mean_does_not_shuffle_hospitals(
    spark, small_data, without_broadcasts
):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        hospitals.hospitals_above_province(spark, small_data)
    )


def test_columns_of_unused_aggregates_are_pruned(spark, small_data):
    assert (
        "ReadSchema: struct<period_id:bigint,patient_count:int>"
        in get_physical_plan(trends.cumulative_patients(spark, small_data))
    )


def test_top_n_query_avoids_global_sort(spark, small_data):
    plan = get_physical_plan(hospitals.most_improved_hospitals(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_year_filter_uses_dynamic_partition_pruning_on_clustered_copy(
    spark, small_data, tmp_path
):
    write_clustered(spark, small_data, target=str(tmp_path))
    assert "dynamicpruning" in get_physical_plan(
        hospitals.recent_long_waits(spark, str(tmp_path))
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_validation_codegen_stays_under_jit_method_size_limit(
    spark, small_data, settings, capsys, table
):
    settings({"spark.sql.adaptive.enabled": "false"})
    parents = {
        parent: spark.read.parquet(f"{small_data}/{parent.name}.parquet")
        for parent in table.parents
    }
    validate_lines(read_landing(spark, small_data, table), table, parents).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_spread_repartitions_only_scans_with_too_few_splits(
    spark, small_data, large_data
):
    small_df, underpartitioned_df = (
        spark.read.parquet(f"{path}/raw_wait_times.parquet")
        for path in (small_data, large_data)
    )
    well_partitioned_df = spark.range(0, 10**9, 1, 1_000)
    assert (
        spread(small_df) is small_df
        and spread(well_partitioned_df) is well_partitioned_df
    )
    assert spread(underpartitioned_df).count() == underpartitioned_df.count()
