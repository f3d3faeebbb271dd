"""Tests that operators match their naive equivalents and keep partitions balanced under key skew."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    spark_partition_id,
    sqrt,
    when,
)

from tests.compare import assert_same_rows, collect_rows
from waitmark.ingest.loading import deduplicate_on_keys
from waitmark.operators.order_statistics import exact_quantiles, with_position
from waitmark.operators.skew import (
    flag_unmatched_keys,
    prefilter_by_batch_keys,
    skew_join,
)
from waitmark.schema import PERIODS


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    return spark.range(num_rows).withColumn(
        "key", when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5003)
    )


def make_lookup_df(spark, num_rows):
    return spark.range(num_rows).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )


def make_periods_df(spark, rows):
    """Build a periods DataFrame from (line_no, period_id, fiscal_year) tuples."""
    return spark.createDataFrame(
        [(*row, "", False, False) for row in rows], f"line_no long, {PERIODS.schema}"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    df = make_skewed_df(spark, 9_000)
    lookup_df = make_lookup_df(spark, 4_000)
    assert_same_rows(
        skew_join(df, lookup_df, "key", how, salt="id").collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_balances_hot_and_null_keys_across_partitions(
    spark, without_broadcasts, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    joined_df = skew_join(
        make_skewed_df(spark, 120_000),
        make_lookup_df(spark, 5_003),
        "key",
        "left",
        salt="id",
    )
    sizes = [
        size
        for _, size, _ in joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("detail"))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.3 * 120_000 / 8


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_flags_unmatched_keys_but_not_null_keys(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.createDataFrame([(1,), (5,), (5,), (None,)], "id bigint")
    flagged_df = flag_unmatched_keys(df, spark.range(3), "id", "unknown", salt="id")
    assert_same_rows(
        flagged_df.collect(), [(1, False), (5, True), (5, True), (None, False)]
    )


@pytest.mark.parametrize("keys", [[], [None], [5], [-(2**63), 3, 4, 990, 2**63 - 1]])
def test_batch_key_prefilter_keeps_all_matching_rows(spark, without_broadcasts, keys):
    filtered_df = prefilter_by_batch_keys(
        spark.range(1_000), spark.createDataFrame(list(zip(keys)), "id long"), "id"
    )
    assert {row.id for row in filtered_df.collect()} >= set(keys) & set(range(1_000))


def test_with_position_matches_window_row_number(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    score = when(col("id") % 3 == 0, 0).otherwise(F.hash("id"))
    df = spark.range(1_000).withColumns(
        {"side": least(sqrt("id").cast("int"), lit(6)), "score": score}
    )
    window = Window.partitionBy("side")
    order_by = [desc("score"), "id"]
    expected_df = df.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert_same_rows(
        with_position(df, ["side"], order_by).collect(), expected_df.collect()
    )


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "even": np.arange(2_000.0),
        "long tail": np.append(rng.normal(size=2_000), [1e12, -1e9]),
        "mostly tied": np.append(np.full(1_500, 4.5), rng.random(700)),
        "two clumps": np.repeat([0.0, 1e6], 500),
        "single": np.array([3.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("single", None), ("none", None)]
    percentiles = {"lowest": 0, "low": 25, "median": 50, "high": 90, "highest": 100}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "name string, x double"),
        ["name"],
        "x",
        percentiles,
        sortable_rows=20,
    )
    expected = [
        (name, *np.percentile(values, list(percentiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_exact_quantiles_converge_with_infinite_values(spark):
    rows = [("all", float(value)) for value in ("-inf", *range(100), "inf")]
    df = spark.createDataFrame(rows, "name string, x double")
    assert collect_rows(
        exact_quantiles(df, ["name"], "x", {"median": 50}, sortable_rows=2)
    ) == [("all", 49.5)]


def test_dropped_duplicate_does_not_conflict_with_later_rows(spark):
    chained_conflicts = [
        (1, 1, 2001),
        (2, 1, 2002),
        (3, 2, 2002),
        (4, 2, 2003),
        (5, 3, 2003),
        (6, 3, 2001),
    ]
    deduplicated_df = deduplicate_on_keys(
        make_periods_df(spark, chained_conflicts), PERIODS
    )
    assert sorted(collect_rows(deduplicated_df, "period_id", "fiscal_year")) == [
        (1, 2001),
        (2, 2002),
        (3, 2003),
    ]


def test_deduplication_matches_sequential_inserts(spark):
    rng = random.Random(4)
    rows = [(line_no, rng.randint(0, 60), rng.randint(0, 60)) for line_no in range(300)]
    expected = []
    for row in rows:
        if all(
            row[1] != existing[1] and row[2] != existing[2] for existing in expected
        ):
            expected.append(row)
    deduplicated_df = deduplicate_on_keys(
        make_periods_df(spark, rng.sample(rows, len(rows))), PERIODS
    )
    assert_same_rows(
        collect_rows(deduplicated_df, "period_id", "fiscal_year"),
        [row[1:] for row in expected],
    )
