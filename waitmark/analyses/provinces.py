"""Province-level analyses: cross-province comparisons, year-over-year trends and rural-urban gaps.

Window functions here run on aggregates (one row per province, or per province and year), never on raw records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    first_value,
    lag,
    lead,
    map_from_entries,
    rank,
    sort_array,
    struct,
    when,
)

from waitmark.functions.measures import (
    avg_compliance,
    avg_wait,
    label_by_threshold,
    rollup_total_aggs,
    percentage,
    rounded_mean,
    rounded_quotient,
    wait_total_aggs,
)
from waitmark.operators.skew import broadcast_if_small, colocate_by_keys
from waitmark.schema import HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.lookups import scan_waits_for_hospitals
from waitmark.sources.storage import materialize, read_table

# Minimum compliance for each performance tier, in percentage points relative to the national average.
TIER_THRESHOLDS = {"Top Performer": 5, "On Par": -2, "Below Average": -10}
LOWEST_TIER = "Needs Attention"

# Default procedure categories to pivot into columns.
MAIN_CATEGORIES = ("Orthopaedic", "Oncology", "Cardiac", "Ophthalmology", "Diagnostic")


def province_capacity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return hospital and bed counts per province, most hospitals first."""
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return (
        hospitals.groupBy("province_code", "province_name")
        .agg(
            count("*").alias("total_hospitals"),
            F.sum("bed_count").alias("total_beds"),
            rounded_quotient(F.sum("bed_count"), count("*"))
            .cast("int")
            .alias("avg_beds_per_hospital"),
            F.min("bed_count").alias("smallest_hospital_beds"),
            F.max("bed_count").alias("largest_hospital_beds"),
        )
        .orderBy(desc("total_hospitals"), "province_code", "province_name")
    )


def province_tiers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each province a performance tier, highest compliance first.

    National averages are means of the rounded provincial averages, so every province has equal weight.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    national_window = Window.partitionBy()
    # Keep the provincial means in integer tenths so that their difference from the national mean is exact.
    wait_tenths = rounded_quotient(col("p90_tenths"), col("p90_count"))
    compliance_tenths = rounded_quotient(col("pct_tenths"), col("pct_count"))
    provinces = (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "province_name")
        .agg(*rollup_total_aggs(), count("*").alias("hospital_count"))
        .select(
            "*",
            F.sum(wait_tenths).over(national_window).alias("wait_sum"),
            count(wait_tenths).over(national_window).alias("with_wait"),
            F.sum(compliance_tenths).over(national_window).alias("compliance_sum"),
            count(compliance_tenths).over(national_window).alias("with_compliance"),
        )
    )
    wait_sum = col("wait_sum")
    wait_count = col("with_wait")
    compliance_sum = col("compliance_sum")
    compliance_count = col("with_compliance")
    points_vs_national = (compliance_tenths * compliance_count - compliance_sum) / (
        compliance_count * 10
    )
    return provinces.select(
        "province_code",
        "province_name",
        (wait_tenths / 10).alias("avg_p90_wait"),
        (compliance_tenths / 10).alias("avg_benchmark_pct"),
        col("patients").alias("total_patients"),
        "hospital_count",
        (wait_sum / (wait_count * 10)).alias("national_avg_p90"),
        (compliance_sum / (compliance_count * 10)).alias("national_avg_benchmark_pct"),
        rounded_mean(wait_tenths * wait_count - wait_sum, wait_count).alias(
            "days_vs_national_avg"
        ),
        label_by_threshold(points_vs_national, TIER_THRESHOLDS, LOWEST_TIER).alias(
            "performance_tier"
        ),
    ).orderBy(desc_nulls_first("avg_benchmark_pct"), "province_code", "province_name")


def provinces_missing_benchmark(
    spark: SparkSession, warehouse: str, *, goal: float = 85, low_mark: int = 70
) -> DataFrame:
    """Return provinces whose unrounded compliance is below `goal`, with their count of records below `low_mark`."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return (
        waits.groupBy("hospital_id")
        .agg(
            *wait_total_aggs(),
            count_if(col("pct_within_benchmark") < low_mark).alias("low_records"),
        )
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "province_name")
        .agg(*rollup_total_aggs(), F.sum("low_records").alias("low_records"))
        .filter(avg_compliance(rounded=False) < goal)
        .select(
            "province_code",
            "province_name",
            col("records").alias("total_records"),
            avg_compliance().alias("avg_benchmark_pct"),
            col("low_records").alias(f"records_below_{low_mark}pct"),
            percentage(col("low_records"), col("records"), 1).alias(
                "pct_records_below_threshold"
            ),
        )
        .orderBy("avg_benchmark_pct", "province_code", "province_name")
    )


def province_wait(
    spark: SparkSession, warehouse: str, *, province_code: str = "ON"
) -> DataFrame:
    """Return one province's mean wait, or an empty result if it has no records.

    Records from other provinces are filtered out at scan time.
    """
    hospitals = read_table(spark, warehouse, HOSPITALS)
    province_hospitals = hospitals.filter(col("province_code") == province_code)
    return (
        scan_waits_for_hospitals(province_hospitals, warehouse)
        .groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(province_hospitals, "hospital_id")
        .groupBy("province_code")
        .agg(*rollup_total_aggs())
        .select("province_code", avg_wait().alias("avg_p90"))
    )


def province_yoy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each province's annual mean wait with its previous and next reported years."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    province_window = Window.partitionBy("province_code").orderBy("fiscal_year")
    prev_wait = lag("avg_p90_wait").over(province_window)
    return (
        waits.groupBy("hospital_id", "period_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(*rollup_total_aggs())
        .join(periods, "period_id")
        .withColumn("avg_p90_wait", avg_wait())
        .select(
            "province_code",
            "fiscal_year",
            "fiscal_year_label",
            "avg_p90_wait",
            prev_wait.alias("prev_year_p90"),
            F.round(col("avg_p90_wait") - prev_wait, 1).alias("yoy_change_days"),
            lead("avg_p90_wait").over(province_window).alias("next_year_p90"),
            col("patients").alias("total_patients"),
        )
        .orderBy("province_code", "fiscal_year")
    )


def gap_to_best_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the gap between each year's compliance and that of the province's best year.

    If any year has null compliance, the province's best is null too, since that year could have been the best.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    best_year_window = Window.partitionBy("province_code").orderBy(
        desc_nulls_first("avg_benchmark_pct")
    )
    return (
        waits.groupBy("hospital_id", "period_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(*rollup_total_aggs())
        .join(periods, "period_id")
        .select(
            "province_code",
            "fiscal_year",
            "fiscal_year_label",
            avg_compliance().alias("avg_benchmark_pct"),
        )
        .withColumn(
            "province_best_ever",
            first_value("avg_benchmark_pct").over(best_year_window),
        )
        .withColumn(
            "gap_to_best_year",
            F.round(col("avg_benchmark_pct") - col("province_best_ever"), 1),
        )
        .orderBy("province_code", "fiscal_year")
    )


def province_rank_movement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank provinces by compliance each year, with the change since each province's previous ranked year."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    rank_window = Window.partitionBy("fiscal_year").orderBy(desc("benchmark_pct"))
    province_window = Window.partitionBy("province_code").orderBy("fiscal_year")
    change = col("rank_change")
    return (
        waits.groupBy("hospital_id", "period_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(*rollup_total_aggs())
        .filter(col("pct_count") > 0)
        .join(periods, "period_id")
        .select("province_code", "fiscal_year", avg_compliance().alias("benchmark_pct"))
        .withColumn("year_rank", rank().over(rank_window))
        .withColumn(
            "pct_change",
            F.round(
                col("benchmark_pct") - lag("benchmark_pct").over(province_window), 1
            ),
        )
        .withColumn(
            "rank_change", lag("year_rank").over(province_window) - col("year_rank")
        )
        .withColumn(
            "direction",
            when(change > 0, "up").when(change < 0, "down").when(change == 0, "same"),
        )
        .orderBy("fiscal_year", "year_rank", "province_code")
    )


def province_year_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the unrounded compliance heat map in long format, with one row per province and year label.

    Covers every combination of the provinces and year labels that have records, with null for empty cells.
    See `province_year_matrix_wide` for the same matrix with one column per year.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    map_entry = struct("fiscal_year_label", avg_compliance(rounded=False))
    return (
        waits.groupBy("hospital_id", "period_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(periods), "period_id")
        .groupBy("province_code", "fiscal_year_label")
        .agg(*rollup_total_aggs())
        .withColumn(
            "labels", collect_set("fiscal_year_label").over(Window.partitionBy())
        )
        .groupBy("province_code")
        .agg(
            map_from_entries(collect_list(map_entry)).alias("by_label"),
            any_value("labels").alias("labels"),
        )
        .withColumn("fiscal_year_label", explode("labels"))
        .withColumn("avg_benchmark_pct", col("by_label")[col("fiscal_year_label")])
        .select("province_code", "fiscal_year_label", "avg_benchmark_pct")
        .orderBy("province_code", "fiscal_year_label")
    )


def province_year_matrix_wide(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pivot the compliance heat map to one row per province and one column per year label, in ascending order.

    Column names are case-insensitive, so a label that differs from an earlier one only in case is suffixed
    with an apostrophe.
    """
    long_df = materialize(province_year_matrix(spark, warehouse))
    labels = long_df.agg(sort_array(collect_set("fiscal_year_label"))).first()[0]
    lowercase_labels = [label.lower() for label in labels]
    column_names = [
        label + "'" * lowercase_labels[:index].count(label.lower())
        for index, label in enumerate(labels)
    ]
    return (
        long_df.groupBy("province_code")
        .pivot("fiscal_year_label", labels)
        .agg(F.max("avg_benchmark_pct"))
        .toDF("province_code", *column_names)
        .orderBy("province_code")
    )


def province_category_pivot(
    spark: SparkSession, warehouse: str, *, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Return each province's compliance pivoted by procedure category, plus its compliance across all records."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)

    def build_category_agg(category: str) -> Column:
        is_match = col("category") == category
        mean = rounded_mean(
            F.sum(when(is_match, col("pct_tenths"))),
            F.sum(when(is_match, col("pct_count"))),
        )
        return mean.alias(f"{category.lower()}_benchmark_pct")

    overall_compliance = rounded_mean(F.sum("pct_tenths"), F.sum("pct_count"))
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("province_code")
        .agg(
            *map(build_category_agg, categories),
            overall_compliance.alias("overall_benchmark_pct"),
        )
        .orderBy(desc_nulls_first("overall_benchmark_pct"), "province_code")
    )


def rural_urban_gap(spark: SparkSession, warehouse: str, *, top: int = 25) -> DataFrame:
    """Return the province and procedure name pairs where the rural wait exceeds the urban wait by the most days.

    Hospitals are classified by `urban_rural`, not by `hospital_type`.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    setting = col("urban_rural")
    mean_wait = avg_wait()
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("province_code", col("name").alias("procedure_name"), "urban_rural")
        .agg(*rollup_total_aggs())
        .groupBy("province_code", "procedure_name")
        .agg(
            F.max(when(setting == "Urban", mean_wait)).alias("urban_avg_p90"),
            F.max(when(setting == "Rural", mean_wait)).alias("rural_avg_p90"),
        )
        .withColumn(
            "rural_urban_gap_days",
            F.round(col("rural_avg_p90") - col("urban_avg_p90"), 1),
        )
        .filter(col("rural_urban_gap_days") > 0)
        .orderBy(desc("rural_urban_gap_days"), "province_code", "procedure_name")
        .limit(top)
    )


def province_equity_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each province's urban and rural mean waits, and the gap between them where both exist."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    setting = col("urban_rural")
    mean_wait = avg_wait()
    return (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "urban_rural")
        .agg(*rollup_total_aggs())
        .groupBy("province_code")
        .agg(
            F.max(when(setting == "Urban", mean_wait)).alias("urban_avg_p90"),
            F.max(when(setting == "Rural", mean_wait)).alias("rural_avg_p90"),
        )
        .withColumn("gap_days", F.round(col("rural_avg_p90") - col("urban_avg_p90"), 1))
        .orderBy("province_code")
    )
