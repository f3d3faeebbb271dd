"""Hospital-level performance analyses, with national and provincial rankings that avoid single-partition sorts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_first,
    floor,
    lit,
    size,
    when,
)

from waitmark.functions.measures import (
    MET_THRESHOLD,
    NEAR_MISS_THRESHOLD,
    WIDE_DECIMAL_TYPE,
    avg_compliance,
    avg_wait,
    label_by_threshold,
    rollup_total_aggs,
    percentage,
    rounded_avg,
    rounded_mean,
    rounded_quotient,
    wait_total_aggs,
)
from waitmark.operators.order_statistics import range_partition_and_sort, with_position
from waitmark.operators.skew import broadcast_if_small
from waitmark.schema import HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.lookups import scan_waits_for_hospitals
from waitmark.sources.storage import materialize, read_table

# Minimum unrounded mean compliance for each letter grade.
GRADE_THRESHOLDS = {"A": 90, "B": 80, "C": 70, "D": 60}
LOWEST_GRADE = "F"

# Minimum compliance gain, in percentage points, for each improvement category.
IMPROVEMENT_THRESHOLDS = {
    "Major Improvement": 15,
    "Moderate Improvement": 5,
    "Stable": 0,
}
DECLINED_LABEL = "Declined"

# Labels for hospitals in the top volume quartile and the first or last performance quartile.
PRIORITY_LABEL = "High Priority — High Volume, Low Performance"
MODEL_LABEL = "Model Hospital — High Volume, High Performance"
STANDARD_LABEL = "Standard"

HOSPITAL_COLUMNS = ("hospital_id", "hospital_name", "province_code", "hospital_type")


def hospital_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count hospitals by type and urban/rural setting, with each group's mean bed count and share of the total."""
    hospitals = read_table(spark, warehouse, HOSPITALS)
    total_hospitals = F.sum("hospital_count").over(Window.partitionBy())
    return (
        hospitals.groupBy("hospital_type", "urban_rural")
        .agg(
            count("*").alias("hospital_count"),
            rounded_quotient(F.sum("bed_count"), count("*"))
            .cast("int")
            .alias("avg_beds"),
        )
        .withColumn(
            "pct_of_total", percentage(col("hospital_count"), total_hospitals, 1)
        )
        .orderBy("hospital_type", "urban_rural")
    )


def hospital_scorecard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize each hospital over all years: volume, waits, record counts per compliance band and a letter grade."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return (
        waits.groupBy("hospital_id")
        .agg(
            *wait_total_aggs(),
            # The sets are bounded by the two small dimension tables. Two distinct counts would triple the rows.
            size(collect_set("procedure_id")).cast("long").alias("procedures_offered"),
            size(collect_set("period_id")).cast("long").alias("years_reporting"),
            count_if(col("pct_within_benchmark") >= MET_THRESHOLD).alias("met"),
            count_if(col("pct_within_benchmark") < NEAR_MISS_THRESHOLD).alias("missed"),
        )
        .join(hospitals, "hospital_id")
        .select(
            *HOSPITAL_COLUMNS,
            "urban_rural",
            "bed_count",
            col("patients").alias("total_patients_all_years"),
            "procedures_offered",
            "years_reporting",
            avg_wait().alias("overall_avg_p90"),
            avg_compliance().alias("overall_benchmark_pct"),
            col("met").alias("records_met_benchmark"),
            (col("pct_count") - col("met") - col("missed")).alias("records_near_miss"),
            col("missed").alias("records_missed_benchmark"),
            label_by_threshold(
                avg_compliance(rounded=False), GRADE_THRESHOLDS, LOWEST_GRADE
            ).alias("performance_grade"),
        )
        .orderBy(desc_nulls_first("overall_benchmark_pct"), "hospital_id")
    )


def most_improved_hospitals(
    spark: SparkSession,
    warehouse: str,
    *,
    first_year: int = 2014,
    last_year: int = 2023,
    top: int = 20,
) -> DataFrame:
    """Return the hospitals with the largest gain in rounded compliance, among those that reported it in both years."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    year = col("fiscal_year")
    wait = col("p90_wait_days")
    compliance = col("pct_within_benchmark")
    return (
        waits.join(
            broadcast_if_small(periods.filter(year.isin(first_year, last_year))),
            "period_id",
        )
        .groupBy("hospital_id")
        .agg(
            rounded_avg(when(year == first_year, wait)).alias("first_wait"),
            rounded_avg(when(year == last_year, wait)).alias("last_wait"),
            rounded_avg(when(year == first_year, compliance)).alias("first_compliance"),
            rounded_avg(when(year == last_year, compliance)).alias("last_compliance"),
        )
        .withColumn(
            "gain", F.round(col("last_compliance") - col("first_compliance"), 1)
        )
        .filter(col("gain").isNotNull())
        .join(hospitals, "hospital_id")
        .orderBy(desc("gain"), "hospital_id")
        .limit(top)
        .select(
            *HOSPITAL_COLUMNS,
            col("first_wait").alias(f"p90_{first_year}"),
            col("last_wait").alias(f"p90_{last_year}"),
            F.round(col("first_wait") - col("last_wait"), 1).alias("p90_days_reduced"),
            col("first_compliance").alias(f"bench_{first_year}"),
            col("last_compliance").alias(f"bench_{last_year}"),
            col("gain").alias("benchmark_pct_gained"),
            label_by_threshold(
                col("gain"), IMPROVEMENT_THRESHOLDS, DECLINED_LABEL
            ).alias("improvement_category"),
        )
    )


def hospitals_above_province(
    spark: SparkSession, warehouse: str, *, top: int = 30
) -> DataFrame:
    """Return the hospitals whose mean wait most exceeds the mean over all records in their province."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    hospital_totals = materialize(
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .select(*HOSPITAL_COLUMNS, "p90_tenths", "p90_count")
    )
    # One province may have a third of the hospitals, so broadcast its totals to avoid a skewed shuffle by province.
    province_totals = materialize(
        hospital_totals.groupBy("province_code").agg(
            F.sum("p90_tenths").alias("province_tenths"),
            F.sum("p90_count").alias("province_count"),
        )
    )
    # Use a common denominator to compare and subtract the two means without rounding.
    hospital_tenths = col("p90_tenths").cast(WIDE_DECIMAL_TYPE)
    hospital_count = col("p90_count").cast(WIDE_DECIMAL_TYPE)
    province_tenths = col("province_tenths")
    province_count = col("province_count")
    diff_numerator = hospital_tenths * province_count - hospital_count * province_tenths
    return (
        hospital_totals.join(broadcast_if_small(province_totals), "province_code")
        .filter(diff_numerator > 0)
        .select(
            *HOSPITAL_COLUMNS,
            avg_wait().alias("hospital_avg_p90"),
            rounded_mean(province_tenths, province_count).alias("provincial_avg_p90"),
            rounded_mean(diff_numerator, hospital_count * province_count).alias(
                "days_vs_province_avg"
            ),
        )
        .orderBy(desc("days_vs_province_avg"), "hospital_id")
        .limit(top)
    )


def hospitals_offering_all(
    spark: SparkSession,
    warehouse: str,
    *,
    codes: Sequence[str] = ("HIP_REP", "KNEE_REP"),
) -> DataFrame:
    """Return the hospitals that have reported all the given procedure codes, not necessarily in the same year."""
    if not codes:
        raise ValueError("Give at least one procedure code")
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    matching_hospitals = (
        waits.join(
            broadcast_if_small(procedures.filter(col("code").isin(*codes))),
            "procedure_id",
        )
        .groupBy("hospital_id")
        .agg(
            reduce(and_, (bool_or(col("code") == code) for code in codes)).alias(
                "offers_all"
            )
        )
        .filter(col("offers_all"))
    )
    return (
        hospitals.join(matching_hospitals, "hospital_id", "left_semi")
        .select(*HOSPITAL_COLUMNS, "bed_count")
        .orderBy("province_code", "hospital_name", "hospital_id")
    )


def hospitals_with_extreme_wait(
    spark: SparkSession, warehouse: str, *, days: float = 300
) -> DataFrame:
    """Return the hospitals that have reported any wait longer than `days`."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    # The threshold must be a decimal for the filter to be pushed down to the Parquet scan.
    hospital_ids = (
        waits.filter(col("p90_wait_days") > Decimal(str(days)))
        .select("hospital_id")
        .distinct()
    )
    return hospitals.join(hospital_ids, "hospital_id", "left_semi").select(
        "hospital_id", "hospital_name"
    )


def recent_long_waits(
    spark: SparkSession,
    warehouse: str,
    *,
    since_year: int = 2020,
    provinces: Sequence[str] = ("ON", "QC", "BC"),
    days: float = 100,
) -> DataFrame:
    """Return the raw and rounded mean of recent waits longer than `days`, grouped by hospital name."""
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    selected_hospitals = hospitals.filter(col("province_code").isin(list(provinces)))
    return (
        scan_waits_for_hospitals(selected_hospitals, warehouse)
        .filter(col("p90_wait_days") > Decimal(str(days)))
        .join(
            broadcast_if_small(periods.filter(col("fiscal_year") >= since_year)),
            "period_id",
            "left_semi",
        )
        .groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(selected_hospitals, "hospital_id")
        .groupBy("hospital_name")
        .agg(*rollup_total_aggs())
        .select(
            "hospital_name",
            avg_wait(rounded=False).alias("avg_p90_raw"),
            avg_wait().alias("avg_p90"),
        )
        .orderBy(desc("avg_p90"), "hospital_name")
    )


def volume_vs_performance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each hospital's patient volume, unrounded compliance, type and bed count for a scatter plot."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .select(
            "hospital_id",
            "hospital_type",
            "province_code",
            "urban_rural",
            "bed_count",
            col("patients").alias("total_patients"),
            avg_compliance(rounded=False).alias("avg_benchmark"),
        )
    )


def hospital_wait_ranks(
    spark: SparkSession, warehouse: str, *, code: str = "HIP_REP"
) -> DataFrame:
    """Rank hospitals by their rounded mean wait for one procedure, within their province and nationally.

    The longest wait ranks first, and a null wait counts as the longest. Tied hospitals share
    their ranks, and their row numbers are assigned by hospital id.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    mean_waits = (
        waits.join(
            broadcast_if_small(procedures.filter(col("code") == code)),
            "procedure_id",
            "left_semi",
        )
        .groupBy("hospital_id")
        .agg(rounded_avg(col("p90_wait_days")).alias("avg_p90_wait"))
        .join(
            hospitals.select("hospital_id", "hospital_name", "province_code"),
            "hospital_id",
        )
        .withColumn("wait", coalesce("avg_p90_wait", lit(inf)))
    )
    sorted_df = range_partition_and_sort(
        mean_waits, ["province_code", desc("wait"), "hospital_id"]
    )

    # Ranks depend only on the wait, which has low cardinality once rounded to a tenth of a day. The windows
    # therefore run over one row per tie group, or one per range partition when a tie group spans several.
    tie_keys = ["province_code", "wait", "range_id"]
    tied_count = F.sum("tied")
    national_window = Window.orderBy(desc("wait"))
    province_window = Window.partitionBy("province_code").orderBy(desc("wait"))
    ranks = (
        sorted_df.groupBy(*tie_keys)
        .agg(count("*").alias("tied"), F.min("number").alias("first_number"))
        .withColumn(
            "national_rank",
            tied_count.over(national_window)
            - tied_count.over(Window.partitionBy("wait"))
            + 1,
        )
        .withColumn(
            "first_row",
            tied_count.over(province_window.orderBy("first_number")) - col("tied") + 1,
        )
        .withColumn(
            "rank_in_province",
            F.min("first_row").over(Window.partitionBy("province_code", "wait")),
        )
        .withColumn(
            "dense_rank_in_province", dense_rank().over(province_window).cast("long")
        )
    )
    return (
        sorted_df.join(broadcast_if_small(ranks, no_larger_than=sorted_df), tie_keys)
        .select(
            "hospital_id",
            "hospital_name",
            "province_code",
            "avg_p90_wait",
            "rank_in_province",
            "dense_rank_in_province",
            (col("first_row") + col("number") - col("first_number")).alias(
                "row_num_in_province"
            ),
            "national_rank",
        )
        .orderBy("province_code", "row_num_in_province")
    )


def hospital_quartiles(
    spark: SparkSession,
    warehouse: str,
    *,
    min_records: int = 20,
    best_last: bool = False,
) -> DataFrame:
    """Assign national volume, wait and compliance quartiles, and label the best and worst high-volume hospitals.

    The existing report puts the best compliance in performance quartile 1, yet labels that quartile
    as low performance. `best_last` numbers the quartiles from worst to best so that the labels match.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    hospital_metrics = (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .filter(col("records") >= min_records)
        .join(hospitals, "hospital_id", "left_semi")
        .select(
            "hospital_id",
            col("patients").alias("total_patients"),
            avg_wait().alias("avg_p90_wait"),
            avg_compliance().alias("avg_benchmark_pct"),
        )
    )
    # Treat a null mean as the largest value.
    compliance = coalesce("avg_benchmark_pct", lit(inf))
    scores = {
        "volume_quartile": col("total_patients").cast("double"),
        "wait_quartile": coalesce("avg_p90_wait", lit(inf)),
        "performance_quartile": compliance if best_last else -compliance,
    }
    unpivoted_df = hospital_metrics.withColumns(scores).unpivot(
        hospital_metrics.columns, list(scores), "scale", "score"
    )

    # As with `ntile`, the buckets are equal in size except that remainder rows go to the first buckets.
    index = col("position") - 1
    base_size = floor(col("group_size") / 4)
    remainder = col("group_size") % 4
    bucket = (
        when(index < remainder * (base_size + 1), index / (base_size + 1))
        .otherwise((index - remainder) / base_size)
        .cast("int")
    )
    is_high_volume = col("volume_quartile") == 4
    performance = col("performance_quartile")
    label = when(is_high_volume & (performance == 1), PRIORITY_LABEL).when(
        is_high_volume & (performance == 4), MODEL_LABEL
    )
    return (
        with_position(unpivoted_df, ["scale"], ["score", "hospital_id"])
        .groupBy(*hospital_metrics.columns)
        .agg(
            *(
                F.max(when(col("scale") == score_name, bucket + 1)).alias(score_name)
                for score_name in scores
            )
        )
        .join(hospitals, "hospital_id")
        .select(*HOSPITAL_COLUMNS, *hospital_metrics.columns[1:], *scores)
        .withColumn("strategic_classification", label.otherwise(STANDARD_LABEL))
        .orderBy(desc("total_patients"), "hospital_id")
    )
