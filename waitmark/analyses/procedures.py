"""Procedure-level analyses: performance against wait targets, wait distributions and record-level detail.

Waits have one decimal place, so any number of records aggregates to a small histogram. Exact percentiles are
computed from that histogram, so no task has to hold all of a procedure's records in memory.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    desc,
    desc_nulls_first,
    format_string,
    greatest,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    max_by,
    when,
)

from waitmark.functions.measures import (
    MET_THRESHOLD,
    NEAR_MISS_THRESHOLD,
    avg_compliance,
    avg_wait,
    label_by_threshold,
    rollup_total_aggs,
    percentage,
    rounded_mean,
    wait_total_aggs,
)
from waitmark.operators.order_statistics import quantile, rank_histogram
from waitmark.operators.skew import broadcast_if_small, colocate_by_keys, skew_join
from waitmark.schema import HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.storage import read_table

# Distance from the quartiles to the outlier fences, as a multiple of the interquartile range (IQR).
IQR_MULTIPLIER = Decimal("1.5")


def procedure_waits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each procedure's mean wait and its difference from the target, longest wait first."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    target_tenths = col("p90_count") * col("benchmark_90_days") * 10
    return (
        waits.groupBy("procedure_id")
        .agg(*wait_total_aggs())
        .join(procedures, "procedure_id")
        .select(
            "procedure_id",
            col("name").alias("procedure_name"),
            "category",
            "benchmark_90_days",
            avg_wait().alias("avg_p90_wait"),
            rounded_mean(col("p90_tenths") - target_tenths, col("p90_count")).alias(
                "avg_days_over_benchmark"
            ),
            avg_compliance().alias("avg_pct_within_benchmark"),
            col("patients").alias("total_patients"),
        )
        .orderBy(desc_nulls_first("avg_p90_wait"), "procedure_id")
    )


def worst_province_procedures(
    spark: SparkSession, warehouse: str, *, top: int = 30
) -> DataFrame:
    """Return the province and procedure pairs whose mean wait exceeds the target by the largest percentage.

    Procedures with a 0-day target are excluded, as the percentage is undefined. Pairs with a null wait sort first.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    target_tenths = col("p90_count") * col("benchmark_90_days") * 10
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "procedure_id")
        .agg(*rollup_total_aggs())
        .join(procedures.filter(col("benchmark_90_days") != 0), "procedure_id")
        .select(
            "province_code",
            "procedure_id",
            col("name").alias("procedure_name"),
            col("records").alias("record_count"),
            col("patients").alias("total_patients"),
            avg_wait().alias("avg_p90_days"),
            col("benchmark_90_days").alias("target_days"),
            percentage(col("p90_tenths") - target_tenths, target_tenths, 1).alias(
                "pct_over_benchmark"
            ),
            avg_compliance().alias("pct_patients_within_target"),
        )
        .orderBy(
            desc_nulls_first("pct_over_benchmark"), "province_code", "procedure_id"
        )
        .limit(top)
    )


def procedure_volume_vs_compliance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return patient volume and compliance per procedure and hospital, for a scatter plot."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(broadcast_if_small(procedures), "procedure_id")
        .select(
            "procedure_id",
            "hospital_id",
            col("name").alias("procedure_name"),
            col("patients").alias("total_patients"),
            avg_compliance().alias("benchmark_pct"),
        )
    )


def procedure_equity_gap(
    spark: SparkSession, warehouse: str, *, labelled: bool = False
) -> DataFrame:
    """Return the unrounded national wait gap (rural minus urban) per procedure name reported in both settings.

    If `labelled` is set, add the gap formatted as a bar chart label, such as `+12d`.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    setting = col("urban_rural")
    mean_wait = avg_wait(rounded=False)
    gap = col("gap_days")
    gaps = (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals.filter(setting.isin("Urban", "Rural")), "hospital_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy(col("name").alias("procedure_name"), "urban_rural")
        .agg(*rollup_total_aggs())
        .groupBy("procedure_name")
        .agg(
            F.max(when(setting == "Urban", mean_wait)).alias("urban_avg_p90"),
            F.max(when(setting == "Rural", mean_wait)).alias("rural_avg_p90"),
            count("*").alias("settings"),
        )
        .filter(col("settings") == 2)
        .withColumn("gap_days", col("rural_avg_p90") - col("urban_avg_p90"))
        .drop("settings")
        .orderBy(gap.asc_nulls_last(), "procedure_name")
    )
    label = when(gap.isNotNull(), format_string("%+dd", bround(gap).cast("long")))
    return gaps.withColumn("gap_label", label) if labelled else gaps


def procedure_wait_spread(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exact percentiles, minimum, maximum and mean of each procedure's waits, highest mean first."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    histogram = waits.groupBy("procedure_id", col("p90_wait_days").alias("value")).agg(
        count("*").alias("copies")
    )
    q1, q3 = quantile(25), quantile(75)
    statistics = {
        "min_p90": F.min("value"),
        "q1_p90": q1,
        "median_p90": quantile(50),
        "mean_p90": rounded_mean(
            F.sum((col("value") * 10).cast("long") * col("copies")), F.max("total")
        ),
        "q3_p90": q3,
        "p90_of_p90": quantile(90),
        "max_p90": F.max("value"),
        "iqr_days": q3 - q1,
    }
    rounded_aggs = [
        F.round(value, 1).cast("double").alias(name)
        for name, value in statistics.items()
    ]
    return (
        rank_histogram(histogram, ["procedure_id"])
        .groupBy("procedure_id")
        .agg(*rounded_aggs, F.sum("copies").alias("observations"))
        .join(procedures.withColumnRenamed("name", "procedure_name"), "procedure_id")
        .select(
            "procedure_id",
            "procedure_name",
            "category",
            "benchmark_90_days",
            *statistics,
            "observations",
        )
        .orderBy(desc_nulls_first("mean_p90"), "procedure_id")
    )


def _histogram_with_iqr_bounds(waits: DataFrame, procedures: DataFrame) -> DataFrame:
    """Build a wait histogram per procedure name, with the group's quartiles and IQR fences on every row."""
    histogram = (
        waits.filter(col("p90_wait_days").isNotNull())
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("name", col("p90_wait_days").alias("value"))
        .agg(count("*").alias("copies"))
    )
    window = Window.partitionBy("name")
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return (
        rank_histogram(histogram, ["name"])
        .withColumns(
            {
                "q1": quantile(25, window),
                "q2": quantile(50, window),
                "q3": quantile(75, window),
            }
        )
        .withColumns(
            {
                "low_fence": col("q1") - fence_offset,
                "high_fence": col("q3") + fence_offset,
            }
        )
    )


def procedure_box_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return unrounded box plot statistics of the waits per procedure name, highest median first.

    Whiskers extend to the most extreme waits within the IQR fences. Procedures that share a name use the
    target of the one with the highest `procedure_id`.
    """
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    targets = procedures.groupBy("name").agg(
        max_by("benchmark_90_days", "procedure_id").alias("target_days")
    )
    value = col("value")
    is_low = value < col("low_fence")
    is_high = value > col("high_fence")
    return (
        _histogram_with_iqr_bounds(waits, procedures)
        .groupBy("name")
        .agg(
            F.sum("copies").alias("observations"),
            F.max("q1").cast("double").alias("q1_p90"),
            F.max("q2").cast("double").alias("median_p90"),
            F.max("q3").cast("double").alias("q3_p90"),
            least(F.max("q1"), F.min(when(~is_low, value)))
            .cast("double")
            .alias("whisker_low"),
            greatest(F.max("q3"), F.max(when(~is_high, value)))
            .cast("double")
            .alias("whisker_high"),
            F.sum(when(is_low | is_high, col("copies")).otherwise(0)).alias(
                "outlier_count"
            ),
        )
        .join(targets, "name")
        .withColumnRenamed("name", "procedure_name")
        .orderBy(desc("median_p90"), "procedure_name")
    )


def procedure_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the records whose wait is strictly outside the IQR fences for their procedure name."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    fences = (
        _histogram_with_iqr_bounds(waits, procedures)
        .select("name", "low_fence", "high_fence")
        .distinct()
    )
    wait = col("p90_wait_days")
    return (
        waits.join(
            broadcast_if_small(
                fences.join(procedures, "name"), no_larger_than=procedures
            ),
            "procedure_id",
        )
        .filter(~wait.between(col("low_fence"), col("high_fence")))
        .select(
            "record_id",
            "hospital_id",
            "period_id",
            col("name").alias("procedure_name"),
            "p90_wait_days",
            when(wait < col("low_fence"), "low").otherwise("high").alias("side"),
        )
    )


def approx_wait_percentiles(
    spark: SparkSession, warehouse: str, *, sketch_size: int = 1_000
) -> DataFrame:
    """Estimate wait percentiles per procedure, province and year using mergeable KLL sketches.

    Each estimate is an observed wait. At the default sketch size, the rank error rarely exceeds 0.3%.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    non_null_waits = waits.filter(col("p90_wait_days").isNotNull())
    sketch = kll_sketch_agg_double(col("p90_wait_days").cast("double"), sketch_size)
    quantiles = {"q1_p90": 0.25, "median_p90": 0.5, "q3_p90": 0.75, "p90_of_p90": 0.9}
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        skew_join(
            non_null_waits,
            hospitals.select("hospital_id", "province_code"),
            "hospital_id",
            salt="record_id",
        )
        .groupBy("procedure_id", "province_code", "period_id")
        .agg(count("*").alias("observations"), sketch.alias("sketch"))
        .join(periods, "period_id")
        .select(
            "procedure_id", "province_code", "fiscal_year", "observations", *estimates
        )
    )


def wait_record_detail(
    spark: SparkSession, warehouse: str, *, first: int | None = None
) -> DataFrame:
    """Return wait records enriched with their hospital, procedure, year and benchmark status.

    If `first` is given, return only that many records, ordered by `record_id`.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    hospital_cols = ("hospital_name", "province_code", "hospital_type", "urban_rural")
    status = label_by_threshold(
        col("pct_within_benchmark"),
        {"Met": MET_THRESHOLD, "Near-Miss": NEAR_MISS_THRESHOLD},
        "Missed",
    )
    detail = (
        skew_join(
            waits,
            hospitals.select("hospital_id", *hospital_cols),
            "hospital_id",
            salt="record_id",
        )
        .join(broadcast_if_small(procedures), "procedure_id")
        .join(broadcast_if_small(periods), "period_id")
        .select(
            "record_id",
            *hospital_cols,
            col("name").alias("procedure_name"),
            col("category").alias("procedure_category"),
            "benchmark_90_days",
            "fiscal_year_label",
            "is_covid_period",
            "patient_count",
            "p90_wait_days",
            "pct_within_benchmark",
            status.alias("benchmark_status"),
        )
    )
    return detail if first is None else detail.orderBy("record_id").limit(first)


def long_waits(spark: SparkSession, warehouse: str, *, days: float = 200) -> DataFrame:
    """Return the records whose wait exceeds `days`, flagging those that still do when rounded to whole days."""
    waits = read_table(spark, warehouse, WAITS)
    # The predicate is only pushed down to the Parquet scan if the threshold is a decimal.
    over_threshold = waits.filter(col("p90_wait_days") > Decimal(str(days)))
    return over_threshold.select(
        *WAITS.columns, (F.round("p90_wait_days") > days).alias("over_when_rounded")
    )


def long_waits_rounded(
    spark: SparkSession, warehouse: str, *, days: float = 200
) -> DataFrame:
    """Return the records whose wait, rounded to whole days, exceeds `days`."""
    waits = read_table(spark, warehouse, WAITS)
    # A predicate on a rounded column cannot be pushed down, so pre-filter the raw column with a looser bound.
    candidates = waits.filter(col("p90_wait_days") > Decimal(str(days)) - 1)
    return candidates.filter(F.round("p90_wait_days") > days).select(*WAITS.columns)
