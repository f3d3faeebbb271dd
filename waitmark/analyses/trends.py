"""National annual trends and COVID-19 impact. Window functions here run on one row per fiscal year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc_nulls_first,
    explode,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from waitmark.functions.measures import (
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
from waitmark.operators.skew import broadcast_if_small
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, WAITS
from waitmark.sources.storage import read_table

# COVID era labels. A period's era is derived from its flags, not from its fiscal year.
BEFORE = "Pre-COVID (2014-19)"
DURING = "During COVID (2020-21)"
AFTER = "Post-COVID (2022-23)"


def annual_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize reporting hospitals, patients, mean wait and compliance by fiscal year."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    return (
        waits.groupBy("hospital_id", "period_id")
        .agg(*wait_total_aggs())
        .groupBy("period_id")
        .agg(*rollup_total_aggs(), count("*").alias("reporting_hospitals"))
        .join(periods, "period_id")
        .select(
            "fiscal_year",
            "fiscal_year_label",
            "is_covid_period",
            "reporting_hospitals",
            col("patients").alias("total_patients"),
            avg_wait().alias("avg_p90_wait_days"),
            avg_compliance().alias("avg_pct_within_benchmark"),
        )
        .orderBy("fiscal_year_label", "fiscal_year")
    )


def national_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the unrounded mean wait, compliance and patient count per fiscal year, for plotting."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    return (
        waits.groupBy("period_id")
        .agg(*wait_total_aggs())
        .join(periods, "period_id")
        .select(
            "fiscal_year",
            "fiscal_year_label",
            "is_covid_period",
            avg_wait(rounded=False).alias("avg_p90"),
            avg_compliance(rounded=False).alias("avg_bench"),
            col("patients").alias("total_patients"),
        )
        .orderBy("fiscal_year")
    )


def cumulative_patients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each year's patient count, running total and percentage of the overall total."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    patients = col("patients")
    global_window = Window.partitionBy()
    return (
        waits.groupBy("period_id")
        .agg(*wait_total_aggs())
        .join(periods, "period_id")
        .select(
            "fiscal_year",
            "fiscal_year_label",
            patients.alias("annual_patients"),
            F.sum(patients)
            .over(global_window.orderBy("fiscal_year"))
            .alias("cumulative_patients"),
            percentage(patients, F.sum(patients).over(global_window), 2).alias(
                "pct_of_decade_total"
            ),
        )
        .orderBy("fiscal_year")
    )


def rolling_national_wait(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the rounded annual wait with its centred rolling (three reported years) and cumulative averages."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    cumulative_window = Window.orderBy("fiscal_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = Window.orderBy("fiscal_year").rowsBetween(-1, 1)
    wait_sum = F.sum("tenths")
    year_count = count("tenths")
    return (
        waits.groupBy("period_id")
        .agg(*wait_total_aggs())
        .join(periods, "period_id")
        .withColumn("tenths", rounded_quotient(col("p90_tenths"), col("p90_count")))
        .select(
            "fiscal_year",
            "fiscal_year_label",
            (col("tenths") / 10).alias("actual_p90_wait"),
            rounded_mean(
                wait_sum.over(rolling_window), year_count.over(rolling_window)
            ).alias("rolling_3yr_avg"),
            rounded_mean(
                wait_sum.over(cumulative_window), year_count.over(cumulative_window)
            ).alias("cumulative_avg"),
            F.sum("patients").over(cumulative_window).alias("running_total_patients"),
        )
        .orderBy("fiscal_year")
    )


def covid_era_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize mean wait, compliance, patients and reporting hospitals before, during and after the pandemic."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    flags = ("is_covid_period", "is_post_covid")
    return (
        waits.join(broadcast_if_small(periods), "period_id")
        .groupBy(*flags)
        .agg(
            *wait_total_aggs(),
            count_distinct("hospital_id").alias("hospitals_reporting"),
        )
        .select(
            *flags,
            when(col("is_covid_period"), DURING)
            .when(col("is_post_covid"), AFTER)
            .otherwise(BEFORE)
            .alias("era"),
            avg_wait().alias("avg_p90_wait_days"),
            avg_compliance().alias("avg_pct_within_benchmark"),
            col("patients").alias("total_patients"),
            "hospitals_reporting",
        )
        .orderBy("era", *flags)
    )


def covid_recovery_cohorts(
    spark: SparkSession,
    warehouse: str,
    *,
    baseline_from: int = 2017,
    baseline_to: int = 2019,
    tolerance: float = 5,
) -> DataFrame:
    """Group hospitals by whether their compliance has recovered to baseline, or to within `tolerance` points of it.

    Only hospitals with records in each of the baseline, pandemic and recovery eras are included.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    eras = {
        "before": col("fiscal_year").between(baseline_from, baseline_to),
        "during": col("is_covid_period"),
        "after": col("is_post_covid"),
    }
    compliance_aggs = [
        rounded_avg(when(in_era, col("pct_within_benchmark")))
        .cast("decimal(5,1)")
        .alias(era)
        for era, in_era in eras.items()
    ]
    before, during, after = map(col, eras)
    status = label_by_threshold(
        after - before,
        {"Full Recovery": 0, "Near Recovery": -tolerance},
        "Still Lagging",
    )
    return (
        waits.join(
            broadcast_if_small(
                periods.filter(eras["before"] | eras["during"] | eras["after"])
            ),
            "period_id",
        )
        .groupBy("hospital_id")
        .agg(
            *compliance_aggs, least(*map(bool_or, eras.values())).alias("in_every_era")
        )
        .filter(col("in_every_era"))
        .join(hospitals, "hospital_id")
        .groupBy(status.alias("recovery_status"))
        .agg(
            count("*").alias("hospital_count"),
            rounded_avg(before).alias("avg_pre_covid"),
            rounded_avg(during).alias("avg_during_covid"),
            rounded_avg(after).alias("avg_post_covid"),
            rounded_avg(during - before).alias("avg_covid_drop_pts"),
            rounded_avg(after - before).alias("avg_net_recovery_pts"),
            array_join(sort_array(collect_set("province_code")), ", ").alias(
                "provinces_in_cohort"
            ),
        )
        .orderBy(desc_nulls_first("avg_post_covid"), "recovery_status")
    )


def fiscal_calendar(
    spark: SparkSession,
    warehouse: str,
    *,
    first_year: int = 2014,
    at_least_to: int = 2023,
    covid_years: Sequence[int] = (2020, 2021),
    recovery_years: Sequence[int] = (2022, 2023),
) -> DataFrame:
    """Generate a contiguous period dimension through the latest year in financials, or `at_least_to` if later."""
    financials = read_table(spark, warehouse, FINANCIALS)
    year = col("fiscal_year")
    return (
        financials.agg(
            greatest(F.max(year), lit(max(at_least_to, first_year))).alias("last_year")
        )
        .select(explode(sequence(lit(first_year), "last_year")).alias("fiscal_year"))
        .select(
            (year - first_year + 1).cast("long").alias("period_id"),
            year,
            format_string("%d-%02d", year, (year + 1) % 100).alias("fiscal_year_label"),
            year.isin(list(covid_years)).alias("is_covid_period"),
            year.isin(list(recovery_years)).alias("is_post_covid"),
        )
    )
