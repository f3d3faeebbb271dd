"""Analyses of budgets, spending and staffing relative to patient volumes and waits.

Financial rows have their own fiscal year, which may be wrong, so these analyses use the period dimension's year.
"""

from __future__ import annotations

from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waitmark.functions.measures import (
    WIDE_DECIMAL_TYPE,
    label_by_threshold,
    percentage,
    rounded_quotient,
    wait_total_aggs,
)
from waitmark.operators.order_statistics import exact_quantiles, with_centred_ranks
from waitmark.operators.skew import (
    PIECE_BYTES,
    UNGATHERED_BYTES,
    broadcast_if_small,
    estimated_bytes,
    skew_join,
)
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, WAITS
from waitmark.sources.storage import materialize, read_table

HOSPITAL_YEAR_KEY = ["hospital_id", "period_id"]
RESOURCE_COLUMNS = [
    "total_budget_cad",
    "actual_spend_cad",
    "nursing_fte",
    "physician_fte",
    "admin_fte",
    "or_rooms",
]


def financial_coverage(
    spark: SparkSession, warehouse: str, *, complete_from: int = 5
) -> DataFrame:
    """Classify each hospital's financial data as missing, partial or complete, ordered by fewest years filed."""
    financials = read_table(spark, warehouse, FINANCIALS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    budget = col("total_budget_cad")
    filing_stats = financials.groupBy("hospital_id").agg(
        count("*").alias("years"),
        (
            rounded_quotient(
                F.sum(budget.cast(WIDE_DECIMAL_TYPE)), count(budget) * 10_000
            )
            / 100
        ).alias("millions"),
    )
    status = label_by_threshold(
        col("years"),
        {"Complete": complete_from, "Partial data": 1},
        "No financial data",
    )
    return (
        hospitals.join(filing_stats, "hospital_id", "left")
        .select(
            "hospital_id",
            "hospital_name",
            "province_code",
            "hospital_type",
            zeroifnull("years").alias("financial_records"),
            zeroifnull("millions").alias("avg_budget_millions"),
            status.alias("data_status"),
        )
        .orderBy("financial_records", "hospital_id")
    )


def spend_per_patient(
    spark: SparkSession, warehouse: str, *, top: int = 50
) -> DataFrame:
    """Return the hospital-years with the highest spend per patient, with their budget variance.

    The report has no id columns, so same-named hospitals that match on every grouping column merge into one row.
    """
    financials = read_table(spark, warehouse, FINANCIALS)
    waits = read_table(spark, warehouse, WAITS)
    financials_with_patients = financials.join(
        waits.groupBy(*HOSPITAL_YEAR_KEY).agg(*wait_total_aggs()),
        HOSPITAL_YEAR_KEY,
        "left",
    )
    return rank_spend_per_patient(financials_with_patients, warehouse, top)


def rank_spend_per_patient(
    financials_with_patients: DataFrame, warehouse: str, top: int
) -> DataFrame:
    """Compute `spend_per_patient` from financial rows whose `patients` count may be split across duplicate rows."""
    spark = financials_with_patients.sparkSession
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    hospital_columns = ("hospital_name", "province_code", "hospital_type")
    group_keys = (
        *hospital_columns,
        "fiscal_year_label",
        "total_budget_cad",
        "actual_spend_cad",
    )
    budget = col("total_budget_cad")
    spend = col("actual_spend_cad")
    patients = col("patients_treated")
    return (
        financials_with_patients.join(hospitals, "hospital_id")
        .join(broadcast_if_small(periods), "period_id")
        .groupBy(*group_keys)
        .agg(F.sum("patients").alias("patients_treated"))
        .withColumn(
            "spend_per_patient_cad",
            when(patients > 0, rounded_quotient(spend, patients)),
        )
        .orderBy(
            desc_nulls_last("spend_per_patient_cad"), *map(asc_nulls_last, group_keys)
        )
        .limit(top)
        .withColumn(
            "budget_variance_pct",
            percentage(spend.cast(WIDE_DECIMAL_TYPE) - budget, budget, 2),
        )
        .withColumn(
            "budget_status",
            when(spend > budget, "Over Budget").otherwise("Within Budget"),
        )
    )


def province_year_resources(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return budget, spend, staffing and patient totals per province and year, with year-over-year spend growth.

    Each hospital-year is counted once. Growth is computed only against the immediately preceding year.
    """
    financials = read_table(spark, warehouse, FINANCIALS)
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    resource_totals = (
        financials.join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(
            count("*").alias("filings"),
            F.sum("total_budget_cad").alias("total_budget_cad"),
            F.sum("actual_spend_cad").alias("total_spend_cad"),
            F.sum("nursing_fte").alias("total_nursing_fte"),
            F.sum("physician_fte").alias("total_physician_fte"),
        )
    )
    patient_totals = (
        waits.groupBy(*HOSPITAL_YEAR_KEY)
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(F.sum("patients").alias("total_patients"))
    )
    previous_year_window = (
        Window.partitionBy("province_code").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    spend = col("total_spend_cad")
    previous_spend = col("previous_spend")
    return (
        resource_totals.join(patient_totals, ["province_code", "period_id"], "full")
        .join(periods, "period_id")
        .withColumn("previous_spend", F.max(spend).over(previous_year_window))
        .select(
            "province_code",
            "fiscal_year",
            zeroifnull("filings").alias("hospitals_with_financials"),
            "total_budget_cad",
            "total_spend_cad",
            "total_nursing_fte",
            "total_physician_fte",
            "total_patients",
            when(
                previous_spend > 0,
                percentage(
                    spend.cast(WIDE_DECIMAL_TYPE) - previous_spend, previous_spend, 2
                ),
            ).alias("spend_growth_pct"),
        )
        .orderBy("province_code", "fiscal_year")
    )


def hospital_efficiency_score(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each hospital-year's spend per patient against the exact median for its hospital type and year.

    A score above 100 means a lower cost than the peer median. Hospital-years without spend or patients are excluded.
    """
    financials = read_table(spark, warehouse, FINANCIALS)
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    spend = col("actual_spend_cad")
    patients = col("patients_treated")
    costs = materialize(
        waits.groupBy(*HOSPITAL_YEAR_KEY)
        .agg(F.sum("patient_count").alias("patients_treated"))
        .join(financials, HOSPITAL_YEAR_KEY)
        .filter((spend > 0) & (patients > 0))
        .join(hospitals, "hospital_id")
        .select(
            *HOSPITAL_YEAR_KEY,
            "hospital_type",
            patients,
            (spend / patients).alias("spend_per_patient"),
        )
    )
    peer_keys = ["hospital_type", "period_id"]
    medians = materialize(
        exact_quantiles(costs, peer_keys, "spend_per_patient", {"peer_median": 50})
    )
    score = 100 * col("peer_median") / col("spend_per_patient")
    return costs.join(broadcast_if_small(medians), peer_keys).select(
        *costs.columns, "peer_median", score.alias("efficiency_score")
    )


def resources_vs_waits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correlate each per-bed resource with hospitals' mean wait and mean compliance, by year.

    `correlation` is Pearson's and `rank_correlation` is Spearman's, with ties given their average rank. Hospitals
    are weighted equally, and both coefficients are null if either variable is constant.
    """
    financials = read_table(spark, warehouse, FINANCIALS)
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)

    def split_ratio(dividend: str, divisor: str) -> list[Column]:
        """Split a ratio into integer and fractional parts, so only equal ratios tie, even for very large amounts."""
        integer_part = call_function("div", dividend, divisor)
        fraction = col(dividend) % col(divisor) / col(divisor)
        return [integer_part.alias("whole"), fraction.alias("rest")]

    outcomes = {
        "p90_wait_days": ("p90_tenths", "p90_count"),
        "pct_within_benchmark": ("pct_tenths", "pct_count"),
    }
    means = {
        outcome: struct(*split_ratio(*total_columns))
        for outcome, total_columns in outcomes.items()
    }
    ratio_columns = ["whole", "rest"]
    ratio_value = col("whole") + col("rest")
    hospital_years = materialize(
        financials.join(hospitals.filter(col("bed_count") > 0), "hospital_id")
        .join(
            waits.groupBy(*HOSPITAL_YEAR_KEY).agg(*wait_total_aggs()), HOSPITAL_YEAR_KEY
        )
        .select(
            *HOSPITAL_YEAR_KEY,
            "bed_count",
            *RESOURCE_COLUMNS,
            *chain(*outcomes.values()),
        )
    )
    outcome_means = (
        hospital_years.withColumns(means)
        .unpivot(
            ["period_id", "bed_count", *RESOURCE_COLUMNS],
            list(outcomes),
            "outcome",
            "mean",
        )
        .select("period_id", "outcome", "mean.*", "bed_count", *RESOURCE_COLUMNS)
        .dropna(subset=ratio_columns)
    )
    group_keys = ["period_id", "resource", "outcome"]
    pearson_stats = (
        outcome_means.withColumn("y", ratio_value)
        .unpivot(
            ["period_id", "outcome", "y", "bed_count"],
            RESOURCE_COLUMNS,
            "resource",
            "amount",
        )
        .dropna(subset="amount")
        .select(*group_keys, "y", *split_ratio("amount", "bed_count"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("hospitals"),
            try_divide(
                covar_pop(ratio_value, "y"), stddev_pop(ratio_value) * stddev_pop("y")
            ).alias("correlation"),
        )
    )

    # Sort each distinct mean once, with a count per resource: the hospitals with both values non-null vary by pair.
    mean_counts = outcome_means.groupBy("period_id", "outcome", *ratio_columns).agg(
        *(count(n).alias(n) for n in RESOURCE_COLUMNS)
    )
    mean_ranks = materialize(
        with_centred_ranks(
            mean_counts, ["period_id", "outcome"], ratio_columns, RESOURCE_COLUMNS
        )
    )
    ranks = {name: col(f"{name}_rank").cast("double") for name in RESOURCE_COLUMNS}
    outcome_sum_squares = (
        mean_ranks.groupBy("period_id", "outcome")
        .agg(
            *(
                F.sum(col(name) * rank * rank).alias(name)
                for name, rank in ranks.items()
            )
        )
        .unpivot(["period_id", "outcome"], RESOURCE_COLUMNS, "resource", "spread_y")
    )
    ranked_df = hospital_years
    for outcome, total_columns in outcomes.items():
        rank_struct = struct(
            *(col(f"{name}_rank").alias(name) for name in RESOURCE_COLUMNS)
        ).alias(outcome)
        rank_lookup = mean_ranks.filter(col("outcome") == outcome).select(
            *ratio_columns, "period_id", rank_struct
        )
        keyed_df = ranked_df.select("*", *split_ratio(*total_columns)).drop(
            *total_columns
        )
        ranked_df = skew_join(
            keyed_df,
            rank_lookup,
            [*ratio_columns, "period_id"],
            "left",
            salt="hospital_id",
        ).drop(*ratio_columns)
    # Per-bed ratios are mostly distinct, so a task holds several aggregation entries per row. Keep partitions small.
    if (size_bytes := estimated_bytes(hospital_years)) > UNGATHERED_BYTES:
        ranked_df = ranked_df.repartition(
            ceil(size_bytes / PIECE_BYTES), *HOSPITAL_YEAR_KEY
        )

    # Summing the outcome ranks within each group of tied ratios avoids joining resource ranks back to the hospitals.
    def build_resource_struct(resource: str) -> Column:
        outcome_ranks = (col(outcome)[resource].alias(outcome) for outcome in outcomes)
        return struct(
            lit(resource).alias("resource"),
            *split_ratio(resource, "bed_count"),
            *outcome_ranks,
        )

    def sum_rank_products(outcome: str) -> Column:
        rank = col(f"{outcome}_rank").cast("double")
        sums = {
            "spread_x": F.sum(col(outcome) * rank * rank),
            "joint": F.sum(rank * col(f"{outcome}_sum")),
        }
        return struct(*(total.alias(name) for name, total in sums.items())).alias(
            outcome
        )

    ratio_counts = (
        ranked_df.select(
            "period_id", inline(array(*map(build_resource_struct, RESOURCE_COLUMNS)))
        )
        .dropna(subset=ratio_columns)
        .groupBy("period_id", "resource", *ratio_columns)
        .agg(
            *(count(name).alias(name) for name in outcomes),
            *(F.sum(n).alias(f"{n}_sum") for n in outcomes),
        )
    )
    rank_moments = (
        with_centred_ranks(
            ratio_counts, ["period_id", "resource"], ratio_columns, list(outcomes)
        )
        .groupBy("period_id", "resource")
        .agg(*map(sum_rank_products, outcomes))
        .unpivot(["period_id", "resource"], list(outcomes), "outcome", "sums")
        .select(*group_keys, "sums.*")
    )
    sum_squares_product = col("spread_x") * col("spread_y")
    return (
        pearson_stats.join(rank_moments, group_keys)
        .join(outcome_sum_squares, group_keys)
        .join(periods, "period_id")
        .select(
            "fiscal_year",
            "resource",
            "outcome",
            "hospitals",
            when(sum_squares_product > 0, col("correlation")).alias("correlation"),
            when(
                sum_squares_product > 0, col("joint") / sqrt(sum_squares_product)
            ).alias("rank_correlation"),
        )
        .orderBy("fiscal_year", "resource", "outcome")
    )
