"""Additive totals for wait records, and means and ratios that are rounded once, half away from zero.

Averaging doubles depends on row order, and Spark's decimal average is already rounded, so rounding
either result can go the wrong way near a tie. Wait times and compliance have one decimal place, so they
are summed as integer tenths and divided with integer arithmetic instead. These totals can also be
re-aggregated without losing precision, which allows pre-aggregation before a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, when

TOTAL_COLUMNS = (
    "records",
    "patients",
    "p90_tenths",
    "p90_count",
    "pct_tenths",
    "pct_count",
)

# Cast 64-bit integers to this type so that their sums, differences and products do not overflow.
WIDE_DECIMAL_TYPE = "decimal(19,0)"

# Minimum compliance percentages for meeting the benchmark and for counting as a near miss.
MET_THRESHOLD = 90
NEAR_MISS_THRESHOLD = 70


def wait_total_aggs() -> list[Column]:
    """Return the aggregates that compute `TOTAL_COLUMNS` from wait records. Spark prunes any that are unused."""
    return [
        F.count("*").alias("records"),
        F.sum("patient_count").alias("patients"),
        (F.sum("p90_wait_days") * 10).cast("long").alias("p90_tenths"),
        F.count("p90_wait_days").alias("p90_count"),
        (F.sum("pct_within_benchmark") * 10).cast("long").alias("pct_tenths"),
        F.count("pct_within_benchmark").alias("pct_count"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return the aggregates that roll `TOTAL_COLUMNS` up to a coarser grain."""
    return [F.sum(column).alias(column) for column in TOTAL_COLUMNS]


def avg_wait(rounded: bool = True) -> Column:
    """Compute the mean wait time from a row of `TOTAL_COLUMNS`."""
    tenths = col("p90_tenths")
    count = col("p90_count")
    return rounded_mean(tenths, count) if rounded else tenths / (count * 10)


def avg_compliance(rounded: bool = True) -> Column:
    """Compute the mean compliance from a row of `TOTAL_COLUMNS`."""
    tenths = col("pct_tenths")
    count = col("pct_count")
    return rounded_mean(tenths, count) if rounded else tenths / (count * 10)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer. The divisor may be 0 if the dividend is null."""
    return call_function("div", dividend, divisor) + call_function(
        "div", dividend % divisor * 2, divisor
    )


def rounded_mean(tenths: Column, count: Column) -> Column:
    """Compute the mean of `count` values from their sum in `tenths`, rounded to one decimal place."""
    return rounded_quotient(tenths, count) / 10


def rounded_avg(value: Column) -> Column:
    """Aggregate a decimal column of scale 1 to its mean, rounded to one decimal place."""
    return rounded_mean((F.sum(value) * 10).cast("long"), F.count(value))


def percentage(numerator: Column, denominator: Column, places: int) -> Column:
    """Return 100 * numerator / denominator for integers of any size, or null if `denominator` is 0.

    Truncating the quotient one digit past `places` makes the division exact and preserves the digit
    that determines the rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast("decimal(24,0)") * (100 * scale_factor)
    return when(
        denominator != 0,
        F.round(
            (scaled - scaled % denominator) / denominator / scale_factor, places
        ).cast("double"),
    )


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold the value meets. Lower values and nulls get `default`."""
    (label, threshold), *remaining = thresholds.items()
    label_expr = when(value >= threshold, label)
    for label, threshold in remaining:
        label_expr = label_expr.when(value >= threshold, label)
    return label_expr.otherwise(default)
