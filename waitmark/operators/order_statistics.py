"""Row positions and exact quantiles for groups that are too large for a single task.

A window sorts a whole group in one task, and Spark's `percentile` keeps all its distinct values in memory.
Positions are computed from sorted range partitions instead. Quantiles use a *ranked histogram*: rows of `value`,
its frequency (`copies`), the number of smaller values (`before`) and the group size (`total`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from waitmark.operators.skew import broadcast_if_small
from waitmark.sources.storage import materialize

# A value range is repeatedly split into this many buckets until it has few enough rows to sort.
BUCKETS = 8192
MAX_SORT_ROWS = 10_000


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a `range_id` and a `number` that is consecutive within each partition.

    The result is materialized because the partition bounds are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "range_id": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`. The ordering must have no ties."""
    sorted_df = range_partition_and_sort(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("size").over(group_window.orderBy("range_id")) - col("size")
    offsets_df = materialize(
        sorted_df.groupBy(*group_cols, "range_id")
        .agg(count("*").alias("size"), F.min("number").alias("first"))
        .select(
            *group_cols,
            "range_id",
            (preceding_rows - col("first") + 1).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    joined_df = sorted_df.join(
        broadcast_if_small(offsets_df), [*group_cols, "range_id"]
    )
    return joined_df.select(
        *df.columns, (col("number") + col("shift")).alias("position"), "group_size"
    )


def with_centred_ranks(
    histogram: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add a centred rank for each of `count_cols` to a histogram of any cardinality.

    `<count>_rank` is the number of counted rows below a value minus the number above it, within its group. This is
    twice the difference between the value's average rank and the middle rank, so it is an integer with mean 0.
    """
    sorted_df = range_partition_and_sort(histogram, [*group_cols, *order_by])
    window = Window.partitionBy(*group_cols)
    range_counts_df = sorted_df.groupBy(*group_cols, "range_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offset_cols = {
        f"{name}_shift": 2 * (F.sum(name).over(window.orderBy("range_id")) - col(name))
        - F.sum(name).over(window)
        for name in count_cols
    }
    offsets_df = materialize(range_counts_df.withColumns(offset_cols).drop(*count_cols))
    cumulative = (
        Window.partitionBy(*group_cols, "range_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumns(
            {
                f"{name}_rank": 2 * F.sum(name).over(cumulative) - col(name)
                for name in count_cols
            }
        )
        .join(broadcast_if_small(offsets_df), [*group_cols, "range_id"])
        .withColumns(
            {
                f"{name}_rank": col(f"{name}_rank") + col(f"{name}_shift")
                for name in count_cols
            }
        )
        .drop("range_id", "number", *offset_cols)
    )


def rank_histogram(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `before` and `total` to a histogram of `value` and `copies`. Intended for low-cardinality value types."""
    group_window = Window.partitionBy(*group_cols)
    non_null_count = when(col("value").isNull(), 0).otherwise(col("copies"))
    before = F.sum(non_null_count).over(group_window.orderBy("value")) - non_null_count
    return histogram.withColumns(
        {"before": before, "total": F.sum(non_null_count).over(group_window)}
    )


def quantile(percent: int, window: WindowSpec | None = None) -> Column:
    """Return a linearly interpolated quantile of a ranked histogram, as an aggregate or window expression.

    The result is an exact decimal when the values are decimals.
    """
    rank_offset = col("before") - _quantile_floor_rank(percent)
    aggs = [F.max(when(rank_offset <= offset, col("value"))) for offset in (0, 1)] + [
        F.max("total")
    ]
    lower, upper, total = aggs if window is None else (agg.over(window) for agg in aggs)
    return lower + (upper - lower) * (
        (total - 1) * percent % 100 * Decimal("0.01")
    ).cast("decimal(2,2)")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    bounds_df: DataFrame | None = None,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute exact, named quantiles per group for a numeric column of any cardinality.

    Each group starts as a single range from its minimum to its maximum. Each pass counts the rows in
    equal-width buckets of each range and keeps only the buckets containing a target rank. Only bucket
    counts are shuffled, and two passes narrow a trillion uniformly distributed values down to thousands.
    If each group's `low`, `high` and `copies` are already known, supply them as `bounds_df` to save a pass.
    """
    value, low, high, copies, before = map(
        col, ("value", "low", "high", "copies", "before")
    )
    bounds_aggs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count(value).alias("copies"),
    )
    values_df = df.select(*group_cols, col(column).cast("double").alias("value"))
    if bounds_df is None:
        bounds_df = values_df.groupBy(*group_cols).agg(*bounds_aggs)
    initial_ranges_df = bounds_df.filter(copies > 0).select(
        *group_cols, low, high, copies
    )
    ranges_df = materialize(
        initial_ranges_df.withColumns({"before": lit(0).cast("long"), "total": copies})
    )

    # Each endpoint gets its own bucket, so a range shrinks even if its width is infinite.
    bucket = (
        when(copies <= sortable_rows, value)
        .when(value == low, -1)
        .when(value == high, -2)
        .otherwise(floor((value - low) / (high - low) * BUCKETS))
    )
    preceding_rows = (
        F.sum(copies).over(Window.partitionBy(*group_cols, "before").orderBy(low))
        - copies
    )
    target_ranks = map(_quantile_floor_rank, percents.values())
    has_target_rank = reduce(
        or_, ((before <= rank + 1) & (rank < before + copies) for rank in target_ranks)
    )
    while not (unresolved_df := ranges_df.filter(low < high)).isEmpty():
        refined_df = (
            values_df.join(broadcast_if_small(unresolved_df), list(group_cols))
            .filter(value.between(low, high))
            .groupBy(*group_cols, "before", "total", bucket.alias("bucket"))
            .agg(*bounds_aggs)
            .select(
                *group_cols,
                low,
                high,
                copies,
                (before + preceding_rows).alias("before"),
                "total",
            )
            .filter(has_target_rank)
        )
        ranges_df = materialize(ranges_df.filter(low == high).unionByName(refined_df))
    quantile_aggs = (
        quantile(percent).alias(name) for name, percent in percents.items()
    )
    return (
        ranges_df.withColumnRenamed("low", "value")
        .groupBy(*group_cols)
        .agg(*quantile_aggs)
    )


def _quantile_floor_rank(percent: int) -> Column:
    """Return the 0-based rank at or just below a quantile's position."""
    return floor((col("total") - 1) * percent / 100)
