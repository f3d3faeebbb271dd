"""Data profiling for files and tables: shapes, null counts, duplicate keys, value ranges and storage sizes.

Metrics for all columns of a table are computed in a single scan, as an array with one struct per column that is
then exploded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    stddev,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from waitmark.functions.cells import is_missing
from waitmark.functions.measures import rounded_quotient
from waitmark.operators.order_statistics import (
    exact_quantiles,
    quantile,
    rank_histogram,
)
from waitmark.schema import HOSPITALS, TABLES, WAITS, Table
from waitmark.sources.csv_files import read_landing
from waitmark.sources.storage import (
    VersionedTable,
    materialize,
    new_scratch_path,
    read_table,
)

# The large tables with their own id column, which are profiled in more detail.
MAIN_TABLES = (WAITS, HOSPITALS)

QUARTILES = {"q1_value": 25, "median_value": 50, "q3_value": 75}

# Use a histogram for columns whose type and range bound their cardinality to at most this value.
HISTOGRAM_VALUES = 200_000

SKETCH_BITS = 14
SKETCH_SHARDS = 512

# Size units in powers of 1024. A size uses the smallest unit that keeps its value below the threshold.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240


def profile_landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Return missing and populated value counts for each landing column, with its file's row and column counts.

    For the record and hospital ids, `repeated_ids` counts duplicate rows, comparing the ids as raw strings.
    """

    def profile_table(table: Table) -> DataFrame:
        raw_df = read_landing(spark, landing, table, own_columns=True)
        column_names = raw_df.columns
        row_count = count("*")
        column_stats = []
        # Headers can contain any character, so reference columns by position.
        raw_df = raw_df.toDF(*(f"column_{i}" for i in range(len(column_names))))
        for i, name in enumerate(column_names):
            missing = is_missing(raw_df[i])
            duplicate_count = lit(None).cast("long")
            if table in MAIN_TABLES and name == table.id:
                duplicate_count = row_count - count_distinct(
                    when(missing, "").otherwise(raw_df[i])
                )
            column_stats.append(
                struct(
                    lit(table.landing_name).alias("table_name"),
                    lit(name).alias("column_name"),
                    lit(i + 1).alias("position"),
                    row_count.alias("row_count"),
                    lit(len(column_names)).alias("column_count"),
                    count_if(missing).alias("missing_count"),
                    (row_count - count_if(missing)).alias("filled_count"),
                    duplicate_count.alias("repeated_ids"),
                )
            )
        return raw_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    with ThreadPoolExecutor(len(TABLES)) as pool:
        return reduce(DataFrame.union, pool.map(profile_table, TABLES))


def table_shapes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the row and column counts of each table as stored."""
    shape_dfs = []
    for table in TABLES:
        df = VersionedTable(spark, f"{warehouse}/{table.name}.parquet").read()
        shape_dfs.append(df.select(lit(table.name), count("*"), lit(len(df.columns))))
    return reduce(DataFrame.union, shape_dfs).toDF(
        "table_name", "row_count", "column_count"
    )


def column_info(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the position, stored data type and non-null count of every column in every table."""
    return _count_non_null_values(spark, warehouse, TABLES).drop("null_count")


def null_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the null count of each column in the wait times and hospitals tables."""
    return _count_non_null_values(spark, warehouse, MAIN_TABLES).select(
        "table_name", "column_name", "null_count"
    )


def _count_non_null_values(
    spark: SparkSession, warehouse: str, tables: Sequence[Table]
) -> DataFrame:
    count_dfs = []
    for table in tables:
        df = VersionedTable(spark, f"{warehouse}/{table.name}.parquet").read()
        column_stats = []
        for position, (name, data_type) in enumerate(df.dtypes, 1):
            # Tables written via pandas represent missing numbers as NaN, which Spark counts as non-null.
            non_null_count = count(
                when(~isnan(name), col(name))
                if data_type in ("double", "float")
                else name
            )
            column_stats.append(
                struct(
                    lit(table.name).alias("table_name"),
                    lit(name).alias("column_name"),
                    lit(position).alias("position"),
                    lit(data_type).alias("data_type"),
                    non_null_count.alias("non_null_count"),
                    (count("*") - non_null_count).alias("null_count"),
                )
            )
        count_dfs.append(
            df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
        )
    return reduce(DataFrame.union, count_dfs)


def duplicate_key_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count duplicate rows by record id and by hospital id, excluding first occurrences. Null ids count as one key."""
    count_dfs = (
        read_table(spark, warehouse, table)
        .groupBy(table.id)
        .count()
        .select(lit(table.name), lit(table.id), zeroifnull(F.sum(col("count") - 1)))
        for table in MAIN_TABLES
    )
    return reduce(DataFrame.union, count_dfs).toDF(
        "table_name", "key_name", "duplicate_rows"
    )


def numeric_summary(
    spark: SparkSession, warehouse: str, *, table: str = WAITS.name
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column, ignoring NaN."""
    stored_df = VersionedTable(spark, f"{warehouse}/{table}.parquet").read()
    numeric_types = {
        field.name: field.dataType
        for field in stored_df.schema
        if isinstance(field.dataType, NumericType)
    }
    float_cols = [
        name for name, data_type in stored_df.dtypes if data_type in ("double", "float")
    ]
    df = stored_df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    )
    double_exprs = {name: col(name).cast("double") for name in numeric_types}

    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(value).alias("copies"),
            avg(value).alias("mean_value"),
            stddev(value).alias("std_value"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        for name, value in double_exprs.items()
    )
    stats_df = materialize(
        df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    )

    # Low-cardinality columns use a single-pass histogram. The rest need several passes to narrow down each quartile.
    scaled_ranges = {
        row.column_name: (row.high - row.low)
        * 10 ** getattr(numeric_types[row.column_name], "scale", 0)
        for row in stats_df.fillna(0).collect()
    }
    histogram_cols = [
        name
        for name in numeric_types
        if name not in float_cols and scaled_ranges[name] <= HISTOGRAM_VALUES
    ]
    multi_pass_cols = [name for name in numeric_types if name not in histogram_cols]
    quartile_dfs = []
    if histogram_cols:
        count_dfs = (
            df.groupBy(name).count().select(lit(name), double_exprs[name], "count")
            for name in histogram_cols
        )
        histograms = rank_histogram(
            reduce(DataFrame.union, count_dfs).toDF("column_name", "value", "copies"),
            ["column_name"],
        )
        quartile_aggs = (
            quantile(percent).alias(name) for name, percent in QUARTILES.items()
        )
        quartile_dfs.append(histograms.groupBy("column_name").agg(*quartile_aggs))
    if multi_pass_cols:
        unpivoted_df = df.withColumns(double_exprs).unpivot(
            [], multi_pass_cols, "column_name", "value"
        )
        bounds_df = stats_df.where(col("column_name").isin(multi_pass_cols))
        quartile_dfs.append(
            exact_quantiles(
                unpivoted_df, ["column_name"], "value", QUARTILES, bounds_df
            )
        )
    return (
        stats_df.join(reduce(DataFrame.union, quartile_dfs), "column_name", "left")
        .withColumnsRenamed(
            {"copies": "value_count", "low": "min_value", "high": "max_value"}
        )
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def column_statistics(
    spark: SparkSession, warehouse: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the null fraction, min, max and approximate distinct count of each main table column.

    Distinct counts use HyperLogLog sketches with a standard error below 1%. Per-task sketches are merged by
    shard first, because there can be too many for a single task to merge.
    """
    stats_dfs = []
    for table in MAIN_TABLES:
        shard_aggs = [count("*").alias("size")]
        column_stats = []
        for name in table.columns:
            shard_aggs += [
                count_if(isnull(name)).alias(f"{name}_nulls"),
                hll_sketch_agg(
                    when(isnotnull(name), xxhash64(name)), SKETCH_BITS
                ).alias(f"{name}_sketch"),
                F.min(name).alias(f"{name}_low"),
                F.max(name).alias(f"{name}_high"),
            ]
            column_stats.append(
                struct(
                    lit(table.name).alias("table_name"),
                    lit(name).alias("column_name"),
                    zeroifnull(F.sum("size")).alias("row_count"),
                    zeroifnull(F.sum(f"{name}_nulls")).alias("null_count"),
                    (F.sum(f"{name}_nulls") / F.sum("size")).alias("null_share"),
                    hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                        "distinct_estimate"
                    ),
                    F.min(f"{name}_low").cast("string").alias("min_value"),
                    F.max(f"{name}_high").cast("string").alias("max_value"),
                )
            )
        df = read_table(spark, warehouse, table)
        shard_stats_df = df.groupBy(spark_partition_id() % SKETCH_SHARDS).agg(
            *shard_aggs
        )
        stats_dfs.append(
            shard_stats_df.agg(array(*column_stats).alias("columns")).select(
                inline("columns")
            )
        )

    path = (
        f"{target or new_scratch_path(spark, 'statistics')}/column_statistics.parquet"
    )
    reduce(DataFrame.union, stats_dfs).write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


def table_storage_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the row count, data file count and size in bytes of each warehouse table, ranked largest first."""
    size_dfs = []
    for table in TABLES:
        files = (
            VersionedTable(spark, f"{warehouse}/{table.name}.parquet").files().values()
        )
        file_metrics = (
            lit(metric).cast("long")
            for metric in (len(files), sum(file.size for file in files))
        )
        size_dfs.append(
            read_table(spark, warehouse, table).select(
                lit(table.name), count("*"), *file_metrics
            )
        )

    return (
        reduce(DataFrame.union, size_dfs)
        .toDF("table_name", "row_count", "file_count", "total_bytes")
        .withColumn("size_label", size_label(col("total_bytes")))
        .withColumn(
            "size_rank",
            row_number().over(Window.orderBy(desc("total_bytes"), "table_name")),
        )
    )


def size_label(size_bytes: Column) -> Column:
    """Format a byte count as a human-readable string, such as `5210 kB`."""
    labels = []
    for exponent, unit in enumerate(SIZE_UNITS):
        amount = rounded_quotient(size_bytes, lit(1024**exponent))
        labels.append(
            when(
                (amount < SIZE_UNIT_THRESHOLD) | (unit == SIZE_UNITS[-1]),
                concat_ws(" ", amount, lit(unit)),
            )
        )
    return coalesce(*labels)
