"""Partitioned and clustered copies of the tables, laid out for data skipping on selective reads.

Parquet has no indexes, so these layouts rely on partition pruning and on sorting, which gives each row group
a narrow min/max range. Every sort key ends in a unique column, so even the rows of a heavily skewed hospital
are split into evenly sized files.

A linear sort clusters only its leading column. The optional Z-order clusters several at once, each less tightly.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    xxhash64,
)

from waitmark.operators.key_filters import GROUP_ROWS, bloom_filter_options
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.operators.z_order import with_z_value
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, TABLES, WAITS, Table
from waitmark.sources.storage import Transaction, new_scratch_path, read_table

# Sort order within each partition of a partitioned table.
SORT_KEYS = {
    WAITS: ("hospital_id", "procedure_id", "record_id"),
    FINANCIALS: ("hospital_id",),
    HOSPITALS: ("hospital_type", "hospital_id"),
}

# Default Z-order columns for the wait times fact table.
Z_ORDER_KEYS = ("hospital_id", "procedure_id")


def write_clustered(
    spark: SparkSession,
    warehouse: str,
    *,
    target: str | None = None,
    z_order: bool = False,
    z_keys: Sequence[str] = Z_ORDER_KEYS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Write the facts partitioned by period and the hospitals by province, and return per-partition statistics.

    The two lookup tables are copied too, so the target is a self-contained warehouse. It may be the source warehouse
    itself. A partition value cannot be empty, so other jobs read an empty province code in the target as null.

    Within a period, wait records are sorted by hospital and procedure, which does not help a filter on procedure. With
    `z_order`, a filter on any of the `z_keys` skips most row groups; the keys may include measures, for range filters
    on wait times or compliance. `group_rows` sets the number of rows per row group.
    """
    target = target or new_scratch_path(spark, "clustered")

    def rewrite_table(table: Table) -> None:
        df = read_table(spark, warehouse, table)
        if table.divided_by:
            sort_cols = [table.divided_by, *SORT_KEYS[table]]
            if z_order and table is WAITS:
                df = with_z_value(df, z_keys)
                sort_cols.insert(1, "z_value")
            df = (
                df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .drop("z_value")
            )
        bloom_options = bloom_filter_options(table.id) if table is WAITS else {}
        writer = df.write.options(**bloom_options).option(
            "parquet.block.row.count.limit", group_rows
        )
        writer.parquet(txn.draft(f"{table.name}.parquet"), partitionBy=table.divided_by)

    def summarize_partitions(table: Table) -> DataFrame:
        partition_value = coalesce(col(table.divided_by).cast("string"), lit(""))
        return (
            read_table(spark, target, table)
            .groupBy(
                lit(table.name).alias("table_name"), partition_value.alias("division")
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct("hospital_id").alias("hospital_count"),
                F.min("hospital_id").alias("min_hospital_id"),
                F.max("hospital_id").alias("max_hospital_id"),
            )
        )

    with Transaction(spark, target) as txn, ThreadPoolExecutor(len(TABLES)) as pool:
        list(pool.map(rewrite_table, TABLES))
    return reduce(DataFrame.union, map(summarize_partitions, SORT_KEYS))


def compare_layouts(
    spark: SparkSession,
    warehouse: str,
    *,
    target: str | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Write the clustered warehouse in `sorted` and `z_order` layouts and compare data skipping for single-key lookups.

    `groups_read_pct` is the percentage of the wait table's row groups that contain a given key value, averaged over
    all values. Parquet skips the others using min/max statistics and dictionaries. By default, a small table gets
    smaller row groups so that it has a few hundred of them.
    """
    target = target or new_scratch_path(spark, "layouts")
    row_count = read_table(spark, warehouse, WAITS).count()
    group_rows = group_rows or min(max(row_count // 512, 64), GROUP_ROWS)

    def measure_layout(layout: str) -> DataFrame:
        layout_path = f"{target}/{layout}"
        write_clustered(
            spark,
            warehouse,
            target=layout_path,
            z_order=layout == "z_order",
            group_rows=group_rows,
        )
        waits = read_table(spark, layout_path, WAITS)
        # Hash the path to save memory: a task holds one entry per value per row group, and the path would dominate it.
        file_hash = xxhash64("_metadata.file_path")
        row_group = floor(col("_metadata.row_index") / group_rows)

        def measure_groups_read(key: str) -> DataFrame:
            cardinality = waits.agg(count_distinct(key)).scalar()
            return (
                waits.select(file_hash.alias("file"), row_group.alias("group"), key)
                .distinct()
                .groupBy("file", "group")
                .count()
                .groupBy(lit(layout).alias("layout"), lit(key).alias("read_by"))
                .agg(count("*").alias("row_groups"), F.sum("count").alias("held"))
                .withColumn(
                    "groups_read_pct",
                    F.round(100 * col("held") / col("row_groups") / cardinality, 1),
                )
                .drop("held")
            )

        return reduce(DataFrame.union, map(measure_groups_read, Z_ORDER_KEYS))

    return measure_layout("sorted").union(measure_layout("z_order"))


def make_plain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert each modified table to a plain directory of its current files, and return each one's file count.

    Stop all readers first. Run this before moving or copying the warehouse, or using it with anything other than
    Spark and these jobs. Superseded files are moved to `_retired`.
    """
    with Transaction(spark, warehouse) as txn:
        for table in (tables := txn.listed_tables()):
            txn.make_plain(table)
    file_counts = [
        (table.removesuffix(".parquet"), len(txn.table(table).files()))
        for table in tables
    ]
    return spark.createDataFrame(file_counts, "table_name string, file_count int")


def covid_subset(
    spark: SparkSession, warehouse: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the records for the pandemic years, sorted by wait time for range queries."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    path = f"{target or new_scratch_path(spark, 'extract')}/covid_subset.parquet"
    (
        waits.join(
            broadcast_if_small(periods.filter(col("is_covid_period"))),
            "period_id",
            "left_semi",
        )
        .select(WAITS.columns)
        .repartitionByRange("p90_wait_days", "record_id")
        .sortWithinPartitions("p90_wait_days", "record_id")
        .write.parquet(path, mode="overwrite")
    )
    return spark.read.schema(WAITS.schema).parquet(path)


def rural_subset(
    spark: SparkSession, warehouse: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the records for hospitals in rural settings, sorted by hospital and then wait time."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    rural_hospitals = hospitals.filter(col("urban_rural") == "Rural").select(
        "hospital_id"
    )
    path = f"{target or new_scratch_path(spark, 'extract')}/rural_subset.parquet"
    (
        skew_join(waits, rural_hospitals, "hospital_id", "left_semi", salt="record_id")
        .select(WAITS.columns)
        .repartitionByRange("hospital_id", "p90_wait_days", "record_id")
        .sortWithinPartitions("hospital_id", "p90_wait_days", "record_id")
        .write.parquet(path, mode="overwrite")
    )
    return spark.read.schema(WAITS.schema).parquet(path)
