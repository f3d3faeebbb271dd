"""Load landing files into tables, either with validation or as a fast unvalidated overwrite.

In the validated load, a row that fails a rule is *rejected* and written to `quarantine/<table>.parquet` with
its line number and the reason. A valid row that duplicates the key of an earlier loaded row is *skipped*. Existing
tables are replaced only after all new ones are written, so a failed or interrupted load leaves them unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from waitmark.functions.cells import BOOLEAN, INTEGER, NUMBER_PATTERN, is_missing
from waitmark.ingest.validation import validate_lines
from waitmark.operators.key_filters import bloom_filter_options
from waitmark.reporting.catalog import create_namespace, create_star_schema
from waitmark.schema import LOOKUP_TABLES, FINANCIALS, HOSPITALS, TABLES, WAITS, Table
from waitmark.sources.csv_files import find_landing_path, read_landing
from waitmark.sources.storage import (
    Transaction,
    Location,
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

log = logging.getLogger(__name__)

SHAPE_SCHEMA = "table_name string, status string, row_count bigint, column_count int, null_cells bigint"


class RejectedRowsError(Exception):
    """Raised when a strict load finds rows that fail validation."""


def load_star(
    spark: SparkSession,
    landing: str,
    *,
    namespace: str,
    target: str | None = None,
    strict: bool = False,
    analyze: bool = False,
) -> DataFrame:
    """Build the warehouse in a catalog namespace and report the rows read, rejected, skipped and loaded per table.

    Files are written to `target`, which defaults to the namespace's location. A `strict` load raises
    `RejectedRowsError` for the first table with a rejected row and leaves all tables unchanged. `analyze` computes
    statistics for the optimizer.
    """
    warehouse_path = create_namespace(spark, namespace, target)
    counts = load_tables(spark, landing, warehouse_path, TABLES, strict=strict)
    create_star_schema(spark, namespace, warehouse_path)

    reports = []
    for table, (rows_read, rows_rejected) in counts.items():
        if analyze:
            spark.sql(
                f"ANALYZE TABLE {namespace}.{table.name} COMPUTE STATISTICS FOR ALL COLUMNS"
            )
        reports.append(
            spark.table(f"{namespace}.{table.name}").select(
                lit(table.name).alias("table_name"),
                lit(rows_read).cast("long").alias("rows_read"),
                lit(rows_rejected).cast("long").alias("rows_rejected"),
                (rows_read - rows_rejected - count("*")).alias("rows_skipped"),
                count("*").alias("rows_loaded"),
            )
        )
    return reduce(DataFrame.union, reports)


def load_hospitals(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Load the hospitals, keeping the first valid row for each id, and return the stored table."""
    target = target or new_scratch_path(spark, "warehouse")
    load_tables(spark, landing, target, [HOSPITALS])
    return read_table(spark, target, HOSPITALS)


def load_wait_times(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Load the wait records that reference loadable rows in the dimension files, and return the stored table."""
    target = target or new_scratch_path(spark, "warehouse")
    load_tables(spark, landing, target, [WAITS])
    return read_table(spark, target, WAITS)


def load_financials(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Load the financial records that reference loadable hospitals and periods, and return the stored table."""
    target = target or new_scratch_path(spark, "warehouse")
    load_tables(spark, landing, target, [FINANCIALS])
    return read_table(spark, target, FINANCIALS)


def load_tables(
    spark: SparkSession,
    landing: str,
    target: str,
    tables: Sequence[Table],
    *,
    stored: Sequence[Table] = (),
    strict: bool = False,
) -> dict[Table, tuple[int, int]]:
    """Overwrite only the given tables and their quarantines, and return each table's read and rejected row counts.

    Foreign keys to the `stored` dimensions are checked against the existing tables in the target. All other
    foreign keys are checked against the landing files, whether or not those dimensions are being overwritten.
    """
    referenced_tables = {parent for table in tables for parent in table.parents}

    def load_table(table: Table) -> DataFrame:
        if table in stored:
            return read_table(spark, target, table)
        raw_df = read_landing(spark, landing, table, strict=strict)
        observation = Observation()
        parent_dfs = {parent: load_futures[parent].result() for parent in table.parents}
        metrics = count("*").alias("read"), count("reason").alias("rejected")
        validated_df = materialize(
            validate_lines(raw_df, table, parent_dfs).observe(observation, *metrics)
        )
        deduped_df = deduplicate_on_keys(
            validated_df.filter(col("reason").isNull()), table
        )
        if table not in tables:
            return materialize(deduped_df.select(table.id))

        rows_read, rows_rejected = counts[table] = (
            observation.get["read"],
            observation.get["rejected"],
        )
        log.info(
            "%d of %d rows of %s go to %s/quarantine",
            rows_rejected,
            rows_read,
            table.name,
            target,
        )
        rejected_df = validated_df.filter(col("reason").isNotNull()).select(
            "line_no", "reason", "cells.*"
        )
        quarantine_path = f"{target}/quarantine/{table.name}.parquet"
        quarantine_futures.append(
            pool.submit(rejected_df.write.parquet, quarantine_path, mode="overwrite")
        )
        if strict and rows_rejected:
            raise RejectedRowsError(
                f"{table.name} has {rows_rejected} bad rows; see {target}/quarantine"
            )
        staging_path = txn.draft(f"{table.name}.parquet")
        deduped_df.write.options(
            **bloom_filter_options(table.id) if table is WAITS else {}
        ).parquet(staging_path)
        return spark.read.schema(table.schema).parquet(staging_path)

    # Read all files concurrently. Each fact table then blocks until its dimensions are loaded.
    load_futures = {}
    counts = {}
    quarantine_futures = []
    with Transaction(spark, target) as txn, scratch_scope(), ThreadPoolExecutor(
        2 * len(TABLES)
    ) as pool:
        for table in (
            table for table in TABLES if table in tables or table in referenced_tables
        ):
            load_futures[table] = pool.submit(copy_context().run, load_table, table)
        for load_future in load_futures.values():
            load_future.result()
        for quarantine_future in quarantine_futures:
            quarantine_future.result()
        return {table: counts[table] for table in tables}


def deduplicate_on_keys(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows as if inserting them in `line_no` order and skipping any with a key conflict.

    This uses an aggregation, so each task shuffles one candidate per key regardless of how often the key repeats.
    """
    row = struct("line_no", *table.columns)
    first_rows_df = df.groupBy(*table.primary_key, *table.unique).agg(
        min_by(row, "line_no").alias("row")
    )
    if table not in LOOKUP_TABLES:
        return first_rows_df.select("row.*").drop("line_no")

    # Lookup tables have a second unique key, and a row skipped on one key must not block a later row on the other.
    # That is inherently sequential, but these tables have only a few dozen rows at any scale.
    def append_if_unique(acc: Column, candidate: Column) -> Column:
        has_conflict = reduce(
            or_,
            (
                array_contains(acc[column], candidate[column])
                for (column,) in table.keys
            ),
        )
        return when(has_conflict, acc).otherwise(array_append(acc, candidate))

    candidates_df = first_rows_df.agg(
        sort_array(collect_list("row")).alias("candidates")
    )
    unique_rows = aggregate("candidates", F.slice("candidates", 1, 0), append_if_unique)
    return candidates_df.select(inline(unique_rows)).drop("line_no")


def csv_scan_inferred(spark: SparkSession, landing: str) -> DataFrame:
    """Report each landing column's inferred type and register each file as the temp view `<landing name>_typed`."""

    def scan_table(table: Table) -> DataFrame:
        typed_df, report_df = infer_types(
            read_landing(spark, landing, table, own_columns=True)
        )
        typed_df.createOrReplaceTempView(f"{table.landing_name}_typed")
        return report_df.select(lit(table.landing_name).alias("table_name"), "*")

    with ThreadPoolExecutor(len(TABLES)) as pool:
        return reduce(DataFrame.union, pool.map(scan_table, TABLES))


def replace_tables(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite each table's data and schema from its landing file, without validation, and report its shape.

    A table with no landing file is left unchanged and reported as skipped.
    """
    target = target or new_scratch_path(spark, "unchecked")
    landed_tables = [
        table for table in TABLES if find_landing_path(spark, landing, table)
    ]

    def overwrite_table(table: Table) -> None:
        with scratch_scope():
            typed_df, _ = infer_types(
                read_landing(spark, landing, table, own_columns=True)
            )
            typed_df.write.parquet(txn.draft(f"{table.name}.parquet"))

    with Transaction(spark, target) as txn, ThreadPoolExecutor(len(TABLES)) as pool:
        list(pool.map(overwrite_table, landed_tables))

    reports = []
    for table in (
        table
        for table in TABLES
        if Location(spark, f"{target}/{table.name}.parquet").holds_data()
    ):
        stored_df = spark.read.parquet(f"{target}/{table.name}.parquet")
        positional_names = [f"column_{i}" for i in range(len(stored_df.columns))]
        reports.append(
            stored_df.toDF(*positional_names).select(
                lit(table.name).alias("table_name"),
                lit("replaced" if table in landed_tables else "skipped").alias(
                    "status"
                ),
                count("*").alias("row_count"),
                lit(len(positional_names)).alias("column_count"),
                sum(count_if(isnull(column)) for column in positional_names).alias(
                    "null_cells"
                ),
            )
        )
    return (
        reduce(DataFrame.union, reports)
        if reports
        else spark.createDataFrame([], SHAPE_SCHEMA)
    )


def infer_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast each string column to the narrowest type that fits all of its non-missing values.

    Returns the typed DataFrame and a report with each column's inferred type and supporting counts. Only missing
    values become null. Spark's built-in inference would read `1e3` as a number and `NA` as a string.
    """
    names = df.columns
    # Headers can contain any character, so use positional column names until the final select.
    df = df.toDF(*(f"column_{i}" for i in range(len(names))))
    non_missing = {
        name: when(~is_missing(df[i]), df[i]) for i, name in enumerate(names)
    }

    def profile_column(name: str, cell: Column) -> Column:
        filled_count = count(non_missing[name])
        numeric_count = count_if(cell.rlike(NUMBER_PATTERN))
        inferred_type = (
            when(filled_count == 0, "empty")
            .when(filled_count == count_if(cell.rlike(BOOLEAN)), "boolean")
            .when(
                filled_count == count(when(cell.rlike(INTEGER), cell.try_cast("long"))),
                "bigint",
            )
            .when(filled_count == numeric_count, "double")
            .otherwise("string")
        )
        counts = filled_count.alias("filled_cells"), numeric_count.alias("number_cells")
        return struct(
            lit(name).alias("column_name"),
            inferred_type.alias("inferred_type"),
            *counts,
        )

    profiles = array(*(profile_column(name, df[i]) for i, name in enumerate(names)))
    report_df = materialize(df.agg(profiles.alias("columns")).select(inline("columns")))
    types = {
        row.column_name: row.inferred_type.replace("empty", "string")
        for row in report_df.collect()
    }
    return (
        df.select(*(non_missing[name].cast(types[name]).alias(name) for name in names)),
        report_df,
    )
