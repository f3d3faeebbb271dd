"""Look up wait records by record id, hospital or province without a full scan of the fact table.

Id lookups use row-group Bloom filters. In a warehouse clustered by location, hospital and province lookups prune
files using the locator index and row groups using the sort order. Incremental loads maintain all three. They are
only optimizations: without them, a lookup returns the same result but scans more data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date

from waitmark.operators.key_filters import build_approx_key_filter
from waitmark.operators.skew import fits_broadcast, prefilter_by_batch_keys, skew_join
from waitmark.schema import HOSPITALS, TABLES, WAITS, Table
from waitmark.sources.merging import (
    FACTS,
    LOCATOR,
    LOCATOR_SCHEMA,
    Rewrite,
    draft_by_place,
)
from waitmark.sources.storage import (
    Transaction,
    Location,
    VersionedTable,
    build_if_absent,
    get_derived_path,
    materialize,
    read_table,
)


def lookup_wait_records(
    spark: SparkSession,
    warehouse: str,
    *,
    record_ids: Sequence[int] | None = None,
    hospital_id: int | None = None,
    province_code: str | None = None,
    queue: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return wait records by id, hospital or province, with hospital details and a `lookup` column naming the lookup.

    Only lookups with a supplied key are run. If no key is supplied, all three run with defaults: the ids received on
    the queue's latest day, the highest hospital id with wait records, and province `ON`. Unknown keys match no rows.

    A warehouse clustered by location is read directly. Otherwise a clustered copy is first written to `target`,
    unless the tables already exist there. The default target is reused until the warehouse changes.
    """
    if target is None and Location(spark, f"{warehouse}/{LOCATOR}").exists():
        target = warehouse
    elif target is None:
        target = get_derived_path(
            spark, "by_place", (f"{warehouse}/{table.name}.parquet" for table in TABLES)
        )
        build_if_absent(
            spark,
            target,
            lambda staging_path: arrange_by_place(
                spark, warehouse, target=staging_path
            ),
        )
    elif not Location(spark, f"{target}/{FACTS}").exists():
        arrange_by_place(spark, warehouse, target=target)
    hospitals = read_table(spark, target, HOSPITALS).select(
        "hospital_id", "hospital_name", "province_code"
    )

    def create_keys_df(key: str, values: Sequence[int]) -> DataFrame:
        return spark.createDataFrame(
            pa.table({key: pa.array([*values, None], pa.int64())})
        )

    ids_df = None if record_ids is None else create_keys_df("record_id", record_ids)
    if ids_df is None and hospital_id is None and province_code is None:
        arrivals = spark.read.schema("record_id bigint, received_at timestamp_ntz")
        arrivals = arrivals.parquet(queue or f"{warehouse}/wait_submissions.parquet")
        day = to_date("received_at")
        ids_df = arrivals.filter(day == lit(arrivals.agg(F.max(day)).first()[0]))
        (hospital_id,), province_code = (
            read_table(spark, target, WAITS).agg(F.max("hospital_id")).first(),
            "ON",
        )

    # Maps each lookup name to (wait records, candidate rows of the hospital dimension, join type).
    lookups = {}
    if ids_df is not None:
        records = lookup_waits_by_id(ids_df, target)
        dim_df = (
            hospitals
            if fits_broadcast(hospitals)
            else prefilter_by_batch_keys(hospitals, records, "hospital_id")
        )
        lookups["record"] = records, dim_df, "left"
    if hospital_id is not None:
        records = scan_waits_for_hospitals(
            create_keys_df("hospital_id", [hospital_id]), target
        )
        lookups["hospital"] = (
            records,
            materialize(hospitals.filter(col("hospital_id") == hospital_id)),
            "left",
        )
    if province_code is not None:
        province_hospitals = materialize(
            hospitals.filter(col("province_code") == province_code)
        )
        lookups["province"] = (
            scan_waits_for_hospitals(province_hospitals, target),
            province_hospitals,
            "inner",
        )
    results = (
        skew_join(records, dim_df, "hospital_id", how, salt="record_id").withColumn(
            "lookup", lit(lookup)
        )
        for lookup, (records, dim_df, how) in lookups.items()
    )
    return reduce(
        DataFrame.union,
        (df.select("lookup", *WAITS.columns, *hospitals.columns[1:]) for df in results),
    )


def arrange_by_place(spark: SparkSession, warehouse: str, *, target: str) -> DataFrame:
    """Write a warehouse with its wait facts clustered by location, and return the file count per province.

    The target may be the warehouse itself, which stays readable during the rewrite.
    """
    hospitals = read_table(spark, warehouse, HOSPITALS)
    is_in_place = Location(spark, warehouse).uri() == Location(spark, target).uri()

    def stage_table(table: Table) -> None:
        df = read_table(spark, warehouse, table).select(table.columns)
        if table is WAITS:
            draft_by_place(txn, Rewrite.whole(df), hospitals)
        elif not is_in_place:
            df.write.parquet(txn.draft(f"{table.name}.parquet"))

    existing_tables = [
        table
        for table in TABLES
        if Location(spark, f"{warehouse}/{table.name}.parquet").exists()
    ]
    with Transaction(spark, target) as txn, ThreadPoolExecutor(len(TABLES)) as pool:
        list(pool.map(stage_table, existing_tables))
    locator = spark.read.schema(LOCATOR_SCHEMA).parquet(f"{target}/{LOCATOR}")
    return (
        locator.join(hospitals, "hospital_id")
        .groupBy("province_code")
        .agg(count_distinct("file").alias("files"))
    )


def lookup_waits_by_id(ids_df: DataFrame, warehouse: str) -> DataFrame:
    """Return the stored wait records whose `record_id` appears in `ids_df`."""
    waits = read_table(ids_df.sparkSession, warehouse, WAITS)
    ids_df = materialize(ids_df.select("record_id").distinct())
    return waits.filter(build_approx_key_filter(ids_df, "record_id")).join(
        ids_df, "record_id", "left_semi"
    )


def scan_waits_for_hospitals(hospitals: DataFrame, warehouse: str) -> DataFrame:
    """Return all wait records of the given hospitals without a shuffle. Large key sets may yield false positives."""
    spark = hospitals.sparkSession
    facts, locator = (
        VersionedTable(spark, f"{warehouse}/{table}") for table in (FACTS, LOCATOR)
    )
    if not locator.folder.exists():
        return prefilter_by_batch_keys(
            read_table(spark, warehouse, WAITS), hospitals, "hospital_id"
        )

    # Only files indexed by the locator are pruned, so this is safe even if a commit has updated just one of the tables.
    key_filter = build_approx_key_filter(hospitals, "hospital_id")
    skipped = (
        locator.read(LOCATOR_SCHEMA)
        .filter(col("hospital_id").isNull() | key_filter)
        .groupBy("file")
        .agg(count("hospital_id").alias("wanted"))
        .filter(col("wanted") == 0)
    )
    return facts.read(
        WAITS.schema, facts.files().keys() - {row.file for row in skipped.collect()}
    ).filter(key_filter)
