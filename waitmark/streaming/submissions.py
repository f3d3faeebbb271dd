"""Streaming jobs over the submission queue: continuous ingestion, live KPIs and daily intake monitoring.

Late submissions must never be dropped, so there is no watermark that would let Spark evict state. Each job
keeps its state in sorted Parquet tables instead, and a micro-batch reads only the key ranges it needs. State
and results are committed in the same transaction, so a micro-batch replayed after a restart finds its rows
already written and is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from waitmark.functions.measures import (
    TOTAL_COLUMNS,
    avg_compliance,
    avg_wait,
    rollup_total_aggs,
    wait_total_aggs,
)
from waitmark.ingest.submissions import (
    APPLIED_SCHEMA,
    PROVINCE_YEAR,
    SUBMISSION_SCHEMA,
    arrival_order,
    draft_records,
    prepare_target,
    version_order,
)
from waitmark.ingest.validation import validate_submissions
from waitmark.operators.skew import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    skew_join,
)
from waitmark.schema import HOSPITALS, PERIODS, WAITS
from waitmark.sources.merging import merge_into
from waitmark.sources.storage import (
    Transaction,
    Location,
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

MICRO_BATCH_BYTES = 4 * 1024**3

LEDGER_SCHEMA = "submission_id bigint, record_id bigint, outcome string"
VERSION_SCHEMA = f"{SUBMISSION_SCHEMA}, province_code string, fiscal_year int"
TOTALS_SCHEMA = f"province_code string, fiscal_year int, {', '.join(f'{total} bigint' for total in TOTAL_COLUMNS)}"
DEDUP_STATE_SCHEMA = "received_day int, submission_id bigint"
INTAKE_SCHEMA = "day int, province_code string, submissions bigint, patients bigint, late_submissions bigint"

LATE_AFTER_HOURS = 24
UNKNOWN_PROVINCE = "unknown"


def stream_load_submissions(
    spark: SparkSession,
    warehouse: str,
    *,
    queue: str | None = None,
    target: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream the queue into the wait facts of `target`, resuming from its checkpoint, and return the ledger.

    A new target is initialized as a copy of the warehouse. The ledger records each submission's outcome: rejected,
    already_stored, loaded or duplicate. For each record, the earliest received submission is loaded. If it arrives
    out of order, it replaces the previously loaded submission, which is reclassified as a duplicate.
    """
    target = target or new_scratch_path(spark, "warehouse")
    prepare_target(spark, warehouse, target)

    def load_batch(batch: DataFrame, txn: Transaction) -> None:
        waits = read_table(spark, target, WAITS)
        applied = spark.read.schema(APPLIED_SCHEMA).parquet(
            f"{target}/applied_submissions.parquet"
        )
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(
            f"{target}/submission_ledger.parquet"
        )

        batch = materialize(batch.distinct())
        unprocessed = batch.join(
            prefilter_by_batch_keys(ledger, batch, "submission_id"),
            "submission_id",
            "left_anti",
        )
        validated = materialize(validate_submissions(unprocessed, target))
        valid = validated.filter(col("reason").isNull())
        invalid = validated.filter(col("reason").isNotNull())

        # Upsert each record's earliest submission in the batch if the record is new or was loaded from a later one.
        existing = prefilter_by_batch_keys(waits, valid, "record_id").select(
            "record_id", lit(True).alias("stored")
        )
        loaded = prefilter_by_batch_keys(applied, valid, "record_id").filter(
            col("original").isNull()
        )
        candidates = materialize(
            valid.groupBy("record_id")
            .agg(min_by(struct(*batch.columns), arrival_order()).alias("earliest"))
            .select("earliest.*")
            .join(existing, "record_id", "left")
            .join(
                loaded.select("record_id", arrival_order().alias("holder")),
                "record_id",
                "left",
            )
            .withColumn(
                "wins", col("stored").isNull() | (arrival_order() <= col("holder"))
            )
        )
        upserts = candidates.filter(col("wins"))
        updates = upserts.filter(col("stored"))

        results = candidates.select(
            "record_id",
            "stored",
            "holder",
            "wins",
            col("submission_id").alias("earliest"),
        )
        outcome = (
            when(col("reason").isNotNull(), "rejected")
            .when(col("stored") & col("holder").isNull(), "already_stored")
            .when(col("wins") & (col("submission_id") == col("earliest")), "loaded")
            .otherwise("duplicate")
        )
        superseded = updates.select(
            "holder.submission_id", "record_id", lit("duplicate").alias("outcome")
        )
        ledger_entries = materialize(
            skew_join(validated, results, "record_id", "left", salt="submission_id")
            .select("submission_id", "record_id", outcome.alias("outcome"))
            .union(superseded.join(upserts, "submission_id", "left_anti"))
        )
        draft_records(txn, upserts, replacing=updates)
        merge_into(
            txn,
            "submission_ledger.parquet",
            ledger_entries,
            "submission_id",
            replacing=superseded,
        )
        merge_into(
            txn,
            "quarantine/wait_submissions.parquet",
            invalid,
            "submission_id",
            replacing=invalid,
        )

    queue = queue or f"{warehouse}/wait_submissions.parquet"
    run_queue_stream(
        spark, queue, target, ["submission_ledger"], load_batch, every, batch_bytes
    )
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        f"{target}/submission_ledger.parquet"
    )


def stream_province_year_kpis(
    spark: SparkSession,
    warehouse: str,
    *,
    queue: str | None = None,
    target: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Incrementally maintain and return KPIs by province and year over the latest version of each submitted record.

    Each micro-batch adds its new versions to the totals and retracts the versions they supersede. Accepted versions
    are stored with their grouping keys, so a correction can move a record to another group.
    """
    target = target or new_scratch_path(spark, "indicators")

    def update_totals(batch: DataFrame, txn: Transaction) -> None:
        hospitals = read_table(spark, warehouse, HOSPITALS)
        periods = read_table(spark, warehouse, PERIODS)
        versions = spark.read.schema(VERSION_SCHEMA).parquet(
            f"{target}/counted_versions.parquet"
        )
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{target}/live_totals.parquet"
        )

        valid = materialize(
            validate_submissions(batch, warehouse).filter(col("reason").isNull())
        )
        current_versions = (
            prefilter_by_batch_keys(versions, valid, "record_id")
            .groupBy("record_id")
            .agg(
                F.max(version_order()).alias("held_version"),
                max_by(struct(*versions.columns), version_order()).alias("replaced"),
            )
        )
        new_versions = materialize(
            valid.groupBy("record_id")
            .agg(max_by(struct(*batch.columns), version_order()).alias("latest"))
            .select("latest.*")
            .join(current_versions, "record_id", "left")
            .filter(
                col("held_version").isNull() | (version_order() > col("held_version"))
            )
        )
        accepted = materialize(
            skew_join(
                new_versions,
                hospitals.select("hospital_id", "province_code"),
                "hospital_id",
                salt="record_id",
            )
            .join(broadcast_if_small(periods), "period_id")
            .select(versions.columns)
        )
        merge_into(txn, "counted_versions.parquet", accepted, "record_id")

        superseded = new_versions.filter(col("replaced").isNotNull()).select(
            "replaced.*"
        )
        retractions = superseded.groupBy(*PROVINCE_YEAR).agg(*wait_total_aggs())
        (
            totals.union(accepted.groupBy(*PROVINCE_YEAR).agg(*wait_total_aggs()))
            .union(
                retractions.withColumns(
                    {column: -col(column) for column in TOTAL_COLUMNS}
                )
            )
            .groupBy(*PROVINCE_YEAR)
            .agg(*rollup_total_aggs())
            .filter(col("records") > 0)
            .write.parquet(txn.draft("live_totals.parquet"))
        )

    queue = queue or f"{warehouse}/wait_submissions.parquet"
    run_queue_stream(
        spark,
        queue,
        target,
        ["live_totals", "counted_versions"],
        update_totals,
        every,
        batch_bytes,
    )
    latest_totals = spark.read.schema(TOTALS_SCHEMA).parquet(
        f"{target}/live_totals.parquet"
    )
    return latest_totals.select(
        *PROVINCE_YEAR,
        col("records").alias("record_count"),
        col("patients").alias("total_patients"),
        when(col("p90_count") > 0, avg_wait()).alias("avg_p90_wait"),
        when(col("pct_count") > 0, avg_compliance()).alias("avg_benchmark_pct"),
    )


def stream_daily_intake(
    spark: SparkSession,
    warehouse: str,
    *,
    queue: str | None = None,
    target: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Maintain and return counts of submissions, patients and late arrivals by submission date and province.

    Submissions are not validated. A redelivery keeps its original `received_at`, so the deduplication state is
    keyed by received date and each micro-batch reads only the dates it contains.
    """
    target = target or new_scratch_path(spark, "intake")
    count_columns = ["submissions", "patients", "late_submissions"]

    def update_intake(batch: DataFrame, txn: Transaction) -> None:
        hospitals = read_table(spark, warehouse, HOSPITALS)
        seen = spark.read.schema(DEDUP_STATE_SCHEMA).parquet(
            f"{target}/seen_submissions.parquet"
        )
        intake = spark.read.schema(INTAKE_SCHEMA).parquet(
            f"{target}/daily_intake.parquet"
        )

        submitted_at = col("submitted_at")
        received_at = col("received_at")
        deduped = materialize(
            batch.select(
                unix_date(received_at.cast("date")).alias("received_day"),
                "submission_id",
                unix_date(coalesce(submitted_at, received_at).cast("date")).alias(
                    "day"
                ),
                "hospital_id",
                greatest("patient_count", lit(0)).alias("patients"),
                (
                    received_at
                    > submitted_at + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
                ).alias("is_late"),
            ).distinct()
        )
        unseen = materialize(
            deduped.join(
                prefilter_by_batch_keys(seen, deduped, "received_day"),
                seen.columns,
                "left_anti",
            )
        )
        merge_into(
            txn, "seen_submissions.parquet", unseen.select(seen.columns), "received_day"
        )

        updated_counts = materialize(
            unseen.groupBy("day", "hospital_id")
            .agg(count("*"), F.sum("patients"), count_if("is_late"))
            .toDF("day", "hospital_id", *count_columns)
            .join(hospitals, "hospital_id", "left")
            .fillna({"province_code": UNKNOWN_PROVINCE})
            .select(intake.columns)
            .union(intake.join(unseen.select("day").distinct(), "day", "left_semi"))
            .groupBy("day", "province_code")
            .agg(*(F.sum(column).alias(column) for column in count_columns))
            .withColumn("submitted_day", date_from_unix_date("day"))
        )
        merge_into(
            txn, "daily_intake.parquet", updated_counts, "day", replacing=updated_counts
        )

    queue = queue or f"{warehouse}/wait_submissions.parquet"
    run_queue_stream(
        spark,
        queue,
        target,
        ["daily_intake", "seen_submissions"],
        update_intake,
        every,
        batch_bytes,
    )
    daily_counts = spark.read.schema(f"{INTAKE_SCHEMA}, submitted_day date").parquet(
        f"{target}/daily_intake.parquet"
    )
    return daily_counts.select("submitted_day", "province_code", *count_columns)


def run_queue_stream(
    spark: SparkSession,
    queue: str,
    target: str,
    tables: list[str],
    stage_batch: Callable[[DataFrame, Transaction], None],
    every: str | None,
    batch_bytes: int,
) -> None:
    """Stream a queue's Parquet files into the target's `tables`, with one transaction per micro-batch.

    Returns once all available data is processed. If `every` is a trigger interval ("1 minute"), runs until stopped.
    The checkpoint is named after the first table, so different jobs can share a target if they run one at a time.
    """
    with Transaction(spark, target) as init_txn:
        for table in tables:
            init_txn.provide(f"{table}.parquet")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with Transaction(spark, target) as txn, scratch_scope():
            stage_batch(batch, txn)

    if Location(spark, queue).is_file():
        # The file stream source accepts a single file only when its path is a glob pattern.
        parent_dir, separator, file_name = queue.rpartition("/")
        queue = f"{parent_dir}{separator}{{{file_name}}}"
    query = (
        spark.readStream.schema(SUBMISSION_SCHEMA)
        # By default Spark ignores files more than a week older than the newest file it has seen.
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(queue)
        .writeStream.foreachBatch(process_batch)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start(checkpointLocation=f"{target}/_checkpoints/{tables[0]}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
