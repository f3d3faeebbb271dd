"""Merge-on-read corrections: visible immediately, but compacted into the fact table only once enough accumulate.

Daily corrections are few and scattered, so merging them rewrites thousands of records for each one that changes.
Staging avoids that write amplification: they are validated and appended to `pending_submissions`. Reads overlay the
pending records on the stored ones. Compaction (a *fold*) merges everything pending in one commit without changing
what readers see. Until then the fact table's files are untouched, so anything derived from them stays valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from waitmark.ingest.submissions import (
    APPLIED_SCHEMA,
    SUBMISSION_SCHEMA,
    draft_merge,
    due_versions,
    latest_versions,
    prepare_target,
    screen,
    version_order,
)
from waitmark.operators.skew import prefilter_by_batch_keys, anti_join_batch_keys
from waitmark.reporting.views import VIEWS
from waitmark.schema import TABLES, WAITS
from waitmark.sources.merging import FACTS, merge_into
from waitmark.sources.storage import (
    Transaction,
    Location,
    VersionedTable,
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

PENDING_FILE = "pending_submissions.parquet"
FOLD_REPORT_SCHEMA = "pending bigint, folded boolean, records_inserted bigint, records_updated bigint, bytes_written bigint"


def hold_wait_corrections(
    spark: SparkSession,
    warehouse: str,
    *,
    queue: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage the queued submissions in `target` without rewriting its fact table, and return the current records.

    A new target is initialized as a copy of the warehouse. Pass the warehouse as `target` to update it in place.
    """
    submissions_df = spark.read.schema(SUBMISSION_SCHEMA).parquet(
        queue or f"{warehouse}/wait_submissions.parquet"
    )
    target = target or new_scratch_path(spark, "warehouse")
    prepare_target(spark, warehouse, target)
    stage_submissions(submissions_df, target)
    return current_wait_times(spark, target)


def stage_submissions(submissions_df: DataFrame, warehouse: str) -> None:
    """Append the versions that a merge would accept to the pending table of a prepared warehouse.

    Invalid submissions are quarantined. Staging a batch is idempotent, even after that batch has been compacted.
    """
    with Transaction(submissions_df.sparkSession, warehouse) as txn, scratch_scope():
        pending_df = txn.table(PENDING_FILE).read(SUBMISSION_SCHEMA)
        eligible_df = due_versions(screen(submissions_df, warehouse, txn), warehouse)
        new_df = materialize(
            eligible_df.join(pending_df, "submission_id", "left_anti").select(
                pending_df.columns
            )
        )
        if not new_df.isEmpty():
            merge_into(txn, PENDING_FILE, new_df, "record_id")


def current_wait_times(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the wait records with pending corrections applied, plus an `is_pending` flag.

    A pending version is superseded by any later version that was merged directly after it was staged.
    """
    pending_table = VersionedTable(spark, f"{warehouse}/{PENDING_FILE}")
    if not pending_table.files():
        return read_table(spark, warehouse, WAITS).select(
            *WAITS.columns, lit(False).alias("is_pending")
        )

    # Compaction clears the pending table last, so open it first to avoid missing records during a concurrent run.
    pending_df = pending_table.read(SUBMISSION_SCHEMA)
    applied_df = VersionedTable(spark, f"{warehouse}/applied_submissions.parquet").read(
        APPLIED_SCHEMA
    )
    merged_df = prefilter_by_batch_keys(applied_df, pending_df, "record_id").select(
        "record_id", version_order().alias("merged")
    )
    overlay_df = materialize(
        latest_versions(pending_df)
        .join(merged_df, "record_id", "left")
        .filter(col("merged").isNull() | (version_order() >= col("merged")))
        .select(*WAITS.columns, lit(True).alias("is_pending"))
    )
    unchanged_df = anti_join_batch_keys(
        read_table(spark, warehouse, WAITS), overlay_df, "record_id"
    )
    return overlay_df.union(unchanged_df.select(*WAITS.columns, lit(False)))


def current_view(
    spark: SparkSession, warehouse: str, *, view: str = "vw_province_year_summary"
) -> DataFrame:
    """Evaluate a reporting view over the current records, including pending corrections."""
    if view not in VIEWS:
        raise ValueError(f"The views are {', '.join(VIEWS)}")
    tables = {
        table.name: (
            current_wait_times(spark, warehouse)
            if table is WAITS
            else read_table(spark, warehouse, table)
        )
        for table in TABLES
    }
    return spark.sql(VIEWS[view], **tables)


def fold_wait_corrections(
    spark: SparkSession, warehouse: str, *, min_share: float = 0.0
) -> DataFrame:
    """Compact pending submissions into the fact table in one commit, once they reach `min_share` of its row count.

    With a share of 0.02, this can run after every batch and still rewrite at most fifty stored records per
    submission. Returns one row with the `pending` count, whether they were `folded`, and the write metrics.
    """
    with Transaction(spark, warehouse) as txn, scratch_scope():
        pending_table = txn.table(PENDING_FILE)
        pending_count = (
            pending_table.read(SUBMISSION_SCHEMA).count()
            if pending_table.files()
            else 0
        )
        if (
            not pending_count
            or pending_count < min_share * read_table(spark, warehouse, WAITS).count()
        ):
            return spark.createDataFrame(
                [(pending_count, False, 0, 0, 0)], FOLD_REPORT_SCHEMA
            )
        changes_df = draft_merge(txn, pending_table.read(SUBMISSION_SCHEMA))
        Location(spark, txn.draft(PENDING_FILE)).create_folder()
        counts = changes_df.agg(
            count_if(col("stored").isNull()), count("stored")
        ).first()
        return spark.createDataFrame(
            [(pending_count, True, *counts, txn.drafted_bytes(FACTS))],
            FOLD_REPORT_SCHEMA,
        )
