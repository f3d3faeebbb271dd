"""Ingest CSV files of wait records uploaded by hospitals. Each input row holds one file with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    substr,
    when,
    zeroifnull,
)

from waitmark.functions.cells import CELL_PATTERN, is_missing, default_cell, split_cells
from waitmark.ingest.submissions import prepare_target
from waitmark.ingest.validation import (
    check_references,
    convert_cells,
    line_violations,
    reason,
)
from waitmark.operators.skew import prefilter_by_batch_keys, skew_join, spread
from waitmark.schema import WAITS
from waitmark.sources.merging import merge_into, merge_waits
from waitmark.sources.storage import (
    Transaction,
    Location,
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

UPLOAD_SCHEMA = "file_id bigint, file_name string, content string"
LEDGER_SCHEMA = "file_id bigint, status string, rows_added bigint, rows_skipped bigint, patients_added bigint"
BYTE_ORDER_MARK = "\ufeff"

# A line break inside a quoted field does not terminate the line.
LINE_PATTERN = rf"({CELL_PATTERN}(?:,{CELL_PATTERN})*+)(?:\r?\n|\z)"


def read_wait_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder's uploads into one typed DataFrame, mapping columns by each file's own header.

    Missing columns take their defaults, and unknown columns and extra cells are ignored. A cell that fails
    type conversion becomes null and is counted in `bad_cells`.
    """
    files_df = spark.read.schema(UPLOAD_SCHEMA).parquet(f"{folder}/wait_files.parquet")
    bad_cells = sum(
        (isnull(column) & ~is_missing(col(f"{column}_cell"))).cast("int")
        for column in WAITS.columns
    )
    lines_df = parse_uploads(spread(files_df)).filter(col("row_no").isNotNull())
    return lines_df.select(
        "file_id", "row_no", *WAITS.columns, bad_cells.alias("bad_cells")
    )


def load_wait_files_atomic(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Stage a folder's uploads and report each file's status. An invalid line or unknown column rejects the whole file.

    Records are appended to `staged_waits.parquet`, and each file's status and rejection `reason` to
    `upload_verdicts.parquet`. Both are committed together, and files that already have a status are skipped.
    """
    files_df = spread(
        spark.read.schema(UPLOAD_SCHEMA).parquet(f"{folder}/wait_files.parquet")
    )
    target = target or new_scratch_path(spark, "staging")
    status_path = f"{target}/upload_verdicts.parquet"

    with Transaction(spark, target) as txn, scratch_scope():
        if Location(spark, status_path).exists():
            files_df = files_df.join(
                spark.read.parquet(status_path), "file_id", "left_anti"
            )
        lines_df = materialize(_validate_upload_lines(files_df))
        new_status_path = txn.draft("upload_verdicts.parquet", replacing=[])
        rows_staged = when(col("reason").isNull(), col("data_rows")).otherwise(0)
        _summarize_file_status(lines_df).withColumn(
            "rows_staged", rows_staged
        ).write.parquet(new_status_path)

        committed_df = (
            spark.read.parquet(new_status_path)
            .filter(col("status") == "committed")
            .select("file_id")
        )
        records_df = skew_join(
            lines_df.drop("unknown_column", "fault"),
            committed_df,
            "file_id",
            "left_semi",
            salt="row_no",
        )
        records_df.write.parquet(txn.draft("staged_waits.parquet", replacing=[]))
    return spark.read.parquet(status_path).drop("reason")


def uploads_to_warehouse(
    spark: SparkSession,
    warehouse: str,
    *,
    uploads: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append uploads to the wait fact table in `target`, atomically per file, and return the upload ledger.

    A new target is initialized as a copy of the warehouse. Pass the warehouse as `target` to update it in place.
    A file's status is `empty`, `refused` if it has an invalid line or unknown column, `orphaned` if a line references
    a hospital, procedure or period that does not exist, and `committed` otherwise.
    """
    files_df = spark.read.schema(UPLOAD_SCHEMA).parquet(
        uploads or f"{warehouse}/wait_files.parquet"
    )
    target = target or new_scratch_path(spark, "warehouse")
    prepare_target(spark, warehouse, target)
    append_uploads(files_df, target)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{target}/upload_ledger.parquet")


def append_uploads(files_df: DataFrame, warehouse: str) -> None:
    """Append the records from valid files to a prepared warehouse, deduplicating on `record_id`.

    An existing record takes precedence, then the lowest file id and row number. The fact table, `upload_ledger` and
    `quarantine/wait_files`, which stores rejected files with their reason, are updated in one commit. Files already
    in the ledger are skipped.
    """
    spark = files_df.sparkSession
    status = col("status")
    with Transaction(spark, warehouse) as txn, scratch_scope():
        waits_df = read_table(spark, warehouse, WAITS)
        ledger_df = spark.read.schema(LEDGER_SCHEMA).parquet(
            f"{warehouse}/upload_ledger.parquet"
        )
        new_files_df = spread(files_df).join(
            prefilter_by_batch_keys(ledger_df, files_df, "file_id"),
            "file_id",
            "left_anti",
        )
        lines_df = materialize(_validate_upload_lines(new_files_df))

        orphans_df = (
            check_references(lines_df, warehouse, salt="record_id")
            .filter(col("reason").isNotNull())
            .groupBy("file_id")
            .agg(
                _format_row_error(F.min("row_no"), min_by("reason", "row_no")).alias(
                    "orphan"
                )
            )
        )
        is_orphaned = (status == "committed") & col("orphan").isNotNull()
        file_status_df = materialize(
            _summarize_file_status(lines_df)
            .join(orphans_df, "file_id", "left")
            .withColumn("status", when(is_orphaned, "orphaned").otherwise(status))
            .select(
                "file_id",
                "data_rows",
                status,
                coalesce("reason", "orphan").alias("reason"),
            )
        )

        candidates_df = skew_join(
            lines_df,
            file_status_df.filter(status == "committed"),
            "file_id",
            "left_semi",
            salt="row_no",
        )
        inserts_df = materialize(
            candidates_df.groupBy("record_id")
            .agg(
                min_by(
                    struct("file_id", *WAITS.columns), struct("file_id", "row_no")
                ).alias("first")
            )
            .join(
                prefilter_by_batch_keys(waits_df, lines_df, "record_id"),
                "record_id",
                "left_anti",
            )
            .select("first.*")
        )
        file_totals_df = inserts_df.groupBy("file_id").agg(
            count("*").alias("rows"), F.sum("patient_count").alias("patients")
        )
        rows_added = zeroifnull("rows")
        ledger_entries_df = file_status_df.join(
            file_totals_df, "file_id", "left"
        ).select(
            "file_id",
            status,
            rows_added.alias("rows_added"),
            when(status == "committed", col("data_rows") - rows_added)
            .otherwise(0)
            .alias("rows_skipped"),
            zeroifnull("patients").alias("patients_added"),
        )
        rejections_df = file_status_df.filter(col("reason").isNotNull()).drop(
            "data_rows"
        )
        rejected_files_df = prefilter_by_batch_keys(
            files_df, rejections_df, "file_id"
        ).join(rejections_df, "file_id")
        merge_waits(txn, inserts_df)
        merge_into(
            txn, "upload_ledger.parquet", materialize(ledger_entries_df), "file_id"
        )
        merge_into(
            txn,
            "quarantine/wait_files.parquet",
            materialize(rejected_files_df),
            "file_id",
        )


def _validate_upload_lines(files_df: DataFrame) -> DataFrame:
    """Parse the files into typed lines and record any row-level validation errors in `fault`."""
    row_error = reason(line_violations(WAITS)).alias("fault")
    return parse_uploads(files_df).select(
        "file_id", "row_no", *WAITS.columns, "unknown_column", row_error
    )


def _summarize_file_status(lines_df: DataFrame) -> DataFrame:
    """Return each file's row counts, `status` and rejection `reason`, before any foreign key checks."""
    bad_row_no = when(col("fault").isNotNull(), col("row_no"))
    is_empty = col("data_rows") == 0
    is_valid = col("reason").isNull()
    rejection_reason = coalesce(
        concat(lit("unknown column: "), "unknown_column"),
        _format_row_error(col("first_bad_row"), col("first_fault")),
    )
    return (
        lines_df.groupBy("file_id", "unknown_column")
        .agg(
            count("row_no").alias("data_rows"),
            count(bad_row_no).alias("bad_rows"),
            F.min(bad_row_no).alias("first_bad_row"),
            min_by("fault", bad_row_no).alias("first_fault"),
        )
        .withColumn("reason", when(~is_empty, rejection_reason))
        .withColumn(
            "status",
            when(is_empty, "empty").when(is_valid, "committed").otherwise("refused"),
        )
        .drop("unknown_column", "first_fault")
    )


def _format_row_error(row_no: Column, error: Column) -> Column:
    return concat(lit("row "), row_no, lit(": "), error)


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Return one row per data line, typed by `convert_cells`. A file with no data yields one row with a null `row_no`."""
    content = col("content")
    body = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    with_header_df = files_df.select(
        "file_id",
        array_remove(regexp_extract_all(body, lit(LINE_PATTERN)), "").alias("lines"),
    ).select(
        "file_id",
        split_cells(get("lines", 0)).alias("header"),
        F.slice("lines", 2, size("lines")).alias("lines"),
    )
    # Resolve column positions from the header once per file, before exploding its lines.
    lines_df = (
        with_header_df.select(
            "file_id",
            "lines",
            size("header").alias("width"),
            get(array_except("header", lit(WAITS.columns)), 0).alias("unknown_column"),
            *(
                array_position("header", column).cast("int").alias(f"{column}_at")
                for column in WAITS.columns
            ),
        )
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .withColumn("cells", split_cells(col("line")))
    )
    positions = {field: col(f"{field.name}_at") for field in WAITS.fields}
    cells = (
        when(position == 0, default_cell(field))
        .otherwise(get("cells", position - 1))
        .alias(field.name)
        for field, position in positions.items()
    )
    row_no = (col("index") + 1).alias("row_no")
    has_extra_cells = (size("cells") > col("width")).alias("surplus_cells")
    return convert_cells(
        lines_df.select("file_id", row_no, "unknown_column", has_extra_cells, *cells),
        WAITS,
    )
