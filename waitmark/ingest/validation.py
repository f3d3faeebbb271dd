"""Validate rows against a table's declared types, check constraints and foreign keys.

Parquet enforces none of these, so every ingestion path goes through this module first. The result
is a `reason` column: null for a valid row, otherwise all of its violations formatted as `column: rule`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif, struct, when

from waitmark.functions.cells import first_failed_rule, convert
from waitmark.operators.skew import flag_unmatched_keys
from waitmark.schema import LOOKUP_TABLES, WAITS, Table
from waitmark.sources.storage import read_table


def convert_cells(lines_df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types, keeping each raw string as `<column>_cell`."""
    raw_columns = {f"{column}_cell": col(column) for column in table.columns}
    return lines_df.withColumns(
        raw_columns
        | {field.name: convert(col(field.name), field.kind) for field in table.fields}
    )


def line_violations(table: Table) -> dict[str, Column]:
    """Return expressions for the rule violated by the line's length and by each cell, or null if there is none.

    The expressions apply to the output of `convert_cells`.
    """
    cell_violations = {
        field.name: first_failed_rule(field, col(field.name), col(f"{field.name}_cell"))
        for field in table.fields
    }
    return {"line": when(col("surplus_cells"), "surplus_cells"), **cell_violations}


def reason(violations: Mapping[str, Column]) -> Column:
    """Concatenate the non-null violations into one message, or return null if there are none."""
    messages = (concat(lit(f"{name}: "), rule) for name, rule in violations.items())
    return nullif(concat_ws("; ", *messages), lit(""))


def validate_lines(
    lines_df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Convert landing lines to typed rows with a `reason` column. Rejected rows also keep their raw `cells`."""
    validated_df = _with_rejection_reason(
        convert_cells(lines_df, table), line_violations(table), parents, salt="line_no"
    )
    raw_cells = struct(
        *(col(f"{column}_cell").alias(column) for column in table.columns)
    )
    return validated_df.select(
        "line_no",
        *table.columns,
        "reason",
        when(col("reason").isNotNull(), raw_cells).alias("cells"),
    )


def validate_submissions(submissions_df: DataFrame, warehouse: str) -> DataFrame:
    """Add a `reason` column to already typed submissions, checking foreign keys against the warehouse's dimensions."""
    violations = {
        field.name: first_failed_rule(field, col(field.name)) for field in WAITS.fields
    }
    return check_references(submissions_df, warehouse, violations, salt="submission_id")


def check_references(
    records_df: DataFrame,
    warehouse: str,
    violations: Mapping[str, Column] | None = None,
    *,
    salt: str,
) -> DataFrame:
    """Add a `reason` column listing foreign keys missing from the warehouse's dimensions and any other `violations`."""
    parents = {
        parent: read_table(records_df.sparkSession, warehouse, parent)
        for parent in WAITS.parents
    }
    return _with_rejection_reason(
        records_df, dict(violations or {}), parents, salt
    ).select(*records_df.columns, "reason")


def _with_rejection_reason(
    df: DataFrame,
    violations: dict[str, Column],
    parents: Mapping[Table, DataFrame],
    salt: str,
) -> DataFrame:
    for parent, parent_df in parents.items():
        flag_column = f"{parent.id}_unknown"
        df = flag_unmatched_keys(
            df,
            parent_df,
            parent.id,
            flag_column,
            salt=salt,
            grows=parent not in LOOKUP_TABLES,
        )
        violations[parent.id] = when(col(flag_column), "unknown_reference").otherwise(
            violations.get(parent.id)
        )
    return df.withColumn("reason", reason(violations))
