"""CSV files with headers: readers for landing files and trusted tables, and a lossless export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    initcap,
    length,
    lit,
    nullif,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waitmark.functions.cells import convert, default_cell
from waitmark.operators.skew import spread
from waitmark.schema import TABLES, Field, BooleanKind, Table, StringKind
from waitmark.sources.csv_records import read_csv_records
from waitmark.sources.storage import (
    Location,
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

# Writer options for RFC 4180. Spark's defaults would treat backslashes as escapes and trim spaces.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_landing_path(spark: SparkSession, folder: str, table: Table) -> str | None:
    """Return the path of a table's raw export: `<table>.csv`, else the pre-parsed `<landing name>.parquet`, or None."""
    paths = f"{folder}/{table.name}.csv", f"{folder}/{table.landing_name}.parquet"
    return next((path for path in paths if Location(spark, path).exists()), None)


def read_landing(
    spark: SparkSession,
    folder: str,
    table: Table,
    *,
    own_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a landing file as strings: `line_no`, the table's columns matched by name, and a `surplus_cells` flag.

    Missing columns are filled with their defaults, and a file with a `line_no` column keeps its own numbering.
    With `own_columns`, return only the columns present in the file, regardless of the table's schema.
    """
    if not (path := find_landing_path(spark, folder, table)):
        raise FileNotFoundError(f"{folder} has no landing file for {table.name}")
    if path.endswith(".parquet"):
        raw_df = spread(spark.read.parquet(path)).withColumn(
            "surplus_cells", lit(False)
        )
    else:
        header, records = read_csv_records(spark, path, strict=strict)
        if not header:
            raise ValueError(f"{path} has no header")
        # Disambiguate empty or duplicate column names by appending their index.
        lower_names = [name.lower() for name in header]
        names = [
            f"{name}_c{i}" if name.lower() in ("", *lower_names[:i]) else name
            for i, name in enumerate(header)
        ]
        raw_df = records.select(
            *({"line_no"} - set(lower_names)),
            *(get("cells", i).alias(name) for i, name in enumerate(names)),
            (size("cells") > len(header)).alias("surplus_cells"),
        )
    if own_columns:
        return raw_df.drop("line_no", "surplus_cells")
    raw_cols = raw_df.columns
    cells = (
        field.name if field.name in raw_cols else default_cell(field).alias(field.name)
        for field in table.fields
    )
    return raw_df.select(col("line_no").cast("long"), *cells, "surplus_cells")


def read_csv_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's trusted CSV file and cast it to the declared types, preserving the file's column order.

    Any value that cannot be cast fails the read; use `read_landing` for unvalidated files.
    """
    header, records = read_csv_records(spark, f"{folder}/{table.name}.csv", strict=True)
    fields = {field.name: field for field in table.fields}
    if missing_cols := sorted(set(fields) - set(header)):
        raise ValueError(
            f"{folder}/{table.name}.csv lacks the columns {', '.join(missing_cols)}"
        )

    def cast_cell(field: Field, cell: Column) -> Column:
        if isinstance(field.kind, StringKind):
            # An empty cell is null, except in a required string column, where it must have been the empty string.
            return cell if field.required else nullif(cell, lit(""))
        cast_error = raise_error(
            concat(lit(f"Bad {field.name} of {table.name} in line "), "line_no")
        )
        return when(cell != "", coalesce(convert(cell, field.kind), cast_error))

    matched_cols = [(i, name) for i, name in enumerate(header) if name in fields]
    return records.select(
        *(
            cast_cell(fields[name], get("cells", i)).alias(name)
            for i, name in matched_cols
        )
    )


def export_star_csv(
    spark: SparkSession, warehouse: str, *, target: str | None = None
) -> DataFrame:
    """Export the five tables as CSV and return a round-trip report for each, including the number of lost rows."""
    target = target or new_scratch_path(spark, "export")

    def export_table(table: Table) -> DataFrame:
        df = read_table(spark, warehouse, table).select(table.columns)
        bool_cols = [
            field.name for field in table.fields if isinstance(field.kind, BooleanKind)
        ]
        formatted_df = spread(df).withColumns(
            {name: initcap(col(name).cast("string")) for name in bool_cols}
        )
        formatted_df.write.options(**CSV_OPTIONS).csv(
            f"{target}/{table.name}.csv", mode="overwrite"
        )
        with scratch_scope() as scope:
            return scope.keep(
                materialize(
                    round_trip_report(table, df, read_csv_table(spark, target, table))
                )
            )

    with ThreadPoolExecutor(len(TABLES)) as pool:
        return reduce(DataFrame.union, pool.map(export_table, TABLES))


def round_trip_report(
    table: Table, written_df: DataFrame, read_df: DataFrame
) -> DataFrame:
    """Return a one-row summary of the data read back, with a count of the written rows missing from it.

    Matching checksums mean no rows were lost, so the anti join runs only when they differ.
    """
    header = ",".join(read_df.columns)
    string_cols = [
        field.name for field in table.fields if isinstance(field.kind, StringKind)
    ]
    written_df, read_df = (
        df.select(table.columns).replace("", None) for df in (written_df, read_df)
    )

    hash_inputs = [
        expr for name in table.columns for expr in (col(name).isNull(), col(name))
    ]
    checksum = count("*").alias("row_count"), bit_xor(xxhash64(*hash_inputs)).alias(
        "digest"
    )
    empty_cells = sum(count_if(col(name).isNull()) for name in table.columns)
    text_length = sum(
        (zeroifnull(F.sum(length(name))) for name in string_cols), lit(0).cast("long")
    )
    stats_df = materialize(
        read_df.agg(
            *checksum,
            empty_cells.alias("empty_cells"),
            text_length.alias("text_length"),
        )
    )

    lost_count = 0
    if (
        written_df.agg(*checksum).first()
        != stats_df.select("row_count", "digest").first()
    ):
        row_struct = struct(*table.columns).alias("row")
        lost_count = (
            written_df.select(row_struct)
            .join(read_df.select(row_struct), "row", "left_anti")
            .count()
        )
    return stats_df.drop("digest").select(
        lit(table.name).alias("table_name"),
        lit(header).alias("header"),
        "*",
        lit(lost_count).cast("long").alias("rows_lost"),
    )
