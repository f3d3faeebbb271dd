"""Catalog access for BI clients and analysts: table and view registration, metadata listing and ad hoc SQL."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

from waitmark.reporting.table_functions import FUNCTIONS, build_function_definition
from waitmark.reporting.views import VIEWS
from waitmark.schema import TABLES, Field, Table
from waitmark.sources.storage import Location, VersionedTable, read_table

TYPE_FAMILIES = {
    IntegralType: "integer",
    FractionalType: "fractional",
    StringType: "text",
    BooleanType: "boolean",
}

# Matches a read-only metadata statement (SHOW or DESCRIBE), optionally preceded by simple comments.
METADATA_QUERY_PATTERN = re.compile(
    r"(?:\s|--[^\r\n\\]*\r?\n|/\*[^*/]*\*/)*(?:SHOW|DESCRIBE|DESC)\s", re.IGNORECASE
)

# Default ad hoc query: urgent care volume by fiscal year and hospital performance grade.
# The procedures dimension is a fixed-size code list, so it is safe to broadcast at any scale.
URGENT_CARE_BY_GRADE = """
    WITH urgent AS (
        SELECT /*+ BROADCAST(dim_procedures) */ hospital_id, period_id, sum(patient_count) AS patients
        FROM fact_wait_times JOIN dim_procedures USING (procedure_id)
        WHERE complexity = 'urgent'
        GROUP BY hospital_id, period_id
    )
    SELECT dim_periods.fiscal_year, performance_grade, count(*) AS hospitals,
           sum(patients) AS urgent_patients, sum(or_rooms) AS operating_rooms
    FROM urgent
    LEFT JOIN fact_financials USING (hospital_id, period_id)
    JOIN vw_hospital_performance_card USING (hospital_id)
    JOIN dim_periods USING (period_id)
    GROUP BY dim_periods.fiscal_year, performance_grade
"""


def publish_bi_views(
    spark: SparkSession, warehouse: str, *, namespace: str = "waitmark"
) -> DataFrame:
    """Register the warehouse tables in a namespace, publish the reporting views and return each view's row count."""
    create_namespace(spark, namespace)
    create_star_schema(spark, namespace, warehouse)
    publish_views(spark, namespace)
    row_count = count("*").alias("rows")
    count_dfs = (
        spark.table(f"{namespace}.{view}").select(
            lit(view).alias("view_name"), row_count
        )
        for view in VIEWS
    )
    return reduce(DataFrame.union, count_dfs)


def publish_table_functions(
    spark: SparkSession,
    warehouse: str,
    *,
    namespace: str | None = None,
    fiscal_year: int = 2020,
    category: str = "Cardiac",
) -> DataFrame:
    """Publish the table functions in the warehouse's namespace and smoke-test each with and without filters.

    Missing warehouse tables are registered first. The default namespace is the same as in `warehouse_catalog`.
    Spark does not accept qualified table function names, so clients must `USE` the namespace.
    """
    namespace = _register_tables(spark, warehouse, namespace)
    qualified_names = {table.name: f"{namespace}.{table.name}" for table in TABLES}
    filter_args = {
        "nothing": "",
        "year and category": f"category => {quoted(category)}, fiscal_year => {fiscal_year:d}",
    }
    result_dfs = []
    client_session = spark.newSession()
    client_session.catalog.setCurrentDatabase(namespace)
    for name in FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {namespace}.{name}{build_function_definition(name).format(**qualified_names)}"
        )
        for filtered_by, arguments in filter_args.items():
            result_dfs.append(
                client_session.sql(f"SELECT * FROM {name}({arguments})").select(
                    lit(name).alias("function_name"),
                    lit(filtered_by).alias("filtered_by"),
                    count("*").alias("rows"),
                    F.sum("total_patients").alias("total_patients"),
                )
            )
    return reduce(DataFrame.union, result_dfs)


def _register_tables(spark: SparkSession, warehouse: str, namespace: str | None) -> str:
    """Register any warehouse tables missing from the namespace and return the namespace name."""
    namespace = (
        namespace
        or f"waitmark_{hashlib.sha256(Location(spark, warehouse).uri().encode()).hexdigest()[:12]}"
    )
    create_namespace(spark, namespace)
    missing_tables = [
        table
        for table in TABLES
        if not spark.catalog.tableExists(f"{namespace}.{table.name}")
    ]
    create_star_schema(spark, namespace, warehouse, missing_tables)
    return namespace


def warehouse_catalog(
    spark: SparkSession, warehouse: str, *, namespace: str | None = None
) -> DataFrame:
    """List every column of every table and view in the warehouse's namespace, with its type, comment and row count.

    Missing warehouse tables and reporting views are created first. The default namespace is derived from
    a hash of the warehouse path, so each warehouse gets its own.
    """
    namespace = _register_tables(spark, warehouse, namespace)
    publish_views(
        spark,
        namespace,
        [
            view
            for view in VIEWS
            if not spark.catalog.tableExists(f"{namespace}.{view}")
        ],
    )

    metadata_dfs = []
    for table in (
        table for table in spark.catalog.listTables(namespace) if not table.isTemporary
    ):
        df = spark.table(f"{namespace}.{table.name}")
        column_metadata = []
        for position, field in enumerate(df.schema, 1):
            families = (
                family
                for base_type, family in TYPE_FAMILIES.items()
                if isinstance(field.dataType, base_type)
            )
            column_metadata.append(
                struct(
                    lit(table.name.lower()).alias("object_name"),
                    lit("view" if table.tableType == "VIEW" else "table").alias(
                        "object_type"
                    ),
                    lit(field.name.lower()).alias("column_name"),
                    lit(position).alias("position"),
                    lit(next(families, "other")).alias("type_family"),
                    lit(field.dataType.simpleString()).alias("data_type"),
                    lit(field.metadata.get("comment")).cast("string").alias("comment"),
                )
            )
        metadata_dfs.append(
            df.agg(count("*").alias("row_count")).select(
                inline(array(*column_metadata)), "row_count"
            )
        )
    return reduce(DataFrame.union, metadata_dfs)


def adhoc_sql(
    spark: SparkSession,
    warehouse: str,
    *,
    query: str = URGENT_CARE_BY_GRADE,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a read-only query on the tables, views and table functions, binding `parameters` to its `:name` markers.

    `SHOW` and `DESCRIBE` are also supported. Any statement that could modify data or state is rejected.
    """
    for table in TABLES:
        df = read_table(spark, warehouse, table)
        df.select(table.columns).createOrReplaceTempView(table.name)
    table_names = {table.name: table.name for table in TABLES}
    for view, definition in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {definition.format(**table_names)}"
        )
    for name in (
        name
        for name in FUNCTIONS
        if name in query.lower() or METADATA_QUERY_PATTERN.match(query)
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{build_function_definition(name).format(**table_names)}"
        )

    if not METADATA_QUERY_PATTERN.match(query):
        # Validate that the statement is read-only: DESCRIBE QUERY only parses queries and does not execute them.
        spark.sql(f"DESCRIBE QUERY {query}", args=dict(parameters or {}))
    return spark.sql(query, args=dict(parameters or {}))


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> str:
    """Create the namespace if it does not exist. Return `location` if given, otherwise the namespace's location."""
    location_clause = (
        f"LOCATION {quoted(Location(spark, location).absolute())}" if location else ""
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")
    return location or spark.catalog.getDatabase(namespace).locationUri


def create_star_schema(
    spark: SparkSession,
    namespace: str,
    base_path: str,
    tables: Sequence[Table] = TABLES,
) -> None:
    """Drop and recreate the tables over the files in `base_path`, with column types, defaults and comments.

    The tables are external, so no data is modified.
    """

    def build_column_ddl(field: Field) -> str:
        default_value = (
            quoted(field.default) if isinstance(field.default, str) else field.default
        )
        default_clause = "" if default_value is None else f" DEFAULT {default_value}"
        return f"{field.name} {field.kind.stored_type}{default_clause} COMMENT {quoted(field.comment)}"

    qualified_names = {table: f"{namespace}.{table.name}" for table in tables}
    drop_external_tables(spark, list(qualified_names.values()))
    for table, name in qualified_names.items():
        versioned_table = VersionedTable(spark, f"{base_path}/{table.name}.parquet")
        versioned_table.follow_move()
        location = versioned_table.folder
        is_partitioned = versioned_table.is_divided_by(table.divided_by)
        spark.sql(
            f"CREATE TABLE {name} ({', '.join(map(build_column_ddl, table.fields))}) USING parquet "
            + (f"PARTITIONED BY ({table.divided_by}) " if is_partitioned else "")
            + f"COMMENT {quoted(table.comment)} LOCATION {quoted(location.absolute())}"
        )
        if is_partitioned:
            spark.catalog.recoverPartitions(name)


def drop_external_tables(spark: SparkSession, table_names: Sequence[str]) -> None:
    """Drop the given tables if they exist. Raise if any is managed, because dropping it would delete its files."""
    existing_tables = [name for name in table_names if spark.catalog.tableExists(name)]
    if managed_tables := [
        name
        for name in existing_tables
        if spark.catalog.getTable(name).tableType == "MANAGED"
    ]:
        raise ValueError(
            f"Refusing to drop managed tables: {', '.join(managed_tables)}"
        )
    for name in reversed(existing_tables):
        spark.sql(f"DROP TABLE {name}")


def publish_views(
    spark: SparkSession, namespace: str, views: Sequence[str] = tuple(VIEWS)
) -> None:
    """Create or replace reporting views over the namespace's warehouse tables."""
    qualified_names = {table.name: f"{namespace}.{table.name}" for table in TABLES}
    for view in views:
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{view} AS {VIEWS[view].format(**qualified_names)}"
        )


def quoted(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
