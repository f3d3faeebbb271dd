"""Data quality checks for constraint violations in landing files and for issues no constraint covers after loading."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from waitmark.functions.cells import NUMBER_PATTERN, TYPE_RULES, convert, fails_check
from waitmark.ingest.validation import convert_cells, line_violations
from waitmark.operators.skew import flag_unmatched_keys
from waitmark.schema import (
    LOOKUP_TABLES,
    FACTS,
    HOSPITALS,
    PERIODS,
    TABLES,
    WAITS,
    Field,
    DecimalKind,
    Table,
    StringKind,
)
from waitmark.sources.csv_files import read_landing
from waitmark.sources.storage import new_scratch_path, read_table

COLUMN_KEY = ["table_name", "column_name"]


def check_required_and_types(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Count the cells in each landing column that are required but missing, unparseable, out of range or too long.

    The invalid cells are written to `type_violations`, each with its line, column and rule.
    """

    def check_table(table: Table) -> tuple[DataFrame, DataFrame]:
        violated_rules = line_violations(table)
        column_checks = {
            column: (col(f"{column}_cell"), violated_rules[column])
            for column in table.columns
        }
        return _find_violations(
            convert_cells(read_landing(spark, landing, table), table),
            table,
            column_checks,
        )

    with ThreadPoolExecutor(len(TABLES)) as pool:
        checked_df, violations_df = (
            reduce(DataFrame.union, dfs) for dfs in zip(*pool.map(check_table, TABLES))
        )
    path = f"{target or new_scratch_path(spark, 'checks')}/type_violations.parquet"
    violations_df.filter(col("rule").isin(*TYPE_RULES)).write.parquet(
        path, mode="overwrite"
    )

    aggs = [count_if(col("rule") == rule).alias(rule) for rule in TYPE_RULES]
    return checked_df.join(
        spark.read.parquet(path).groupBy(COLUMN_KEY).agg(*aggs), COLUMN_KEY, "left"
    ).fillna(0)


def check_domains(
    spark: SparkSession, landing: str, *, target: str | None = None
) -> DataFrame:
    """Count the landing rows that violate each check constraint, and report the line of the first violation.

    Missing and unparseable cells pass because they have no value. Violations are written to `check_violations`.
    """

    def get_violated_check(field: Field) -> Column:
        cell = col(field.name)
        if isinstance(field.kind, StringKind):
            value = convert(cell, field.kind)
        else:
            # The type's range is ignored here, so a number of any length keeps its sign and stays comparable.
            rounded = cell.try_cast(
                f"decimal(38,{field.kind.scale if isinstance(field.kind, DecimalKind) else 0})"
            )
            value = when(
                cell.rlike(NUMBER_PATTERN),
                coalesce(rounded.cast("double"), cell.try_cast("double")),
            )
        return when(fails_check(field, value), field.check)

    def check_table(table: Table) -> tuple[DataFrame, DataFrame]:
        column_checks = {
            field.name: (col(field.name), get_violated_check(field))
            for field in table.fields
            if field.check
        }
        return _find_violations(
            read_landing(spark, landing, table), table, column_checks
        )

    tables = [table for table in TABLES if any(field.check for field in table.fields)]
    with ThreadPoolExecutor(len(tables)) as pool:
        checked_df, violations_df = (
            reduce(DataFrame.union, dfs) for dfs in zip(*pool.map(check_table, tables))
        )
    path = f"{target or new_scratch_path(spark, 'checks')}/check_violations.parquet"
    violations_df.write.parquet(path, mode="overwrite")

    aggs = count("*").alias("violations"), F.min("line_no").alias("first_line_no")
    return checked_df.join(
        spark.read.parquet(path).groupBy(COLUMN_KEY).agg(*aggs), COLUMN_KEY, "left"
    ).fillna(0, "violations")


def _find_violations(
    df: DataFrame, table: Table, column_checks: Mapping[str, tuple[Column, Column]]
) -> tuple[DataFrame, DataFrame]:
    """Return per-column row counts and a row per violation, given each column's (cell, violated rule) expressions."""
    table_name = lit(table.landing_name).alias("table_name")
    row_count_df = df.agg(count("*").alias("rows_checked"))
    check_results = (
        struct(lit(column).alias("column_name"), cell.alias("cell"), rule.alias("rule"))
        for column, (cell, rule) in column_checks.items()
    )
    return (
        row_count_df.select(
            table_name,
            explode(lit(list(column_checks))).alias("column_name"),
            "rows_checked",
        ),
        df.select(table_name, "line_no", inline(array(*check_results))).filter(
            col("rule").isNotNull()
        ),
    )


def check_unique_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return each duplicate key in the landing files, compared after type conversion, with its first and last line."""

    def is_valid_key(field: Field) -> Column:
        return (
            length(field.name) <= field.kind.length
            if isinstance(field.kind, StringKind)
            else isnotnull(field.name)
        )

    def find_duplicates(table: Table) -> DataFrame:
        df = convert_cells(read_landing(spark, landing, table), table)
        fields_by_name = {field.name: field for field in table.fields}
        duplicate_dfs = (
            df.groupBy(*key)
            .agg(
                count_if(
                    reduce(
                        and_, (is_valid_key(fields_by_name[column]) for column in key)
                    )
                ).alias("size"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
            .filter(col("size") > 1)
            .select(
                lit(table.landing_name).alias("table_name"),
                lit(",".join(key)).alias("key_name"),
                concat_ws(",", *key).alias("key_value"),
                col("size").alias("row_count"),
                "first_line_no",
                "last_line_no",
            )
            for key in table.keys
        )
        return reduce(DataFrame.union, duplicate_dfs)

    with ThreadPoolExecutor(len(TABLES)) as pool:
        return reduce(DataFrame.union, pool.map(find_duplicates, TABLES))


def check_foreign_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return every foreign key in the fact files that has no matching id in its dimension's file."""
    with ThreadPoolExecutor(len(TABLES)) as pool:
        landing_dfs = dict(
            pool.map(
                lambda table: (
                    table,
                    convert_cells(read_landing(spark, landing, table), table),
                ),
                TABLES,
            )
        )

    orphan_dfs = []
    for fact in FACTS:
        fk_cols = [parent.id for parent in fact.parents]
        fk_df = landing_dfs[fact].select(
            lit(fact.landing_name).alias("table_name"), "line_no", *fk_cols
        )
        for parent in fact.parents:
            parent_keys_df = landing_dfs[parent].select(parent.id).distinct()
            grows = parent not in LOOKUP_TABLES
            fk_df = flag_unmatched_keys(
                fk_df, parent_keys_df, parent.id, "unknown", salt="line_no", grows=grows
            )
            fk_df = fk_df.withColumn(
                parent.id, when(col("unknown"), col(parent.id))
            ).drop("unknown")
        orphan_dfs.append(
            fk_df.unpivot(
                ["table_name", "line_no"], fk_cols, "column_name", "unknown_id"
            )
        )
    return reduce(DataFrame.union, orphan_dfs).filter(col("unknown_id").isNotNull())


def wait_grain_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the hospital, procedure and period combinations that have more than one record.

    One distinct version means the records are duplicates; more mean that the record was restated.
    `surplus_patients` is how much the totals would drop if only the latest record were kept.
    """
    waits = read_table(spark, warehouse, WAITS)
    grain = ("hospital_id", "procedure_id", "period_id")
    value_cols = (
        "patient_count",
        "p50_wait_days",
        "p90_wait_days",
        "pct_within_benchmark",
        "data_completeness",
    )
    surplus_patients = F.sum(col("copies") * col("patient_count")) - max_by(
        "patient_count", "last"
    )
    return (
        waits.groupBy(*grain, *value_cols)
        .agg(
            count("*").alias("copies"),
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
        )
        .groupBy(*grain)
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("distinct_versions"),
            F.min("first").alias("first_record_id"),
            F.max("last").alias("last_record_id"),
            surplus_patients.alias("surplus_patients"),
        )
        .filter(col("record_count") > 1)
    )


def data_completeness_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count non-reporting hospitals and records by completeness for every province and year, even with no records."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    completeness = col("data_completeness")
    p50 = col("p50_wait_days")
    p90 = col("p90_wait_days")
    conditions = {
        "complete_records": completeness == "Complete",
        "partial_records": completeness == "Partial",
        "estimated_records": completeness == "Estimated",
        "other_records": completeness.isNull()
        | ~completeness.isin("Complete", "Partial", "Estimated"),
        "records_missing_measure": p50.isNull()
        | p90.isNull()
        | col("pct_within_benchmark").isNull(),
        "records_median_above_p90": p50 > p90,
    }
    reported_df = (
        waits.groupBy("hospital_id", "period_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .join(hospitals, "hospital_id")
        .groupBy("province_code", "period_id")
        .agg(
            count("*").alias("reporting"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .join(periods, "period_id")
    )
    non_reporting = col("hospitals_listed") - col("reporting")
    return (
        hospitals.groupBy("province_code")
        .agg(count("*").alias("hospitals_listed"))
        # Fiscal years are unique 16-bit integers, which bounds the size of this array.
        .withColumn("years", periods.agg(collect_set("fiscal_year")).scalar())
        .withColumn("fiscal_year", explode("years"))
        .join(reported_df, ["province_code", "fiscal_year"], "left")
        .fillna(0)
        .select(
            "province_code",
            "fiscal_year",
            "hospitals_listed",
            non_reporting.alias("hospitals_silent"),
            *conditions,
        )
        .orderBy("province_code", "fiscal_year")
    )
