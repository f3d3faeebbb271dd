"""Jobs that chain loading, analysis and publishing, and store what they produce."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from waitmark.analyses import finance, hospitals, procedures, provinces, trends
from waitmark.functions.measures import wait_total_aggs
from waitmark.ingest.loading import load_star
from waitmark.ingest.submissions import (
    SUBMISSION_SCHEMA,
    insert_submissions,
    merge_submissions,
    prepare_target,
)
from waitmark.operators.skew import broadcast_if_small
from waitmark.reporting.catalog import (
    create_namespace,
    create_star_schema,
    publish_views,
)
from waitmark.schema import DIMENSIONS, HOSPITALS, PERIODS, PROCEDURES, WAITS, Table
from waitmark.sources.csv_files import read_csv_table
from waitmark.sources.storage import (
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

Analysis = Callable[[SparkSession, str], DataFrame]

# So many analyses run side by side, so that the last tasks of one leave no executor idle.
CONCURRENT_JOBS = 6

REPORTS = (
    provinces.province_capacity,
    hospitals.hospital_mix,
    procedures.procedure_waits,
    trends.annual_summary,
    provinces.provinces_missing_benchmark,
    trends.covid_era_summary,
    procedures.wait_record_detail,
    hospitals.hospital_scorecard,
    procedures.worst_province_procedures,
    finance.financial_coverage,
    finance.spend_per_patient,
    provinces.province_tiers,
    hospitals.most_improved_hospitals,
    hospitals.hospitals_above_province,
    hospitals.hospitals_offering_all,
    trends.cumulative_patients,
    hospitals.hospital_wait_ranks,
    provinces.province_yoy,
    trends.rolling_national_wait,
    hospitals.hospital_quartiles,
    provinces.gap_to_best_year,
    procedures.procedure_wait_spread,
    trends.covid_recovery_cohorts,
    provinces.province_category_pivot,
    provinces.rural_urban_gap,
)

FIGURES = (
    trends.national_trend,
    provinces.province_year_matrix,
    provinces.province_year_matrix_wide,
    procedures.procedure_box_stats,
    procedures.procedure_outliers,
    procedures.procedure_equity_gap,
    hospitals.volume_vs_performance,
)


def files_to_province_summary(
    spark: SparkSession,
    landing: str,
    *,
    namespace: str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load and validate the warehouse, publish its views, and return the province and year summary from them."""
    load_star(spark, landing, namespace=namespace, target=target, strict=strict)
    publish_views(spark, namespace)
    return spark.table(f"{namespace}.vw_province_year_summary").select(
        "province_code",
        "province_name",
        "fiscal_year",
        "reporting_hospitals",
        "total_patients",
        "avg_p90_wait_days",
        "avg_benchmark_pct",
        "avg_budget_millions",
    )


def submissions_to_views(
    spark: SparkSession,
    warehouse: str,
    *,
    queue: str | None = None,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Carry the queue into a fresh copy of the warehouse, and show what its summary view says at each stage.

    The views are published once. The summary is read as `published`, again once the new records are
    `inserted`, and again once all records are `corrected` to their latest versions.
    """
    submissions = spark.read.schema(SUBMISSION_SCHEMA).parquet(
        queue or f"{warehouse}/wait_submissions.parquet"
    )
    target, namespace = (
        target or new_scratch_path(spark, "warehouse"),
        namespace or f"waitmark_{uuid.uuid4().hex}",
    )
    prepare_target(spark, warehouse, target, afresh=True)
    create_namespace(spark, namespace, target)
    create_star_schema(spark, namespace, target)
    publish_views(spark, namespace)

    def summary_now(stage: str) -> DataFrame:
        summary = spark.table(f"{namespace}.vw_province_year_summary")
        return materialize(summary.select(lit(stage).alias("stage"), "*"))

    published = summary_now("published")
    insert_submissions(submissions, target)
    inserted = summary_now("inserted")
    merge_submissions(submissions, target)
    return published.union(inserted).union(summary_now("corrected"))


def analysis_report_pack(
    spark: SparkSession, warehouse: str, *, target: str | None = None
) -> DataFrame:
    """Store all twenty-five standard analyses, replacing the last pack, and list each one's shape."""
    grains = [
        ["hospital_id"],
        ["period_id"],
        ["hospital_id", "period_id"],
        ["hospital_id", "procedure_id"],
    ]
    stored = store_analyses(
        spark, warehouse, REPORTS, target or new_scratch_path(spark, "reports"), grains
    )
    shapes = (
        rows.select(
            lit(name).alias("report"),
            lit(position).alias("position"),
            count("*").alias("row_count"),
            lit(len(rows.columns)).alias("column_count"),
        )
        for position, (name, rows) in enumerate(stored.items(), 1)
    )
    return reduce(DataFrame.union, shapes)


def eda_figure_data(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Store the data of the five exploratory figures from the warehouse's CSV files, and list the values plotted.

    The list has a row for each figure and group that has records. The files are parsed only once, into
    the target's `tables` folder.
    """
    target = target or new_scratch_path(spark, "figures")

    def parse(table: Table) -> tuple[Table, DataFrame]:
        path = f"{target}/tables/{table.name}.parquet"
        with scratch_scope():
            read_csv_table(spark, folder, table).write.parquet(path, mode="overwrite")
        return table, spark.read.schema(table.schema).parquet(path)

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        tables = dict(pool.map(parse, (*DIMENSIONS, WAITS)))
    stored = store_analyses(
        spark, f"{target}/tables", FIGURES, target, [["hospital_id", "period_id"]]
    )

    # The stored heat map also has cells without records, and the box plot lacks procedures without waits.
    reported_cells = (
        tables[WAITS]
        .select("hospital_id", "period_id")
        .distinct()
        .join(tables[HOSPITALS], "hospital_id")
        .join(broadcast_if_small(tables[PERIODS]), "period_id")
        .select("province_code", "fiscal_year_label")
        .distinct()
    )
    reported_procedures = (
        tables[PROCEDURES]
        .join(
            tables[WAITS].select("procedure_id").distinct(), "procedure_id", "left_semi"
        )
        .select(col("name").alias("procedure_name"))
        .distinct()
    )
    cells = reported_cells.join(stored["province_year_matrix"], reported_cells.columns)
    boxes = reported_procedures.join(
        stored["procedure_box_stats"], "procedure_name", "left"
    )
    plotted = {
        "national_trend": (stored["national_trend"], "fiscal_year", None, "avg_p90"),
        "province_year_matrix": (
            cells,
            "province_code",
            "fiscal_year_label",
            "avg_benchmark_pct",
        ),
        "procedure_box_stats": (boxes, "procedure_name", None, "median_p90"),
        "procedure_equity_gap": (
            stored["procedure_equity_gap"],
            "procedure_name",
            None,
            "gap_days",
        ),
        "volume_vs_performance": (
            stored["volume_vs_performance"],
            "hospital_id",
            "hospital_type",
            "avg_benchmark",
        ),
    }
    values = (
        rows.select(
            lit(figure).alias("figure"),
            col(group_a).cast("string").alias("group_a"),
            (col(group_b) if group_b else lit("")).alias("group_b"),
            col(value).alias("value"),
        )
        for figure, (rows, group_a, group_b, value) in plotted.items()
    )
    return reduce(DataFrame.union, values)


def store_analyses(
    spark: SparkSession,
    warehouse: str,
    analyses: Sequence[Analysis],
    target: str,
    grains: Sequence[list[str]],
) -> dict[str, DataFrame]:
    """Write each analysis under its name, replacing the last, and return the stored results.

    Most analyses start by totalling the records at one of a few `grains`. Those totals are cached first, and
    Spark then finds them in every plan that starts the same way, so each is computed once for all.
    """

    def store(analysis: Analysis) -> tuple[str, DataFrame]:
        path = f"{target}/{analysis.__name__}.parquet"
        with scratch_scope():
            rows = analysis(spark, warehouse)
            rows.write.parquet(path, mode="overwrite")
        return analysis.__name__, spark.read.schema(rows.schema).parquet(path)

    waits = read_table(spark, warehouse, WAITS)
    shared = [
        waits.groupBy(*grain).agg(*wait_total_aggs()).persist() for grain in grains
    ]
    try:
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            list(pool.map(DataFrame.count, shared))
            return dict(pool.map(store, analyses))
    finally:
        for totals in shared:
            totals.unpersist()
