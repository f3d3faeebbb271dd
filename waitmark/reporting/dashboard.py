"""Datasets for the five dashboard pages, and the refresh job that writes them.

The pages are overview, provinces, procedures, equity and hospitals.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    count,
    desc,
    format_number,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from waitmark.functions.measures import (
    avg_compliance,
    avg_wait,
    rollup_total_aggs,
    wait_total_aggs,
)
from waitmark.ingest.loading import load_tables
from waitmark.operators.skew import broadcast_if_small, colocate_by_keys
from waitmark.reporting.name_search import find_matching_cards
from waitmark.schema import DIMENSIONS, HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.storage import Location, new_scratch_path, read_table

# Filter option meaning that no filter is applied.
ALL = "All"

FINEST_GRAIN = ["province_code", "fiscal_year", "category"]
GROUPING_SETS = [
    ["province_code"],
    ["province_code", "fiscal_year"],
    ["province_code", "category"],
    FINEST_GRAIN,
]


def national_kpis(
    spark: SparkSession, warehouse: str, *, labelled: bool = False
) -> DataFrame:
    """Return the overview page's four KPIs: patient volume, average wait, compliance and reporting hospitals.

    `labelled` adds the patient volume formatted for display on its KPI card.
    """
    waits = read_table(spark, warehouse, WAITS)
    kpis = (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .agg(*rollup_total_aggs(), count("*").alias("total_hospitals"))
        .select(
            col("patients").alias("total_volume"),
            avg_wait().alias("avg_p90_wait"),
            avg_compliance().alias("avg_benchmark_pct"),
            "total_hospitals",
        )
    )
    return (
        kpis.withColumn("volume_label", format_number("total_volume", 0))
        if labelled
        else kpis
    )


def compliance_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return national compliance by fiscal year."""
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    return (
        waits.groupBy("period_id")
        .agg(*wait_total_aggs())
        .join(periods, "period_id")
        .select("fiscal_year", avg_compliance().alias("benchmark_pct"))
        .orderBy("fiscal_year")
    )


def province_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return compliance by province name, highest first."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    return (
        waits.groupBy("hospital_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupBy(col("province_name").alias("province"))
        .agg(*rollup_total_aggs())
        .select("province", avg_compliance().alias("benchmark_pct"))
        .orderBy(desc("benchmark_pct"), "province")
    )


def top_bottom_provinces(
    spark: SparkSession, warehouse: str, *, each: int = 5
) -> DataFrame:
    """Return the top and bottom `each` provinces by compliance, ranked from the best and the worst respectively."""
    compliance = col("benchmark_pct")
    position = row_number().over(
        Window.partitionBy("side").orderBy("distance", "province")
    )
    return (
        province_ranking(spark, warehouse)
        .filter(compliance.isNotNull())
        .withColumns({"top": -compliance, "bottom": compliance})
        .unpivot(["province", "benchmark_pct"], ["top", "bottom"], "side", "distance")
        .select("side", position.alias("position"), "province", compliance)
        .filter(col("position") <= each)
        .orderBy(desc("side"), "position")
    )


def province_category_summary(
    spark: SparkSession, warehouse: str, *, category: str | None = None
) -> DataFrame:
    """Return average wait, compliance and volume by province name and category, optionally for one category only."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    if category is not None:
        procedures = procedures.filter(col("category") == category)
        waits = waits.join(broadcast_if_small(procedures), "procedure_id", "left_semi")
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy(col("province_name").alias("province"), "category")
        .agg(*rollup_total_aggs())
        .select(
            "province",
            "category",
            avg_wait().alias("avg_p90"),
            avg_compliance().alias("benchmark_pct"),
            col("patients").alias("total_vol"),
        )
    )


def category_choices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the category filter options: `All`, followed by the categories that have records."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    return (
        procedures.join(
            waits.select("procedure_id").distinct(), "procedure_id", "left_semi"
        )
        .agg(array_prepend(sort_array(collect_set("category")), ALL).alias("choices"))
        .select(posexplode("choices").alias("index", "choice"))
        .select((col("index") + 1).alias("position"), "choice")
    )


def province_slice(
    spark: SparkSession,
    warehouse: str,
    *,
    fiscal_year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return average wait, compliance and volume by province, for every filter combination or only the given one."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    filter_cols = []
    if fiscal_year is not None:
        periods = periods.filter(col("fiscal_year") == fiscal_year)
        filter_cols.append("fiscal_year")
    if category is not None:
        procedures = procedures.filter(col("category") == category)
        filter_cols.append("category")
    return (
        waits.join(broadcast_if_small(periods), "period_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("hospital_id", "fiscal_year", "category")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .groupingSets(
            [["province_code", *filter_cols]] if filter_cols else GROUPING_SETS,
            *FINEST_GRAIN,
        )
        .agg(filter_selection_column().alias("choice"), *rollup_total_aggs())
        .select(
            "province_code",
            "choice.*",
            avg_wait().alias("avg_p90"),
            avg_compliance().alias("benchmark_pct"),
            col("patients").alias("total_vol"),
        )
    )


def approx_reporting_hospitals(
    spark: SparkSession, warehouse: str, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of reporting hospitals in each province, for every filter combination.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. 14 bits give a standard error below 1%.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    return (
        waits.join(broadcast_if_small(periods), "period_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("hospital_id", "fiscal_year", "category")
        .count()
        .join(hospitals, "hospital_id")
        .groupBy(*FINEST_GRAIN)
        .agg(
            F.sum("count").alias("records"),
            hll_sketch_agg("hospital_id", precision_bits).alias("sketch"),
        )
        .groupingSets(GROUPING_SETS, *FINEST_GRAIN)
        .agg(
            filter_selection_column().alias("choice"),
            F.sum("records").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("hospitals_estimate"),
        )
        .select("province_code", "choice.*", "record_count", "hospitals_estimate")
    )


def filter_selection_column() -> Column:
    """Return a struct of a row's active filters and their values, for use in an aggregation over `GROUPING_SETS`."""
    by_year = grouping("fiscal_year") == 0
    by_category = grouping("category") == 0
    sliced_by = (
        when(by_year & by_category, "both")
        .when(by_year, "year")
        .when(by_category, "category")
    )
    return struct(
        sliced_by.otherwise("none").alias("sliced_by"),
        when(by_year, col("fiscal_year").cast("string"))
        .otherwise(ALL)
        .alias("year_choice"),
        when(by_category, col("category")).otherwise(ALL).alias("category_choice"),
    )


def procedure_vs_target(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each procedure's actual and target wait, longest actual wait first."""
    waits = read_table(spark, warehouse, WAITS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    return (
        waits.groupBy("procedure_id")
        .agg(*wait_total_aggs())
        .join(procedures, "procedure_id")
        .groupBy(
            col("name").alias("procedure_name"),
            col("benchmark_90_days").alias("target_days"),
        )
        .agg(*rollup_total_aggs())
        .withColumns({"actual_p90": avg_wait(), "benchmark_pct": avg_compliance()})
        .select("procedure_name", "target_days", "actual_p90", "benchmark_pct")
        .orderBy(desc("actual_p90"), "procedure_name", "target_days")
    )


def urban_rural_waits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the average wait by urban/rural setting and procedure name."""
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    return (
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id", "procedure_id")
        .agg(*wait_total_aggs())
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(procedures), "procedure_id")
        .groupBy("urban_rural", col("name").alias("procedure_name"))
        .agg(*rollup_total_aggs())
        .select("urban_rural", "procedure_name", avg_wait().alias("avg_p90"))
    )


def hospital_table(
    spark: SparkSession, warehouse: str, *, first: int | None = None
) -> DataFrame:
    """Return the hospital page's rows, including hospitals with no records, optionally only the `first` by name.

    The page shows no ids, so hospitals with the same name, province, setting and bed count are grouped into one row.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    group_cols = ("hospital_name", "province", "urban_rural", "bed_count")
    summary_df = (
        hospitals.withColumnRenamed("province_name", "province")
        .join(
            waits.groupBy("hospital_id").agg(*wait_total_aggs()), "hospital_id", "left"
        )
        .groupBy(*group_cols)
        .agg(*rollup_total_aggs())
        .select(
            *group_cols,
            avg_wait().alias("avg_wait_days"),
            avg_compliance().alias("benchmark_compliance_pct"),
            col("patients").alias("total_patients"),
        )
    )
    return summary_df if first is None else summary_df.orderBy(*group_cols).limit(first)


def search_hospitals(
    spark: SparkSession,
    warehouse: str,
    *,
    text: str = "HÔPITAL",
    index: str | None = None,
) -> DataFrame:
    """Return the performance cards of hospitals whose name contains `text` (case-insensitive, accent-sensitive).

    If `index_hospital_names` has been run on this version of the hospitals, only the index's candidates are read.
    """
    return find_matching_cards(spark, warehouse, text, index)


DATASETS = (
    national_kpis,
    compliance_trend,
    province_ranking,
    province_category_summary,
    procedure_vs_target,
    urban_rural_waits,
    hospital_table,
    category_choices,
)


def dashboard_refresh(
    spark: SparkSession,
    warehouse: str,
    *,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the datasets for all five pages and return average wait, compliance and volume per chart and group.

    Tables missing from the warehouse are first loaded into it from the `landing` files.
    """
    required_tables = (*DIMENSIONS, WAITS)
    existing_tables = [
        table
        for table in required_tables
        if Location(spark, f"{warehouse}/{table.name}.parquet").holds_data()
    ]
    if missing_tables := [
        table for table in required_tables if table not in existing_tables
    ]:
        load_tables(
            spark,
            landing or warehouse,
            warehouse,
            missing_tables,
            stored=existing_tables,
        )
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)

    by_hospital = waits.groupBy("hospital_id").agg(*wait_total_aggs())
    by_procedure = waits.groupBy("procedure_id").agg(*wait_total_aggs())
    by_period = waits.groupBy("period_id").agg(*wait_total_aggs())
    colocated_waits = colocate_by_keys(waits, "hospital_id", "procedure_id")
    by_hospital_and_procedure = colocated_waits.groupBy(
        "hospital_id", "procedure_id"
    ).agg(*wait_total_aggs())
    totals_with_hospitals = by_hospital_and_procedure.join(hospitals, "hospital_id")
    enriched_totals = totals_with_hospitals.join(
        broadcast_if_small(procedures), "procedure_id"
    )
    charts = {
        "national_kpis": (by_hospital, []),
        "compliance_trend": (by_period.join(periods, "period_id"), ["fiscal_year"]),
        "province_ranking": (
            by_hospital.join(hospitals, "hospital_id"),
            ["province_name"],
        ),
        "province_category_summary": (enriched_totals, ["province_name", "category"]),
        "procedure_vs_target": (
            by_procedure.join(procedures, "procedure_id"),
            ["name", "benchmark_90_days"],
        ),
        "urban_rural_waits": (enriched_totals, ["urban_rural", "name"]),
    }
    indicator_dfs = []
    for chart, (totals, group_cols) in charts.items():
        group_a, group_b, *_ = (
            *(col(column).cast("string") for column in group_cols),
            lit(""),
            lit(""),
        )
        indicator_dfs.append(
            totals.groupBy(*group_cols)
            .agg(
                *rollup_total_aggs(),
                when(lit(not group_cols), count("*")).alias("total_hospitals"),
            )
            .select(
                lit(chart).alias("dataset"),
                group_a.alias("group_a"),
                group_b.alias("group_b"),
                avg_wait().alias("avg_p90"),
                avg_compliance().alias("benchmark_pct"),
                col("patients").alias("total_volume"),
                "total_hospitals",
            )
        )
    results = {dataset.__name__: dataset(spark, warehouse) for dataset in DATASETS}
    results["chart_indicators"] = reduce(DataFrame.union, indicator_dfs)

    # Spark reuses a cached aggregate in any query with a matching subplan, so the datasets share these scans.
    target = target or new_scratch_path(spark, "dashboard")
    cached_dfs = [
        totals.persist()
        for totals in (by_hospital, by_procedure, by_period, by_hospital_and_procedure)
    ]
    try:
        with ThreadPoolExecutor(len(cached_dfs)) as pool:
            list(pool.map(DataFrame.count, cached_dfs))
            list(
                pool.map(
                    lambda name: results[name].write.parquet(
                        f"{target}/{name}.parquet", "overwrite"
                    ),
                    results,
                )
            )
    finally:
        for totals in cached_dfs:
            totals.unpersist()
    return spark.read.parquet(f"{target}/chart_indicators.parquet")
