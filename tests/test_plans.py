"""Tests that end-to-end job outputs match the results of running each query on its own."""

from tests import by_hand
from tests.awkward import write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from waitmark.analyses.provinces import province_tiers
from waitmark.plans.end_to_end import (
    FIGURES,
    REPORTS,
    analysis_report_pack,
    eda_figure_data,
    store_analyses,
)
from waitmark.reporting.dashboard import DATASETS, dashboard_refresh
from waitmark.sources.csv_files import export_star_csv
from waitmark.specification import expected_sql


def assert_outputs_match_sql(spark, target, queries, data_dir):
    for query in queries:
        assert_matches_sql(
            spark.read.parquet(f"{target}/{query.__name__}.parquet"),
            expected_sql(query),
            data_dir,
        )


def test_report_pack_overwrites_previous_output(
    spark, empty_data, awkward_data, tmp_path
):
    for data_dir in (empty_data, awkward_data):
        manifest = collect_rows(
            analysis_report_pack(spark, data_dir, target=str(tmp_path))
        )
        shapes = [
            connect_duckdb(data_dir).sql(expected_sql(report)).df().shape
            for report in REPORTS
        ]
        assert manifest == [
            (report.__name__, position, *shapes[position - 1])
            for position, report in enumerate(REPORTS, 1)
        ]
    assert len(REPORTS) == 25
    assert_outputs_match_sql(spark, tmp_path, REPORTS, awkward_data)


def test_dashboard_refresh_loads_missing_warehouse_and_writes_all_datasets(
    spark, small_data, tmp_path
):
    loaded, _, _ = by_hand.load(small_data)
    expected_dir = write_tables(
        tmp_path / "expected", **{table.name: rows for table, rows in loaded.items()}
    )
    kpis_df = dashboard_refresh(
        spark,
        str(tmp_path / "warehouse"),
        landing=small_data,
        target=str(tmp_path / "pages"),
    )
    assert_matches_sql(kpis_df, expected_sql(dashboard_refresh), expected_dir)
    assert_outputs_match_sql(spark, tmp_path / "pages", DATASETS, expected_dir)


def test_figure_data_is_computed_from_csv_files(spark, awkward_data, tmp_path):
    export_star_csv(spark, awkward_data, target=str(tmp_path / "csv"))
    figures_df = eda_figure_data(
        spark, str(tmp_path / "csv"), target=str(tmp_path / "figures")
    )
    assert_outputs_match_sql(
        spark, tmp_path / "figures", filter(expected_sql, FIGURES), awkward_data
    )
    medians_sql = """SELECT name, median(p90_wait_days::DOUBLE)
                 FROM fact_wait_times JOIN dim_procedures USING (procedure_id) GROUP BY ALL"""
    box_plot_medians = collect_rows(
        figures_df.filter(figures_df.figure == "procedure_box_stats"),
        "group_a",
        "value",
    )
    assert_same_rows(
        box_plot_medians, connect_duckdb(awkward_data).sql(medians_sql).fetchall()
    )


def test_batched_analyses_reuse_cached_aggregates(spark, small_data, tmp_path):
    def tiers(session, warehouse):
        df = province_tiers(session, warehouse)
        assert "InMemoryRelation" in df._jdf.queryExecution().optimizedPlan().toString()
        return df

    assert (
        store_analyses(spark, small_data, [tiers], str(tmp_path), [["hospital_id"]])[
            "tiers"
        ].count()
        > 0
    )
