"""Tests for validated and unvalidated loads, compared with a row-by-row reference implementation."""

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.awkward import write_edge_case_tables, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from waitmark.ingest.loading import (
    RejectedRowsError,
    csv_scan_inferred,
    load_financials,
    load_hospitals,
    load_star,
    load_tables,
    load_wait_times,
    replace_tables,
)
from waitmark.plans.end_to_end import files_to_province_summary
from waitmark.reporting.views import vw_province_year_summary
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, PROCEDURES, TABLES, WAITS
from waitmark.specification import expected_sql

SINGLE_TABLE_LOADS = [
    (load_hospitals, HOSPITALS),
    (load_wait_times, WAITS),
    (load_financials, FINANCIALS),
]


def values(rows):
    return [tuple(row.values()) for row in rows]


def read_table_bytes(data_dir, tables):
    return [(data_dir / f"{table.name}.parquet").read_bytes() for table in tables]


@pytest.mark.parametrize(("job", "table"), SINGLE_TABLE_LOADS)
def test_single_table_load_quarantines_rejects_and_leaves_other_tables_unchanged(
    spark, awkward_data, without_broadcasts, tmp_path, job, table
):
    loaded, rejected, skipped = by_hand.load(awkward_data)
    assert loaded[table] and rejected[table] and skipped[table]
    target = write_edge_case_tables(tmp_path, seed=8)
    other_tables = [other for other in TABLES if other is not table]
    bytes_before = read_table_bytes(tmp_path, other_tables)
    assert_same_rows(
        job(spark, awkward_data, target=target).collect(), values(loaded[table])
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{table.name}.parquet")
    assert_same_rows(quarantine_df.drop("reason").collect(), values(rejected[table]))
    assert (
        read_table_bytes(tmp_path, other_tables) == bytes_before
        and len(list(tmp_path.glob("quarantine/*"))) == 1
    )


@pytest.mark.parametrize(("job", "table"), SINGLE_TABLE_LOADS)
def test_malformed_file_leaves_existing_tables_unchanged(
    spark, empty_data, tmp_path, job, table
):
    landing = by_hand.write_landing_csv(empty_data, tmp_path / "landing")
    target = write_edge_case_tables(tmp_path)
    # Synthetic file, deliberately malformed with an unterminated quote.
    (tmp_path / f"landing/{table.name}.csv").write_text('hospital_id\n"1\n')
    bytes_before = read_table_bytes(tmp_path, TABLES)
    with pytest.raises(ValueError, match="line 2"):
        job(spark, landing, target=target)
    assert read_table_bytes(tmp_path, TABLES) == bytes_before


def test_strict_load_fails_on_first_invalid_table_and_rerun_succeeds(
    spark, awkward_data, tmp_path
):
    landing = by_hand.write_landing_csv(awkward_data, tmp_path / "landing")
    other_landing = by_hand.write_landing_csv(awkward_data, tmp_path / "other")
    (tmp_path / "other/dim_periods.csv").write_text(
        "period_id,fiscal_year,fiscal_year_label\n1,2014,2014-15\n"
    )
    load_options = {
        "namespace": "rerun",
        "target": str(tmp_path / "the clinic's tables"),
    }
    loaded, _, _ = by_hand.load(awkward_data)

    for _ in range(2):
        assert_same_rows(
            load_star(spark, landing, **load_options).collect(),
            by_hand.expected_load_report(awkward_data),
        )
        with pytest.raises(RejectedRowsError, match=PROCEDURES.name):
            load_star(spark, other_landing, strict=True, **load_options)
        for table in TABLES:
            assert_same_rows(
                spark.table(f"rerun.{table.name}").collect(), values(loaded[table])
            )


def test_load_with_analyze_computes_table_statistics(spark, small_data):
    report_df = load_star(spark, small_data, namespace="analyzed", analyze=True).filter(
        col("table_name") == WAITS.name
    )
    details = dict(
        collect_rows(
            spark.sql(f"DESCRIBE EXTENDED analyzed.{WAITS.name}"),
            "col_name",
            "data_type",
        )
    )
    assert details["Statistics"].endswith(f" {report_df.first().rows_loaded} rows")


def test_missing_file_fails_load_before_overwriting_tables(spark, tmp_path):
    (tmp_path / "dim_periods.csv").write_text(
        "period_id,fiscal_year,fiscal_year_label\n1,2014,2014-15\n"
    )
    load_tables(spark, str(tmp_path), str(tmp_path), [PERIODS])
    with pytest.raises(FileNotFoundError, match="dim_procedures"):
        load_tables(spark, str(tmp_path), str(tmp_path), TABLES)
    assert spark.read.parquet(f"{tmp_path}/dim_periods.parquet").count() == 1


def test_columns_resolve_by_name_and_missing_columns_use_defaults(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = [
        "\ufefffiscal_year_label,,is_covid_period,fiscal_year,period_id,note",
        '"20,""20""",0,TRUE,2020.0,7,',
        "2021-22,1,,20x1,8,",
        '2022-23,2,False,2022,9,"a,b",surplus',
        "2023-24,3,False,2023,10",
    ]
    (tmp_path / "dim_periods.csv").write_text(
        "\r\n".join(lines), encoding="utf-8", newline=""
    )
    load_tables(spark, str(tmp_path), str(tmp_path), [PERIODS])
    periods_df = spark.read.parquet(f"{tmp_path}/dim_periods.parquet")
    assert sorted(collect_rows(periods_df)) == [
        (7, 2020, '20,"20"', True, False),
        (10, 2023, "2023-24", False, False),
    ]
    assert sorted(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/quarantine/dim_periods.parquet"),
            "line_no",
            "reason",
        )
    ) == [
        (3, "fiscal_year: not_convertible; is_covid_period: missing_required"),
        (4, "line: surplus_cells"),
    ]


def test_files_to_views_pipeline_summarizes_loaded_rows(spark, small_data, tmp_path):
    loaded, _, _ = by_hand.load(small_data)
    expected_dir = write_tables(
        tmp_path / "expected", **{table.name: rows for table, rows in loaded.items()}
    )
    landing = by_hand.write_landing_csv(small_data, tmp_path / "landing")
    summary_df = files_to_province_summary(spark, landing, namespace="chain")
    columns = ", ".join(summary_df.columns)
    assert_matches_sql(
        summary_df,
        f"SELECT {columns} FROM ({expected_sql(vw_province_year_summary)})",
        expected_dir,
    )


def test_schema_inference_scans_all_values(spark, awkward_data, tmp_path):
    report_df = csv_scan_inferred(
        spark, by_hand.write_landing_csv(awkward_data, tmp_path)
    )
    assert_same_rows(report_df.collect(), by_hand.expected_inferred_types(awkward_data))


def test_csv_scan_registers_views_with_inferred_schema(spark, empty_data, tmp_path):
    landing = by_hand.write_landing_csv(empty_data, tmp_path)
    lines = [
        "whole,money,too big,flag,word,blank",
        " +07 ,12.0,9223372036854775808,tRUE,1e3,NA",
        "NaN,3,1,NULL,2,",
    ]
    (tmp_path / "dim_periods.csv").write_text("\n".join(lines))
    report_df = csv_scan_inferred(spark, landing).filter(
        col("table_name") == "raw_periods"
    )
    assert [row.inferred_type for row in report_df.collect()] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "empty",
    ]
    assert collect_rows(spark.table("raw_periods_typed")) == [
        (7, 12.0, 2.0**63, True, "1e3", None),
        (None, 3.0, 1.0, None, "2", None),
    ]


def test_full_refresh_overwrites_data_and_schema_and_skips_missing_files(
    spark, awkward_data, tmp_path
):
    target = str(tmp_path / "tables")
    shapes = {
        table: by_hand.expected_landing_shape(awkward_data, table) for table in TABLES
    }
    initial_report_df = replace_tables(
        spark, by_hand.write_landing_csv(awkward_data, tmp_path / "full"), target=target
    )
    assert collect_rows(initial_report_df) == [
        (table.name, "replaced", *shapes[table]) for table in TABLES
    ]

    (tmp_path / "dim_periods.csv").write_text("year,note\n2030,NA\n")
    assert collect_rows(replace_tables(spark, str(tmp_path), target=target)) == [
        (PERIODS.name, "replaced", 1, 2, 1),
        *((table.name, "skipped", *shapes[table]) for table in TABLES[1:]),
    ]
