"""Tests for data quality checks and profiling, compared with pure-Python reference results."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.awkward import write_tables
from tests.builders import hospital, wait
from tests.compare import assert_same_rows, collect_rows
from waitmark.quality import checks, profiling
from waitmark.schema import TABLES

TYPE_RULES = ("missing_required", "not_convertible", "out_of_range", "too_long")


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_type_violations_are_counted_and_stored(spark, data, tmp_path):
    report, violations = [], []
    for table in TABLES:
        lines = by_hand.read_landing_lines(data, table)
        for field in table.fields:
            results = [
                (
                    line["line_no"],
                    line[field.name],
                    by_hand.convert_cell(field, line[field.name])[1],
                )
                for line in lines
            ]
            violations += [
                (table.landing_name, line_no, field.name, cell, rule)
                for line_no, cell, rule in results
                if rule
            ]
            counts = Counter(rule for _, _, rule in results)
            report.append(
                (
                    table.landing_name,
                    field.name,
                    len(lines),
                    *(counts[rule] for rule in TYPE_RULES),
                )
            )
    assert_same_rows(
        checks.check_required_and_types(spark, data, target=str(tmp_path)).collect(),
        report,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/type_violations.parquet").collect(), violations
    )


def test_check_violations_are_counted_and_stored(spark, data, tmp_path):
    report, violations = [], []
    for table in TABLES:
        lines = by_hand.read_landing_lines(data, table)
        for field in (field for field in table.fields if field.name in by_hand.CHECKS):
            failing = [
                line["line_no"]
                for line in lines
                if by_hand.fails_check(field, line[field.name])
            ]
            violations += [
                (table.landing_name, line_no, field.name) for line_no in failing
            ]
            report.append(
                (
                    table.landing_name,
                    field.name,
                    len(lines),
                    len(failing),
                    min(failing, default=None),
                )
            )
    assert_same_rows(
        checks.check_domains(spark, data, target=str(tmp_path)).collect(), report
    )
    violations_df = spark.read.parquet(f"{tmp_path}/check_violations.parquet")
    assert_same_rows(
        collect_rows(violations_df, "table_name", "line_no", "column_name"), violations
    )


def test_duplicate_keys_are_detected_after_type_conversion(spark, data):
    lines_by_key = defaultdict(list)
    for table in TABLES:
        for line in by_hand.read_landing_lines(data, table):
            for key in table.keys:
                values = [
                    by_hand.convert_or_none(field, line[field.name])
                    for field in table.fields
                    if field.name in key
                ]
                if None not in values:
                    lines_by_key[
                        table.landing_name, ",".join(key), ",".join(map(str, values))
                    ].append(line["line_no"])
    expected = [
        (*key, len(lines), min(lines), max(lines))
        for key, lines in lines_by_key.items()
        if len(lines) > 1
    ]
    assert_same_rows(checks.check_unique_keys(spark, data).collect(), expected)


def test_landing_profile_includes_all_rows(spark, data, tmp_path):
    profile_df = profiling.profile_landing_files(
        spark, by_hand.write_landing_csv(data, tmp_path)
    )
    assert_same_rows(profile_df.collect(), by_hand.expected_landing_profile(data))


@pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "empty_data"], indirect=True
)
def test_column_statistics_are_exact_except_approx_distinct_count(
    spark, data, tmp_path
):
    statistics = profiling.column_statistics(
        spark, data, target=str(tmp_path)
    ).collect()
    assert len(statistics) == 19
    tables = {
        name: by_hand.read(data, name) for name in ("fact_wait_times", "dim_hospitals")
    }
    for row in statistics:
        cells = [record[row.column_name] for record in tables[row.table_name]]
        values = [cell for cell in cells if cell is not None]
        null_count = len(cells) - len(values)
        assert (row.row_count, row.null_count, row.null_share) == (
            len(cells),
            null_count,
            null_count / len(cells) if cells else None,
        )
        assert (row.min_value, row.max_value) == (
            (str(min(values)), str(max(values))) if values else (None, None)
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_foreign_keys_match_dimension_rows_even_if_invalid(spark, tmp_path):
    landing = write_tables(
        tmp_path,
        raw_hospitals=[{"line_no": 1, "hospital_id": "0017", "bed_count": "none"}],
        raw_periods=[{"line_no": 1, "period_id": "3"}],
        raw_financials=[
            {"line_no": line_no, "hospital_id": hospital_id, "period_id": period_id}
            for line_no, hospital_id, period_id in (
                (1, "17.4", "3"),
                (2, "17.5", "4"),
                (3, "x", "NA"),
            )
        ],
    )
    assert sorted(collect_rows(checks.check_foreign_keys(spark, landing))) == [
        ("raw_financials", 2, "hospital_id", 18),
        ("raw_financials", 2, "period_id", 4),
    ]


def test_grain_audit_distinguishes_exact_duplicates_from_restatements(
    spark, warehouse_of
):
    waits = [
        wait(1, patients=5),
        wait(1, patients=5),
        wait(2, patients=3),
        wait(2, patients=3),
        wait(2, patients=9),
        wait(3),
    ]
    assert sorted(
        collect_rows(checks.wait_grain_audit(spark, warehouse_of(waits)))
    ) == [(1, 1, 2019, 2, 1, 1, 2, 5), (2, 1, 2019, 3, 2, 3, 5, 6)]


def test_completeness_audit_includes_years_and_hospitals_without_records(
    spark, warehouse_of
):
    waits = [
        wait(p90=5, pct=50, p50_wait_days=days, data_completeness="Complete")
        for days in (5, 6)
    ]
    waits += [
        wait(data_completeness=status) for status in ("Partial", "complete", None)
    ]
    audit = collect_rows(
        checks.data_completeness_audit(
            spark, warehouse_of(waits, [hospital(1), hospital(2)])
        )
    )
    assert len(audit) == 10
    assert audit[4:6] == [
        ("ON", 2018, 2, 2, 0, 0, 0, 0, 0, 0),
        ("ON", 2019, 2, 1, 2, 1, 0, 2, 3, 1),
    ]


def test_duplicate_key_counts_include_nulls_and_exclude_first_occurrence(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        [wait(record_id=record_id) for record_id in (1, 1, 1, 2, None, None)]
    )
    assert collect_rows(
        profiling.duplicate_key_counts(spark, data_dir), "key_name", "duplicate_rows"
    ) == [("record_id", 3), ("hospital_id", 0)]


def test_profiling_treats_nan_as_null(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"days": [1.0, float("nan"), None, 2.0]}),
        tmp_path / "fact_wait_times.parquet",
    )
    assert ("fact_wait_times", "days", 2) in collect_rows(
        profiling.null_counts(spark, data_dir)
    )
    assert collect_rows(
        profiling.numeric_summary(spark, data_dir),
        "value_count",
        "mean_value",
        "q1_value",
    ) == [(2, 1.5, 1.25)]


def test_quartiles_are_exact_for_low_and_high_cardinality_columns(spark, tmp_path):
    rows = [{"narrow": n % 4, "wide": n**2, "text": str(n)} for n in range(30_001)]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "numbers.parquet")
    summary_df = profiling.numeric_summary(spark, str(tmp_path), table="numbers")
    assert sorted(
        collect_rows(summary_df, "column_name", "q1_value", "median_value", "q3_value")
    ) == [
        ("narrow", 0.0, 1.0, 2.0),
        ("wide", 7_500.0**2, 15_000.0**2, 22_500.0**2),
    ]


def test_storage_report_matches_file_system(spark, small_data, awkward_data, tmp_path):
    for table in TABLES:
        df = spark.read.parquet(f"{awkward_data}/{table.name}.parquet")
        df = df.limit(0) if table.name == "dim_periods" else df
        df.repartition(2).write.parquet(
            f"{tmp_path}/{table.name}.parquet", partitionBy=table.divided_by
        )
    for data_dir in (small_data, str(tmp_path)):
        report = profiling.table_storage_report(spark, data_dir).collect()
        assert [row.size_rank for row in report] == [1, 2, 3, 4, 5]
        assert [row.total_bytes for row in report] == sorted(
            (row.total_bytes for row in report), reverse=True
        )
        for row in report:
            path = Path(data_dir, f"{row.table_name}.parquet")
            sizes = [
                file.stat().st_size
                for file in (path.rglob("part-*") if path.is_dir() else [path])
            ]
            assert (row.file_count, row.total_bytes) == (len(sizes), sum(sizes))
            assert row.row_count == spark.read.parquet(str(path)).count()
