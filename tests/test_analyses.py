"""Check the analyses against hand-computed results for edge cases: thresholds, ties and missing data."""

import pytest

from tests import by_hand
from tests.builders import make_financial_record, hospital, wait
from tests.compare import assert_same_rows, collect_rows
from waitmark.analyses import finance, hospitals, procedures, provinces, trends
from waitmark.reporting import dashboard, views


def test_compliance_bands_include_lower_bound(spark, warehouse_of):
    data_dir = warehouse_of([wait(pct=pct) for pct in (90.0, 89.9, 70.0, 69.9, None)])
    statuses = collect_rows(
        procedures.wait_record_detail(spark, data_dir, first=4), "benchmark_status"
    )
    assert statuses == [("Met",), ("Near-Miss",), ("Near-Miss",), ("Missed",)]
    band_columns = (
        "records_met_benchmark",
        "records_near_miss",
        "records_missed_benchmark",
    )
    assert collect_rows(
        hospitals.hospital_scorecard(spark, data_dir), *band_columns
    ) == [(1, 2, 1)]


def test_grades_and_goals_use_unrounded_mean(spark, warehouse_of):
    data_dir = warehouse_of([wait(pct=89.9), wait(pct=90.0)])
    assert collect_rows(
        hospitals.hospital_scorecard(spark, data_dir),
        "overall_benchmark_pct",
        "performance_grade",
    ) == [(90.0, "B")]
    below_goal_df = provinces.provinces_missing_benchmark(
        spark, data_dir, goal=90, low_mark=90
    )
    assert collect_rows(
        below_goal_df,
        "avg_benchmark_pct",
        "records_below_90pct",
        "pct_records_below_threshold",
    ) == [(90.0, 1, 50.0)]


def test_rounds_half_away_from_zero(spark, warehouse_of):
    result = procedures.procedure_waits(
        spark, warehouse_of([wait(p90=0.2), wait(p90=0.3)])
    )
    assert collect_rows(result, "avg_p90_wait", "avg_days_over_benchmark") == [
        (0.3, -99.8)
    ]


def test_mean_just_below_half_is_not_double_rounded(spark, warehouse_of):
    data_dir = warehouse_of([wait(p90=0.2)] * 499_999 + [wait(p90=0.1)] * 500_001)
    assert collect_rows(dashboard.national_kpis(spark, data_dir)) == [
        (1_000_000, 0.1, None, 1)
    ]


def test_national_tier_average_weights_provinces_equally(spark, warehouse_of):
    waits = [wait(1, p90=10, pct=80)] * 3 + [wait(2, p90=30, pct=70)]
    data_dir = warehouse_of(waits, [hospital(1, "ON"), hospital(2, "QC")])
    columns = (
        "province_code",
        "national_avg_p90",
        "days_vs_national_avg",
        "performance_tier",
    )
    assert collect_rows(provinces.province_tiers(spark, data_dir), *columns) == [
        ("ON", 20.0, -10.0, "Top Performer"),
        ("QC", 20.0, 10.0, "Below Average"),
    ]
    assert collect_rows(dashboard.national_kpis(spark, data_dir), "avg_p90_wait") == [
        (15.0,)
    ]


def test_province_mean_weights_records_equally(spark, warehouse_of):
    data_dir = warehouse_of([wait(1, p90=10)] * 3 + [wait(2, p90=30)])
    result = hospitals.hospitals_above_province(spark, data_dir)
    assert collect_rows(
        result, "hospital_id", "provincial_avg_p90", "days_vs_province_avg"
    ) == [(2, 15.0, 15.0)]


def test_tied_hospitals_share_rank_and_null_waits_rank_first(spark, warehouse_of):
    waits = [
        wait(3, p90=200),
        wait(1, p90=200),
        wait(2, p90=150),
        wait(4, p90=None),
        wait(1, p90=999, procedure_id=2),
    ]
    data_dir = warehouse_of(
        waits, [hospital(1), hospital(2), hospital(3), hospital(4, "QC")]
    )
    columns = (
        "hospital_id",
        "rank_in_province",
        "dense_rank_in_province",
        "row_num_in_province",
        "national_rank",
    )
    assert collect_rows(hospitals.hospital_wait_ranks(spark, data_dir), *columns) == [
        (1, 1, 1, 1, 2),
        (3, 1, 1, 2, 2),
        (2, 3, 2, 3, 4),
        (4, 1, 1, 1, 1),
    ]


def test_ties_share_rank_across_partitions(spark, warehouse_of, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = warehouse_of(
        [wait(i, p90=50 if i <= 300 else 40) for i in range(1, 401)]
    )
    columns = (
        "hospital_id",
        "row_num_in_province",
        "rank_in_province",
        "dense_rank_in_province",
        "national_rank",
    )
    assert collect_rows(hospitals.hospital_wait_ranks(spark, data_dir), *columns) == [
        (i, i, *((1, 1, 1) if i <= 300 else (301, 2, 301))) for i in range(1, 401)
    ]


@pytest.mark.parametrize(
    ("best_last", "label"),
    [(False, hospitals.PRIORITY_LABEL), (True, hospitals.MODEL_LABEL)],
)
def test_quartiles_assign_remainder_to_first_buckets(
    spark, warehouse_of, best_last, label
):
    waits = [wait(i, pct=10 * i, patients=i) for i in range(1, 7) for _ in range(20)]
    result = hospitals.hospital_quartiles(
        spark, warehouse_of(waits + [wait(7)] * 19), best_last=best_last
    ).collect()
    assert [(row.hospital_id, row.volume_quartile) for row in result] == [
        (6, 4),
        (5, 3),
        (4, 2),
        (3, 2),
        (2, 1),
        (1, 1),
    ]
    assert [row.strategic_classification for row in result] == [label] + [
        "Standard"
    ] * 5


def test_yoy_compares_with_previous_reported_year(spark, warehouse_of):
    data_dir = warehouse_of([wait(year=2014, p90=10.1), wait(year=2016, p90=10.3)])
    columns = ("fiscal_year", "prev_year_p90", "yoy_change_days", "next_year_p90")
    assert collect_rows(provinces.province_yoy(spark, data_dir), *columns) == [
        (2014, None, None, 10.3),
        (2016, 10.1, 0.2, None),
    ]


def test_spend_growth_requires_consecutive_years(spark, warehouse_of):
    financials = [
        make_financial_record(year=year, actual_spend_cad=spend)
        for year, spend in ((2014, 800), (2015, 801), (2017, 900))
    ]
    result = finance.province_year_resources(
        spark, warehouse_of([], financials=financials)
    )
    assert collect_rows(result, "fiscal_year", "spend_growth_pct") == [
        (2014, None),
        (2015, 0.13),
        (2017, None),
    ]


def test_rolling_average_uses_partial_window_at_both_ends(spark, warehouse_of):
    data_dir = warehouse_of(
        [wait(year=2014, p90=10), wait(year=2015, p90=20), wait(year=2016, p90=60)]
    )
    result = trends.rolling_national_wait(spark, data_dir)
    assert collect_rows(result, "rolling_3yr_avg", "cumulative_avg") == [
        (15.0, 10.0),
        (30.0, 15.0),
        (40.0, 30.0),
    ]


def test_percentiles_interpolate(spark, warehouse_of):
    data_dir = warehouse_of([wait(p90=days) for days in (1.0, 1.3, 1.4, 2.0, None)])
    columns = ("q1_p90", "median_p90", "q3_p90", "iqr_days", "observations")
    assert collect_rows(
        procedures.procedure_wait_spread(spark, data_dir), *columns
    ) == [(1.2, 1.4, 1.6, 0.3, 5)]


@pytest.mark.parametrize(
    ("longest", "whisker", "outliers"), [(7.0, 7.0, []), (7.1, 4.0, [(5, "high")])]
)
def test_wait_equal_to_iqr_fence_is_not_an_outlier(
    spark, warehouse_of, longest, whisker, outliers
):
    data_dir = warehouse_of([wait(p90=days) for days in (1, 2, 3, 4, longest)])
    box_stats = collect_rows(
        procedures.procedure_box_stats(spark, data_dir),
        "q1_p90",
        "q3_p90",
        "whisker_low",
        "whisker_high",
    )
    assert box_stats == [(2.0, 4.0, 1.0, whisker)]
    assert (
        collect_rows(
            procedures.procedure_outliers(spark, data_dir), "record_id", "side"
        )
        == outliers
    )


def test_recovery_cohorts_require_pre_during_and_post_covid_data(spark, warehouse_of):
    waits = [wait(4, 2018, pct=80), wait(4, 2022, pct=90)]
    for i, post_covid_pct in enumerate((80.0, 75.0, 74.9), 1):
        waits += [
            wait(i, 2018, pct=80),
            wait(i, 2020, pct=50),
            wait(i, 2022, pct=post_covid_pct),
        ]
    result = trends.covid_recovery_cohorts(spark, warehouse_of(waits))
    assert collect_rows(
        result, "recovery_status", "hospital_count", "avg_net_recovery_pts"
    ) == [
        ("Full Recovery", 1, 0.0),
        ("Near Recovery", 1, -5.0),
        ("Still Lagging", 1, -5.1),
    ]


def test_improvement_can_be_measured_between_any_two_years(spark, warehouse_of):
    waits = [
        wait(1, 2015, pct=60.1),
        wait(1, 2018, pct=75.1),
        wait(2, 2015, pct=70),
        wait(2, 2018, pct=69.9),
        wait(3, 2018, pct=99),
    ]
    result = hospitals.most_improved_hospitals(
        spark, warehouse_of(waits), first_year=2015, last_year=2018
    )
    assert collect_rows(
        result, "bench_2018", "benchmark_pct_gained", "improvement_category"
    ) == [
        (75.1, 15.0, "Major Improvement"),
        (69.9, -0.1, "Declined"),
    ]


@pytest.mark.parametrize(("finances_once", "nurses"), [(False, 300), (True, 100)])
def test_summary_view_fans_out_financials_unless_finances_once(
    spark, warehouse_of, finances_once, nurses
):
    data_dir = warehouse_of(
        [wait(procedure_id=i) for i in (1, 2, 3)],
        financials=[make_financial_record(nursing_fte=100)],
    )
    summary_df = views.vw_province_year_summary(
        spark, data_dir, finances_once=finances_once
    )
    assert collect_rows(summary_df, "total_nursing_fte") == [(nurses,)]


def test_stddev_rounds_half_up(spark, warehouse_of):
    data_dir = warehouse_of([wait(p90=days) for days in (100, 100, 100, 102.3)])
    assert collect_rows(
        views.vw_hospital_performance_card(spark, data_dir), "wait_time_variability"
    ) == [(1.2,)]


def test_spend_without_patients_sorts_last(spark, warehouse_of):
    financials = [
        make_financial_record(1, total_budget_cad=9, actual_spend_cad=9),
        make_financial_record(2, total_budget_cad=0, actual_spend_cad=5),
        make_financial_record(3, total_budget_cad=-(2**63), actual_spend_cad=2**63 - 1),
    ]
    data_dir = warehouse_of(
        [wait(2, patients=2), wait(3, patients=2)], financials=financials
    )
    report_df = finance.spend_per_patient(spark, data_dir)
    assert collect_rows(
        report_df, "spend_per_patient_cad", "budget_variance_pct", "budget_status"
    ) == [
        (2**62, -200.0, "Over Budget"),
        (3, None, "Over Budget"),
        (None, 0.0, "Within Budget"),
    ]


def test_rural_urban_gap_keeps_only_longer_rural_waits(spark, warehouse_of):
    hospital_rows = [hospital(1, "ON"), hospital(2, "QC"), hospital(3, "QC", "Rural")]
    data_dir = warehouse_of(
        [wait(1, p90=5), wait(2, p90=9), wait(3, p90=8)], hospital_rows
    )
    assert provinces.rural_urban_gap(spark, data_dir).isEmpty()
    assert collect_rows(
        provinces.province_equity_matrix(spark, data_dir), "province_code", "gap_days"
    ) == [("ON", None), ("QC", -1.0)]


def test_formats_volume_and_gap_labels(spark, warehouse_of):
    waits = [
        wait(1, p90=5, patients=1_200),
        wait(2, p90=17.4),
        wait(1, p90=9, procedure_id=2),
        wait(2, p90=6, procedure_id=2),
    ]
    data_dir = warehouse_of(waits, [hospital(1), hospital(2, setting="Rural")])
    assert collect_rows(
        dashboard.national_kpis(spark, data_dir, labelled=True), "volume_label"
    ) == [("1,203",)]
    assert collect_rows(
        procedures.procedure_equity_gap(spark, data_dir, labelled=True), "gap_label"
    ) == [("-3d",), ("+12d",)]


def test_rounding_before_filtering_returns_fewer_long_waits(spark, warehouse_of):
    data_dir = warehouse_of([wait(p90=days) for days in (200.0, 200.1, 200.4, 200.5)])
    assert collect_rows(
        procedures.long_waits(spark, data_dir), "record_id", "over_when_rounded"
    ) == [(2, False), (3, False), (4, True)]
    assert collect_rows(
        procedures.long_waits_rounded(spark, data_dir), "record_id"
    ) == [(4,)]
    assert collect_rows(
        procedures.long_waits_rounded(spark, data_dir, days=200.9), "record_id"
    ) == [(4,)]


def test_same_name_hospitals_merge_only_in_reports_without_ids(spark, warehouse_of):
    same_name_hospitals = [hospital(i, hospital_name="Twin") for i in (1, 2)]
    data_dir = warehouse_of(
        [wait(1, 2020, p90=301), wait(2, 2020, p90=303)], same_name_hospitals
    )
    assert hospitals.hospitals_with_extreme_wait(spark, data_dir).count() == 2
    assert collect_rows(hospitals.recent_long_waits(spark, data_dir)) == [
        ("Twin", 302.0, 302.0)
    ]


def test_hospitals_offering_all_counts_distinct_procedure_codes(spark, warehouse_of):
    data_dir = warehouse_of([wait(1), wait(1), wait(2), wait(2, 2014, procedure_id=2)])
    assert collect_rows(
        hospitals.hospitals_offering_all(spark, data_dir), "hospital_id"
    ) == [(2,)]
    assert hospitals.hospitals_offering_all(
        spark, data_dir, codes=["HIP_REP", "it's unknown"]
    ).isEmpty()


def test_wide_matrix_has_one_column_per_reported_year(spark, warehouse_of):
    data_dir = warehouse_of(
        [wait(1, 2016, pct=50), wait(2, 2014, pct=75)],
        [hospital(1, "QC"), hospital(2, "ON")],
    )
    wide_df = provinces.province_year_matrix_wide(spark, data_dir)
    assert wide_df.columns == ["province_code", "2014-15", "2016-17"]
    assert collect_rows(wide_df) == [("ON", 75.0, None), ("QC", None, 50.0)]


def test_wide_matrix_matches_long_format(spark, awkward_data):
    wide_df = provinces.province_year_matrix_wide(spark, awkward_data)
    cells = [
        (row[0], label, value)
        for row in wide_df.collect()
        for label, value in zip(wide_df.columns[1:], row[1:])
    ]
    assert cells == collect_rows(provinces.province_year_matrix(spark, awkward_data))


def test_wide_matrix_writes_to_parquet_with_empty_or_colliding_labels(
    spark, warehouse_of, tmp_path
):
    waits = [wait(year=year, pct=year - 2000) for year in (2014, 2015, 2016)]
    periods = by_hand.read(warehouse_of(waits), "dim_periods")
    relabelled = [
        period | {"fiscal_year_label": label}
        for period, label in zip(periods, ("fy", "FY", ""))
    ]
    wide_df = provinces.province_year_matrix_wide(
        spark, warehouse_of(waits, dim_periods=relabelled)
    )
    wide_df.write.parquet(f"{tmp_path}/matrix")
    stored_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert stored_df.first().asDict() == {
        "province_code": "ON",
        "": 16.0,
        "FY": 15.0,
        "fy'": 14.0,
    }


def test_fiscal_calendar_handles_century_rollover(spark, warehouse_of):
    calendar_df = trends.fiscal_calendar(
        spark, warehouse_of([], financials=[make_financial_record(year=2099)])
    )
    assert collect_rows(calendar_df)[-1] == (86, 2099, "2099-00", False, False)


def test_dashboard_filters(spark, warehouse_of):
    data_dir = warehouse_of(
        [
            wait(year=2014, pct=10),
            wait(year=2015, pct=20),
            wait(year=2015, pct=60, procedure_id=3),
        ]
    )
    summary_df = dashboard.province_category_summary(
        spark, data_dir, category="Diagnostic"
    )
    assert collect_rows(summary_df, "category", "benchmark_pct") == [
        ("Diagnostic", 60.0)
    ]
    assert collect_rows(
        dashboard.province_slice(spark, data_dir, fiscal_year=2015),
        "sliced_by",
        "benchmark_pct",
    ) == [("year", 40.0)]
    both_filters_df = dashboard.province_slice(
        spark, data_dir, fiscal_year=2015, category="Orthopaedic"
    )
    assert collect_rows(both_filters_df, "sliced_by", "benchmark_pct") == [
        ("both", 20.0)
    ]


def test_hospital_table_keeps_hospitals_without_wait_records(spark, warehouse_of):
    data_dir = warehouse_of([wait(2, patients=7)], [hospital(i) for i in (3, 2, 1)])
    page_df = dashboard.hospital_table(spark, data_dir, first=2)
    assert collect_rows(page_df, "hospital_name", "total_patients") == [
        ("Hospital 1", None),
        ("Hospital 2", 7),
    ]


@pytest.mark.parametrize(
    ("text", "found"), [("HÔPITAL", [1]), ("hopital", [2]), ("%", [3]), ("h_pital", [])]
)
def test_search_is_case_insensitive_and_treats_wildcards_literally(
    spark, warehouse_of, text, found
):
    hospital_rows = [
        hospital(i, hospital_name=name)
        for i, name in enumerate(("L'hôpital", "HOPITAL", "100%"), 1)
    ]
    data_dir = warehouse_of([wait(1), wait(2), wait(3)], hospital_rows)
    assert [
        row.hospital_id
        for row in dashboard.search_hospitals(spark, data_dir, text=text).collect()
    ] == found


def test_best_year_is_null_when_any_year_has_null_compliance(spark, warehouse_of):
    waits = [
        wait(1, 2014, pct=70),
        wait(1, 2015, pct=80.5),
        wait(2, 2014, pct=99),
        wait(2, 2015),
    ]
    data_dir = warehouse_of(waits, [hospital(1, "ON"), hospital(2, "QC")])
    assert collect_rows(
        provinces.gap_to_best_year(spark, data_dir),
        "province_best_ever",
        "gap_to_best_year",
    ) == [(80.5, -10.5), (80.5, 0.0), (None, None), (None, None)]


def test_worst_province_procedures_sorts_nulls_first_and_breaks_ties_by_province(
    spark, warehouse_of
):
    waits = [
        wait(1, p90=150),
        wait(2, p90=120, procedure_id=2),
        wait(2),
        wait(1, p90=999, procedure_id=3),
    ]
    waits += [wait(1, p90=120, procedure_id=2)]
    data_dir = warehouse_of(waits, [hospital(1, "QC"), hospital(2, "BC")])
    worst_df = procedures.worst_province_procedures(spark, data_dir, top=3)
    assert collect_rows(
        worst_df, "province_code", "procedure_id", "pct_over_benchmark"
    ) == [("BC", 1, None), ("BC", 2, 50.0), ("QC", 1, 50.0)]


def test_tied_provinces_share_rank_and_rank_change_uses_last_ranked_year(
    spark, warehouse_of
):
    pcts_by_hospital = {1: (80, 70, 60), 2: (80, None, 90), 3: (50, 75, 55)}
    waits = [
        wait(i, year, pct=pct)
        for i, pcts in pcts_by_hospital.items()
        for year, pct in enumerate(pcts, 2014)
    ]
    data_dir = warehouse_of(
        waits, [hospital(1, "AB"), hospital(2, "BC"), hospital(3, "ON")]
    )
    columns = ("province_code", "year_rank", "pct_change", "rank_change", "direction")
    assert collect_rows(
        provinces.province_rank_movement(spark, data_dir), *columns
    ) == [
        ("AB", 1, None, None, None),
        ("BC", 1, None, None, None),
        ("ON", 3, None, None, None),
        ("ON", 1, 25.0, 2, "up"),
        ("AB", 2, -10.0, -1, "down"),
        ("BC", 1, 10.0, 0, "same"),
        ("AB", 2, -10.0, 0, "same"),
        ("ON", 3, -20.0, -2, "down"),
    ]


def test_top_bottom_provinces_breaks_ties_by_name(spark, warehouse_of):
    hospital_rows = [hospital(i, code) for i, code in enumerate("ABCDE")]
    data_dir = warehouse_of(
        [wait(i, pct=pct) for i, pct in enumerate((90, 70, 70, 10, None))],
        hospital_rows,
    )
    assert collect_rows(dashboard.top_bottom_provinces(spark, data_dir, each=2)) == [
        ("top", 1, "Province A", 90.0),
        ("top", 2, "Province B", 70.0),
        ("bottom", 1, "Province D", 10.0),
        ("bottom", 2, "Province B", 70.0),
    ]


def test_financial_coverage_counts_records_with_null_budget(spark, warehouse_of):
    financials = [
        make_financial_record(1, year, total_budget_cad=None)
        for year in range(2014, 2019)
    ]
    financials += [
        make_financial_record(2, year, total_budget_cad=budget)
        for year, budget in enumerate((1_000_000, 1_010_000, None, None), 2014)
    ]
    data_dir = warehouse_of([], [hospital(i) for i in (1, 2, 3)], financials)
    columns = ("hospital_id", "financial_records", "avg_budget_millions", "data_status")
    assert collect_rows(finance.financial_coverage(spark, data_dir), *columns) == [
        (3, 0, 0.0, "No financial data"),
        (2, 4, 1.01, "Partial data"),
        (1, 5, 0.0, "Complete"),
    ]


def test_efficiency_score_uses_median_of_same_hospital_type(spark, warehouse_of):
    hospital_rows = [hospital(i) for i in range(1, 5)] + [
        hospital(5, hospital_type="Teaching")
    ]
    financials = [
        make_financial_record(i, actual_spend_cad=spend)
        for i, spend in enumerate((100, 600, 0, 50, 7), 1)
    ]
    waits = [
        wait(1, patients=4),
        wait(1, patients=6),
        wait(2, patients=20),
        wait(3),
        wait(4, patients=0),
        wait(5),
    ]
    scores_df = finance.hospital_efficiency_score(
        spark, warehouse_of(waits, hospital_rows, financials)
    )
    assert sorted(
        collect_rows(
            scores_df,
            "hospital_id",
            "spend_per_patient",
            "peer_median",
            "efficiency_score",
        )
    ) == [(1, 10.0, 20.0, 200.0), (2, 30.0, 20.0, 200 / 3), (5, 7.0, 7.0, 100.0)]


def test_correlation_averages_tied_ranks_and_is_null_for_constant_input(
    spark, warehouse_of
):
    hospital_rows = [hospital(i, bed_count=beds) for i, beds in enumerate((3, 9, 3, 1))]
    resources = zip((1, 3, 10, None), (3, 9, 3, 1))
    financials = [
        make_financial_record(i, nursing_fte=nurses, or_rooms=rooms)
        for i, (nurses, rooms) in enumerate(resources)
    ]
    waits = [
        wait(0, p90=1),
        wait(1, p90=1),
        wait(1, p90=3),
        wait(2, p90=6),
        wait(3, p90=9),
    ]
    assert_same_rows(
        finance.resources_vs_waits(
            spark, warehouse_of(waits, hospital_rows, financials)
        ).collect(),
        [
            (
                2019,
                "nursing_fte",
                "p90_wait_days",
                3,
                9 / (6 * 14) ** 0.5,
                1.5 / (1.5 * 2) ** 0.5,
            ),
            (2019, "or_rooms", "p90_wait_days", 4, None, None),
        ],
    )


def test_detail_view_percentage_is_null_for_zero_target(spark, warehouse_of):
    waits = [
        wait(p90=100, procedure_id=2),
        wait(2, p90=100.4, procedure_id=2, patients=4),
        wait(p90=5, procedure_id=3),
    ]
    detail_df = views.vw_procedure_year_detail(spark, warehouse_of(waits))
    assert sorted(
        collect_rows(
            detail_df,
            "procedure_id",
            "total_patients",
            "avg_p90_wait_days",
            "pct_of_benchmark_target",
        )
    ) == [(2, 5, 100.2, 125.3), (3, 1, 5.0, None)]


def test_equity_view_counts_hospital_once_across_same_name_procedures(
    spark, warehouse_of
):
    same_name_procedures = [
        {"procedure_id": i, "name": "Hip", "category": "Orthopaedic"} for i in (1, 2)
    ]
    waits = [
        wait(1, p90=10),
        wait(1, p90=20, procedure_id=2),
        wait(2, p90=60),
        wait(3, pct=50),
    ]
    hospital_rows = [
        hospital(1),
        hospital(2, hospital_type="Rural"),
        hospital(3, setting="Rural"),
    ]
    view_df = views.vw_urban_rural_equity(
        spark, warehouse_of(waits, hospital_rows, dim_procedures=same_name_procedures)
    )
    assert sorted(
        collect_rows(
            view_df,
            "urban_rural",
            "avg_p90_wait_days",
            "avg_benchmark_pct",
            "hospital_count",
        )
    ) == [("Rural", None, 50.0, 1), ("Urban", 30.0, None, 2)]
