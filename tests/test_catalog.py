"""Tests for catalog tables and views, the catalog listing, and ad hoc SQL."""

import pytest
from pyspark.errors import ParseException

from tests import by_hand
from tests.builders import make_df, hospital, wait
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.metrics import count_scanned_rows
from waitmark.reporting import views
from waitmark.reporting.catalog import (
    adhoc_sql,
    create_namespace,
    create_star_schema,
    publish_bi_views,
    publish_table_functions,
    warehouse_catalog,
)
from waitmark.schema import HOSPITALS, PERIODS, TABLES, WAITS
from waitmark.sources.layout import write_clustered
from waitmark.specification import expected_sql

TYPE_FAMILIES = {
    "BIGINT": "integer",
    "INTEGER": "integer",
    "VARCHAR": "text",
    "BOOLEAN": "boolean",
}


def test_published_views_are_queryable_by_name_and_reflect_appended_rows(
    spark, small_data, tmp_path
):
    write_clustered(spark, small_data, target=str(tmp_path))
    for _ in range(2):
        counts_df = publish_bi_views(spark, str(tmp_path), namespace="clients")
    assert_matches_sql(counts_df, expected_sql(publish_bi_views), small_data)
    for view in views.VIEWS:
        assert_matches_sql(
            spark.table(f"clients.{view}"),
            expected_sql(getattr(views, view)),
            small_data,
        )

    for table, row in (
        (HOSPITALS, hospital(-1)),
        (WAITS, wait(-1, patients=5, record_id=-1)),
    ):
        make_df(spark, table.name, [row]).write.saveAsTable(
            f"clients.{table.name}", mode="append", partitionBy=table.divided_by
        )
    card_df = spark.sql(
        "SELECT total_patients_10yr FROM clients.vw_hospital_performance_card WHERE hospital_id = -1"
    )
    assert collect_rows(card_df) == [(5,)]


def test_catalog_tables_have_defaults_and_comments(spark, tmp_path):
    for table in TABLES:
        make_df(spark, table.name, []).write.parquet(f"{tmp_path}/{table.name}.parquet")
    create_star_schema(
        spark, "described", create_namespace(spark, "described", str(tmp_path))
    )
    spark.sql(
        "INSERT INTO described.dim_periods (period_id, fiscal_year, fiscal_year_label) VALUES (1, 2014, '2014-15')"
    )
    assert collect_rows(spark.table("described.dim_periods")) == [
        (1, 2014, "2014-15", False, False)
    ]
    assert (
        spark.catalog.getTable("described.fact_wait_times").description == WAITS.comment
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("described.fact_wait_times")
    )


def test_publish_does_not_drop_managed_table(spark, small_data):
    create_namespace(spark, "occupied")
    spark.range(3).write.saveAsTable("occupied.dim_hospitals")
    with pytest.raises(ValueError, match="managed"):
        publish_bi_views(spark, small_data, namespace="occupied")
    assert spark.table("occupied.dim_hospitals").count() == 3


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_catalog_listing_describes_every_table_and_view(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    statements = {(table.name, "table"): f"FROM {table.name}" for table in TABLES}
    statements |= {
        (view, "view"): expected_sql(getattr(views, view)) for view in views.VIEWS
    }
    for object_key, statement in statements.items():
        result = connect_duckdb(data_dir).sql(statement)
        columns = list(zip(result.columns, result.types))
        row_count = len(result.fetchall())
        for position, (name, data_type) in enumerate(columns, 1):
            expected.append(
                (
                    *object_key,
                    name,
                    position,
                    TYPE_FAMILIES.get(str(data_type), "fractional"),
                    row_count,
                )
            )
    listing = warehouse_catalog(spark, data_dir).collect()
    assert_same_rows([(*row[:5], row.row_count) for row in listing], expected)
    assert all(
        row.data_type and (row.comment or row.object_type == "view") for row in listing
    )


def test_catalog_listing_includes_newly_created_view(spark, small_data):
    warehouse_catalog(spark, small_data, namespace="growing")
    spark.sql(
        "CREATE VIEW growing.Years AS SELECT fiscal_year AS Year FROM growing.dim_periods"
    )
    listing_df = warehouse_catalog(spark, small_data, namespace="growing")
    assert collect_rows(
        listing_df.filter(listing_df.object_name == "years"), "column_name", "row_count"
    ) == [("year", len(by_hand.read(small_data, PERIODS.name)))]


def test_adhoc_sql_has_read_only_access_to_tables_and_views(spark, awkward_data):
    query = """SELECT hospital_id FROM dim_hospitals ANTI JOIN vw_hospital_performance_card USING (hospital_id)
               WHERE hospital_id > :after ORDER BY hospital_id DESC; -- the silent ones"""
    assert collect_rows(
        adhoc_sql(spark, awkward_data, query=query, parameters={"after": 2})
    ) == [(4,), (3,)]
    for statement in (
        "DROP VIEW dim_periods",
        "INSERT OVERWRITE dim_periods SELECT * FROM dim_periods",
        "WITH same AS (SELECT * FROM dim_periods) INSERT INTO dim_periods SELECT * FROM same",
        "SHOW TABLES; DROP VIEW dim_periods",
        "-- a comment that goes on \\\nSHOW \nDROP VIEW dim_periods",
    ):
        with pytest.raises(ParseException):
            adhoc_sql(spark, awkward_data, query=statement)


def test_adhoc_sql_can_show_and_describe_tables(spark, awkward_data):
    table_rows = adhoc_sql(
        spark, awkward_data, query="/* what is there? */ show tables;"
    ).collect()
    assert {row.tableName for row in table_rows} >= {
        *views.VIEWS,
        *(table.name for table in TABLES),
    }
    column_rows = adhoc_sql(spark, awkward_data, query="DESCRIBE dim_periods").collect()
    assert [row.col_name for row in column_rows] == PERIODS.columns


@pytest.mark.parametrize(
    ("arguments", "condition"),
    [
        ("", "true"),
        ("category => :category", "category = 'Cardiac'"),
        (
            "province_code => 'QC', fiscal_year => 2020",
            "province_code = 'QC' AND fiscal_year = 2020",
        ),
        ("fiscal_year => 1900", "false"),
    ],
)
def test_table_functions_accept_named_filter_arguments(
    spark, small_data, arguments, condition
):
    metrics_sql = """sum(patient_count)::BIGINT AS total_patients, round(avg(p90_wait_days * 10)) / 10 AS avg_p90_wait_days,
                 round(avg(pct_within_benchmark * 10)) / 10 AS avg_benchmark_pct"""
    hospital_count_sql = "count(DISTINCT hospital_id) AS reporting_hospitals"
    for function, columns_sql in {
        "province_comparison": f"province_code, {hospital_count_sql}",
        "procedure_comparison": f"procedure_id, name AS procedure_name, benchmark_90_days, urban_rural, {hospital_count_sql}",
        "hospital_comparison": "hospital_id, hospital_name, province_code, urban_rural",
    }.items():
        query = f"SELECT * FROM {function}({arguments})"
        expected = f"""SELECT {columns_sql}, {metrics_sql} FROM fact_wait_times JOIN dim_hospitals USING (hospital_id)
                       JOIN dim_procedures USING (procedure_id) JOIN dim_periods USING (period_id)
                       WHERE {condition} GROUP BY ALL"""
        result_df = adhoc_sql(
            spark, small_data, query=query, parameters={"category": "Cardiac"}
        )
        assert_matches_sql(result_df, expected, small_data)


def test_table_function_arguments_are_pushed_down_to_scans(spark, small_data, tmp_path):
    write_clustered(spark, small_data, target=str(tmp_path))
    publish_table_functions(spark, str(tmp_path), namespace="filtered")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.sql("USE filtered")
    filtered_df = session.sql(
        "SELECT * FROM province_comparison(fiscal_year => 2020, category => 'Cardiac')"
    )
    year_count_sql = "SELECT count(*) FROM fact_wait_times JOIN dim_periods USING (period_id) WHERE fiscal_year = 2020"
    assert [(count_scanned_rows(filtered_df, "fact_wait_times"),)] == connect_duckdb(
        small_data
    ).sql(year_count_sql).fetchall()
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(fiscal_year,2020)" in plan
        and "EqualTo(category,Cardiac)" in plan
        and "NestedLoop" not in plan
    )
