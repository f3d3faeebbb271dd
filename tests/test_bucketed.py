"""Check that bucketed fact tables give the same results as unbucketed ones and join without a shuffle."""

import pytest
from pyspark.sql.functions import count, count_distinct, desc
from tests.compare import assert_matches_sql, assert_same_rows
from tests.metrics import get_executed_nodes, walk_plan
from waitmark.analyses.finance import spend_per_patient
from waitmark.plans.bucketed import (
    bucketed_province_year_summary,
    bucketed_spend_per_patient,
    write_bucketed,
)
from waitmark.reporting.views import vw_province_year_summary
from waitmark.specification import expected_sql

UNBUCKETED_EQUIVALENTS = {
    bucketed_province_year_summary: vw_province_year_summary,
    bucketed_spend_per_patient: spend_per_patient,
}


@pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "odd_data", "empty_data"]
)
def test_bucketed_results_match_unbucketed(spark, request, data):
    data_dir = request.getfixturevalue(data)
    for bucketed_query, unbucketed_query in UNBUCKETED_EQUIVALENTS.items():
        assert_matches_sql(
            bucketed_query(spark, data_dir), expected_sql(unbucketed_query), data_dir
        )
    summary_queries = bucketed_province_year_summary, vw_province_year_summary
    assert_same_rows(
        *(
            query(spark, data_dir, finances_once=True).collect()
            for query in summary_queries
        )
    )


@pytest.mark.parametrize("query", UNBUCKETED_EQUIVALENTS)
def test_fact_table_join_has_no_exchange(spark, medium_data, without_broadcasts, query):
    joins = [
        node
        for node in get_executed_nodes(query(spark, medium_data))
        if node.nodeName().endswith("Join")
    ]
    (fact_join,) = (node for node in joins if "share" in node.leftKeys().toString())
    node_names = [node.nodeName() for node in walk_plan(fact_join)]
    assert sum(name.startswith("Scan") for name in node_names) == 2 and not any(
        "Exchange" in name for name in node_names
    )


def test_skewed_hospital_is_spread_across_buckets(spark, medium_data, tmp_path):
    report = write_bucketed(
        spark, medium_data, index=str(tmp_path), namespace="spread", buckets=100
    ).collect()
    waits_df = spark.table("spread.bucketed_wait_times")
    counts_df = waits_df.groupBy("hospital_id").agg(
        count("*").alias("rows"), count_distinct("_metadata.file_name")
    )
    _, row_count, bucket_count = counts_df.orderBy(desc("rows")).first()
    # This hospital has a tenth of the rows. Splitting it by year alone would hit ten buckets and double their size.
    assert row_count > waits_df.count() / 11 and bucket_count > 60
    assert all(
        row.buckets == 100 and row.largest_bucket_rows < 1.6 * row.row_count / 100
        for row in report
    )
