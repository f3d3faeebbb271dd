"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from waitmark.cli import discover_jobs
from waitmark.specification import expected_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if expected_sql(job)
}

# Case name -> (dataset fixture, auto broadcast join threshold).
CASES = {
    "sample": ("medium_data", "10MB"),
    "awkward, nothing broadcast": ("awkward_data", "-1"),
    "odd": ("odd_data", "10MB"),
    "empty": ("empty_data", "10MB"),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Return a comparison future per selected query. Jobs on small tables are mostly idle, so they run concurrently."""
    dataset, threshold = CASES[request.param]
    data_dir = request.getfixturevalue(dataset)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(query):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert_matches_sql(query(session, data_dir), expected_sql(query), data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, JOBS_WITH_SQL[name]) for name in selected}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_reference_sql_results_are_not_empty(request, data):
    connection = connect_duckdb(request.getfixturevalue(data))
    assert [
        name
        for name, query in JOBS_WITH_SQL.items()
        if not connection.sql(expected_sql(query)).limit(1).fetchall()
    ] == []
