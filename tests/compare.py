"""Helpers for comparing Spark results against DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@cache
def _connect_database(folder):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in `folder`."""
    return _connect_database(folder).cursor()


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_rows(rows):
    """Sort rows by their non-float values first, so that floating-point noise does not affect the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-9)
    return value == other


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, folder):
    """Assert that `df` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns}, {types}"
        assert_same_rows(df.collect(), expected.fetchall())
