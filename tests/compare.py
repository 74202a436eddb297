"""Helpers for collecting results and comparing them with each other or with DuckDB."""

import math

import duckdb

from tests.builders import INPUT_TABLES


def records(table):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return table.toArrow().to_pylist()


def _sort_rows(rows):
    def get_sort_key(row):
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats + [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=get_sort_key)


def values(table, *columns):
    """Collect a DataFrame's rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row.values()) for row in records(table.selectExpr(*columns or "*"))]
    assert len(rows) == len(set(rows))
    return set(rows)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two lists of dictionaries have the same columns and rows, ignoring row order."""
    assert len(actual) == len(expected)
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    sorted_results = (
        _sort_rows([tuple(row.values()) for row in rows]) for rows in (actual, expected)
    )
    for left, right in zip(*sorted_results, strict=True):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), (left, right)


def query_duckdb(folder, sql):
    """Run a DuckDB query over the input tables in ``folder`` and return rows as dictionaries."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table().to_pylist()
