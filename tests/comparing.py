"""Assertion helpers for comparing DataFrames with expected rows and DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playtally.sources.snapshot import TABLES
from playtally.sqltext import duckdb_sql

_DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def connect(snapshot: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = snapshot / f"{table}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, snapshot: Path) -> None:
    """Assert that a DataFrame's columns, types and rows match the named DuckDB query's result."""
    expected = connect(snapshot).sql(duckdb_sql(query_name))
    types = [
        _DUCKDB_TYPES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = ["" if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right
