"""Assertion helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gatebook.sources import schemas

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for every feed in a directory."""
    connection = duckdb.connect()
    for name in schemas.RAW_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that rows match in any order: doubles within 1e-11, all other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type).lower(), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual.collect(), expected.fetchall())
