"""Assertions that ignore row order, and helpers for querying the test tables without Spark."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pointlab.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir` and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    connection = connect(data_dir)
    relation = connection.sql(sql)
    types = [_to_spark_type(str(dtype).lower()) for dtype in relation.types]
    assert result.dtypes == list(
        zip(relation.columns, types)
    ), f"{result.dtypes} != {relation.columns, types}"
    assert_same_rows(result, relation.fetchall())


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype)
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple:
        exact = ["" if isinstance(value, float) else repr(value) for value in row]
        return exact, [
            math.inf if math.isnan(value) else round(value, 7)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(expected)
        )
    return value == expected
