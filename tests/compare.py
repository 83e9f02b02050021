"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattledger.duckdb_sql import load_statement
from wattledger.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-6,
) -> None:
    """Assert that the rows match, including duplicates. Floats use a tolerance because summation order can vary."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir) / f"{name}.parquet"
        if table_path.exists():
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(load_statement(name)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement's output."""
    expected = connect_duckdb(data_dir).sql(load_statement(name))
    spark_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    rows = expected.fetchall()
    assert rows, "the input has no case that this statement reports"
    assert_same_rows(result_df, rows)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. Once the DataFrame is collected, this is the final executed plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value for index, value in enumerate(row) if index not in float_indices
        ]
        return repr(exact_values), [
            math.inf if row[index] is None else row[index]
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
