"""Helpers for comparing a DataFrame with DuckDB query results over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from milepost.sql_definitions import with_common_tables

# Maps each DuckDB type that a query may return to its Spark type name.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def fetch_sql_rows(query: str, tables_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the library's CTEs."""
    with open_tables(tables_dir) as connection:
        return connection.sql(with_common_tables(query)).fetchall()


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that the DataFrame matches the query's columns, types and rows, ignoring row order."""
    with open_tables(tables_dir) as connection:
        expected = connection.sql(query)
        assert df.dtypes == list(
            zip(
                expected.columns, (_SPARK_TYPES[str(dtype)] for dtype in expected.types)
            )
        )
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]
