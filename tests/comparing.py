"""Compare results as multisets of rows."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    return pa.table(connection.sql(statement)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns))),
        key=_value_sort_key,
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match, ignoring row order and small floating-point differences. Column order must match."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            actual_row, expected_row
        ), f"\n   found {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: Mapping) -> tuple:
    values = sorted(row.values(), key=lambda value: isinstance(value, float))
    return _value_sort_key([value is None for value in row.values()]), _value_sort_key(
        values
    )


def _value_sort_key(value) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_value_sort_key, value))
    if isinstance(value, float):
        return 2, round(value, 7)
    if isinstance(value, str | date):
        return 3, value
    return (0,) if value is None else (2, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, Mapping) and isinstance(wanted, Mapping):
        return found.keys() == wanted.keys() and all(
            _is_close(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(wanted) and found == wanted
