"""Helpers to compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow.sources.datasets import DATASET_SCHEMAS, get_dataset_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(get_dataset_path(data_dir, name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    """The result of a statement over the datasets in the folder."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_row_sort_key)


def assert_same_rows(actual, expected, abs_tol: float = 1e-9) -> None:
    """Assert the rows match in any order, with doubles equal to nine digits or ``abs_tol``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(left, right, abs_tol)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB reference query."""
    expected = run_sql(data_dir, query)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} != {expected.column_names}"
    try:
        assert_same_rows(result, expected)
    except AssertionError as error:
        error.add_note(f"over the datasets in {data_dir}")
        raise


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so that rounding errors do not reorder rows."""
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in _float_values(row)
    ]
    return exact_keys, float_keys


def _float_values(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
