"""Helpers for comparing job results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    """Compare two values, with a tolerance for floats because their sums depend on summation order."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def _column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
