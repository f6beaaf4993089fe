"""Compare Spark results with expected rows or DuckDB, ignoring row order and float rounding."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.sources.tables import TABLE_SCHEMAS, table_path


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, dict):
        return dict(sorted(value.items()))
    return value


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist(maps_as_pydicts="strict") for column in table.columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    return _table_to_tuples((df.select(*columns) if columns else df).toArrow())


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            parquet_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(parquet_glob).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as tuples."""
    return _table_to_tuples(run_sql(statement, data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that the columns and rows match the DuckDB result, and return the row count."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _table_to_tuples(expected))
    return expected.num_rows
