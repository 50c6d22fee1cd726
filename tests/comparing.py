"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tonesift.sources.tables import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as timezone-aware datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a relative ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=tolerance, abs=1e-12)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"found {actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of running ``statement`` in DuckDB."""
    expected = run_sql(statement, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, collect_rows(expected))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rows with small floating-point differences still align."""
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return repr(exact_values), [value for value in row if type(value) is float]
