"""Compare Spark results with DuckDB results or with expected rows defined in a test."""

import math
import os
from collections.abc import Iterable
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from scoutline.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(input_dir: str):
    """Open an in-process DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        if os.path.exists(f"{input_dir}/{table}.parquet"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
    return connection


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, since floats may differ in their last digits."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order, with timestamps as naive UTC."""
    table = df.toArrow()
    columns = [map(_strip_timezone, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> int:
    """Assert that the schema and rows match a DuckDB query over ``input_dir``, and return the row count."""
    relation = connect_duckdb(input_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types)), f"got {df.dtypes}"
    expected = relation.fetchall()
    assert_rows(df, expected)
    return len(expected)
