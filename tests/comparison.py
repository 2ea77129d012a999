"""Helpers for running reference SQL queries and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.plans.sql import load_statement
from starsift.sources.tables import SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(load_statement(name)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
