"""Helpers for comparing Spark results with DuckDB results or expected rows computed in tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from baseload.plans.catalog import read_reference_sql
from baseload.sources.tables import INPUT_SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts."""
    result = connect(data_dir).execute(read_reference_sql(name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, Sequence):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _sort_key(row: dict) -> tuple:
    """Sort by non-float columns first so that rounding error cannot misalign the compared rows."""
    values = [row[name] for name in sorted(row)]
    exact_key = [
        (0, 0) if v is None or isinstance(v, float) else (1, v) for v in values
    ]
    return exact_key, [f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in values]
