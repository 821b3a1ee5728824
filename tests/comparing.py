"""Helpers for comparing DataFrame results with each other and with reference SQL."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts of Python values, with timestamps in UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    values = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    sorted_rows = sorted(
        values, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the key column, which must be unique."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [
            _normalize_value(dict(zip(result.columns, row)))
            for row in result.fetchall()
        ]


def assert_same_rows(found: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order. Column order must match; floats use a tolerance."""
    found = sorted(found, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert _is_close(
            found_row, expected_row
        ), f"\n   found {found_row}\nexpected {expected_row}"
    assert len(found) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _row_sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | list)]
    )


def _is_close(found, expected) -> bool:
    if isinstance(found, dict) and isinstance(expected, dict):
        return list(found) == list(expected) and _is_close(
            list(found.values()), list(expected.values())
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected
