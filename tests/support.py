"""Test helpers for collecting and comparing results and for fault injection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC and nulls last."""
    return _normalize_and_sort_rows(
        df.select(*columns or "*").collect(), lambda ts: ts.astimezone(timezone.utc)
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls last."""
    return [value for (value,) in collect_sorted_rows(df, column)]


@contextmanager
def crashing(
    owner: object, method: str, on_call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to fail from call number ``on_call`` onward, and assert that the block raises that error.

    The error is raised before the original method runs, or after it if ``afterwards`` is set.
    """
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < on_call:
            return original_method(*args, **kwargs)
        if afterwards:
            original_method(*args, **kwargs)
        raise OSError("simulated crash")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_equals_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that ``df`` matches the schema and rows of the DuckDB query, comparing doubles with a tolerance."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = _normalize_and_sort_rows(
            relation.fetchall(), lambda ts: ts.replace(tzinfo=timezone.utc)
        )
    actual = collect_sorted_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_and_sort_rows(rows: Iterable[tuple], to_utc) -> list[tuple]:
    utc_rows = (
        tuple(to_utc(value) if isinstance(value, datetime) else value for value in row)
        for row in rows
    )
    return sorted(utc_rows, key=_sort_key)


def _sort_key(row):
    return [
        (value is None, float(f"{value:.8g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
