"""Expectation suites: data quality checks defined in JSON files.

A suite is an object whose ``expectations`` each have an ``expectation_type`` and ``kwargs``.
Every expectation also accepts ``mostly``, the minimum fraction of values that must pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.quality import checks
from shoptally.quality.checks import Check
from shoptally.quality.report import QualityReport

STORED_EVENT_SUITE = Path(__file__).parent / "specs" / "stored_events.json"

# Check factories by expectation type. Parameter names must match the suite format's kwargs.
_EXPECTATIONS: dict[str, Callable[..., Check]] = {
    "expect_column_to_exist": lambda column: checks.columns_exist(column),
    "expect_column_values_to_not_be_null": checks.not_null,
    "expect_column_values_to_be_unique": lambda column: checks.unique(
        column, count_rows=True
    ),
    "expect_column_values_to_be_in_set": lambda column, value_set: checks.in_set(
        column, value_set
    ),
    "expect_column_values_to_be_between": lambda column, min_value=None, max_value=None: checks.between(
        column, min_value, max_value
    ),
    "expect_column_values_to_match_regex": lambda column, regex: checks.satisfies(
        "regex", [column], col(column).rlike(regex)
    ),
    "expect_column_value_lengths_to_equal": lambda column, value: checks.length_between(
        column, value, value
    ),
    "expect_column_pair_values_a_to_be_greater_than_b": lambda column_a, column_b, or_equal=False: checks.greater_than(
        column_a, column_b, or_equal
    ),
    "expect_table_row_count_to_be_between": lambda min_value=None, max_value=None: checks.row_count_between(
        min_value, max_value
    ),
}


def load_suite(path: str | Path) -> list[Check]:
    """Load checks from a suite file. Raise ``ValueError`` for an unknown expectation type or argument."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    return [_parse_expectation(expectation) for expectation in spec["expectations"]]


def run_suite(df: DataFrame, suite: list[Check]) -> QualityReport:
    """Run all expectations and return a quality report. Expectations on missing columns fail."""
    return QualityReport.of(
        checks.run_checks(df, [_resolve_check(check, df) for check in suite])
    )


def _parse_expectation(expectation: Mapping) -> Check:
    expectation_type = expectation["expectation_type"].lower()
    if expectation_type not in _EXPECTATIONS:
        raise ValueError(f"Unknown expectation type {expectation_type!r}.")
    kwargs = {
        name.lower(): value for name, value in expectation.get("kwargs", {}).items()
    }
    min_pass_rate = kwargs.pop("mostly", 1.0)
    try:
        return _EXPECTATIONS[expectation_type](**kwargs).mostly(min_pass_rate)
    except TypeError as error:
        raise ValueError(
            f"Wrong arguments for {expectation_type!r}: {sorted(kwargs)}."
        ) from error


def _resolve_check(check: Check, df: DataFrame) -> Check:
    return (
        check
        if set(check.columns) <= set(df.columns)
        else checks.columns_exist(*check.columns).named(check.name)
    )
