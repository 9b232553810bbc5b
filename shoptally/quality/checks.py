"""Data quality checks implemented as Spark aggregations.

Declare a check once, then count its failures with ``run_checks`` or list them with ``get_failing_rows``.
All row-level checks on a table share one scan; only cross-row and cross-table checks add a
shuffle. Nulls count as failures only in checks that explicitly consider them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from shoptally.functions.conditions import all_not_null
from shoptally.functions.numbers import safe_divide, in_range
from shoptally.functions.text import is_full_match
from shoptally.operators.frames import create_literal_df, union_all, filter_not_null
from shoptally.operators.skew import anti_join

PASS, WARN, FAIL = "pass", "warn", "fail"

# Transforms the input table into the rows that a check evaluates, such as one row per key.
CheckTransform = Callable[[DataFrame], DataFrame]

# Takes the failing and evaluated counts and returns whether the failures are acceptable.
Tolerance = Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class Check:
    """A single data quality expectation for a table.

    ``failing`` and ``evaluated`` are each row's contribution to those two counts. They apply to the
    output of the ``basis`` transform, or to the table itself if there is none. If ``basis``
    aggregates, the optional ``offenders`` transform returns the underlying failing rows.
    """

    name: str
    columns: Sequence[str]
    failing: Column
    evaluated: Column
    basis: CheckTransform | None = None
    tolerance: Tolerance | None = None
    severity: str = FAIL
    offenders: CheckTransform | None = None

    @property
    def column_name(self) -> str | None:
        """The comma-separated column names used in results, or ``None`` for a table-level check."""
        return ",".join(map(str, self.columns)) or None

    def named(self, name: str) -> Check:
        """Return a copy with the given name."""
        return replace(self, name=name)

    def tolerating(self, tolerance: Tolerance) -> Check:
        """Return a copy that also passes when its failures are within ``tolerance``."""
        return replace(self, tolerance=tolerance)

    def mostly(self, min_rate: float) -> Check:
        """Return a copy that passes when its pass rate is at least ``min_rate``."""
        return self.tolerating(
            lambda failing, evaluated: safe_divide(evaluated - failing, evaluated)
            >= min_rate
        )

    def warning_only(self) -> Check:
        """Return a copy that warns instead of failing."""
        return replace(self, severity=WARN)


def satisfies(
    name: str, columns: Sequence[str], condition: Column, where: Column | None = None
) -> Check:
    """Check ``condition`` on rows matching ``where``, which defaults to rows with no nulls in ``columns``."""
    if where is None:
        where = all_not_null(*columns)
    return Check(
        name,
        columns,
        failing=_indicator(where & ~condition),
        evaluated=_indicator(where),
    )


def not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return satisfies("not_null", [column], col(column).isNotNull(), where=lit(True))


def in_set(column: str, values: Iterable[object]) -> Check:
    """Check that every value is one of ``values``."""
    return satisfies(
        "in_set",
        [column],
        col(column).isin([value for value in values if value is not None]),
    )


def between(column: str, lowest: object = None, highest: object = None) -> Check:
    """Check that every value is within inclusive bounds; ``None`` means unbounded."""
    return satisfies("between", [column], in_range(col(column), lowest, highest))


def length_between(
    column: str, shortest: float | None = None, longest: float | None = None
) -> Check:
    """Check that every string's length is within inclusive bounds."""
    return satisfies("length", [column], in_range(length(column), shortest, longest))


def matches(column: str, pattern: str) -> Check:
    """Check that every string fully matches the regular expression."""
    return satisfies("regex", [column], is_full_match(column, pattern))


def even(column: str) -> Check:
    """Check that every value is even."""
    return satisfies("even", [column], col(column) % 2 == 0)


def greater_than(column: str, other_column: str, or_equal: bool = False) -> Check:
    """Check that ``column`` exceeds ``other_column`` in every row; ``or_equal`` also allows equality."""
    if or_equal:
        return satisfies(
            "at_least", [column, other_column], col(column) >= col(other_column)
        )
    return satisfies("greater", [column, other_column], col(column) > col(other_column))


def unique_combination(*columns: str) -> Check:
    """Check that a composite key is unique, treating null as a value. Counts duplicated keys."""
    failing = _indicator(col("occurrences") > 1)
    return Check(
        "unique_combination", columns, failing, lit(1), lambda df: _tally(df, columns)
    )


def unique(column: str, count_rows: bool = False) -> Check:
    """Check that non-null values are unique. Counts duplicated values or, with ``count_rows``, all their rows."""
    weight = col("occurrences") if count_rows else lit(1)
    failing = when(col("occurrences") > 1, weight).otherwise(0)
    return Check(
        "unique",
        [column],
        failing,
        weight,
        lambda df: _tally(filter_not_null(df, column), [column]),
    )


def foreign_key(
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    where: Column | None = None,
) -> Check:
    """Check referential integrity against the parent table, optionally only for rows matching ``where``.

    Failures are counted and listed per row. Keys of different types are compared as strings.
    """
    parent_key = parent.schema[parent_column or column]

    def prepare_join_inputs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        key_type = (
            parent_key.dataType
            if df.schema[column].dataType == parent_key.dataType
            else "string"
        )
        child_df = filter_not_null(df if where is None else df.filter(where), column)
        parent_keys = parent.select(col(parent_key.name).cast(key_type).alias("_key"))
        return child_df.withColumn("_key", col(column).cast(key_type)), parent_keys

    def find_orphans(df: DataFrame) -> DataFrame:
        return anti_join(*prepare_join_inputs(df), "_key").drop("_key")

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        child_df, parent_keys = prepare_join_inputs(df)
        child_keys = child_df.select("_key", lit(False).alias("is_parent"))
        parent_keys = parent_keys.withColumn("is_parent", lit(True))
        aggs = count_if(~col("is_parent")).alias("occurrences"), bool_or(
            "is_parent"
        ).alias("has_parent")
        return child_keys.unionByName(parent_keys).groupBy("_key").agg(*aggs)

    occurrences = col("occurrences")
    failing = when(col("has_parent"), 0).otherwise(occurrences)
    return Check(
        "relationships",
        [column],
        failing,
        occurrences,
        aggregate_by_key,
        offenders=find_orphans,
    )


def columns_exist(*columns: str) -> Check:
    """Check that the schema contains these columns (case-sensitive). Reads no data."""

    def build_presence_df(df: DataFrame) -> DataFrame:
        rows = [(column, column in df.columns) for column in columns]
        return create_literal_df(
            df.sparkSession, rows, "name string, is_present boolean"
        )

    return Check(
        "exists", columns, _indicator(~col("is_present")), lit(1), build_presence_df
    )


def row_count_between(
    min_rows: float | None = None, max_rows: float | None = None
) -> Check:
    """Check that the row count is within inclusive bounds. The count is reported as ``evaluated``."""
    count = col("occurrences")
    return Check(
        "row_count",
        [],
        _indicator(~in_range(count, min_rows, max_rows)),
        count,
        lambda df: _tally(df, []),
    )


def fresh(column: str, now: datetime, max_age: timedelta) -> Check:
    """Check that at least one row has a timestamp at or after ``now - max_age``."""
    is_recent = col(column) >= now - max_age
    failing = _indicator(col("occurrences") == 0)
    return Check(
        "fresh", [column], failing, lit(1), lambda df: _tally(df.filter(is_recent), [])
    )


def run_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check: ``column_name``, ``check_name``, ``evaluated``, ``failing`` and ``status``."""
    return union_all(
        input_df.agg(array(*map(_result_struct, group)).alias("outcomes")).select(
            inline("outcomes")
        )
        for input_df, group in _group_by_transform(df, checks)
    )


def get_failing_rows(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return each check's failing rows: ``column_name``, ``check_name``, ``failing`` and ``offender`` (row JSON)."""
    failure_dfs = []
    resolved_checks = (
        (
            replace(check, basis=check.offenders, failing=lit(1))
            if check.offenders
            else check
        )
        for check in checks
    )
    for input_df, group in _group_by_transform(df, resolved_checks):
        results = [
            struct(*_label_columns(check), check.failing.cast("long").alias("failing"))
            for check in group
        ]
        failing_df = input_df.filter(sum(check.failing for check in group) > 0)
        row_json = to_json(
            struct(*input_df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        failure_dfs.append(
            failing_df.select(inline(array(*results)), row_json.alias("offender"))
        )
    return union_all(failure_dfs).filter(col("failing") > 0)


def _group_by_transform(
    df: DataFrame, checks: Iterable[Check]
) -> Iterator[tuple[DataFrame, list[Check]]]:
    groups: dict[CheckTransform | None, list[Check]] = {}
    for check in checks:
        groups.setdefault(check.basis, []).append(check)
    for transform, group in groups.items():
        yield (df if transform is None else transform(df)), group


def _result_struct(check: Check) -> Column:
    failing, evaluated = (
        coalesce(F.sum(count), lit(0)) for count in (check.failing, check.evaluated)
    )
    passed = failing == 0
    if check.tolerance is not None:
        passed |= check.tolerance(failing, evaluated)
    status = when(passed, PASS).otherwise(check.severity)
    return struct(
        *_label_columns(check),
        evaluated.alias("evaluated"),
        failing.alias("failing"),
        status.alias("status"),
    )


def _label_columns(check: Check) -> list[Column]:
    return [
        lit(check.column_name).cast("string").alias("column_name"),
        lit(check.name).alias("check_name"),
    ]


def _tally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*dict.fromkeys(columns)).agg(F.count("*").alias("occurrences"))


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
