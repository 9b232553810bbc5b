"""Data quality checks configured in a rules table, so they can change without a release.

An invalid rule gets status ``error`` and doesn't affect the other rules.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.types import DataType, NumericType, StringType

from shoptally.functions.text import anchor_pattern
from shoptally.operators.frames import create_literal_df, union_all
from shoptally.quality import checks
from shoptally.quality.checks import Check
from shoptally.quality.report import QualityReport
from shoptally.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The raw tables that a rule may reference.
RULE_TARGET_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_events",
)

ROW_RULE_TYPES = (
    "not_null",
    "in_set",
    "matches",
    "length",
    "between",
    "even",
    "at_least",
    "greater",
)
TABLE_RULE_TYPES = ("exists", "row_count", "unique", "refers")

# Each rule adds expressions to the query plan, so rules run in chunks to limit the plan size.
RULES_PER_PLAN = 500

_RESULT_SCHEMA = (
    "rule_id bigint, evaluated bigint, failing bigint, status string, observed bigint"
)

Tables = Mapping[str, DataFrame]


class RuleError(ValueError):
    """Raised when a rule is incompatible with the tables or has a missing or invalid argument."""


def run_row_rules(rules: DataFrame, tables: Tables) -> DataFrame:
    """Return ``evaluated`` and ``failing`` counts for each row-level rule, scanning each table once per chunk."""
    return _run_in_chunks(rules, ROW_RULE_TYPES, tables, _build_row_check).drop(
        "observed"
    )


def run_table_rules(rules: DataFrame, tables: Tables) -> DataFrame:
    """Run table-level rules. ``observed`` is the row count for ``row_count`` rules, otherwise the violation count."""
    return _run_in_chunks(rules, TABLE_RULE_TYPES, tables, _build_table_check).select(
        "rule_id", "observed", "status"
    )


def run_all_rules(rules: DataFrame, tables: Tables) -> QualityReport:
    """Run row-level and table-level rules and return a report with checks named by rule ID."""
    results_df = run_row_rules(rules, tables).unionByName(
        run_table_rules(rules, tables), allowMissingColumns=True
    )
    return QualityReport.of(
        results_df.orderBy("rule_id").withColumn(
            "check_name", format_string("rule %d", "rule_id")
        )
    )


def _run_in_chunks(
    rules: DataFrame,
    rule_types: Sequence[str],
    tables: Tables,
    as_check: Callable[[Row, Tables], Check],
) -> DataFrame:
    """Run rules in chunks, materializing all but the last so only one chunk is in memory at a time."""
    spark, materialized_dfs = rules.sparkSession, []
    rule_iter = rules.filter(col("rule_type").isin(*rule_types)).toLocalIterator()
    while len(chunk := list(islice(rule_iter, RULES_PER_PLAN))) == RULES_PER_PLAN:
        materialized_dfs.append(
            materialize(_run_chunk(spark, chunk, tables, as_check), "rule_results")
        )
    return union_all([*materialized_dfs, _run_chunk(spark, chunk, tables, as_check)])


def _run_chunk(
    spark: SparkSession,
    rules: list[Row],
    tables: Tables,
    as_check: Callable[[Row, Tables], Check],
) -> DataFrame:
    checks_by_table: dict[str, list[Check]] = {}
    error_rows = []
    for rule in rules:
        try:
            check = as_check(rule, tables).named(str(rule.rule_id))
            checks_by_table.setdefault(rule.table_name, []).append(check)
        except RuleError as error:
            logger.warning("Rule %s can't be applied: %s", rule.rule_id, error)
            error_rows.append((rule.rule_id, None, None, "error", None))

    is_row_count_rule = col("check_name").isin(
        [str(rule.rule_id) for rule in rules if rule.rule_type == "row_count"]
    )
    observed = (
        when(is_row_count_rule, col("evaluated"))
        .otherwise(col("failing"))
        .alias("observed")
    )
    columns = (
        col("check_name").cast("long").alias("rule_id"),
        "evaluated",
        "failing",
        "status",
        observed,
    )
    result_dfs = [
        checks.run_checks(tables[table], table_checks).select(*columns)
        for table, table_checks in checks_by_table.items()
    ]
    return union_all(
        [create_literal_df(spark, error_rows, _RESULT_SCHEMA), *result_dfs]
    )


def _build_row_check(rule: Row, tables: Tables) -> Check:
    table = _require_table(rule.table_name, tables)
    match rule.rule_type:
        case "not_null":
            check = checks.not_null(_require_column(rule, table))
        case "in_set":
            check = checks.in_set(
                _require_column(rule, table, StringType),
                _require_argument(rule, "value_set"),
            )
        case "matches":
            pattern = _validate_regex(
                _require_argument(rule, "match_regex"), table.sparkSession
            )
            check = checks.matches(_require_column(rule, table, StringType), pattern)
        case "length":
            check = checks.length_between(
                _require_column(rule, table, StringType), rule.min_value, rule.max_value
            )
        case "between":
            check = checks.between(
                _require_column(rule, table, NumericType),
                rule.min_value,
                rule.max_value,
            )
        case "even":
            check = checks.even(_require_column(rule, table, NumericType))
        case _:
            left_column = _require_column(rule, table)
            right_column = _require_column(rule, table, position=1)
            if (
                table.schema[left_column].dataType
                != table.schema[right_column].dataType
            ):
                raise RuleError(
                    f"{left_column!r} and {right_column!r} have different types"
                )
            check = checks.greater_than(
                left_column, right_column, or_equal=rule.rule_type == "at_least"
            )
    return check if rule.mostly is None else check.mostly(rule.mostly)


def _build_table_check(rule: Row, tables: Tables) -> Check:
    table = _require_table(rule.table_name, tables)
    if rule.rule_type == "row_count":
        return checks.row_count_between(rule.min_value, rule.max_value)
    if not rule.column_names:
        raise RuleError("it names no column")
    if rule.rule_type == "exists":
        return checks.columns_exist(*rule.column_names)
    if rule.rule_type == "unique":
        positions = range(len(rule.column_names))
        return checks.unique_combination(
            *(_require_column(rule, table, position=position) for position in positions)
        )
    parent_table = _require_table(rule.parent_table, tables)
    return checks.foreign_key(
        _require_column(rule, table), parent_table, _require_column(rule, parent_table)
    )


def _require_table(name: str | None, tables: Tables) -> DataFrame:
    if name not in tables:
        raise RuleError(f"there is no table {name!r}")
    return tables[name]


def _require_column(
    rule: Row,
    table: DataFrame,
    expected_type: type[DataType] = DataType,
    position: int = 0,
) -> str:
    if position >= len(rule.column_names or ()):
        raise RuleError("it names too few columns")
    name = rule.column_names[position]
    if name not in table.columns:
        raise RuleError(f"there is no column {name!r}")
    if not isinstance(table.schema[name].dataType, expected_type):
        raise RuleError(f"{rule.rule_type} doesn't suit the type of {name!r}")
    return name


def _require_argument(rule: Row, name: str) -> str | list[str]:
    if rule[name] is None:
        raise RuleError(f"it has no {name}")
    return rule[name]


def _validate_regex(pattern: str, spark: SparkSession) -> str:
    """Return the pattern after checking that it compiles, as is and anchored, on the JVM where it will run."""
    try:
        for variant in (pattern, anchor_pattern(pattern)):
            getattr(spark._jvm, "java.util.regex.Pattern").compile(variant)
    except IllegalArgumentException as error:
        raise RuleError(f"{pattern!r} is not a regular expression") from error
    return pattern
