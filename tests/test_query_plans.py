"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from shoptally.config import EVENT_TYPES
from shoptally.registry import discover_queries
from shoptally.session import scoped_settings
from tests.rows import event, write_lake


@pytest.fixture
def plan_of(spark, odd_lake, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, odd_lake).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    ]


def count_shuffled_rows(node) -> int:
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    row_count = records_written.get().value() if records_written.isDefined() else 0
    return row_count + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


@pytest.mark.parametrize(
    "name",
    ["stg_customers", "stg_orders", "stg_products", "enrich_events", "validate_events"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not [
        operator
        for operator in steps(plan_of(name))
        if re.search("Exchange|Python", operator)
    ]


@pytest.mark.parametrize(
    "name",
    ["user_sessions", "validation_batch_summary", "current_orders", "daily_revenue"],
)
def test_aggregations_shuffle_once_without_window_functions(plan_of, name):
    operators = steps(plan_of(name))
    assert operators.count("Exchange") == 1 and "Window" not in operators


def test_json_payload_is_parsed_once(plan_of):
    assert plan_of("validate_events").count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hourly_gaps")
    assert (
        "GreaterThanOrEqual(event_time" in plan
        and "ReadSchema: struct<event_time:timestamp>" in plan
    )
    assert "first_name" not in plan_of("daily_revenue")


@pytest.mark.parametrize(
    "name", ["latest_events", "event_failure_samples", "top_products_by_profit"]
)
def test_top_n_queries_apply_limit_before_shuffle(plan_of, name):
    assert re.search(
        r"TakeOrderedAndProject|row_number\(\), \d+, Partial", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["daily_revenue", "int_order_items", "order_line_margins", "orphan_orders"]
)
def test_large_tables_are_joined_on_salted_keys(plan_of, nothing_is_small, name):
    plan = plan_of(name)
    assert re.search(r"Left keys \[2\]: \[\w+#\d+L?, _lane", plan)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(steps(plan))


def test_event_stats_scans_input_once(plan_of, nothing_is_small):
    assert steps(plan_of("event_stats")).count("Scan") == 1


def test_event_stats_shuffles_each_id_once(spark, tmp_path):
    events = [
        event(index, EVENT_TYPES[index % len(EVENT_TYPES)]) for index in range(1_000)
    ]
    lake = write_lake(tmp_path, raw_events=events)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stats_df = discover_queries()["event_stats"](spark, lake)
        stats_df.collect()
    assert (
        1_000
        < count_shuffled_rows(stats_df._jdf.queryExecution().executedPlan())
        < 1_100
    )


def test_revenue_breakdown_shuffles_only_subtotals_after_row_expansion(
    plan_of, nothing_is_small
):
    operators = steps(plan_of("revenue_breakdown"))
    last_expand_index = max(
        index
        for index, operator in enumerate(operators)
        if operator in ("Expand", "Generate")
    )
    assert operators[last_expand_index:].count("Exchange") == 1


def test_order_lines_are_shuffled_once_without_amount_columns(plan_of):
    shuffles = [
        columns
        for columns in get_shuffled_columns(plan_of("order_line_margins"))
        if "order_id" in columns
    ]
    assert shuffles == [{"order_id", "product_id", "quantity"}]


def test_daily_revenue_on_large_tables_shuffles_only_for_joins_and_aggregation(
    plan_of, nothing_is_small
):
    assert steps(plan_of("daily_revenue")).count("Exchange") <= 5
