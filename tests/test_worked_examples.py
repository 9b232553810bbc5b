"""Tests for reports on small datasets with hand-calculated expected results."""

import json
from datetime import date

import pytest

from shoptally.analytics import queries as analytics
from shoptally.analytics import revenue
from shoptally.operators.skew import estimate_input_bytes
from shoptally.plans.queries import business_rule_impact
from shoptally.quality import checks, rules
from shoptally.quality.queries import run_audit_report
from shoptally.session import scoped_settings
from shoptally.warehouse.models import Warehouse
from shoptally.warehouse.queries import revenue_trends
from tests.rows import (
    NOON,
    customer,
    event,
    create_dataframe,
    line,
    minutes_after_noon,
    order,
    product,
    purchase,
    write_lake,
)
from tests.support import collect_sorted_rows, collect_sorted_values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_revenue_trends_use_row_based_windows(spark, tmp_path):
    orders = [order(day, order_date=date(2024, 1, day)) for day in range(1, 31)]
    lake = write_lake(
        tmp_path, raw_orders=[*orders, order(99, order_date=MARCH, order_total=310)]
    )
    latest_row = revenue_trends(spark, lake).first()
    assert tuple(latest_row) == (
        MARCH,
        310,
        1,
        310.0,
        130.0,
        107.0,
        100,
        None,
        210.0,
        None,
    )


def test_cohort_retention_when_one_of_two_customers_reorders(spark, tmp_path):
    orders = [
        order(1, 1, order_date=JANUARY),
        order(2, 2, order_date=JANUARY),
        order(3, 1, order_date=MARCH),
    ]
    lake = write_lake(
        tmp_path,
        raw_orders=[
            *orders,
            order(4, 2, order_date=FEBRUARY, order_status="cancelled"),
        ],
    )
    expected = [(JANUARY, 0, 2, 2, 1.0, 200, 200), (JANUARY, 2, 2, 1, 0.5, 100, 300)]
    assert collect_sorted_rows(analytics.cohort_retention(spark, lake)) == expected


def test_customer_transitions_through_every_status(spark, tmp_path):
    customers = [customer(1, signup_date=JANUARY)]
    lake = write_lake(
        tmp_path, raw_customers=customers, raw_orders=[order(1, order_date=MARCH)]
    )
    assert collect_sorted_rows(
        analytics.customer_status_transitions(spark, lake).filter(
            "from_status <> to_status"
        )
    ) == [
        (date(2024, 1, 31), "not_signed_up", "never_ordered", 1),
        (date(2024, 3, 31), "never_ordered", "active", 1),
        (date(2024, 4, 30), "active", "declining", 1),
        (date(2024, 5, 31), "declining", "at_risk", 1),
    ]


def test_conversion_funnel_requires_steps_in_order(spark, tmp_path):
    session_paths = {
        "a": ["page_view", "add_to_cart", "purchase"],
        "b": ["page_view", "purchase", "add_to_cart"],
    }
    steps = [
        (session_id, event_type)
        for session_id, event_types in session_paths.items()
        for event_type in event_types
    ] + [("c", "purchase")]
    events = [
        event(ingest_id, event_type, session_id=session_id)
        for ingest_id, (session_id, event_type) in enumerate(steps)
    ]
    funnel_df = analytics.conversion_funnel(
        spark, write_lake(tmp_path, raw_events=events)
    )
    assert collect_sorted_rows(funnel_df) == [(NOON.date(), 3, 2, 2, 1, 0.5)]


def test_abandoned_cart_is_recovered_in_next_session(spark, tmp_path):
    item = {"product_id": "prod_101", "price": 10, "quantity": 3}
    cart_adds = [
        event(1, "add_to_cart", **item),
        event(2, "add_to_cart", session_id="s2", **item),
    ]
    lake = write_lake(
        tmp_path,
        raw_events=[
            *cart_adds,
            purchase(3, session_id="s2", event_time=minutes_after_noon(90)),
        ],
    )
    assert collect_sorted_rows(analytics.abandoned_carts(spark, lake)) == [
        ("s1", "prod_101", "user_1", NOON, 30, minutes_after_noon(90))
    ]


def test_each_grouping_set_sums_to_total_revenue(spark, tmp_path):
    orders = [order(1), order(2, payment_method="pp"), order(3, 404, order_total=50)]
    breakdown_df = analytics.revenue_breakdown(
        spark, write_lake(tmp_path, raw_customers=[customer(1)], raw_orders=orders)
    )
    assert (
        collect_sorted_values(
            breakdown_df.groupBy("grouped_by").sum("revenue"), "sum(revenue)"
        )
        == [250] * 16
    )
    by_country_df = breakdown_df.filter("grouped_by = 'country_code'")
    assert collect_sorted_rows(
        by_country_df, "country_code", "order_rows", "customers"
    ) == [("USA", 2, 1), (None, 1, 1)]


def test_customer_in_multiple_cube_cells_is_counted_once_per_subtotal(spark, tmp_path):
    customers = [
        customer(1),
        customer(1, customer_segment=None),
        customer(2, customer_segment=""),
    ]
    orders = [
        order(1),
        order(1),
        order(2, payment_method="pp", order_date=date(2023, 5, 6)),
        order(3, 2),
    ]
    breakdown_df = analytics.revenue_breakdown(
        spark, write_lake(tmp_path, raw_customers=customers, raw_orders=orders)
    )
    subtotals_df = breakdown_df.filter("grouped_by IN ('', 'customer_segment')")
    assert collect_sorted_rows(
        subtotals_df,
        "grouped_by",
        "customer_segment",
        "order_rows",
        "customers",
        "revenue",
    ) == [
        ("", None, 7, 2, 700),
        ("customer_segment", "", 1, 1, 100),
        ("customer_segment", "standard", 3, 1, 300),
        ("customer_segment", None, 3, 1, 300),
    ]


def test_revenue_cube_does_not_count_null_customers_and_is_empty_without_completed_orders(
    spark,
):
    schema = """
        customer_id bigint, is_completed boolean, order_total decimal(10,2), order_date date,
        customer_segment string, country_code string, payment_method string
    """
    null_customer_df = create_dataframe(
        spark,
        [{"is_completed": True, "order_total": 5}, {"is_completed": True}],
        schema,
    )
    assert (
        collect_sorted_rows(
            revenue.build_revenue_cube(null_customer_df),
            "order_rows",
            "customers",
            "revenue",
        )
        == [(2, 0, 5)] * 16
    )
    assert (
        collect_sorted_rows(
            revenue.build_revenue_cube(
                create_dataframe(
                    spark, [{"customer_id": 1, "is_completed": False}], schema
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("small_tables", ["all", "catalog", "none"])
def test_margins_keep_duplicates_and_skip_nulls_with_skewed_order_key(
    spark, tmp_path, capsys, small_tables
):
    products = [
        product(1),
        product(1, unit_price=60),
        product(2, cost=None),
        product(3, unit_price=99_999_999, cost=0),
    ]
    skewed_lines = [
        line(1, 1 + line_no % 2, 2) | {"line_no": line_no} for line_no in range(2_000)
    ]
    edge_case_lines = [
        line(2, 2, -1),
        line(2, 1, None),
        line(2, 404),
        line(2, None),
        line(None, 1),
        line(1, 2, None),
    ]
    overflow_lines = [line(4, 3, 2**31 - 1), line(4, 1)]
    orders = [order(1), order(2), order(2), order(3, shipping_cost=None), order(4)]
    lake = write_lake(
        tmp_path,
        raw_products=products,
        raw_order_items=skewed_lines + edge_case_lines + overflow_lines,
        raw_orders=orders,
    )
    threshold = {
        "all": 1 << 20,
        "catalog": estimate_input_bytes(Warehouse(spark, lake).stg_products),
        "none": -1,
    }[small_tables]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        margins_df = analytics.order_line_margins(spark, lake)
        margins_df.explain()
        assert collect_sorted_rows(
            margins_df.drop("order_status", "order_subtotal")
        ) == [
            (1, 3_001, 2, 320_000, 120_000, 100_000, -319_910),
            *[(2, 3, 2, -50, 0, 0, 140)] * 2,
            (3, 0, 0, 0, 0, 0, None),
            (4, 3, 2, 0, 60, 0, 90),
        ]
    has_partial_aggregation = "partial_sum(quantity" in capsys.readouterr().out
    assert has_partial_aggregation == (small_tables != "all")


def test_margins_are_zero_without_order_lines(spark, tmp_path, nothing_is_small):
    margins_df = analytics.order_line_margins(
        spark, write_lake(tmp_path, raw_orders=[order(1)])
    )
    assert collect_sorted_rows(margins_df) == [(1, "completed", 90, 0, 0, 0, 0, 0, 90)]


def test_audit_report_counts_retries_but_not_duplicates(spark, tmp_path):
    base_run = {"run_id": "r", "model_name": "m", "run_started_at": NOON}
    completed_run = base_run | {
        "run_completed_at": minutes_after_noon(90),
        "rows_affected": 10_800,
        "status": "completed",
    }
    report_df = run_audit_report(
        spark,
        write_lake(
            tmp_path,
            model_runs=[completed_run, completed_run, base_run | {"status": "failed"}],
        ),
    )
    assert collect_sorted_rows(report_df) == [
        ("m", date(2024, 6, 1), 2, 1, 1, 1, 5400.0, 5400.0, 1, 0, 2.0)
    ]


def test_foreign_key_check_reports_each_orphan_order(spark):
    orders_df = create_dataframe(
        spark, [order(1), order(2, 404), order(3, 404)], "raw_orders"
    )
    check = checks.foreign_key(
        "customer_id", create_dataframe(spark, [customer(1)], "raw_customers")
    )
    failing_rows = collect_sorted_values(
        checks.get_failing_rows(orders_df, [check]), "offender"
    )
    assert [json.loads(row_json)["order_id"] for row_json in failing_rows] == [2, 3]


def test_every_rule_has_a_result_when_batched_across_plans(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PLAN", 2)
    base_rule = {
        "table_name": "raw_orders",
        "rule_type": "between",
        "column_names": ["order_id"],
    }
    rules_df = create_dataframe(
        spark,
        [base_rule | {"rule_id": limit, "max_value": limit} for limit in range(5)],
        "quality_rules",
    )
    results_df = rules.run_row_rules(
        rules_df,
        {"raw_orders": create_dataframe(spark, map(order, range(5)), "raw_orders")},
    )
    assert collect_sorted_rows(results_df, "rule_id", "failing") == [
        (limit, 4 - limit) for limit in range(5)
    ]


def test_business_rule_changes_reclassify_customer_and_order(spark, tmp_path):
    orders = [
        order(1, order_total=6000, payment_method="gc", order_date=date(2024, 4, 20))
    ]
    lake = write_lake(
        tmp_path,
        raw_customers=[customer(1), customer(2), customer(None)],
        raw_orders=orders,
    )
    impact_rows = collect_sorted_rows(business_rule_impact(spark, lake))
    assert [row for row in impact_rows if row[2] != row[3]] == [
        (
            "customer_aggregation_job",
            "customer_status",
            "declining",
            "at_risk",
            1,
            6000,
        ),
        (
            "customer_aggregation_job",
            "value_segment",
            "medium_value",
            "high_value",
            1,
            6000,
        ),
        ("dim_customers", "customer_status", "declining", "at_risk", 1, 6000),
        ("dim_customers", "is_high_value", "false", "true", 1, 6000),
        ("dim_customers", "value_segment", "medium_value", "high_value", 1, 6000),
        ("fct_orders", "payment_method", "unknown", "gift_card", 1, 6000),
        ("order_enrichment_job", "payment_method", "unknown", "gift_card", 1, 6000),
    ]
    assert (
        "dim_customers",
        "customer_status",
        "never_ordered",
        "never_ordered",
        2,
        0,
    ) in impact_rows
