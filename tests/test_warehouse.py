"""Tests for warehouse models and their incremental refreshes, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from shoptally.config import BusinessRules, utc
from shoptally.sources.tables import KeyedTable
from shoptally.warehouse import incremental, queries, snapshot
from shoptally.warehouse.models import Warehouse
from tests.rows import (
    append_raw_file,
    customer,
    create_dataframe,
    order,
    product,
    write_lake,
)
from tests.support import crashing, collect_sorted_rows, collect_sorted_values


@pytest.fixture
def warehouse_of(spark, tmp_path):
    return lambda **tables: Warehouse(spark, write_lake(tmp_path, **tables))


def test_margins_round_half_up_and_are_null_on_overflow(warehouse_of):
    products = [
        product(1, unit_price=800, cost=799),
        product(2, unit_price=1, cost=12),
        product(3, unit_price=0),
    ]
    staged_df = warehouse_of(raw_products=products).stg_products
    assert collect_sorted_rows(
        staged_df, "product_id", "profit_margin_percentage", "price_category"
    ) == [
        (1, Decimal("0.13"), "high_value"),
        (2, None, "low_value"),
    ]


def test_order_items_are_inferred_from_subtotal_with_half_even_rounding(warehouse_of):
    expected = [
        (90, 102, 3),
        (125, 107, 3),
        (175, 107, 5),
        (325, 109, 7),
        (500, 108, 1),
        (1000, 101, 1),
    ]
    warehouse = warehouse_of(
        raw_orders=[
            order(subtotal, order_total=subtotal + 10) for subtotal, *_ in expected
        ],
        raw_products=map(product, range(101, 110)),
    )
    items = collect_sorted_rows(
        warehouse.int_order_items,
        "order_id",
        "product_id",
        "quantity",
        "line_item_profit",
    )
    assert items == [(*item, item[2] * 20) for item in expected]


def test_customer_status_and_segment_change_exactly_at_thresholds(spark, warehouse_of):
    orders = [
        order(1, 1, order_date=date(2024, 6, 1), order_total=10_000),
        order(2, 2, order_date=date(2024, 5, 31), order_total=9_999.99),
        order(3, 3, order_date=date(2024, 4, 2), order_total=1_000),
        order(4, 4, order_date=date(2024, 4, 1), order_total=999.99),
    ]
    warehouse = warehouse_of(
        raw_customers=map(customer, range(1, 6)), raw_orders=orders
    )
    columns = "customer_id", "customer_status", "value_segment"
    assert collect_sorted_rows(warehouse.dim_customers, *columns) == [
        (1, "active", "high_value"),
        (2, "declining", "medium_value"),
        (3, "declining", "medium_value"),
        (4, "at_risk", "low_value"),
        (5, "never_ordered", "low_value"),
    ]
    custom_warehouse = Warehouse(
        spark,
        warehouse.folder,
        rules=BusinessRules(high_value_threshold=5_000, days_to_churn=30),
    )
    assert collect_sorted_rows(custom_warehouse.dim_customers, *columns)[1] == (
        2,
        "at_risk",
        "high_value",
    )


def test_duplicate_order_is_counted_once_but_summed_twice(warehouse_of):
    orders = [
        order(1),
        order(1),
        order(1, order_status="returned"),
        order(2, order_total=40, payment_method="bc"),
    ]
    summary_df = warehouse_of(
        raw_customers=[customer(1)], raw_orders=orders
    ).int_customer_orders
    columns = (
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "return_rate",
        "payment_methods_used",
    )
    assert collect_sorted_rows(summary_df, *columns) == [
        (2, 240, 80.0, 0.5, "bitcoin, credit_card")
    ]


def test_models_can_be_queried_in_sql(spark, warehouse_of):
    warehouse_of(
        raw_customers=[customer(1)], raw_orders=[order(1), order(2)]
    ).create_views()
    query = "SELECT full_name, sum(order_total) FROM fct_orders JOIN dim_customers USING (customer_key) GROUP BY 1"
    assert collect_sorted_rows(spark.sql(query)) == [("Ada Moss", 200)]


def make_june_order(day: int, loaded: int, customer_id: int = 1) -> dict:
    return order(
        day * 100 + loaded,
        customer_id,
        order_date=date(2024, 6, day),
        loaded_at=utc(2024, 6, loaded),
    )


def test_late_orders_are_included_only_within_lookback_window(
    spark, warehouse_of, tmp_path
):
    table = incremental.daily_revenue_table(spark, str(tmp_path / "daily"))
    initial_warehouse = warehouse_of(
        raw_orders=[make_june_order(1, loaded=1), make_june_order(5, loaded=5)]
    )
    incremental.extend_daily_revenue(table, initial_warehouse, 1)
    append_raw_file(
        initial_warehouse.folder,
        "raw_orders",
        [
            make_june_order(1, loaded=6),
            make_june_order(5, loaded=6),
            make_june_order(6, loaded=6),
        ],
    )

    updated_warehouse = Warehouse(spark, initial_warehouse.folder)
    assert (
        incremental.extend_daily_revenue(table, updated_warehouse, 2, lookback_days=1)
        == 2
    )
    assert incremental.extend_daily_revenue(table, updated_warehouse, 3) == 0
    stored_rows = collect_sorted_rows(
        table.read(), "date_day", "total_orders", "written_by_run"
    )
    assert [
        (date_day.day, order_count, run_id)
        for date_day, order_count, run_id in stored_rows
    ] == [(1, 1, 1), (5, 2, 2), (6, 1, 2)]


def test_refresh_rewrites_only_affected_days_and_recovers_from_crash(
    spark, warehouse_of, tmp_path
):
    table = incremental.daily_revenue_table(spark, str(tmp_path / "daily"))
    initial_warehouse = warehouse_of(
        raw_orders=[make_june_order(1, loaded=1), make_june_order(5, loaded=5)]
    )
    incremental.refresh_daily_revenue(table, initial_warehouse, 1)
    append_raw_file(
        initial_warehouse.folder, "raw_orders", [make_june_order(1, loaded=20)]
    )

    updated_warehouse = Warehouse(spark, initial_warehouse.folder)
    with crashing(KeyedTable, "_replace_partitions"):
        incremental.refresh_daily_revenue(table, updated_warehouse, 2)
    assert incremental.refresh_daily_revenue(table, updated_warehouse, 3) == 0
    assert collect_sorted_rows(table.read(), "written_by_run", "total_revenue") == [
        (1, 100),
        (2, 200),
    ]


def test_lifetime_values_are_recalculated_from_full_history(spark, tmp_path):
    lake = write_lake(
        tmp_path,
        raw_orders=[
            make_june_order(1, loaded=1),
            make_june_order(2, loaded=2, customer_id=2),
        ],
    )
    table = incremental.lifetime_value_table(spark, str(tmp_path / "values"))
    incremental.refresh_lifetime_values(
        table, Warehouse(spark, lake, as_of=date(2024, 6, 10))
    )
    append_raw_file(lake, "raw_orders", [make_june_order(3, loaded=15)])
    assert (
        incremental.refresh_lifetime_values(
            table, Warehouse(spark, lake, as_of=date(2024, 6, 20))
        )
        == 1
    )
    assert collect_sorted_rows(
        table.read(),
        "customer_id",
        "total_revenue",
        "predicted_ltv",
        "last_calculated_date",
    ) == [
        (1, 200, 300.0, date(2024, 6, 20)),
        (2, 100, 150.0, date(2024, 6, 10)),
    ]


def test_scd2_snapshot_closes_superseded_versions_and_ignores_stale_records(
    spark, tmp_path
):
    def make_extract(month: int, *records: tuple[int, int, int]):
        extract_date = date(2024, month, 1)
        rows = [
            (record_id, extract_date, customer_id, None, None, None, utc(2024, 1, day))
            for record_id, customer_id, day in records
        ]
        return create_dataframe(spark, rows, "customer_extracts")

    history_table = snapshot.history_table(spark, str(tmp_path))
    snapshot.apply_extracts(
        history_table, make_extract(2, (1, 7, 5), (2, 7, 5), (3, 8, 5))
    )
    march_extract_df = make_extract(3, (4, 7, 9), (5, 8, 4))
    assert [
        snapshot.apply_extracts(history_table, march_extract_df) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(
        history_table.read(), "customer_id", "record_id", "valid_to"
    ) == [
        (7, 2, utc(2024, 1, 9)),
        (7, 4, None),
        (8, 3, None),
    ]


def test_marts_are_published_with_documentation_to_dev_and_prod(spark, tmp_path):
    lake = write_lake(
        tmp_path,
        raw_customers=[customer(1), customer(1)],
        raw_orders=[order(1), order(2, 99)],
    )
    published_df = queries.publish_documented_marts(spark, lake)
    customer_columns = "customer_id,customer_key,lifetime_value"
    fact_columns = "customer_key,order_id,order_key,order_total"
    assert collect_sorted_rows(published_df.drop("description")) == [
        (
            "dev",
            "dim_customers",
            "analytics_marts",
            "analytics_team",
            True,
            customer_columns,
            2,
        ),
        ("dev", "fct_orders", "analytics", "analytics_team", False, fact_columns, 3),
        ("prod", "dim_customers", "marts", "analytics_team", True, customer_columns, 2),
        ("prod", "fct_orders", "analytics", "analytics_team", False, fact_columns, 3),
    ]
    assert all(collect_sorted_values(published_df, "description"))
