"""Check ML row selection, features and labels against brute-force implementations on edge-case data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from statistics import mean

import pytest

from shoptally.config import REPORT_DATE
from shoptally.learning import queries, recommendations
from shoptally.warehouse.models import Warehouse
from tests.odd_rows import odd_tables
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def orders(spark, odd_lake):
    return Warehouse(spark, odd_lake).stg_orders.collect()


@pytest.fixture(scope="module")
def completed(orders):
    return [row for row in orders if row.is_completed]


def group_by_column(rows, column: str) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return sorted(groups.items())


def revenue(rows, first: date = date.min, last: date = date.max):
    return sum(row.order_total for row in rows if first <= row.order_date <= last)


def test_churn_labels(spark, odd_lake, orders):
    expected = []
    for customer_id, rows in group_by_column(orders, "customer_id"):
        order_ages = [(date(2024, 4, 1) - row.order_date).days for row in rows]
        if max(order_ages) >= 0:
            is_retained = any(-90 <= age < 0 for age in order_ages)
            expected.append(
                (
                    customer_id,
                    min(age for age in order_ages if age >= 0),
                    not is_retained,
                )
            )
    assert (
        collect_sorted_rows(
            queries.churn_prediction(spark, odd_lake).drop("churn_probability")
        )
        == expected
    )


def test_ltv_past_and_holdout_revenue(spark, odd_lake, completed):
    expected = [
        (
            customer_id,
            revenue(rows, last=date(2023, 12, 31)),
            revenue(rows, date(2024, 1, 1), date(2024, 6, 30)),
        )
        for customer_id, rows in group_by_column(completed, "customer_id")
        if any(row.order_date.year < 2024 for row in rows)
    ]
    assert (
        collect_sorted_rows(
            queries.ltv_prediction(spark, odd_lake).drop("predicted_revenue")
        )
        == expected
    )


def test_forecast_dates_and_actual_revenue(spark, odd_lake, completed):
    days = [date(2024, 6, 3) + timedelta(days=offset) for offset in range(28)]
    expected = [(day, revenue(completed, day, day)) for day in days]
    assert (
        collect_sorted_rows(
            queries.revenue_forecast(spark, odd_lake).drop("forecast_revenue")
        )
        == expected
    )


def test_cluster_rfm_features(spark, odd_lake, completed):
    expected = []
    for customer_id, rows in group_by_column(completed, "customer_id"):
        order_dates = {row.order_date for row in rows}
        expected.append(
            (
                customer_id,
                max((REPORT_DATE - max(order_dates)).days, 0),
                len(order_dates),
                revenue(rows),
            )
        )
    assert (
        collect_sorted_rows(
            queries.customer_clusters(spark, odd_lake).drop("cluster_id")
        )
        == expected
    )


def test_eligible_sessions(spark, odd_lake):
    valid_events = [
        row
        for row in odd_tables()["raw_events"]
        if row["session_id"] is not None and row["event_time"]
    ]
    expected = []
    for session_id, rows in group_by_column(
        sorted(valid_events, key=lambda row: (row["event_time"], row["ingest_id"])),
        "session_id",
    ):
        session_start = rows[0]["event_time"]
        purchase_flags = [row["event_type"] == "purchase" for row in rows]
        if (
            len(rows) >= 3
            and not any(purchase_flags[:3])
            and session_start >= queries.LAST_WEEK_START
        ):
            expected.append((session_id, session_start, any(purchase_flags)))
    assert expected
    assert (
        collect_sorted_rows(
            queries.session_purchase_propensity(spark, odd_lake).drop(
                "purchase_probability"
            )
        )
        == expected
    )


def test_scored_hours_include_all_timestamped_events(spark, odd_lake):
    event_times = (
        row["event_time"] for row in odd_tables()["raw_events"] if row["event_time"]
    )
    expected = sorted(
        Counter(
            ts.replace(minute=0, second=0, microsecond=0) for ts in event_times
        ).items()
    )
    active_hours_df = queries.hourly_anomaly_detection(spark, odd_lake).filter(
        "total_events > 0"
    )
    assert (
        collect_sorted_rows(
            active_hours_df.filter("country = 'all'"), "hour", "total_events"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            active_hours_df.filter("country != 'all'")
            .groupBy("hour")
            .sum("total_events")
        )
        == expected
    )


def test_recommendations_match_full_catalog_scoring(spark, odd_lake, completed):
    warehouse = Warehouse(spark, odd_lake)
    cutoff = date(2024, 4, 1)
    limit = 2
    category_by_product = {
        product_id: min(
            (row.category for row in rows if row.category is not None), default=""
        )
        for product_id, rows in group_by_column(
            warehouse.stg_products.collect(), "product_id"
        )
    }
    products_by_customer = defaultdict(set)
    for order in completed:
        for item in odd_tables()["raw_order_items"]:
            if (
                order.order_date < cutoff
                and item["order_id"] == order.order_id
                and item["product_id"] in category_by_product
            ):
                products_by_customer[order.customer_id].add(item["product_id"])

    buyer_counts = Counter(
        product_id
        for purchased_ids in products_by_customer.values()
        for product_id in purchased_ids
    )
    category_counts = Counter(
        category_by_product[product_id] for product_id in buyer_counts.elements()
    )
    chance_match_rate = sum(
        (count / buyer_counts.total()) ** 2 for count in category_counts.values()
    )
    observed_match_rate = mean(
        mean(
            category_by_product[a] == category_by_product[b]
            for a, b in permutations(purchased_ids, 2)
        )
        for purchased_ids in products_by_customer.values()
        if len(purchased_ids) > 1
    )
    prior = (
        (1 - observed_match_rate) / (observed_match_rate - chance_match_rate)
        if observed_match_rate > chance_match_rate
        else recommendations.MAX_PRIOR
    )
    prior = min(max(prior, recommendations.MIN_PRIOR), recommendations.MAX_PRIOR)

    def score_product(purchased_ids: set[int], product_id: int) -> float:
        category_purchases = sum(
            category_by_product[purchased_id] == category_by_product[product_id]
            for purchased_id in purchased_ids
        )
        affinity = (
            category_purchases
            and category_purchases
            * buyer_counts[product_id]
            / category_counts[category_by_product[product_id]]
        )
        return (affinity + prior * buyer_counts[product_id] / buyer_counts.total()) / (
            len(purchased_ids) + prior
        )

    expected = []
    for customer_id, purchased_ids in sorted(products_by_customer.items()):
        top_products = sorted(
            (-score_product(purchased_ids, product_id), product_id)
            for product_id in category_by_product.keys() - purchased_ids
        )[:limit]
        expected += [
            (customer_id, rank, product_id, pytest.approx(-negated_score))
            for rank, (negated_score, product_id) in enumerate(top_products, 1)
        ]
    inputs = warehouse.stg_orders, warehouse.raw_order_items, warehouse.stg_products
    assert (
        collect_sorted_rows(recommendations.recommend_products(*inputs, cutoff, limit))
        == expected
    )
