"""Data marts: the customer dimension and the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, dayofmonth, month, year

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.numbers import sum_money, divide_or_zero, zero_if_null
from shoptally.functions.text import surrogate_key
from shoptally.functions.times import day_of_week
from shoptally.operators.skew import find_hot_keys, join_many_to_many, join_skewed
from shoptally.warehouse.intermediate import LINE_AMOUNTS


def build_customer_dimension(
    customer_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build the customer dimension, adding a surrogate key and high-value, active and high-return flags."""
    return customer_orders.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "full_name",
        "email",
        "signup_date",
        "country_code",
        "customer_segment",
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "returned_orders",
        "lifetime_value",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        "customer_lifetime_days",
        "value_segment",
        "customer_status",
        "payment_methods_used",
        "return_rate",
        (col("lifetime_value") >= rules.high_value_threshold).alias("is_high_value"),
        (col("customer_status") == "active").alias("is_active"),
        (col("return_rate") > rules.high_return_rate).alias("is_high_return_customer"),
    )


def attributed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich staged orders with customer key, segment and country, or nulls if no customer matches.

    The result has the fact table's rows without the line item totals, which revenue metrics don't
    need. ``customers`` may be the staged customers or the dimension, as both have the same rows.
    """
    attributes = customers.select(
        "customer_id",
        surrogate_key("customer_id").alias("customer_key"),
        "customer_segment",
        "country_code",
    )
    return join_many_to_many(orders, attributes, "customer_id", "left")


def build_order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the order fact table with surrogate keys, date parts, customer attributes and line item totals."""
    item_totals = items.groupBy("order_id").agg(
        *(sum_money(amount).alias(amount) for amount in LINE_AMOUNTS),
        count_distinct("product_id").alias("distinct_products_count"),
    )
    orders_with_customers = attributed_orders(orders, customers)
    return join_skewed(
        orders_with_customers,
        item_totals,
        ["order_id"],
        "left",
        find_hot_keys(orders, ["order_id"]),
    ).select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        "customer_key",
        "customer_id",
        "order_date",
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
        dayofmonth("order_date").alias("order_day"),
        day_of_week("order_date").alias("order_day_of_week"),
        "order_status",
        "payment_method",
        "customer_segment",
        "country_code",
        "order_total",
        "order_subtotal",
        "shipping_cost",
        *zero_if_null(*LINE_AMOUNTS),
        divide_or_zero(col("shipping_cost"), col("order_subtotal")).alias(
            "shipping_to_subtotal_ratio"
        ),
        *zero_if_null("distinct_products_count"),
        "is_completed",
        "is_cancelled",
        "is_returned",
    )
