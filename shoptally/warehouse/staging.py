"""Staging models: row-level cleaning of the raw tables.

Staging doesn't shuffle or deduplicate. Duplicate keys are left for the model tests to report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, trim, try_divide

from shoptally.config import DEFAULT_RULES, UNKNOWN, BusinessRules
from shoptally.functions.conditions import all_of
from shoptally.functions.numbers import PRICE, band
from shoptally.functions.text import map_codes, title_case_name, trim_lower, trim_upper

STAGED_TABLES = ("raw_customers", "raw_orders", "raw_products")

# Minimum unit price for each price category.
PRICE_CATEGORIES = ((500, "high_value"), (100, "medium_value"))


def get_validation_rules(raw_table: str) -> dict[str, Column]:
    """Return the per-column conditions that a raw row must satisfy to be staged."""
    required_columns = {
        "raw_customers": ("signup_date",),
        "raw_orders": ("order_id", "customer_id", "order_date"),
        "raw_products": ("product_id", "product_name"),
    }
    value_checks = {
        "raw_customers": {"email": col("email").contains("@")},
        "raw_orders": {"order_total": col("order_total") >= 0},
        "raw_products": {"unit_price": col("unit_price") > 0},
    }
    return {
        name: isnotnull(name) for name in required_columns[raw_table]
    } | value_checks[raw_table]


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Normalize customer names and codes, dropping rows without a valid email or a signup date."""
    return (
        raw_customers.filter(all_of(get_validation_rules("raw_customers").values()))
        .select(
            "customer_id",
            title_case_name("first_name").alias("first_name"),
            title_case_name("last_name").alias("last_name"),
            trim_lower("email").alias("email"),
            "signup_date",
            trim_upper("country").alias("country_code"),
            trim_lower("customer_segment").alias("customer_segment"),
        )
        .withColumn("full_name", concat("first_name", lit(" "), "last_name"))
    )


def stage_orders(
    raw_orders: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize statuses and payment methods, add a subtotal and status flags, and pass through ``keep`` columns.

    Orders with a null ID, customer ID or date, or a null or negative total, are dropped.
    """
    status = trim_lower("order_status")
    return raw_orders.filter(
        all_of(get_validation_rules("raw_orders").values())
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        status.alias("order_status"),
        map_codes(trim_lower("payment_method"), rules.payment_codes, UNKNOWN).alias(
            "payment_method"
        ),
        "order_total",
        "shipping_cost",
        (col("order_total") - col("shipping_cost"))
        .try_cast(PRICE)
        .alias("order_subtotal"),
        *(
            status.eqNullSafe(name).alias(f"is_{name}")
            for name in ("completed", "cancelled", "returned")
        ),
        *keep,
    )


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Clean products and add margins and a price category, dropping rows without an ID, name or positive price."""
    price = col("unit_price")
    margin = price - col("cost")
    return raw_products.filter(
        all_of(get_validation_rules("raw_products").values())
    ).select(
        "product_id",
        trim("product_name").alias("product_name"),
        trim_lower("category").alias("category"),
        trim("supplier").alias("supplier"),
        "unit_price",
        col("cost").alias("cost_per_unit"),
        margin.try_cast(PRICE).alias("profit_margin_amount"),
        try_divide(margin * 100, price)
        .try_cast("decimal(5,2)")
        .alias("profit_margin_percentage"),
        band(price, PRICE_CATEGORIES, "low_value").alias("price_category"),
    )
