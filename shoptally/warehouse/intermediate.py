"""Intermediate models: order history per customer, and line items inferred from order subtotals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    rint,
    struct,
    when,
)

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.numbers import (
    band,
    cents,
    sum_cents,
    to_money,
    safe_divide,
    divide_or_zero,
    zero_if_null,
)
from shoptally.functions.text import concat_flag_labels
from shoptally.operators.skew import join_skewed

# (minimum subtotal, product ID) pairs for inferring an order's product, and the fallback for smaller orders.
PRODUCT_BY_SUBTOTAL = ((1000, 101), (500, 108), (300, 109), (100, 107))
SMALL_ORDER_PRODUCT = 102
# At or above this subtotal the quantity is 1; below it, each SUBTOTAL_PER_ITEM adds one more item.
SINGLE_ITEM_SUBTOTAL = 500
SUBTOTAL_PER_ITEM = 50

LINE_AMOUNTS = ("line_item_revenue", "line_item_cost", "line_item_profit")

_COUNTED_STATUSES = ("completed", "cancelled", "returned")
_LIFETIME_SUMS = {
    "lifetime_value": "order_total",
    "lifetime_subtotal": "order_subtotal",
    "lifetime_shipping": "shipping_cost",
}


def value_segment(
    lifetime_value: Column, rules: BusinessRules = DEFAULT_RULES
) -> Column:
    """Classify a customer as high, medium or low value by lifetime spend."""
    thresholds = (rules.high_value_threshold, "high_value"), (
        rules.medium_value_threshold,
        "medium_value",
    )
    return band(lifetime_value, thresholds, "low_value")


def customer_status(
    last_order_date: Column, as_of: Column, rules: BusinessRules = DEFAULT_RULES
) -> Column:
    """Return a customer's churn status as of the given date."""
    days_since_last_order = date_diff(as_of, last_order_date)
    return (
        when(last_order_date.isNull(), "never_ordered")
        .when(days_since_last_order > rules.days_to_churn, "at_risk")
        .when(days_since_last_order > rules.days_to_decline, "declining")
        .otherwise("active")
    )


def customer_orders(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich each staged customer row with order counts, spend, value segment, churn status and return rate."""
    joined = join_skewed(
        customers, _aggregate_order_history(orders, rules), ["customer_id"], "left"
    )
    count_columns = [
        "total_orders",
        *(f"{status}_orders" for status in _COUNTED_STATUSES),
    ]
    return joined.select(
        "customer_id",
        "full_name",
        "email",
        "signup_date",
        "country_code",
        "customer_segment",
        *zero_if_null(*count_columns, *_LIFETIME_SUMS, "avg_order_value"),
        "first_order_date",
        "last_order_date",
        "payment_methods_used",
        coalesce(date_diff("last_order_date", "first_order_date"), lit(0)).alias(
            "customer_lifetime_days"
        ),
    ).withColumns(
        {
            "value_segment": value_segment(col("lifetime_value"), rules),
            "customer_status": customer_status(
                col("last_order_date"), lit(as_of), rules
            ),
            "return_rate": divide_or_zero(
                col("returned_orders"), col("completed_orders")
            ),
        }
    )


def _aggregate_order_history(orders: DataFrame, rules: BusinessRules) -> DataFrame:
    """Aggregate orders to one row per customer.

    Pre-aggregating by order turns four distinct counts into plain counts, which avoids an Expand
    step and mitigates skew by spreading high-volume customers across tasks.
    """
    is_completed = col("is_completed")
    method_bits = {
        method: 1 << index for index, method in enumerate(rules.payment_methods)
    }
    payment_bit = coalesce(
        *(
            when(col("payment_method") == method, bit)
            for method, bit in method_bits.items()
        )
    )
    per_order = orders.groupBy("customer_id", "order_id").agg(
        *(
            bool_or(f"is_{status}").alias(f"is_{status}")
            for status in _COUNTED_STATUSES
        ),
        *(
            F.sum(cents(when(is_completed, col(amount)))).alias(total)
            for total, amount in _LIFETIME_SUMS.items()
        ),
        bit_or(payment_bit).alias("methods"),
        count_if(is_completed).alias("completed_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    method_flags = {
        method: bit_or("methods").bitwiseAND(bit) != 0
        for method, bit in method_bits.items()
    }
    return per_order.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        *(
            count_if(f"is_{status}").alias(f"{status}_orders")
            for status in _COUNTED_STATUSES
        ),
        *(sum_cents(total).alias(total) for total in _LIFETIME_SUMS),
        safe_divide(sum_cents("lifetime_value"), F.sum("completed_rows")).alias(
            "avg_order_value"
        ),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        concat_flag_labels(method_flags, ", ").alias("payment_methods_used"),
    )


def current_orders(loaded_orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest record, adding the record count (``deliveries``) and first status.

    Expects staged orders with ``loaded_at``. Ties within a load resolve to the row with the highest values.
    """
    value_columns = [
        name for name in loaded_orders.columns if name not in ("order_id", "loaded_at")
    ]
    orders = loaded_orders.groupBy("order_id").agg(
        F.max(struct("loaded_at", *value_columns)).alias("latest"),
        F.min(struct("loaded_at", "order_status"))["order_status"].alias(
            "first_status"
        ),
        count("*").alias("deliveries"),
    )
    return orders.select("order_id", "latest.*", "first_status", "deliveries")


def order_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one priced line item per completed order row and catalog row matching its inferred product."""
    return _price_inferred_items(
        orders.filter("is_completed"), products, "inner"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "category",
        "price_category",
        "quantity",
        "unit_price",
        "cost_per_unit",
        *LINE_AMOUNTS,
        "order_total",
        "payment_method",
    )


def enriched_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich every staged order with its inferred line item, or nulls if it has none."""
    in_catalog = col("unit_price").isNotNull()
    return _price_inferred_items(orders, products, "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "payment_method",
        "order_total",
        "order_subtotal",
        when(in_catalog, col("product_id")).alias("product_id"),
        when(in_catalog, col("quantity")).alias("quantity"),
        "product_name",
        "category",
        "price_category",
        *LINE_AMOUNTS,
    )


def _price_inferred_items(
    orders: DataFrame, products: DataFrame, how: str
) -> DataFrame:
    subtotal = col("order_subtotal")
    product_id = band(subtotal, PRODUCT_BY_SUBTOTAL, SMALL_ORDER_PRODUCT).cast("long")
    # Round half to even. Halves are exact as doubles, and double division is much faster than decimal division.
    extra_items = rint(subtotal.cast("double") / SUBTOTAL_PER_ITEM).cast("int")
    quantity = when(subtotal >= SINGLE_ITEM_SUBTOTAL, 1).otherwise(extra_items + 1)
    items = orders.withColumns(
        {"product_id": when(col("is_completed"), product_id), "quantity": quantity}
    )

    candidate_ids = [
        SMALL_ORDER_PRODUCT,
        *(product for _, product in PRODUCT_BY_SUBTOTAL),
    ]
    priced_items = join_skewed(
        items,
        products.filter(col("product_id").isin(candidate_ids)),
        ["product_id"],
        how,
    )
    revenue = col("quantity") * col("unit_price")
    cost = col("quantity") * col("cost_per_unit")
    return priced_items.withColumns(
        {
            "line_item_revenue": to_money(revenue),
            "line_item_cost": to_money(cost),
            "line_item_profit": to_money(revenue - cost),
        }
    )
