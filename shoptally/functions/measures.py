"""Web event metric definitions shared by batch and streaming jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, min_by, unix_micros, when

from shoptally.functions.numbers import sum_money


def is_page_view() -> Column:
    """Check whether the event is a page view."""
    return col("event_type") == "page_view"


def is_cart_add() -> Column:
    """Check whether the event is an add-to-cart."""
    return col("event_type") == "add_to_cart"


def is_purchase() -> Column:
    """Check whether the event is a purchase."""
    return col("event_type") == "purchase"


def event_value() -> Column:
    """Return price times quantity, or null if either is null."""
    return col("price") * col("quantity")


def purchase_revenue(condition: Column | bool = True) -> Column:
    """Sum purchase revenue, optionally filtered by ``condition``. Return 0 if no purchases match."""
    return sum_money(when(is_purchase() & condition, event_value()))


def event_position() -> Column:
    """Build a sort key that orders events by event time, breaking ties by ingestion order.

    The key is a single number rather than a struct, so its min and max can be aggregated without sorting rows.
    """
    return unix_micros("event_time") * Decimal(2**64) + col("ingest_id")


def first_non_null(column: str, order_by: Column) -> Column:
    """Return the column's first non-null value in each group, ordered by ``order_by``.

    Unlike a window function, this is partially aggregated before the shuffle, so skewed groups add no extra cost.
    """
    return min_by(column, when(col(column).isNotNull(), order_by)).alias(column)


def traffic_measures() -> list[Column]:
    """Return the traffic aggregates that are additive across time windows."""
    return [
        count("*").alias("total_events"),
        count_if(is_page_view()).alias("page_views"),
        count_if(is_purchase()).alias("purchases"),
        purchase_revenue().alias("total_revenue"),
    ]


def product_measures() -> list[Column]:
    """Return aggregates that count product views, cart adds and purchases."""
    return [
        count_if(is_page_view()).alias("views"),
        count_if(is_cart_add()).alias("cart_adds"),
        count_if(is_purchase()).alias("purchases"),
    ]


def session_measures() -> list[Column]:
    """Return aggregates for a session's event count, purchase count and revenue."""
    return [
        count("*").alias("event_count"),
        count_if(is_purchase()).alias("purchases"),
        purchase_revenue().alias("total_revenue"),
    ]
