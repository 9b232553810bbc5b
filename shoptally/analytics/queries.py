"""Predefined analytics queries. Each takes a SparkSession and the directory containing the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptally.analytics import customers, journeys, products, revenue
from shoptally.config import REPORT_MONTH_START
from shoptally.sources.readers import read_table
from shoptally.warehouse.models import Warehouse
from shoptally.warehouse.snapshot import CUSTOMER_VERSIONS

# The first month with order history.
FIRST_TRADING_MONTH = date(2022, 1, 1)


def order_line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and profit per order from its actual line items."""
    warehouse = Warehouse(spark, data_dir)
    return products.compute_order_margins(
        warehouse.stg_orders, warehouse.raw_order_items, warehouse.stg_products
    )


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products in each category."""
    warehouse = Warehouse(spark, data_dir)
    return products.get_top_products_by_profit(
        warehouse.stg_orders, warehouse.raw_order_items, warehouse.stg_products
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in completed orders, with their lift."""
    warehouse = Warehouse(spark, data_dir)
    return products.find_copurchased_products(
        warehouse.stg_orders, warehouse.raw_order_items
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed order revenue by year, segment, country and payment method, with all subtotals."""
    return revenue.build_revenue_cube(Warehouse(spark, data_dir).attributed_orders)


def revenue_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment as of the order date and their current segment."""
    history = CUSTOMER_VERSIONS.history(
        read_table(spark, data_dir, "customer_extracts")
    )
    return revenue.aggregate_by_segment_at_order_time(
        Warehouse(spark, data_dir).stg_orders, history
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and payment method."""
    return revenue.estimate_order_value_quantiles(Warehouse(spark, data_dir).stg_orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue by the month of the first completed order."""
    return customers.compute_cohort_retention(Warehouse(spark, data_dir).stg_orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Warehouse(spark, data_dir).stg_orders)


def customer_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer churn status transitions between consecutive month ends."""
    warehouse = Warehouse(spark, data_dir)
    return customers.count_status_transitions(
        warehouse.stg_customers,
        warehouse.stg_orders,
        FIRST_TRADING_MONTH,
        REPORT_MONTH_START.date(),
    )


def customer_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the customer dimension with web activity and flag win-back candidates."""
    return customers.add_web_activity(
        Warehouse(spark, data_dir).dim_customers, _read_events(spark, data_dir)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from page view to cart add to purchase."""
    return journeys.compute_conversion_funnel(_read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abandoned cart items and whether the user purchased them within a week."""
    return journeys.find_abandoned_carts(_read_events(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each page."""
    return journeys.compute_page_purchase_probability(_read_events(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs linked by shared sessions."""
    return journeys.resolve_identities(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")
