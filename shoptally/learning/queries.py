"""Predefined prediction queries. Each takes a SparkSession and the directory containing the raw tables.

The cutoffs hold out the most recent data, so predictions can be compared with actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptally.config import DEFAULT_RULES, utc
from shoptally.learning import (
    anomalies,
    customers,
    forecast,
    recommendations,
    segments,
    sessions,
)
from shoptally.sources.readers import read_table
from shoptally.warehouse.models import Warehouse

YEAR_END = date(2023, 12, 31)
HALF_YEAR_END = date(2024, 6, 30)
LAST_QUARTER_START = date(2024, 4, 1)
LAST_FOUR_WEEKS_START = date(2024, 6, 3)
LAST_WEEK_START = utc(2024, 6, 24)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of placing no orders in the 90 days after the start of the last quarter."""
    orders = Warehouse(spark, data_dir).stg_orders
    return customers.predict_churn(
        orders, LAST_QUARTER_START, DEFAULT_RULES.days_to_churn
    )


def ltv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's revenue for the first half of the year, as of the previous year end."""
    return customers.predict_revenue(
        Warehouse(spark, data_dir).stg_orders, YEAR_END, (HALF_YEAR_END - YEAR_END).days
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments."""
    warehouse = Warehouse(spark, data_dir)
    return segments.cluster_customers(warehouse.stg_orders, warehouse.as_of)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer, based on purchases before the last quarter."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.recommend_products(
        warehouse.stg_orders,
        warehouse.raw_order_items,
        warehouse.stg_products,
        LAST_QUARTER_START,
    )


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each session in the last week from its first three events."""
    return sessions.predict_purchases(
        read_table(spark, data_dir, "raw_events"), LAST_WEEK_START
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for the last four weeks using only earlier data."""
    return forecast.forecast_revenue(
        Warehouse(spark, data_dir).stg_orders, LAST_FOUR_WEEKS_START
    )


def hourly_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly traffic and revenue against their baselines, per country and device."""
    return anomalies.score_hours(read_table(spark, data_dir, "raw_events"))
