"""Daily and hourly streaming aggregations. State is only a few rows per day, so they accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shoptally.config import UNKNOWN
from shoptally.events.validation import (
    ERROR_CODES,
    PASS_RATE_TARGET,
    has_code,
    validate_payloads,
)
from shoptally.functions.measures import product_measures, purchase_revenue
from shoptally.functions.numbers import exact_mean, sum_money, safe_divide
from shoptally.functions.text import concat_flag_labels
from shoptally.functions.times import utc_date, utc_hour
from shoptally.operators.frames import filter_not_null
from shoptally.operators.skew import join_salted_stream
from shoptally.sources.tables import KeyedTable, by_year
from shoptally.streaming.runner import StreamRunner
from shoptally.warehouse.metrics import when_completed, revenue_split_aggregates
from shoptally.warehouse.staging import stage_orders

CATEGORY_INPUT_COLUMNS = (
    "ingest_id",
    "event_time",
    "event_type",
    "product_id",
    "price",
    "quantity",
)


def track_daily_revenue(
    raw_orders: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert daily order counts and completed-order revenue from a stream of raw orders."""
    daily_totals = (
        stage_orders(raw_orders)
        .groupBy(col("order_date").alias("date_day"))
        .agg(
            count("*").alias("total_orders"),
            count_if("is_completed").alias("completed_orders"),
            sum_money(when_completed("order_total")).alias("total_revenue"),
            *revenue_split_aggregates("payment_method"),
            exact_mean(when_completed("order_total")).alias("avg_order_value"),
        )
    )
    return runner.upsert_totals(daily_totals, table)


def category_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the category metrics table, with one row per ``event_date`` and ``category``."""
    return KeyedTable(spark, path, ["event_date", "category"], by_year("event_date"))


def track_categories(
    events: DataFrame, products: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert daily views, cart adds, purchases and revenue per category of the staged product catalog."""
    catalog = products.groupBy(
        concat(lit("prod_"), "product_id").alias("product_id")
    ).agg(F.min("category").alias("catalog_category"))
    enriched_df = join_salted_stream(
        filter_not_null(events, "product_id", "event_time"),
        catalog,
        "product_id",
        "ingest_id",
    )
    totals = enriched_df.groupBy(
        utc_date("event_time").alias("event_date"),
        coalesce("catalog_category", lit(UNKNOWN)).alias("category"),
    ).agg(*product_measures(), purchase_revenue().alias("revenue"))
    return runner.upsert_totals(totals, table)


def track_pass_rate(
    payloads: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the validation pass rate and error codes for each ``received_at`` hour."""
    error_flags = {
        code: bool_or(has_code("errors", code)) for code in sorted(ERROR_CODES)
    }
    hourly_pass_rates = (
        validate_payloads(payloads)
        .groupBy(utc_hour("received_at").alias("hour"))
        .agg(
            count("*").alias("total_events"),
            count_if(~col("is_valid")).alias("invalid_events"),
            safe_divide(count_if("is_valid"), count("*")).alias("pass_rate"),
            concat_flag_labels(error_flags).alias("error_codes"),
        )
    )
    return runner.upsert_totals(hourly_pass_rates, table)


def quality_alerts(hourly_pass_rates: DataFrame) -> DataFrame:
    """Return the hours whose pass rate is currently below the target; hours that have recovered are excluded."""
    return hourly_pass_rates.filter(col("pass_rate") < PASS_RATE_TARGET)
