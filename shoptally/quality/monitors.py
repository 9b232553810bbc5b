"""Pipeline monitoring: source freshness, revenue reconciliation and run health."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lit,
    trunc,
    when,
)

from shoptally.functions.numbers import to_money, sum_money, safe_divide
from shoptally.functions.text import concat_flag_labels
from shoptally.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
)
from shoptally.operators.frames import union_all
from shoptally.quality.checks import FAIL, PASS
from shoptally.quality.report import QualityReport
from shoptally.warehouse.metrics import when_completed

FRESHNESS_LIMIT = timedelta(hours=24)
REVENUE_VARIANCE_LIMIT = 0.05
MIN_ORDER_FACTS = 10

# The arrival timestamp column of each source table.
ARRIVAL_COLUMNS = {
    "raw_orders": "loaded_at",
    "raw_events": "created_at",
    "event_payloads": "received_at",
    "customer_extracts": "updated_at",
    "model_runs": "run_started_at",
}


def check_freshness(
    df: DataFrame, column: str, now: datetime, max_age: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Return one row with the latest timestamp and its lag. A source with no timestamps is stale."""
    latest_ts = F.max(column)
    recent_count = count_if(col(column) >= now - max_age)
    return df.agg(
        latest_ts.alias("newest_at"),
        (micros_between(latest_ts, lit(now)) / to_micros(HOUR)).alias("lag_hours"),
        recent_count.alias("recent_rows"),
        (recent_count > 0).alias("is_fresh"),
    )


def count_staging_drops(raw_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count raw rows by the columns that fail staging validation (``unusable_columns``, empty for valid rows)."""
    invalid_columns = concat_flag_labels(
        {column: ~is_valid.eqNullSafe(True) for column, is_valid in rules.items()}
    )
    return raw_df.groupBy(invalid_columns.alias("unusable_columns")).agg(
        count("*").alias("row_count")
    )


def compute_load_delays(loaded_orders: DataFrame) -> DataFrame:
    """Aggregate orders by days from order date to load date, with the cumulative share of revenue loaded.

    That share is what an incremental build with a lookback of that many days would capture. The
    unpartitioned windows are safe because there is only one row per day of delay.
    """
    days_late = greatest(date_diff(utc_date("loaded_at"), "order_date"), lit(0))
    delays = loaded_orders.groupBy(days_late.alias("days_late")).agg(
        count("*").alias("order_rows"),
        sum_money(when_completed("order_total")).alias("revenue"),
    )
    running_total, total = (
        F.sum("revenue").over(window)
        for window in (Window.orderBy("days_late"), Window.partitionBy())
    )
    return delays.withColumn("revenue_share_loaded", safe_divide(running_total, total))


def reconcile_revenue(
    orders: DataFrame,
    customers: DataFrame,
    facts: DataFrame,
    daily_revenue: DataFrame,
    lifetime_values: DataFrame,
) -> QualityReport:
    """Reconcile completed revenue in staged orders with each downstream table, and check the fact row count."""
    downstream_tables = {
        "daily_revenue": (daily_revenue, "total_revenue"),
        "customer_lifetime_value": (lifetime_values, "total_revenue"),
        "dim_customers": (customers, "lifetime_value"),
        "fct_orders": (facts, "line_item_revenue"),
    }
    staged_revenue = (
        orders.filter("is_completed").agg(sum_money("order_total")).scalar()
    )
    expected = col("expected")
    actual = col("actual")
    revenue_checks = (
        union_all(
            _aggregate_metric(name, df, sum_money(column))
            for name, (df, column) in downstream_tables.items()
        )
        .select("check_name", staged_revenue.alias("expected"), "actual")
        .withColumn("variance", safe_divide(F.abs(actual - expected), expected))
        .withColumn(
            "passed",
            coalesce(col("variance") < REVENUE_VARIANCE_LIMIT, actual.eqNullSafe(0)),
        )
    )
    count_check = (
        _aggregate_metric("row_count", facts, to_money(count("*")))
        .withColumn("expected", to_money(lit(MIN_ORDER_FACTS)))
        .withColumn("passed", actual >= expected)
    )
    checks = revenue_checks.unionByName(count_check, allowMissingColumns=True)
    return QualityReport.of(
        checks.withColumn("status", when(col("passed"), PASS).otherwise(FAIL))
    )


def summarize_run_health(model_runs: DataFrame) -> DataFrame:
    """Summarize failures, durations, overruns and throughput per model and month from the deduplicated run log."""
    elapsed = seconds_between("run_started_at", "run_completed_at")
    duration = when(elapsed >= 0, elapsed)
    is_measurable = (
        (col("status") == "completed")
        & col("rows_affected").isNotNull()
        & (elapsed > 0)
    )
    total_rows, total_seconds = (
        F.sum(when(is_measurable, value))
        for value in (col("rows_affected").cast("double"), elapsed)
    )
    return (
        model_runs.distinct()
        .groupBy(
            "model_name", trunc(utc_date("run_started_at"), "month").alias("run_month")
        )
        .agg(
            count("*").alias("attempts"),
            count_distinct("run_id").alias("runs"),
            count_if(col("status") == "failed").alias("failed"),
            count_if(col("run_completed_at").isNull()).alias("unfinished"),
            avg(duration).alias("avg_seconds"),
            F.max(duration).alias("max_seconds"),
            count_if(duration > HOUR.total_seconds()).alias("over_one_hour"),
            count_if(duration > 2 * HOUR.total_seconds()).alias("over_two_hours"),
            safe_divide(total_rows, total_seconds).alias("rows_per_second"),
        )
    )


def _aggregate_metric(check_name: str, df: DataFrame, measure: Column) -> DataFrame:
    return df.agg(lit(check_name).alias("check_name"), measure.alias("actual"))
