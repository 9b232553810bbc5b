"""Streaming job entry points, each connecting an input stream to an output folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from shoptally.config import Environment
from shoptally.events.hourly import TRAFFIC_COLUMNS, get_hourly_table
from shoptally.events.store import get_event_store, get_quarantine_table
from shoptally.functions.times import shift_time, utc_date
from shoptally.sources.filesystem import join_path
from shoptally.sources.tables import LOAD_ID, AppendTable
from shoptally.streaming import (
    conversions,
    intake,
    late_events,
    totals,
    visits,
    windows,
)
from shoptally.streaming.runner import StreamRunner, await_all
from shoptally.warehouse.incremental import daily_revenue_table


def validate(
    payloads: DataFrame, output: str, runner: StreamRunner, environment: Environment
) -> DataFrame:
    """Route payloads to ``events`` or ``quarantine`` and return counts by sink, received date and errors."""
    store = get_event_store(payloads.sparkSession, join_path(output, "events"))
    quarantine = get_quarantine_table(
        payloads.sparkSession, join_path(output, "quarantine")
    )
    await_all(
        intake.route_payloads(
            payloads, store, quarantine, runner, environment.strict_validation
        )
    )

    valid_df = store.read().select(
        lit("store").alias("sink"), "received_at", lit("").alias("errors"), "warnings"
    )
    invalid_df = quarantine.read().select(
        lit("quarantine").alias("sink"), "received_at", "errors", "warnings"
    )
    return (
        valid_df.unionByName(invalid_df)
        .groupBy("sink", utc_date("received_at").alias("received_date"), "errors")
        .agg(
            count("*").alias("payloads"),
            count_if(col("warnings") != "").alias("warned"),
        )
    )


def deduplicate(events: DataFrame, output: str, runner: StreamRunner) -> DataFrame:
    """Update and return ``unique_events``: events deduplicated by ``event_id``."""
    table = AppendTable(events.sparkSession, join_path(output, "unique_events"))
    await_all(intake.deduplicate_events(events, table, runner))
    return table.read().drop(LOAD_ID)


def window_metrics(
    events: DataFrame, output: str, runner: StreamRunner, environment: Environment
) -> DataFrame:
    """Update and return ``window_metrics``: traffic and revenue per window of ``environment.window_minutes``."""
    duration = timedelta(minutes=environment.window_minutes)
    table = windows.window_table(
        events.sparkSession, join_path(output, "window_metrics")
    )
    await_all(windows.track_windows(events, duration, table, runner))
    return table.read().select(
        "window_start",
        shift_time("window_start", duration).alias("window_end"),
        *TRAFFIC_COLUMNS,
    )


def corrected_hours(events: DataFrame, output: str, runner: StreamRunner) -> DataFrame:
    """Update ``closed_hours`` and ``late_events``; once the stream ends, reconcile and return the hourly metrics."""
    hourly_table = get_hourly_table(
        events.sparkSession, join_path(output, "closed_hours")
    )
    late_table = AppendTable(events.sparkSession, join_path(output, "late_events"))
    await_all(
        *late_events.finalize_hourly_metrics(events, hourly_table, late_table, runner)
    )
    late_events.reconcile_late_events(hourly_table, late_table)
    return hourly_table.read()


def session_visits(events: DataFrame, output: str, runner: StreamRunner) -> DataFrame:
    """Update and return ``visits``: sessions split after 30 minutes of inactivity."""
    table = visits.visit_table(events.sparkSession, join_path(output, "visits"))
    await_all(visits.track_visits(events, table, runner))
    return table.read().drop(*visits.METADATA_COLUMNS)


def category_metrics(
    events: DataFrame, output: str, runner: StreamRunner, products: DataFrame
) -> DataFrame:
    """Update and return ``category_metrics``: daily activity per category of the staged products."""
    table = totals.category_table(
        events.sparkSession, join_path(output, "category_metrics")
    )
    await_all(totals.track_categories(events, products, table, runner))
    return table.read()


def daily_revenue(
    raw_orders: DataFrame, output: str, runner: StreamRunner
) -> DataFrame:
    """Update and return ``live_daily_revenue``."""
    table = daily_revenue_table(
        raw_orders.sparkSession, join_path(output, "live_daily_revenue")
    )
    await_all(totals.track_daily_revenue(raw_orders, table, runner))
    return table.read()


def cart_conversions(events: DataFrame, output: str, runner: StreamRunner) -> DataFrame:
    """Update and return ``cart_conversions``: cart adds joined to purchases within the conversion window."""
    history_table = get_event_store(
        events.sparkSession, join_path(output, "carts_and_purchases")
    )
    output_table = AppendTable(
        events.sparkSession, join_path(output, "cart_conversions")
    )
    await_all(
        conversions.track_conversions(events, history_table, output_table, runner)
    )
    return output_table.read().drop(LOAD_ID)


def quality_alerts(payloads: DataFrame, output: str, runner: StreamRunner) -> DataFrame:
    """Update ``hourly_pass_rates`` and return the hours whose pass rate is below the target."""
    table = get_hourly_table(
        payloads.sparkSession, join_path(output, "hourly_pass_rates")
    )
    await_all(totals.track_pass_rate(payloads, table, runner))
    return totals.quality_alerts(table.read())
