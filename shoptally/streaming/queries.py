"""Predefined streaming queries. Each replays a raw table in several micro-batches and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.config import PRODUCTION
from shoptally.sources.replay import replay_table
from shoptally.sources.scratch import create_scratch_folder
from shoptally.streaming import conversions, jobs, totals, visits, windows
from shoptally.streaming.runner import StreamRunner
from shoptally.warehouse.models import Warehouse


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all payloads and return summary counts for the event store and the quarantine table."""
    return jobs.validate(
        replay_table(spark, data_dir, "event_payloads"),
        *_create_workspace(spark),
        PRODUCTION,
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's events deduplicated by ``event_id``."""
    deduplicated_df = jobs.deduplicate(
        replay_table(spark, data_dir, "raw_events"), *_create_workspace(spark)
    )
    return deduplicated_df.select(
        "event_id", "ingest_id", "event_type", "event_time", "user_id", "session_id"
    )


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and revenue per 15-minute window, as configured for production."""
    events = replay_table(spark, data_dir, "raw_events", windows.INPUT_COLUMNS)
    return jobs.window_metrics(events, *_create_workspace(spark), PRODUCTION)


def stream_late_event_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's on-time metrics alongside its revenue corrected for late events."""
    return jobs.corrected_hours(
        replay_table(spark, data_dir, "raw_events"), *_create_workspace(spark)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits after 30 minutes of inactivity."""
    events = replay_table(spark, data_dir, "raw_events", visits.INPUT_COLUMNS)
    return jobs.session_visits(events, *_create_workspace(spark))


def stream_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, cart adds, purchases and revenue per catalog category."""
    events = replay_table(spark, data_dir, "raw_events", totals.CATEGORY_INPUT_COLUMNS)
    return jobs.category_metrics(
        events, *_create_workspace(spark), Warehouse(spark, data_dir).stg_products
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue aggregated from the stream of raw orders."""
    return jobs.daily_revenue(
        replay_table(spark, data_dir, "raw_orders"), *_create_workspace(spark)
    )


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart adds joined to the purchases that follow within 30 minutes."""
    events = replay_table(spark, data_dir, "raw_events", conversions.INPUT_COLUMNS)
    return jobs.cart_conversions(events, *_create_workspace(spark))


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose validation pass rate is below the target."""
    return jobs.quality_alerts(
        replay_table(spark, data_dir, "event_payloads"), *_create_workspace(spark)
    )


def _create_workspace(spark: SparkSession) -> tuple[str, StreamRunner]:
    """Create an empty output folder and a runner with a fresh checkpoint."""
    return create_scratch_folder(spark, "output"), StreamRunner(
        create_scratch_folder(spark, "checkpoint")
    )
