"""Predefined event queries. Each takes a SparkSession and the directory containing the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.config import REPORT_MONTH_END, REPORT_MONTH_START, utc
from shoptally.events import enrichment, hourly, rollups, sketches, validation
from shoptally.sources.readers import read_table
from shoptally.sources.scratch import create_scratch_folder


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's strict validation result, with all errors and warnings."""
    return _read_validated_payloads(spark, data_dir).select(
        "receipt_id", "is_valid", "errors", "warnings"
    )


def validate_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate with bad countries and IP addresses as warnings, flagging payloads that pass only in this mode."""
    return _read_validated_payloads(spark, data_dir, strict=False).select(
        "receipt_id",
        "is_valid",
        validation.is_rescued().alias("is_rescued"),
        "errors",
        "warnings",
    )


def validation_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, invalid and warned payload counts and the most frequent error per ingestion batch."""
    return validation.summarize_batches(_read_validated_payloads(spark, data_dir))


def ingestion_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily validation pass rate and event freshness with their SLA targets."""
    return validation.compute_daily_sla_metrics(
        _read_validated_payloads(spark, data_dir)
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored event with calendar columns, a device category and a price tier."""
    return enrichment.enrich(_events(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, revenue and session duration for every hour of the report month."""
    return hourly.hourly_metrics(
        _events(spark, data_dir), REPORT_MONTH_START, REPORT_MONTH_END
    )


def hourly_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after a mid-month run and a month-end run with a two-day lookback for late events."""
    events = _events(spark, data_dir)
    table = hourly.get_hourly_table(
        spark, create_scratch_folder(spark, "hourly_metrics")
    )
    first_run_time = utc(2024, 6, 20)
    lookback_start = utc(2024, 6, 18)
    first_run_events = events.filter(col("created_at") < first_run_time)
    hourly.upsert_hours(
        table, first_run_events, REPORT_MONTH_START, first_run_time, run_number=1
    )
    hourly.upsert_hours(table, events, lookback_start, REPORT_MONTH_END, run_number=2)
    return table.read().drop("avg_session_duration", hourly.SESSIONS_DIGEST)


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours with no events in the report month."""
    return hourly.hourly_gaps(
        _events(spark, data_dir), REPORT_MONTH_START, REPORT_MONTH_END
    )


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds, purchases, revenue and conversion rate per product and day."""
    return rollups.aggregate_product_daily(_events(spark, data_dir))


def product_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds, purchases, revenue and conversion rate per product for the report month."""
    return rollups.aggregate_product_period(
        _events(spark, data_dir), REPORT_MONTH_START, REPORT_MONTH_END
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its user, duration, event count and revenue."""
    return rollups.sessions(_events(spark, data_dir))


def product_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time views, cart adds, purchases and distinct users per product."""
    return rollups.aggregate_product_interactions(_events(spark, data_dir))


def event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user and session counts and the time range of stored events, per event type and overall."""
    return rollups.event_stats(_events(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent events."""
    return rollups.latest_events(_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active users from stored daily HyperLogLog sketches."""
    sketch_table = sketches.get_user_sketch_table(
        spark, create_scratch_folder(spark, "user_summaries")
    )
    sketch_table.upsert(sketches.build_daily_user_sketches(_events(spark, data_dir)))
    return sketches.estimate_active_users(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products, pages and IP addresses that account for roughly 0.5% of traffic or more."""
    return sketches.find_heavy_hitters(
        _events(spark, data_dir), ["user_id", "product_id", "page_url", "ip_address"]
    )


def approx_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event store's string columns by day for drift detection."""
    return sketches.profile_text_columns_daily(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_validated_payloads(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    return validation.validate_payloads(
        read_table(spark, data_dir, "event_payloads"), strict
    )
