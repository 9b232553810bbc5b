"""Quality checks for stored events and hourly metrics, with queries for diagnosing failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shoptally.config import EVENT_TYPES
from shoptally.events.validation import CLOCK_SKEW_TOLERANCE
from shoptally.functions.measures import is_purchase
from shoptally.functions.numbers import safe_divide
from shoptally.functions.text import concat_flag_labels, trim_lower
from shoptally.functions.times import HOUR, to_micros, micros_between
from shoptally.operators.frames import top_per_group, filter_not_null
from shoptally.operators.skew import semi_join
from shoptally.quality.checks import (
    Check,
    between,
    greater_than,
    fresh,
    satisfies,
    length_between,
    not_null,
    row_count_between,
    run_checks,
    unique,
)
from shoptally.quality.monitors import FRESHNESS_LIMIT
from shoptally.quality.report import QualityReport
from shoptally.sources.payloads import EVENT_COLUMNS

# Tolerances: old events only warn, and the other three checks pass while below their thresholds.
MAX_EVENT_AGE = timedelta(days=365)
INCOMPLETE_PURCHASE_RATE_THRESHOLD = 0.01
MULTI_USER_SESSION_THRESHOLD = 5
EMPTY_HOUR_RATE_THRESHOLD = 0.1


def row_checks(now: datetime) -> list[Check]:
    """Return the row-level checks for stored events."""
    is_complete = col("product_id").isNotNull() & col("price").isNotNull()
    return [
        not_null("event_id").named("null_event_id"),
        not_null("event_time").named("null_event_time"),
        between("event_time", highest=now + CLOCK_SKEW_TOLERANCE).named("future_time"),
        between("price", 0).named("negative_price"),
        between("quantity", 1).named("low_quantity"),
        length_between("country", 2, 2).named("country_length"),
        satisfies(
            "incomplete_purchase",
            ["product_id", "price"],
            is_complete,
            where=is_purchase(),
        ).tolerating(
            lambda failing, purchases: safe_divide(failing, purchases)
            < INCOMPLETE_PURCHASE_RATE_THRESHOLD
        ),
    ]


def store_checks(now: datetime) -> list[Check]:
    """Return all checks for the event store."""
    row_weight = lit(1)
    return [
        *row_checks(now),
        between("event_time", now - MAX_EVENT_AGE).named("old_time").warning_only(),
        fresh("created_at", now, FRESHNESS_LIMIT).named("stale").warning_only(),
        unique("event_id").named("duplicate_ids"),
        Check(
            "unknown_types",
            ["event_type"],
            row_weight,
            row_weight,
            basis=unknown_event_types,
        ),
        Check(
            "mixed_sessions",
            ["session_id"],
            row_weight,
            row_weight,
            basis=session_user_conflicts,
        ).tolerating(lambda failing, _: failing < MULTI_USER_SESSION_THRESHOLD),
    ]


def hourly_checks() -> list[Check]:
    """Return the row count, range, consistency and completeness checks for hourly metrics."""
    total_hours = col("hours")
    active_hours = col("busy_hours")
    return [
        row_count_between(1, 100_000_000),
        not_null("hour").named("hour_not_null"),
        between("total_events", 0, 1_000_000).named("total_events_range"),
        between("unique_users", 0, 100_000).named("unique_users_range"),
        between("total_revenue", 0, 10_000_000).named("total_revenue_range"),
        between("avg_session_duration", 0, 86_400).named("session_duration_range"),
        greater_than("total_events", "purchases", or_equal=True).named(
            "purchases_within_events"
        ),
        greater_than("total_events", "unique_users", or_equal=True).named(
            "users_within_events"
        ),
        between("total_revenue", 0).named("revenue_not_negative"),
        between("total_revenue", highest=1_000_000)
        .named("revenue_not_high")
        .warning_only(),
        Check(
            "completeness",
            ["hour"],
            total_hours - active_hours,
            total_hours,
            basis=_compute_hour_coverage,
        ).tolerating(
            lambda empty_hours, hours: safe_divide(empty_hours, hours)
            < EMPTY_HOUR_RATE_THRESHOLD
        ),
    ]


def with_failed_checks(hourly: DataFrame) -> DataFrame:
    """Add ``offended_checks``, a sorted, comma-separated list of the checks that each hour fails."""
    # The unpartitioned window is safe because there is only one row per hour.
    active_hour = when(col("total_events") > 0, col("hour"))
    window = Window.partitionBy()
    in_active_range = col("hour").between(
        F.min(active_hour).over(window), F.max(active_hour).over(window)
    )
    failures = {
        check.name: check.failing > 0
        for check in hourly_checks()
        if check.basis is None
    }
    failures["completeness"] = in_active_range & active_hour.isNull()
    return hourly.withColumn(
        "offended_checks",
        concat_flag_labels({name: failures[name] for name in sorted(failures)}),
    )


def check_event_store(events: DataFrame, now: datetime) -> QualityReport:
    """Run all event store checks without stopping on failure and return a quality report."""
    return QualityReport.of(run_checks(events, store_checks(now)))


def sample_failures(
    events: DataFrame, checks: Sequence[Check], limit: int = 10
) -> DataFrame:
    """Return the most recently stored failing events for each row-level check, with its total failure count."""
    failed_checks = array(*(when(check.failing > 0, check.name) for check in checks))
    failing_df = events.filter(sum(check.failing for check in checks) > 0).withColumn(
        "check_name", explode(failed_checks)
    )
    failing_df = filter_not_null(failing_df, "check_name")
    totals = failing_df.groupBy("check_name").agg(count("*").alias("total_failing"))
    samples = top_per_group(
        failing_df,
        ["check_name"],
        [desc("created_at"), desc("ingest_id")],
        limit,
        "sample_rank",
    )
    return samples.join(totals, "check_name").select(
        "check_name",
        "sample_rank",
        "ingest_id",
        "event_id",
        "created_at",
        "total_failing",
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event IDs. One variant indicates retries; more indicate conflicting payloads."""
    # Find candidate duplicates by ID hash first, so that only their rows are shuffled in full.
    hashed_events = filter_not_null(events, "event_id").withColumn(
        "id_hash", xxhash64("event_id")
    )
    duplicate_hashes = hashed_events.groupBy("id_hash").count().filter(col("count") > 1)
    return (
        semi_join(hashed_events, duplicate_hashes, "id_hash")
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*EVENT_COLUMNS)).alias("variants"),
            F.min("ingest_id").alias("first_ingest_id"),
            *_stored_at_bounds(),
        )
        .filter(col("copies") > 1)
    )


def session_user_conflicts(events: DataFrame) -> DataFrame:
    """Return sessions with multiple users, each with its most frequent user. Null session IDs form one group."""
    user_counts = (
        filter_not_null(events, "user_id")
        .groupBy("session_id", "user_id")
        .agg(count("*").alias("events"))
    )
    sessions = user_counts.groupBy("session_id").agg(
        count("*").alias("user_count"),
        F.sum("events").alias("event_count"),
        min_by("user_id", struct(-col("events"), "user_id")).alias("main_user_id"),
        (F.sum("events") - F.max("events")).alias("other_events"),
    )
    return sessions.filter(col("user_count") > 1)


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Return invalid event types, each with the valid type it matches after trimming and lowercasing, if any."""
    normalized_type = trim_lower("event_type")
    return (
        events.filter(~col("event_type").isin(*EVENT_TYPES))
        .groupBy("event_type")
        .agg(count("*").alias("event_count"), *_stored_at_bounds())
        .withColumn(
            "likely_type", when(normalized_type.isin(*EVENT_TYPES), normalized_type)
        )
    )


def _stored_at_bounds() -> list[Column]:
    return [
        F.min("created_at").alias("first_stored_at"),
        F.max("created_at").alias("last_stored_at"),
    ]


def _compute_hour_coverage(hourly: DataFrame) -> DataFrame:
    """Count the hours that have events, and the total hours from the first through the last of them."""
    hours = (micros_between(F.min("hour"), F.max("hour")) / to_micros(HOUR)).cast(
        "long"
    ) + 1
    return hourly.filter(col("total_events") > 0).agg(
        hours.alias("hours"), count("hour").alias("busy_hours")
    )
