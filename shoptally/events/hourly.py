"""Hourly traffic metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    count,
    count_distinct,
    lit,
    row_number,
    unix_micros,
    xxhash64,
)

from shoptally.functions.measures import traffic_measures
from shoptally.functions.numbers import zero_if_null
from shoptally.functions.times import (
    HOUR,
    in_period,
    to_micros,
    seconds_between,
    shift_time,
    utc_date,
    utc_hour,
)
from shoptally.operators.frames import hour_spine, filter_not_null
from shoptally.operators.skew import semi_join
from shoptally.sources.scratch import materialize
from shoptally.sources.tables import KeyedTable, by_year

TRAFFIC_COLUMNS = (
    "total_events",
    "unique_users",
    "page_views",
    "purchases",
    "total_revenue",
)

# Checksum column covering the IDs and event counts of the sessions that start in each stored hour.
SESSIONS_DIGEST = "sessions_digest"


def get_hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly metrics table, keyed by ``hour``."""
    return KeyedTable(spark, path, ["hour"], by_year(utc_date("hour")))


def aggregate_traffic_by_hour(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct users, page views, purchases and revenue for each hour that has events."""
    traffic = events.groupBy(utc_hour("event_time").alias("hour")).agg(
        *traffic_measures(), count_distinct("user_id").alias("unique_users")
    )
    return traffic.select("hour", *TRAFFIC_COLUMNS)


def compute_traffic_for_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute traffic metrics for each row of ``hours``, zero-filling hours with no events."""
    return hours.join(aggregate_traffic_by_hour(events), "hour", "left").select(
        "hour", *zero_if_null(*TRAFFIC_COLUMNS)
    )


def with_session_duration(
    hourly: DataFrame, sessions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add mean session duration in seconds and ``extra_aggs`` by session start hour; null if no session starts."""
    durations = sessions.groupBy(utc_hour("session_start").alias("hour")).agg(
        avg(seconds_between("session_start", "session_end")).alias(
            "avg_session_duration"
        ),
        *extra_aggs,
    )
    return hourly.join(durations, "hour", "left")


def compute_hourly_traffic(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute traffic metrics for every hour in ``[start, end)``."""
    hours = hour_spine(events.sparkSession, start, end)
    return compute_traffic_for_hours(
        events.filter(in_period("event_time", start, end)), hours
    )


def hourly_metrics(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute hourly traffic and session duration. Sessions that extend past the range are not truncated."""
    return _with_session_metrics(
        compute_hourly_traffic(events, start, end), events, start, end
    ).drop(SESSIONS_DIGEST)


def upsert_hours(
    table: KeyedTable,
    events: DataFrame,
    start: datetime,
    end: datetime,
    run_number: int,
) -> int:
    """Recompute and upsert a range of hours to pick up late events. Return the number of hours processed."""
    metrics = _with_session_metrics(
        compute_hourly_traffic(events, start, end), events, start, end
    )
    return table.upsert(metrics.withColumn("written_by_run", lit(run_number)))


def refresh_hours(
    table: KeyedTable,
    events: DataFrame,
    start: datetime,
    end: datetime,
    run_number: int,
) -> int:
    """Upsert only the missing or stale hours in the range, as an incremental version of ``upsert_hours``.

    An hour is stale if it has new events, or if a session that starts or previously started in it does.
    Changes are detected from the stored counts and digests, regardless of how the events were delivered.
    Detection reads only event times and session IDs; the remaining metrics are computed only for those hours.
    """
    if not table.exists():
        return upsert_hours(table, events, start, end, run_number)
    period_events = events.filter(in_period("event_time", start, end)).withColumn(
        "hour", utc_hour("event_time")
    )
    counts = period_events.groupBy("hour").agg(count("*").alias("total_events"))
    all_hours = (
        hour_spine(events.sparkSession, start, end)
        .join(counts, "hour", "left")
        .fillna(0)
    )
    current = _with_session_metrics(all_hours, events, start, end)
    stale = materialize(
        current.join(
            table.read(), ["hour", "total_events", SESSIONS_DIGEST], "left_anti"
        ),
        "due-hours",
    )
    traffic = compute_traffic_for_hours(
        semi_join(period_events, stale, "hour"), stale.select("hour")
    )
    return table.upsert(
        traffic.join(stale.drop("total_events"), "hour").withColumn(
            "written_by_run", lit(run_number)
        )
    )


def hourly_gaps(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row per gap of consecutive hours with no events in the range."""
    active_hours = (
        events.filter(in_period("event_time", start, end))
        .select(utc_hour("event_time").alias("hour"))
        .distinct()
    )
    empty_hours = hour_spine(events.sparkSession, start, end).join(
        active_hours, "hour", "left_anti"
    )
    # Gaps and islands: hour minus row number is constant within a gap. The range bounds the unpartitioned window.
    gap_id = unix_micros("hour") - row_number().over(
        Window.orderBy("hour")
    ) * to_micros(HOUR)
    return (
        empty_hours.withColumn("stretch", gap_id)
        .groupBy("stretch")
        .agg(
            F.min("hour").alias("gap_start"),
            shift_time(F.max("hour"), HOUR).alias("gap_end"),
            count("*").alias("missing_hours"),
        )
        .drop("stretch")
    )


def _with_session_metrics(
    hourly: DataFrame, events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    sessions = (
        filter_not_null(events, "session_id", "event_time")
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
        )
        .filter(in_period("session_start", start, end))
    )
    digest = bit_xor(xxhash64("session_id", "event_count")).alias(SESSIONS_DIGEST)
    return with_session_duration(hourly, sessions, digest).fillna(0, [SESSIONS_DIGEST])
