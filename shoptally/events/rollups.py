"""Exact rollups of stored events by session, product and event type.

Each uses partial aggregation before the shuffle, so a skewed session or
product key costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from shoptally.config import EVENT_TYPES
from shoptally.functions.measures import (
    event_position,
    first_non_null,
    product_measures,
    purchase_revenue,
    session_measures,
)
from shoptally.functions.numbers import divide_or_zero
from shoptally.functions.times import in_period, seconds_between, utc_date
from shoptally.operators.frames import filter_not_null

_DISTINCT_COUNTS = {
    "distinct_events": "event_id",
    "unique_users": "user_id",
    "unique_sessions": "session_id",
}
_TYPE_FLAGS = {name: 1 << index for index, name in enumerate(EVENT_TYPES)}


def sessions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per session with its first non-null user attributes, duration, purchases and ``extra_aggs``."""
    nulls_last_order = struct(col("event_time").isNull(), "event_time", "ingest_id")
    start = F.min("event_time")
    end = F.max("event_time")
    return (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            *(
                first_non_null(column, nulls_last_order)
                for column in ("user_id", "device_type", "country")
            ),
            start.alias("session_start"),
            end.alias("session_end"),
            seconds_between(start, end).alias("duration_seconds"),
            *session_measures(),
            *extra_aggs,
        )
    )


def aggregate_product_daily(events: DataFrame) -> DataFrame:
    """Aggregate views, cart adds, purchases, revenue and conversion rate (purchases per view) by product and day."""
    return _aggregate_product_metrics(
        events, utc_date("event_time").alias("event_date")
    )


def aggregate_product_period(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Aggregate views, cart adds, purchases, revenue and conversion rate by product over ``[start, end)``."""
    return _aggregate_product_metrics(
        events.filter(in_period("event_time", start, end))
    )


def aggregate_product_interactions(events: DataFrame) -> DataFrame:
    """Aggregate all-time views, cart adds, purchases and distinct users by product."""
    return (
        filter_not_null(events, "product_id")
        .groupBy("product_id")
        .agg(
            first_non_null("category", col("ingest_id")),
            *product_measures(),
            count_distinct("user_id").alias("unique_users"),
        )
    )


def event_stats(events: DataFrame) -> DataFrame:
    """Compute counts and the time range per event type (scope ``type``) and overall (scope ``all``)."""
    types = array(
        *(
            when(col("type_flags").bitwiseAND(flag) != 0, name)
            for name, flag in _TYPE_FLAGS.items()
        )
    )
    # Each partial count contributes to its own scope and to every event type in its bitmask.
    partial_counts = (
        _compute_partial_counts(events)
        .withColumn(
            "event_type", explode(array_append(array_compact(types), col("event_type")))
        )
        .withColumn("scope", when(isnull("event_type"), col("scope")).otherwise("type"))
    )
    count_cols = "total_events", *_DISTINCT_COUNTS
    # Empty input produces no partial counts, so add a row of zeros to guarantee an overall total.
    zero_totals = events.limit(0).agg(
        lit("all").alias("scope"), *(count("*").alias(name) for name in count_cols)
    )
    combined = partial_counts.unionByName(zero_totals, allowMissingColumns=True)
    return combined.groupBy("scope", "event_type").agg(
        *(F.sum(name).alias(name) for name in count_cols), *_time_range_aggregates()
    )


def count_events(events: DataFrame, event_type: str | None = None) -> int:
    """Count events, optionally filtered by event type."""
    return (
        events if event_type is None else events.filter(col("event_type") == event_type)
    ).count()


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recent events by event time, with the newest ranked 1."""
    newest_first = desc("event_time"), desc("ingest_id")
    latest = filter_not_null(events, "event_time").orderBy(*newest_first).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*newest_first)).alias("recency_rank"),
        "ingest_id",
        "event_id",
        "event_type",
        "event_time",
        "user_id",
        "session_id",
        "page_url",
    )


def _compute_partial_counts(events: DataFrame) -> DataFrame:
    """Compute additive partial counts by ``scope``, ``event_type`` and ``type_flags``.

    Each ID is shuffled once, for scope ``all``, with a bitmask of the accepted event types it occurs with.
    Only types without a bit flag, including null, need a second copy of their IDs, for scope ``type``.
    """
    # Position 0 holds the event type. Only those rows contribute event counts and timestamps.
    values = posexplode(array("event_type", *_DISTINCT_COUNTS.values())).alias(
        "column", "value"
    )
    position = col("column")
    ts = when(position == 0, col("event_time"))
    type_flag = coalesce(
        *(when(col("event_type") == name, flag) for name, flag in _TYPE_FLAGS.items())
    )
    scopes = when(isnull("flag"), lit(["all", "type"])).otherwise(lit(["all"]))
    value_stats = (
        events.withColumn("flag", type_flag)
        .withColumn("scope", explode(scopes))
        .select("scope", "event_type", "event_time", "flag", values)
        .groupBy(
            "scope",
            when(col("scope") == "type", col("event_type")).alias("event_type"),
            "column",
            "value",
        )
        .agg(
            bit_or("flag").alias("type_flags"),
            count_if(position == 0).alias("events"),
            *_time_range_aggregates(ts, ts),
        )
    )
    return value_stats.groupBy("scope", "event_type", "type_flags").agg(
        F.sum("events").alias("total_events"),
        *(
            count(when(position == i, col("value"))).alias(name)
            for i, name in enumerate(_DISTINCT_COUNTS, 1)
        ),
        *_time_range_aggregates(),
    )


def _time_range_aggregates(
    first: Column | str = "first_event_time", last: Column | str = "last_event_time"
) -> list[Column]:
    return [
        F.min(first).alias("first_event_time"),
        F.max(last).alias("last_event_time"),
    ]


def _aggregate_product_metrics(events: DataFrame, *group_keys: Column) -> DataFrame:
    return (
        filter_not_null(events, "product_id", "event_time")
        .groupBy("product_id", *group_keys)
        .agg(
            first_non_null("category", event_position()),
            *product_measures(),
            purchase_revenue().alias("revenue"),
        )
        .withColumn("conversion_rate", divide_or_zero(col("purchases"), col("views")))
    )
