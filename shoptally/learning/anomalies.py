"""Hourly anomaly detection against a baseline for each country, device and hour of day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    median,
    percentile,
    signum,
    sqrt,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from shoptally.events.enrichment import device_category
from shoptally.functions.measures import traffic_measures
from shoptally.functions.numbers import sum_money, safe_divide, zero_if_null
from shoptally.functions.text import is_full_match, trim_upper
from shoptally.functions.times import HOUR, hour_of_day, utc_date, utc_hour
from shoptally.operators.frames import filter_not_null, with_short_gaps_filled
from shoptally.sources.scratch import materialize

ALL_SEGMENTS = "all"

# Minimum absolute robust z-score at which an hour is flagged as anomalous.
ANOMALY_THRESHOLD = 4.0

# Gaps up to this long count as outages. Longer gaps indicate separate activity periods or outlier timestamps.
MAX_OUTAGE_DURATION = timedelta(days=2)

_SEGMENT_COLUMNS = ("country", "device")

# 90% of normally distributed values lie within 1.645 standard deviations of the mean.
_USUAL_SHARE, _USUAL_DEVIATIONS = 0.9, 1.645


def score_hours(events: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score every active or outage hour, per country and device and site-wide (``all``).

    The baseline is the segment's median for that hour of day. Scores are robust z-scores, computed after a
    square-root transform to stabilise variance across high and low volumes; negative scores indicate drops.
    The baseline and scale both use quantiles, so one extreme hour doesn't mask other anomalies.
    """
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS)
    events_per_session = median(safe_divide(col("total_events"), col("sessions"))).over(
        segment_window
    )
    revenue_per_purchase = percentile(
        safe_divide(F.abs("total_revenue"), col("purchases")), _USUAL_SHARE
    ).over(segment_window)
    hourly = _aggregate_segment_hours(events)
    hourly = _with_anomaly_score(
        hourly,
        "total_events",
        "expected_events",
        "traffic_score",
        least_change=events_per_session,
    )
    hourly = _with_anomaly_score(
        hourly,
        "total_revenue",
        "expected_revenue",
        "revenue_score",
        least_change=revenue_per_purchase,
    )
    return hourly.select(
        "hour",
        *_SEGMENT_COLUMNS,
        "total_events",
        "expected_events",
        "traffic_score",
        "total_revenue",
        "expected_revenue",
        "revenue_score",
        (greatest(F.abs("traffic_score"), F.abs("revenue_score")) >= threshold).alias(
            "is_anomaly"
        ),
    )


def _aggregate_segment_hours(events: DataFrame) -> DataFrame:
    """Aggregate events by segment and hour, zero-filling missing hours in months when the segment has events.

    Invalid countries and devices are grouped as ``other``, which bounds segment cardinality.
    Each segment has at most one row per hour, which bounds the size of every window partition.
    """
    country = trim_upper("country")
    totals = (
        filter_not_null(events, "event_time")
        .groupBy(
            utc_hour("event_time").alias("hour"),
            when(is_full_match(country, "[A-Z]{2}"), country)
            .otherwise("other")
            .alias("country"),
            device_category(col("device_type")).alias("device"),
        )
        .agg(*traffic_measures(), count_distinct("session_id").alias("sessions"))
        .groupingSets(
            [["hour", *_SEGMENT_COLUMNS], ["hour"]], "hour", *_SEGMENT_COLUMNS
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_events", "sessions", "purchases")
            ),
            sum_money("total_revenue").alias("total_revenue"),
        )
    )
    totals = materialize(
        totals.fillna(ALL_SEGMENTS, list(_SEGMENT_COLUMNS)), "segment_hours"
    )
    epoch_hours = totals.select(
        (unix_seconds("hour") / HOUR.seconds).cast("long").alias("number")
    )
    hour_spine = with_short_gaps_filled(
        epoch_hours, "number", MAX_OUTAGE_DURATION // HOUR
    )
    hour_spine = hour_spine.select(
        timestamp_seconds(col("number") * HOUR.seconds).alias("hour")
    )
    month = trunc(utc_date("hour"), "month").alias("month")
    grid = (
        totals.select(*_SEGMENT_COLUMNS, month)
        .distinct()
        .join(hour_spine.select("hour", month), "month")
        .drop("month")
    )
    return grid.join(totals, grid.columns, "left").select(
        *grid.columns,
        *zero_if_null("total_events", "sessions", "purchases", "total_revenue"),
    )


def _with_anomaly_score(
    hourly: DataFrame,
    measure_col: str,
    expected_col: str,
    score_col: str,
    least_change: Column,
) -> DataFrame:
    """Add baseline and score columns. ``least_change`` floors the scale so one visitor can't flag a low-traffic segment."""
    baseline = median(measure_col).over(
        Window.partitionBy(*_SEGMENT_COLUMNS, hour_of_day("hour"))
    )
    residual = _signed_sqrt(col(measure_col)) - _signed_sqrt(col(expected_col))
    robust_stddev = (
        percentile(F.abs(residual), _USUAL_SHARE).over(
            Window.partitionBy(*_SEGMENT_COLUMNS)
        )
        / _USUAL_DEVIATIONS
    )
    scale = greatest(robust_stddev, sqrt(least_change / 2), lit(1))
    return hourly.withColumn(expected_col, baseline).withColumn(
        score_col, residual / scale
    )


def _signed_sqrt(value: Column) -> Column:
    return signum(value) * sqrt(F.abs(value))
