"""Hourly metrics that are finalized after a grace period, then corrected for late-arriving events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.measures import purchase_revenue
from shoptally.functions.numbers import to_money, zero_if_null
from shoptally.functions.times import HOUR, shift_time, utc_hour
from shoptally.operators.frames import filter_not_null
from shoptally.sources.tables import AppendTable, KeyedTable
from shoptally.streaming.runner import StreamRunner, append_batch

# Allowed lateness, measured from the end of each hourly window.
GRACE_PERIOD = timedelta(hours=2)


def finalize_hourly_metrics(
    events: DataFrame,
    hourly_table: KeyedTable,
    late_table: AppendTable,
    runner: StreamRunner,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Aggregate events ingested before their hourly window closed, and append the rest to ``late_table``.

    Lateness depends only on a row's own ``event_time`` and ``created_at``, so processing order and clock skew
    in other rows cannot affect it. The hourly table's single writer also corrects the hours each batch touches,
    so corrections are applied even if the stream never terminates.
    """
    runner.part("late").require_progress_for(late_table)
    events_with_hour = filter_not_null(events, "event_time").withColumn(
        "hour", utc_hour("event_time")
    )
    is_late = col("created_at") >= shift_time("hour", HOUR + GRACE_PERIOD)
    totals = events_with_hour.groupBy("hour").agg(
        count_if(~is_late).alias("on_time_events"),
        count_if(is_late).alias("late_events"),
        purchase_revenue(~is_late).alias("on_time_revenue"),
        purchase_revenue().alias("corrected_revenue"),
    )
    return (
        runner.part("late").each_batch(
            events_with_hour.filter(is_late), partial(append_batch, late_table)
        ),
        runner.part("on_time").upsert_totals(totals, hourly_table),
    )


def reconcile_late_events(hourly_table: KeyedTable, late_table: AppendTable) -> int:
    """Reconcile hourly metrics with the stored late events and return the number of hours corrected.

    Run this after the streams terminate. It is idempotent, as on-time metrics are kept alongside the corrected ones.
    """
    late_totals = (
        late_table.read()
        .groupBy("hour")
        .agg(count("*").alias("late_events"), purchase_revenue().alias("late"))
    )
    corrected_totals = (
        late_totals.join(hourly_table.read().drop("late_events"), "hour", "left")
        .select(
            "hour",
            "late_events",
            "late",
            *zero_if_null("on_time_events", "on_time_revenue"),
        )
        .withColumn("corrected_revenue", to_money(col("on_time_revenue") + col("late")))
    )
    return hourly_table.upsert(corrected_totals.drop("late"))
