"""Sessionization: split sessions into visits using an inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.measures import session_measures
from shoptally.functions.numbers import sum_money
from shoptally.functions.times import floor_time, shift_time, utc_date
from shoptally.operators.frames import filter_not_null
from shoptally.sources.tables import KeyedTable, by_day
from shoptally.streaming.runner import LAST_BATCH_COLUMN, StreamRunner

INPUT_COLUMNS = (
    "session_id",
    "event_time",
    "event_type",
    "price",
    "quantity",
    "created_at",
)

IDLE_TIMEOUT = timedelta(minutes=30)

# The session's first arrival date and the ID of the last batch that updated it.
METADATA_COLUMNS = ("first_arrival", LAST_BATCH_COLUMN)


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the visits table, keyed by ``session_id``.

    An upsert replaces all visits of a session, so merging visits leaves no stale rows. The table is
    partitioned by the session's first arrival date, so old partitions are rarely rewritten.
    """
    return KeyedTable(spark, path, ["session_id"], by_day("first_arrival"))


def track_visits(
    events: DataFrame,
    table: KeyedTable,
    runner: StreamRunner,
    idle_timeout: timedelta = IDLE_TIMEOUT,
) -> StreamingQuery:
    """Maintain one row per visit, including open visits. The table holds all state; late events may merge visits."""
    runner.require_progress_for(table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = _build_partial_visits(batch_df, idle_timeout).withColumn(
            LAST_BATCH_COLUMN, lit(-1).cast("long")
        )
        if table.exists():
            visits = visits.unionByName(table.read_matching(batch_df))
        # Propagate each session's stored metadata to its new partial visits.
        session_window = Window.partitionBy("session_id")
        visits = visits.withColumns(
            {
                name: max_by(name, LAST_BATCH_COLUMN).over(session_window)
                for name in METADATA_COLUMNS
            }
        )
        # Skip sessions that already include this batch, so a replay after a restart is idempotent.
        pending = visits.filter(col(LAST_BATCH_COLUMN) < batch_id)
        table.upsert(
            _merge_visits(pending, idle_timeout).withColumn(
                LAST_BATCH_COLUMN, lit(batch_id).cast("long")
            )
        )

    return runner.each_batch(
        filter_not_null(events, "session_id", "event_time").select(*INPUT_COLUMNS),
        upsert_batch,
    )


def _build_partial_visits(events: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Pre-aggregate events by session and ``idle_timeout``-sized bucket, within which no gap can exceed the timeout.

    This bounds the rows per session, and so the window partition size, by time span rather than event count.
    """
    buckets = events.groupBy(
        "session_id", floor_time("event_time", idle_timeout).alias("stretch")
    )
    return buckets.agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        *session_measures(),
        utc_date(F.min("created_at")).alias("first_arrival"),
    ).drop("stretch")


def _merge_visits(visits: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Merge a session's partial and stored visits that overlap or are at most ``idle_timeout`` apart."""
    session_window = Window.partitionBy("session_id").orderBy(
        "visit_start", "visit_end"
    )
    max_previous_end = F.max("visit_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits.withColumn(
            "follows_pause",
            col("visit_start") > shift_time(max_previous_end, idle_timeout),
        )
        .withColumn("visit", count_if("follows_pause").over(session_window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            sum_money("total_revenue").alias("total_revenue"),
            F.min("first_arrival").alias("first_arrival"),
        )
        .drop("visit")
    )
