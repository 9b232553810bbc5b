"""Traffic metrics over tumbling windows, with exact distinct user counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptally.events.hourly import TRAFFIC_COLUMNS
from shoptally.functions.measures import is_page_view, is_purchase, purchase_revenue
from shoptally.functions.numbers import sum_money
from shoptally.functions.times import floor_time, utc_date
from shoptally.operators.frames import filter_not_null
from shoptally.sources.tables import KeyedTable, by_year
from shoptally.streaming.novelty import is_input_row, is_new_key, with_key_counts
from shoptally.streaming.runner import LAST_BATCH_COLUMN, StreamRunner

INPUT_COLUMNS = ("event_time", "event_type", "user_id", "price", "quantity")


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the window metrics table, with one row per ``window_start``."""
    return KeyedTable(spark, path, ["window_start"], by_year(utc_date("window_start")))


def track_windows(
    events: DataFrame, length: timedelta, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain traffic metrics for each non-empty window in a table keyed by window start.

    Structured Streaming doesn't support distinct counts, so the state only tracks (window, user) pairs.
    Each micro-batch adds its metrics and its count of first-seen users to the stored window totals. User IDs
    are never collected into a single set.
    """
    runner.require_progress_for(table)
    (window_key,) = table.keys
    windowed_events = filter_not_null(events, "event_time").select(
        *INPUT_COLUMNS, floor_time("event_time", length).alias(window_key)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_totals = batch_df.groupBy(window_key, "user_id").agg(
            count_if(is_input_row()).alias("total_events"),
            (is_new_key() & isnotnull("user_id")).cast("long").alias("unique_users"),
            count_if(is_page_view()).alias("page_views"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("total_revenue"),
            lit(None).cast("long").alias(LAST_BATCH_COLUMN),
        )
        partial_totals = user_totals.drop("user_id")
        if table.exists():
            partial_totals = partial_totals.unionByName(table.read())
        table.upsert(_accumulate_window_totals(partial_totals, window_key, batch_id))

    return runner.each_update(
        with_key_counts(windowed_events, window_key, "user_id"), upsert_batch
    )


def _accumulate_window_totals(
    partial_totals: DataFrame, window_key: str, batch_id: int
) -> DataFrame:
    """Return updated totals for the windows in this batch, skipping any that already include it on replay."""
    totals = {name: F.sum(name) for name in TRAFFIC_COLUMNS}
    # Once revenue overflows to null, it stays null.
    totals["total_revenue"] = when(
        bool_and(isnotnull("total_revenue")), sum_money("total_revenue")
    )
    needs_update = bool_or(isnull(LAST_BATCH_COLUMN)) & ~F.max(
        LAST_BATCH_COLUMN
    ).eqNullSafe(batch_id)
    windows = partial_totals.groupBy(window_key).agg(
        *(total.alias(name) for name, total in totals.items()),
        needs_update.alias("is_due"),
    )
    return windows.filter("is_due").select(
        window_key,
        *TRAFFIC_COLUMNS,
        lit(batch_id).cast("long").alias(LAST_BATCH_COLUMN),
    )
