"""Streaming join of cart adds to subsequent purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, sequence, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.measures import is_cart_add, is_purchase
from shoptally.functions.times import floor_time, seconds_between, shift_time, utc_date
from shoptally.operators.frames import filter_not_null
from shoptally.operators.skew import join_many_to_many, prefilter_by_bitmap
from shoptally.sources.tables import LOAD_ID, AppendTable
from shoptally.streaming.runner import StreamRunner, batch_load_id

INPUT_COLUMNS = ("ingest_id", "session_id", "product_id", "event_type", "event_time")

CONVERSION_WINDOW = timedelta(minutes=30)


def track_conversions(
    events: DataFrame,
    history_table: AppendTable,
    output_table: AppendTable,
    runner: StreamRunner,
    window: timedelta = CONVERSION_WINDOW,
) -> StreamingQuery:
    """Append each cart add and purchase pair as soon as both events have arrived, in either order.

    The query itself is stateless. Cart adds and purchases are stored once in ``history_table``, partitioned by
    ``event_date``, and each batch reads only the partitions that could contain matches for its events.
    """
    runner.require_progress_for(history_table)
    date_range = sequence(
        utc_date(shift_time("event_time", -window)),
        utc_date(shift_time("event_time", window)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(batch_df, batch_id)
        history_table.append(batch_df, load_id)
        candidates_df = history_table.read_days(
            history_table.days_of(
                batch_df.select(explode(date_range).alias("event_date"))
            )
        )
        new_df = candidates_df.filter(col(LOAD_ID) == load_id)
        prior_df = prefilter_by_bitmap(
            candidates_df.filter(col(LOAD_ID) != load_id), new_df, "session_id"
        )
        output_table.append(
            match_conversions(new_df, new_df.union(prior_df), window).union(
                match_conversions(prior_df, new_df, window)
            ),
            load_id,
        )

    filtered_df = filter_not_null(
        events, "session_id", "product_id", "event_time"
    ).filter(is_cart_add() | is_purchase())
    return runner.each_batch(
        filtered_df.select(*INPUT_COLUMNS, utc_date("event_time").alias("event_date")),
        process_batch,
    )


def match_conversions(
    cart_events: DataFrame,
    purchase_events: DataFrame,
    window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Join each cart add to every purchase of the same product in the same session at most ``window`` later.

    The inputs are filtered to cart adds and purchases respectively. The join key includes a time bucket, so a
    purchase is compared only with cart adds in the same or the previous bucket. Skewed keys are salted.
    """

    def prepare_join_side(
        events: DataFrame, prefix: str, time_bucket: Column
    ) -> DataFrame:
        return events.withColumn("stretch", time_bucket).select(
            xxhash64("session_id", "product_id", "stretch").alias("meeting"),
            col("ingest_id").alias(f"{prefix}_ingest_id"),
            col("event_time").alias(f"{prefix}_time"),
            struct("session_id", "product_id", "stretch").alias(prefix),
        )

    bucket = floor_time("event_time", window)
    carts = prepare_join_side(cart_events.filter(is_cart_add()), "cart", bucket)
    purchases = prepare_join_side(
        purchase_events.filter(is_purchase()),
        "purchase",
        explode(array(bucket, shift_time(bucket, -window))),
    )
    is_in_window = col("purchase_time").between(
        col("cart_time"), shift_time("cart_time", window)
    )
    return (
        join_many_to_many(carts, purchases, "meeting")
        .filter((col("cart") == col("purchase")) & is_in_window)
        .select(
            "cart_ingest_id",
            "purchase_ingest_id",
            "cart.session_id",
            "cart.product_id",
            seconds_between("cart_time", "purchase_time").alias("seconds_to_purchase"),
        )
    )
