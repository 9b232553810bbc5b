"""Approximate event statistics from fixed-size, mergeable sketches.

Each takes a single pass, and shuffle size doesn't grow with the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from shoptally.functions.times import utc_date
from shoptally.operators.frames import filter_not_null
from shoptally.sources.tables import KeyedTable, by_year

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Number of counters in a frequent-items sketch; estimation error is below 0.03% of the row count.
MAX_TRACKED_ITEMS = 10_000
MERGE_BUCKETS = 256


def get_user_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily user sketches, keyed by ``event_date``."""
    return KeyedTable(spark, path, ["event_date"], by_year("event_date"))


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs and count the events with a user ID for each day."""
    return (
        filter_not_null(events, "user_id", "event_time")
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("event_count"), _hll_sketch("user_id").alias("users"))
    )


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows of ``window_days`` calendar days for each date with a sketch."""
    day_offset = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("users")), True)
        ).alias(f"users_{days}d")
        for days in window_days
    )
    daily_estimates = exploded.groupBy(
        date_add("event_date", day_offset).alias("event_date")
    ).agg(
        F.max(when(day_offset == 0, col("event_count"))).alias("event_count"),
        *estimates,
    )
    return filter_not_null(daily_estimates, "event_count")


def find_heavy_hitters(
    events: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values estimated to account for at least ``min_share`` of their column's non-null rows.

    The default threshold reports every value with a share of at least 0.5% and none below 0.4%.
    """
    values = filter_not_null(
        events.unpivot([], list(columns), "column_name", "item_value"), "item_value"
    )
    top_k = call_function(
        "approx_top_k", "item_value", lit(MAX_TRACKED_ITEMS), lit(MAX_TRACKED_ITEMS)
    )
    # Merge the per-partition sketches in buckets first, so no single task has to merge them all.
    buckets = values.withColumn("lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        "column_name", "lane"
    )
    return (
        buckets.agg(top_k.alias("commonest"), count("*").alias("rows"))
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy("column_name")))
        .select(
            "column_name",
            inline("commonest").alias("item_value", "estimate"),
            "total_rows",
        )
        .groupBy("column_name", "item_value")
        .agg(
            F.sum("estimate").alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )


def profile_text_columns_daily(events: DataFrame) -> DataFrame:
    """Compute null and empty counts, max length and approximate cardinality per string column and ingestion date."""
    profiles = (
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            count_if(col(field.name) == "").alias("empty_count"),
            F.max(length(field.name)).alias("max_length"),
            hll_sketch_estimate(_hll_sketch(field.name)).alias("distinct_estimate"),
        )
        for field in events.schema
        if isinstance(field.dataType, StringType)
    )
    daily_stats = events.groupBy(utc_date("created_at").alias("stored_date")).agg(
        array(*profiles).alias("profiles")
    )
    return daily_stats.select("stored_date", inline("profiles"))


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings and they must be counted here.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )
