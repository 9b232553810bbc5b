"""Revenue analytics for completed orders: dimensional breakdowns, point-in-time segments and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    getbit,
    last,
    lit,
    nullif,
    percentile_approx,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from shoptally.config import UNKNOWN
from shoptally.functions.numbers import sum_money
from shoptally.functions.text import concat_flag_labels, trim_lower
from shoptally.functions.times import utc_date
from shoptally.session import get_shuffle_partitions

BREAKDOWN_DIMENSIONS = (
    "order_year",
    "customer_segment",
    "country_code",
    "payment_method",
)

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_revenue_cube(facts: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue for every grouping set, identified by ``grouped_by``."""
    # These rows are replicated per grouping set. Pre-aggregating by customer and dimensions also reduces skew.
    customer_totals = (
        facts.filter("is_completed")
        .withColumn("order_year", year("order_date"))
        .groupBy(*BREAKDOWN_DIMENSIONS, "customer_id")
        .agg(count("*").alias("order_rows"), sum_money("order_total").alias("revenue"))
    )
    # Unlike ``cube``, ``explode`` preserves partitioning by customer, so deduplicating customers needs no shuffle.
    # Exploding multiplies each task's input rows, so use more partitions than usual.
    grouping_flags = {
        name: getbit("subset", lit(index)) == 1
        for index, name in enumerate(BREAKDOWN_DIMENSIONS)
    }
    exploded = (
        customer_totals.repartition(
            2 * get_shuffle_partitions(facts.sparkSession), "customer_id"
        )
        .withColumn(
            "subset", explode(sequence(lit(0), lit(2 ** len(BREAKDOWN_DIMENSIONS) - 1)))
        )
        .withColumns(
            {
                name: when(is_grouped, col(name))
                for name, is_grouped in grouping_flags.items()
            }
        )
    )
    dedup_window = Window.partitionBy(
        "customer_id", "subset", *BREAKDOWN_DIMENSIONS
    ).orderBy("order_rows")
    subtotals = (
        exploded.withColumn(
            "customer_once",
            when(row_number().over(dedup_window) == 1, col("customer_id")),
        )
        .groupBy("subset", *BREAKDOWN_DIMENSIONS)
        .agg(
            concat_flag_labels(grouping_flags).alias("grouped_by"),
            F.sum("order_rows").alias("order_rows"),
            count("customer_once").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return subtotals.select(
        "grouped_by", *BREAKDOWN_DIMENSIONS, "order_rows", "customers", "revenue"
    )


def aggregate_by_segment_at_order_time(
    orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment as of the end of the order date and their current segment.

    The point-in-time lookup uses a union of daily order totals and customer versions instead of a join.
    Each customer's window partition has at most one row per day and one per extract, regardless of order volume.
    """
    daily_orders = (
        orders.filter("is_completed")
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(count("*").alias("order_rows"), sum_money("order_total").alias("revenue"))
    )
    segment = coalesce(nullif(trim_lower("customer_segment"), lit("")), lit(UNKNOWN))
    versions = history.select(
        "customer_id",
        utc_date("valid_from").alias("day"),
        "valid_from",
        segment.alias("segment"),
    )

    timeline_window = Window.partitionBy("customer_id").orderBy(
        "day", asc_nulls_last("valid_from")
    )
    frames = {
        "segment_then": timeline_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "segment_now": timeline_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    latest_segment = last("segment", ignorenulls=True)
    return (
        daily_orders.unionByName(versions, allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(latest_segment.over(frame), lit(UNKNOWN))
                for name, frame in frames.items()
            }
        )
        .filter(col("order_rows").isNotNull())
        .groupBy(trunc("day", "month").alias("order_month"), *frames)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            sum_money("revenue").alias("revenue"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute approximate quantiles of completed order totals by month and payment method."""
    quantiles = percentile_approx(
        "order_total", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter("is_completed")
        .groupBy(trunc("order_date", "month").alias("order_month"), "payment_method")
        .agg(
            count("*").alias("order_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ),
        )
    )
