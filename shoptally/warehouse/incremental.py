"""Incremental refreshes of the metric tables.

Each row stores the number of staged orders it covers. A day or customer is stale when that count changes,
regardless of when its orders arrived or their load timestamps. Progress and data are written in the same
upsert, so an interrupted run is safe to retry. All refresh strategies write the same columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from shoptally.operators.skew import semi_join
from shoptally.sources.audit import AUDIT_COLUMNS, Run
from shoptally.sources.tables import KeyedTable, VersionedTable, by_year
from shoptally.warehouse import metrics
from shoptally.warehouse.marts import attributed_orders
from shoptally.warehouse.models import Warehouse

ORDER_COUNT_COLUMN = "orders_counted"
METADATA_COLUMNS = (ORDER_COUNT_COLUMN, *AUDIT_COLUMNS)


def daily_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily revenue table, with one row per ``date_day``."""
    return KeyedTable(spark, path, ["date_day"], by_year("date_day"))


def lifetime_value_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the lifetime value table, with one row per ``customer_id``."""
    return VersionedTable(spark, path, ["customer_id"])


def extend_daily_revenue(
    table: KeyedTable,
    warehouse: Warehouse,
    run_number: int | None = None,
    lookback_days: int = 0,
    run: Run | None = None,
) -> int:
    """Upsert the days after the table's high-water mark and return the number of rows written.

    The date filter is pushed down to the scan, making this the cheapest refresh. Late-arriving orders are missed
    until ``refresh_daily_revenue`` runs, unless they fall within ``lookback_days`` of the high-water mark.
    """
    orders = warehouse.stg_orders
    latest_day = table.high_water_mark("date_day")
    if latest_day is not None:
        orders = orders.filter(
            col("order_date") > latest_day - timedelta(days=lookback_days)
        )
    return table.upsert(_build_daily_revenue(orders, warehouse, run_number, run))


def refresh_daily_revenue(
    table: KeyedTable,
    warehouse: Warehouse,
    run_number: int | None = None,
    run: Run | None = None,
) -> int:
    """Recompute all missing or stale days, regardless of age, and return the number of rows written."""
    orders = warehouse.stg_orders
    if table.exists():
        stale_keys = _find_stale_keys(
            orders,
            table.read().withColumnRenamed("date_day", "order_date"),
            "order_date",
        )
        # Safe to collect (one value per calendar day), and a literal filter allows predicate pushdown.
        stale_days = [
            day
            for (day,) in stale_keys.select(col("order_date").cast("string")).collect()
        ]
        orders = orders.filter(
            expr(
                f"order_date IN ({', '.join(f'DATE {day!r}' for day in stale_days) or 'NULL'})"
            )
        )
    return table.upsert(_build_daily_revenue(orders, warehouse, run_number, run))


def refresh_lifetime_values(
    table: VersionedTable, warehouse: Warehouse, run: Run | None = None
) -> int:
    """Recompute customers that are stale or ordered on or after the last calculation date; return the row count.

    The metrics are cumulative, so each customer is recomputed from their full order history.
    """
    orders = warehouse.stg_orders
    last_calculated = table.high_water_mark("last_calculated_date")
    if last_calculated is not None:
        recent_customers = orders.filter(col("order_date") >= last_calculated).select(
            "customer_id"
        )
        orders = semi_join(
            orders,
            recent_customers.union(
                _find_stale_keys(orders, table.read(), "customer_id")
            ),
            "customer_id",
        )
    facts = attributed_orders(orders, warehouse.stg_customers)
    lifetime_values = metrics.customer_lifetime_value(
        facts, warehouse.as_of, warehouse.rules
    )
    return table.upsert(
        (run or Run()).stamp(
            lifetime_values.join(
                _count_orders_by_key(orders, "customer_id"), "customer_id"
            )
        )
    )


def _build_daily_revenue(
    orders: DataFrame, warehouse: Warehouse, run_number: int | None, run: Run | None
) -> DataFrame:
    daily_revenue = metrics.daily_revenue(
        attributed_orders(orders, warehouse.stg_customers)
    )
    with_counts = daily_revenue.join(
        _count_orders_by_key(orders, "order_date").withColumnRenamed(
            "order_date", "date_day"
        ),
        "date_day",
    )
    return (run or Run()).stamp(
        with_counts.withColumn("written_by_run", lit(run_number).cast("int"))
    )


def _count_orders_by_key(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(count("*").alias(ORDER_COUNT_COLUMN))


def _find_stale_keys(orders: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose stored row is missing or has a different order count."""
    return (
        _count_orders_by_key(orders, key)
        .join(existing_df, [key, ORDER_COUNT_COLUMN], "left_anti")
        .select(key)
    )
