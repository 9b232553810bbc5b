"""Deduplicate redelivered orders and log how each day's loads restated reported revenue.

The log records the staged row count per load date. A run reprocesses everything from the first date whose
count has changed, so results don't depend on run timing or late-arriving data. The log is written last,
which makes retries idempotent: a run restarted before then finds the same work and writes the same rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    lag,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.numbers import cents, sum_cents, to_money, zero_if_null
from shoptally.functions.times import utc_date
from shoptally.operators.frames import filter_not_null
from shoptally.operators.skew import semi_join
from shoptally.session import run_concurrently
from shoptally.sources.filesystem import join_path
from shoptally.sources.readers import read_raw
from shoptally.sources.scratch import workspace
from shoptally.sources.tables import KeyedTable, VersionedTable, by_year
from shoptally.warehouse.incremental import daily_revenue_table
from shoptally.warehouse.staging import stage_orders

_TOTAL_COLUMNS = ("total_orders", "total_revenue")
_CHANGE_COLUMNS = (
    "load_date",
    "date_day",
    "new_orders",
    "revised_orders",
    "order_change",
    "revenue_change",
)


class RestatementTables:
    """The tables in a target folder: current ``orders``, their ``daily_revenue`` and the restatement ``log``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = VersionedTable(spark, join_path(folder, "orders"), ["order_id"])
        self.daily_revenue = daily_revenue_table(
            spark, join_path(folder, "daily_revenue")
        )
        # A load date with no restatements has a single row with a null ``date_day``.
        self.log = KeyedTable(
            spark,
            join_path(folder, "restatements"),
            ["load_date"],
            by_year("load_date"),
        )

    def restatements(self) -> DataFrame:
        """Return the deltas and resulting totals for each load date and affected order date."""
        changes = filter_not_null(self.log.read(), "date_day")
        return changes.select(
            "load_date",
            "date_day",
            "new_orders",
            "revised_orders",
            *_TOTAL_COLUMNS,
            "revenue_change",
        )


def restate_orders(
    spark: SparkSession,
    orders_path: str,
    target_folder: str,
    run_time: datetime | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> int:
    """Update the target with rows loaded before ``run_time`` (default: all), and return the upserted order count."""
    tables = RestatementTables(spark, target_folder)
    raw_orders = read_raw(spark, orders_path, "raw_orders")
    loaded_orders = (
        raw_orders
        if run_time is None
        else raw_orders.filter(col("loaded_at") < run_time)
    )
    order_versions = stage_orders(loaded_orders, rules, keep=["loaded_at"]).withColumn(
        "load_date", utc_date("loaded_at")
    )

    with workspace(spark, "restatement") as materialize:
        load_counts = materialize(
            order_versions.groupBy("load_date").agg(count("*").alias("rows_loaded"))
        )
        is_pending, prior_deltas = lit(True), None
        if tables.log.exists():
            existing_log = tables.log.read()
            changed_loads = load_counts.join(
                existing_log, load_counts.columns, "left_anti"
            )
            first_pending_day = changed_loads.agg(
                F.min(unix_date("load_date"))
            ).first()[0]
            if first_pending_day is None:
                return 0
            is_pending = col("load_date") >= date_from_unix_date(lit(first_pending_day))
            prior_deltas = (
                filter_not_null(existing_log, "date_day")
                .filter(~is_pending)
                .select(*_CHANGE_COLUMNS)
            )
            order_versions = semi_join(
                order_versions, order_versions.filter(is_pending), "order_id"
            )

        snapshots = materialize(
            _build_daily_snapshots(order_versions).filter(is_pending)
        )
        log = materialize(
            _with_running_totals(
                _compute_deltas(snapshots)
                if prior_deltas is None
                else _compute_deltas(snapshots).unionByName(prior_deltas)
            )
        )
        upserted_count, _ = run_concurrently(
            spark,
            [
                partial(tables.orders.upsert, _get_latest_orders(snapshots)),
                partial(_restate_daily_totals, tables.daily_revenue, log),
            ],
        )
        tables.log.upsert(load_counts.filter(is_pending).join(log, "load_date", "left"))
    return upserted_count


def _build_daily_snapshots(order_versions: DataFrame) -> DataFrame:
    """Return each order's latest ``state`` per load date, along with its ``previous`` state.

    Versions are first deduplicated to one per day, so the number of days bounds each order's window partition.
    """
    value_columns = order_versions.drop("order_id", "loaded_at", "load_date").columns
    latest_version = F.max(struct("loaded_at", struct(*value_columns).alias("state")))
    snapshots = (
        order_versions.groupBy("order_id", "load_date")
        .agg(latest_version.alias("last"))
        .select("order_id", "load_date", "last.*")
    )
    return snapshots.withColumn(
        "previous",
        lag("state").over(Window.partitionBy("order_id").orderBy("load_date")),
    )


def _get_latest_orders(snapshots: DataFrame) -> DataFrame:
    orders = snapshots.groupBy("order_id").agg(
        F.max(struct("loaded_at", "state")).alias("last")
    )
    return orders.select("order_id", "last.state.*", "last.loaded_at")


def _compute_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute deltas by adding each changed state and reversing the previous one, each on its own order date."""
    state = col("state")
    previous = col("previous")

    def build_delta(
        order: Column, sign: int, is_new: Column, is_revised: Column
    ) -> Column:
        return struct(
            order["order_date"].alias("date_day"),
            is_new.alias("is_new"),
            is_revised.alias("is_revised"),
            lit(sign).alias("orders"),
            (sign * cents(when(order["is_completed"], order["order_total"]))).alias(
                "cents"
            ),
        )

    addition = build_delta(state, 1, previous.isNull(), previous.isNotNull())
    reversal = build_delta(
        previous, -1, lit(False), previous["order_date"] != state["order_date"]
    )
    deltas = snapshots.filter(~state.eqNullSafe(previous)).select(
        "load_date", inline(array(addition, reversal))
    )
    return (
        filter_not_null(deltas, "date_day")
        .groupBy("load_date", "date_day")
        .agg(
            count_if("is_new"),
            count_if("is_revised"),
            F.sum("orders"),
            sum_cents("cents"),
        )
        .toDF(*_CHANGE_COLUMNS)
    )


def _with_running_totals(deltas: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("date_day").orderBy("load_date")
    total_orders, total_revenue = (
        F.sum(column).over(running_window)
        for column in ("order_change", "revenue_change")
    )
    return deltas.withColumns(
        {"total_orders": total_orders, "total_revenue": to_money(total_revenue)}
    )


def _restate_daily_totals(table: KeyedTable, log: DataFrame) -> int:
    """Upsert dates whose stored totals differ from the latest in the log. Dates no longer in the log are zeroed."""
    daily_totals = log.groupBy("date_day").agg(
        *(max_by(column, "load_date").alias(column) for column in _TOTAL_COLUMNS)
    )
    if table.exists():
        existing_totals = table.read()
        daily_totals = daily_totals.join(
            existing_totals.select("date_day"), "date_day", "full"
        ).select("date_day", *zero_if_null(*_TOTAL_COLUMNS))
        daily_totals = daily_totals.subtract(existing_totals)
    return table.upsert(daily_totals)
