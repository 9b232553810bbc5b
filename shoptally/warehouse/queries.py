"""Predefined warehouse queries. Each takes a SparkSession and the raw data directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shoptally.config import utc
from shoptally.operators.frames import union_all
from shoptally.sources.audit import AUDIT_COLUMNS, Run
from shoptally.sources.publishing import (
    Documentation,
    Target,
    publish,
    read_documentation,
)
from shoptally.sources.readers import read_table
from shoptally.sources.scratch import create_scratch_folder
from shoptally.warehouse import incremental, intermediate, metrics, snapshot
from shoptally.warehouse.documentation import DIM_CUSTOMERS, FCT_ORDERS
from shoptally.warehouse.models import Warehouse

# Nightly runs that the incremental queries replay before the current run.
PREVIOUS_RUN_TIMESTAMPS = (utc(2024, 1, 1, 2), utc(2024, 6, 1, 2))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers that have a valid email and a signup date."""
    return Warehouse(spark, data_dir).stg_customers


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders with normalized payment methods, a subtotal and status flags."""
    return Warehouse(spark, data_dir).stg_orders


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned products with margins and price categories."""
    return Warehouse(spark, data_dir).stg_products


def int_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with an order summary, value segment and churn status."""
    return Warehouse(spark, data_dir).int_customer_orders


def int_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a priced line item for each completed order, inferred from its subtotal."""
    return Warehouse(spark, data_dir).int_order_items


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order."""
    return intermediate.current_orders(Warehouse(spark, data_dir).loaded_orders)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension and read it back."""
    return _publish_model(Warehouse(spark, data_dir).dim_customers, DIM_CUSTOMERS)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table and read it back."""
    return _publish_model(Warehouse(spark, data_dir).fct_orders, FCT_ORDERS)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and completed-order revenue, split by payment method, segment and country."""
    return Warehouse(spark, data_dir).daily_revenue


def payment_method_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for every payment method, including those omitted from the daily table."""
    return metrics.calculate_payment_method_revenue(
        Warehouse(spark, data_dir).stg_orders
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, frequency, recency and a rule-based lifetime value per customer."""
    return Warehouse(spark, data_dir).customer_lifetime_value


def revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with moving averages and MoM and YoY growth, sorted by date descending."""
    return metrics.calculate_revenue_trends(Warehouse(spark, data_dir).daily_revenue)


def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after three incremental runs that each add only the days past the high-water mark."""
    table = incremental.daily_revenue_table(
        spark, create_scratch_folder(spark, "daily_revenue")
    )
    for run_number, warehouse in enumerate(
        _iter_incremental_runs(spark, data_dir), start=1
    ):
        incremental.extend_daily_revenue(table, warehouse, run_number)
    return table.read().drop(*incremental.METADATA_COLUMNS)


def daily_revenue_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after three incremental runs that each recompute days with new or late-arriving orders."""
    table = incremental.daily_revenue_table(
        spark, create_scratch_folder(spark, "daily_revenue")
    )
    for run_number, warehouse in enumerate(
        _iter_incremental_runs(spark, data_dir), start=1
    ):
        incremental.refresh_daily_revenue(table, warehouse, run_number)
    return table.read().drop(*incremental.METADATA_COLUMNS)


def customer_ltv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime values after three incremental runs that each recompute only customers with new orders."""
    table = incremental.lifetime_value_table(
        spark, create_scratch_folder(spark, "lifetime_value")
    )
    for warehouse in _iter_incremental_runs(spark, data_dir):
        incremental.refresh_lifetime_values(table, warehouse)
    return table.read().drop(*incremental.METADATA_COLUMNS)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history after two runs: earlier years' extracts, then the rest."""
    extracts = read_table(spark, data_dir, "customer_extracts")
    history = snapshot.history_table(
        spark, create_scratch_folder(spark, "customer_history")
    )
    is_before_cutoff = col("extract_date") < PREVIOUS_RUN_TIMESTAMPS[0].date()
    snapshot.apply_extracts(history, extracts.filter(is_before_cutoff))
    snapshot.apply_extracts(history, extracts.filter(~is_before_cutoff))
    return history.read()


def publish_documented_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts to dev, promote them to prod, and return the metadata of each published table."""
    warehouse, run = Warehouse(spark, data_dir), Run()
    dev_target, prod_target = (
        Target(name, create_scratch_folder(spark, name)) for name in ("dev", "prod")
    )
    summaries = []
    for documentation, df in (
        (DIM_CUSTOMERS, warehouse.dim_customers),
        (FCT_ORDERS, warehouse.fct_orders),
    ):
        publish(
            publish(run.stamp(df), documentation, dev_target),
            documentation,
            prod_target,
        )
        summaries += [
            _describe_published_table(
                spark, target, documentation.table, documentation.custom_schema
            )
            for target in (dev_target, prod_target)
        ]
    return union_all(summaries)


def _publish_model(df: DataFrame, documentation: Documentation) -> DataFrame:
    target = Target("dev", create_scratch_folder(df.sparkSession, "marts"))
    return publish(Run().stamp(df), documentation, target).drop(*AUDIT_COLUMNS)


def _iter_incremental_runs(spark: SparkSession, data_dir: str) -> Iterator[Warehouse]:
    for run_time in PREVIOUS_RUN_TIMESTAMPS:
        yield Warehouse(spark, data_dir, as_of=run_time.date(), loaded_before=run_time)
    yield Warehouse(spark, data_dir)


def _describe_published_table(
    spark: SparkSession, target: Target, table: str, custom_schema: str | None
) -> DataFrame:
    path = target.table_path(table, custom_schema)
    df = spark.read.parquet(path)
    documentation = read_documentation(spark, path)
    described_columns = sorted(
        field.name for field in df.schema if "comment" in field.metadata
    )
    return df.select(
        lit(target.name).alias("target"),
        lit(documentation.table).alias("table_name"),
        lit(target.schema_name(documentation.custom_schema)).alias("schema_name"),
        lit(documentation.owner).alias("owner"),
        lit(documentation.contains_pii).alias("contains_pii"),
        lit(documentation.description).alias("description"),
        lit(",".join(described_columns)).alias("described_columns"),
        count("*").alias("row_count"),
    )
