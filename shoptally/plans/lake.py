"""The three data lake jobs, and the six-hourly run that orchestrates them and records job metrics."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.events.hourly import get_hourly_table, aggregate_traffic_by_hour
from shoptally.functions.times import HOUR
from shoptally.plans.supervision import Job, RetryPolicy, run_with_metrics
from shoptally.sources.filesystem import join_path
from shoptally.sources.readers import read_raw, read_table, stream_raw, table_path
from shoptally.sources.tables import AppendTable, overwrite_run_date_partition
from shoptally.streaming.runner import LAST_BATCH_COLUMN, StreamRunner, await_all
from shoptally.streaming.windows import track_windows
from shoptally.warehouse.intermediate import customer_orders, enriched_orders
from shoptally.warehouse.staging import stage_customers, stage_orders, stage_products

LAKE_RETRY_POLICY = RetryPolicy(count=2, delay=timedelta(minutes=5))


def aggregate_customers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_date: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each customer's order summary as of ``run_date``, and return all partitions of the output table."""
    customers = stage_customers(read_table(spark, input_path, "raw_customers"))
    orders = stage_orders(read_table(spark, input_path, "raw_orders"), rules).filter(
        col("order_date") <= run_date
    )
    summary = customer_orders(customers, orders, run_date, rules).select(
        "customer_id",
        "country_code",
        "customer_segment",
        "total_orders",
        "completed_orders",
        "lifetime_value",
        "avg_order_value",
        "last_order_date",
        "value_segment",
        "customer_status",
    )
    return overwrite_run_date_partition(summary, output_path, run_date)


def enrich_orders(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    output_path: str,
    run_date: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the orders up to ``run_date`` with product, cost and profit, and return all output partitions."""
    orders = stage_orders(read_raw(spark, orders_path, "raw_orders"), rules).filter(
        col("order_date") <= run_date
    )
    products = stage_products(read_raw(spark, products_path, "raw_products"))
    return overwrite_run_date_partition(
        enriched_orders(orders, products), output_path, run_date
    )


def process_new_events(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    run_date: date,
    files_per_batch: int | None = None,
    file_pattern: str = "*",
) -> DataFrame:
    """Aggregate event files not yet in the checkpoint into hourly metrics, and return the full hourly table.

    ``run_date`` only labels the run: events are windowed by event time, however late they arrive.
    Files whose names don't match ``file_pattern`` are left for a later run.
    """
    hourly_table = get_hourly_table(spark, output_path)
    runner = StreamRunner(checkpoint_path, label=f"hourly-events-{run_date}")
    events = stream_raw(spark, input_path, "raw_events", files_per_batch, file_pattern)
    await_all(track_windows(events, HOUR, hourly_table, runner))
    if not hourly_table.exists():
        # No input files have arrived yet.
        return aggregate_traffic_by_hour(
            read_raw(spark, input_path, "raw_events").limit(0)
        )
    return hourly_table.read().drop(LAST_BATCH_COLUMN)


def run_lake_jobs(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    run_date: date,
    retries: RetryPolicy = LAKE_RETRY_POLICY,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the customer and order jobs concurrently, then the event job, and return this run's job metrics."""
    read_source = partial(read_table, spark, lake_folder)
    source_path = partial(table_path, lake_folder)
    output_path = partial(join_path, output_folder)

    def run_customer_job() -> DataFrame:
        output_df = aggregate_customers(
            spark, lake_folder, output_path("customer_aggregations"), run_date, rules
        )
        return output_df.filter(col("run_date") == run_date)

    def run_order_job() -> DataFrame:
        input_paths = source_path("raw_orders"), source_path("raw_products")
        output_df = enrich_orders(
            spark, *input_paths, output_path("enriched_orders"), run_date, rules
        )
        return output_df.filter(col("run_date") == run_date)

    def run_event_job() -> DataFrame:
        return process_new_events(
            spark,
            source_path("raw_events"),
            output_path("checkpoint"),
            output_path("hourly_events"),
            run_date,
        )

    stages = [
        [
            Job(
                "customer_aggregation_job",
                partial(read_source, "raw_customers"),
                run_customer_job,
            ),
            Job(
                "order_enrichment_job",
                partial(read_source, "raw_orders"),
                run_order_job,
            ),
        ],
        [
            Job(
                "incremental_event_processor",
                partial(read_source, "raw_events"),
                run_event_job,
            )
        ],
    ]
    return run_with_metrics(
        stages, AppendTable(spark, output_path("job_metrics")), retries
    )
