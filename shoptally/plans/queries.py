"""Preconfigured job runs. Each takes a session and the raw data directory, and writes to scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptally.config import (
    PAYMENT_CODES,
    PRODUCTION,
    REPORT_DATE,
    REPORT_MONTH_END,
    REPORT_MONTH_START,
    REPORT_TIME,
    BusinessRules,
    utc,
)
from shoptally.events.hourly import get_hourly_table
from shoptally.events.store import get_event_store
from shoptally.functions.times import DAY, in_period, utc_date
from shoptally.operators.frames import create_literal_df
from shoptally.plans import event_path, ingestion, lake, nightly
from shoptally.plans.backfill import backfill_hours
from shoptally.plans.catalog import write_catalog
from shoptally.plans.restatement import RestatementTables, restate_orders
from shoptally.plans.rule_impact import compute_rule_impact
from shoptally.sources.compaction import compact
from shoptally.sources.publishing import Target
from shoptally.sources.readers import read_table, table_path
from shoptally.sources.replay import prepare_replay_files
from shoptally.sources.scratch import create_scratch_folder
from shoptally.sources.tables import LOAD_ID
from shoptally.streaming import windows
from shoptally.warehouse.models import Warehouse

# The lake jobs run for the last complete day.
LAKE_DATE = REPORT_DATE - DAY


def warehouse_nightly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly model's row count, test failures and control total; empty if the orders are stale."""
    target = Target("dev", create_scratch_folder(spark, "warehouse"))
    try:
        return nightly.run_nightly_build(
            spark, data_dir, target, REPORT_TIME, stop_on_failure=False
        ).models
    except nightly.StaleSourceError:
        return create_literal_df(spark, [], nightly.SUMMARY_SCHEMA)


def customer_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers for two consecutive dates, rerun the second, and return the summaries for both."""
    output_path = create_scratch_folder(spark, "customer_aggregations")
    lake.aggregate_customers(spark, data_dir, output_path, LAKE_DATE - DAY)
    lake.aggregate_customers(spark, data_dir, output_path, LAKE_DATE)
    return lake.aggregate_customers(spark, data_dir, output_path, LAKE_DATE)


def order_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order enrichment twice for the same date and return the enriched orders."""
    orders_path = table_path(data_dir, "raw_orders")
    products_path = table_path(data_dir, "raw_products")
    output_path = create_scratch_folder(spark, "enriched_orders")
    lake.enrich_orders(spark, orders_path, products_path, output_path, LAKE_DATE)
    return lake.enrich_orders(spark, orders_path, products_path, output_path, LAKE_DATE)


def incremental_event_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the first event file, resume from the checkpoint for the rest, and return the hourly metrics."""
    input_path, files = prepare_replay_files(
        spark, data_dir, "raw_events", windows.INPUT_COLUMNS, batches=2
    )
    checkpoint_path = create_scratch_folder(spark, "checkpoint")
    output_path = create_scratch_folder(spark, "hours")
    lake.process_new_events(
        spark,
        input_path,
        checkpoint_path,
        output_path,
        LAKE_DATE,
        file_pattern=files[0],
    )
    return lake.process_new_events(
        spark, input_path, checkpoint_path, output_path, LAKE_DATE
    )


def lake_six_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake jobs once and return each job's record counts and status."""
    no_delay_policy = replace(lake.LAKE_RETRY_POLICY, delay=timedelta(0))
    job_metrics = lake.run_lake_jobs(
        spark,
        data_dir,
        create_scratch_folder(spark, "lake"),
        LAKE_DATE,
        no_delay_policy,
    )
    return job_metrics.select(
        "job_name", "stage", "records_processed", "records_written", "status"
    )


def event_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads on top of the archived events and return each payload's outcome."""
    return ingestion.ingest_events(
        spark,
        table_path(data_dir, "event_payloads"),
        store_path=create_scratch_folder(spark, "store"),
        quarantine_path=create_scratch_folder(spark, "quarantine"),
        archive_path=table_path(data_dir, "raw_events"),
    ).outcomes()


def event_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all payloads through the full event pipeline into an empty store and return the daily report."""
    payloads_path = table_path(data_dir, "event_payloads")
    output_path = create_scratch_folder(spark, "event_path")
    return event_path.run_event_path(
        spark, payloads_path, output_path, PRODUCTION, REPORT_TIME
    ).daily_report


def business_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reclassification impact of a lower high-value threshold, earlier churn and a gift card code."""
    payment_codes = PAYMENT_CODES | {"gc": "gift_card"}
    proposed_rules = BusinessRules(
        high_value_threshold=5_000, days_to_churn=60, payment_codes=payment_codes
    )
    return compute_rule_impact(Warehouse(spark, data_dir), proposed_rules, LAKE_DATE)


def warehouse_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column catalog of the seven published models, with documentation, lineage and sizes."""
    warehouse = Warehouse(spark, data_dir)
    target = Target("dev", create_scratch_folder(spark, "warehouse"))
    nightly.publish_models(warehouse, target)
    return write_catalog(warehouse, target, create_scratch_folder(spark, "catalog"))


def order_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental restatements and return the order and revenue changes per load date and order date."""
    target_folder = create_scratch_folder(spark, "restated_orders")
    for run_time in (utc(2024, 1, 1), utc(2024, 6, 1), None):
        restate_orders(
            spark, table_path(data_dir, "raw_orders"), target_folder, run_time
        )
    return RestatementTables(spark, target_folder).restatements()


def hourly_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report month partway through, rerun to repair stale hours, and return the checked hours."""
    events = read_table(spark, data_dir, "raw_events")
    table = get_hourly_table(spark, create_scratch_folder(spark, "hours"))
    first_run_time = utc(2024, 6, 20)
    backfill_hours(
        events.filter(col("created_at") < first_run_time),
        table,
        REPORT_MONTH_START,
        first_run_time,
    )
    return backfill_hours(events, table, REPORT_MONTH_START, REPORT_MONTH_END).hours


def event_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event store's row, load and file counts per date after three loads and two compactions."""
    events = read_table(spark, data_dir, "raw_events").withColumn(
        "event_date", utc_date("event_time")
    )
    store = get_event_store(spark, create_scratch_folder(spark, "store"))
    first_cutoff = utc(2024, 6, 11)
    second_cutoff = utc(2024, 6, 21)
    store.append(events.filter(col("created_at") < first_cutoff))
    store.append(events.filter(in_period("created_at", first_cutoff, second_cutoff)))
    compact(store)
    store.append(events.filter(col("created_at") >= second_cutoff))
    compact(store)

    daily_stats = (
        store.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
            count_distinct(LOAD_ID).cast("int").alias("loads"),
            F.min("ingest_id").alias("first_ingest_id"),
            F.max("ingest_id").alias("last_ingest_id"),
        )
    )
    file_counts = (
        store.files().groupBy("day").agg(count("*").cast("int").alias("data_files"))
    )
    return daily_stats.join(file_counts, store.day_folder() == col("day")).drop("day")
