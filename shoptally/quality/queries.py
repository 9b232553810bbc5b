"""Predefined data quality queries. Each takes a SparkSession and the raw data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptally.config import REPORT_MONTH_END, REPORT_MONTH_START, REPORT_TIME, utc
from shoptally.events.hourly import hourly_metrics
from shoptally.operators.frames import union_all
from shoptally.quality import event_checks, model_checks, monitors, rules, suites
from shoptally.quality.checks import PASS, run_checks
from shoptally.quality.comparison import compare_tables
from shoptally.session import run_concurrently
from shoptally.sources.readers import read_table
from shoptally.sources.scratch import materialize, create_scratch_folder
from shoptally.sources.tables import replace_table
from shoptally.warehouse import metrics, staging
from shoptally.warehouse.models import Warehouse
from shoptally.warehouse.queries import daily_revenue_incremental

# Last build time of the stale fact table used by ``high_value_without_orders``.
OUTDATED_BUILD = utc(2023, 1, 1)


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the staging tables, store the failing rows and return the failure count per test."""
    warehouse = Warehouse(spark, data_dir)
    test_suites = model_checks.staging_layer(
        warehouse.stg_customers,
        warehouse.stg_orders,
        warehouse.stg_products,
        warehouse.as_of,
    )
    return model_checks.check_models(test_suites, _failures_folder(spark), "staging")


def intermediate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the intermediate models, store the failing rows and return the failure count per test."""
    warehouse = Warehouse(spark, data_dir)
    test_suites = model_checks.intermediate_layer(
        warehouse.int_customer_orders, warehouse.int_order_items
    )
    return model_checks.check_models(
        test_suites, _failures_folder(spark), "intermediate"
    )


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the marts and metrics, store the failing rows and return the failure count per test."""
    warehouse = Warehouse(spark, data_dir)
    customers, facts = run_concurrently(
        spark,
        [
            lambda: materialize(warehouse.dim_customers, "dim_customers"),
            lambda: materialize(warehouse.fct_orders, "fct_orders"),
        ],
    )
    daily_df = metrics.daily_revenue(facts)
    ltv_df = metrics.customer_lifetime_value(facts, warehouse.as_of)
    test_suites = [
        *model_checks.mart_layer(customers, facts),
        *model_checks.metric_layer(daily_df, ltv_df),
    ]
    return model_checks.check_models(test_suites, _failures_folder(spark), "marts")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with no matching staged customer, along with the reason."""
    warehouse = Warehouse(spark, data_dir)
    return model_checks.orphan_orders(
        warehouse.stg_orders, warehouse.stg_customers, warehouse.raw_customers
    )


def nonpositive_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return completed orders with a zero or negative total."""
    failing_df = model_checks.nonpositive_completed_orders(
        Warehouse(spark, data_dir).attributed_orders
    )
    return replace_table(
        failing_df, _failures_folder(spark), "nonpositive_completed_orders"
    )


def high_value_without_orders(
    spark: SparkSession, data_dir: str, facts_as_of: datetime = OUTDATED_BUILD
) -> DataFrame:
    """Store and return current high-value customers missing from a fact table last built at ``facts_as_of``."""
    facts = Warehouse(spark, data_dir, loaded_before=facts_as_of).attributed_orders
    failing_df = model_checks.high_value_without_orders(
        Warehouse(spark, data_dir).dim_customers, facts
    )
    return replace_table(
        failing_df, _failures_folder(spark), "high_value_without_orders"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue between the staged orders and their downstream tables."""
    warehouse = Warehouse(spark, data_dir)
    facts = materialize(warehouse.fct_orders, "fct_orders")
    daily_df = metrics.daily_revenue(facts)
    ltv_df = metrics.customer_lifetime_value(facts, warehouse.as_of)
    report = monitors.reconcile_revenue(
        warehouse.stg_orders, warehouse.dim_customers, facts, daily_df, ltv_df
    )
    return report.results.drop("status").withColumn("pass_rate", lit(report.pass_rate))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's freshness against the 24-hour limit."""
    return union_all(
        monitors.check_freshness(
            read_table(spark, data_dir, table), column, REPORT_TIME
        ).select(lit(table).alias("source_table"), "*")
        for table, column in monitors.ARRIVAL_COLUMNS.items()
    )


def staging_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that staging keeps and drops per raw table, grouped by the columns that fail validation."""
    return union_all(
        monitors.count_staging_drops(
            read_table(spark, data_dir, table), staging.get_validation_rules(table)
        ).select(lit(table).alias("source_table"), "*")
        for table in staging.STAGED_TABLES
    )


def order_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order load delays, for sizing an incremental build's lookback window."""
    return monitors.compute_load_delays(Warehouse(spark, data_dir).loaded_orders)


def daily_revenue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the days on which the incremental revenue table differs from a full rebuild."""
    rebuilt = Warehouse(spark, data_dir).daily_revenue
    return compare_tables(
        daily_revenue_incremental(spark, data_dir).select(*rebuilt.columns),
        rebuilt,
        ["date_day"],
    )


def run_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, durations and throughput per model and month from the audit log."""
    return monitors.summarize_run_health(read_table(spark, data_dir, "model_runs"))


def rule_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each configured row-level rule."""
    return rules.run_row_rules(
        read_table(spark, data_dir, "quality_rules"), _read_rule_tables(spark, data_dir)
    )


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each configured table-level rule."""
    return rules.run_table_rules(
        read_table(spark, data_dir, "quality_rules"), _read_rule_tables(spark, data_dir)
    )


def event_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve scheduled event store checks and return a pass, warn or fail status for each."""
    report = event_checks.check_event_store(_read_events(spark, data_dir), REPORT_TIME)
    return report.results.select("check_name", "failing", "status")


def raw_event_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event store's expectation suite and return the results with the overall pass rate."""
    report = suites.run_suite(
        _read_events(spark, data_dir), suites.load_suite(suites.STORED_EVENT_SUITE)
    )
    return report.results.select(
        "column_name",
        col("check_name").alias("expectation"),
        "evaluated",
        "failing",
        (col("status") == PASS).alias("passed"),
        lit(report.pass_rate).alias("suite_pass_rate"),
    )


def hourly_metrics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly metrics checks for the report month."""
    hourly = hourly_metrics(
        _read_events(spark, data_dir), REPORT_MONTH_START, REPORT_MONTH_END
    )
    results = run_checks(
        materialize(hourly, "hourly_metrics"), event_checks.hourly_checks()
    )
    return results.select("check_name", "failing", "status")


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated event IDs, distinguishing retries from conflicting payloads."""
    return event_checks.find_duplicate_event_ids(_read_events(spark, data_dir))


def session_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with more than one user ID."""
    return event_checks.session_user_conflicts(_read_events(spark, data_dir))


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid event types with their counts and first and last ingestion times."""
    return event_checks.unknown_event_types(_read_events(spark, data_dir))


def event_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest failing events for each row-level check, with its total failure count."""
    return event_checks.sample_failures(
        _read_events(spark, data_dir), event_checks.row_checks(REPORT_TIME)
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_rule_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table: read_table(spark, data_dir, table) for table in rules.RULE_TARGET_TABLES
    }


def _failures_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "test_failures")
