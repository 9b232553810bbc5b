"""End-to-end event pipeline: ingestion, enrichment, rollups, quality checks and the daily report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from shoptally.config import Environment
from shoptally.events import hourly, rollups
from shoptally.events.enrichment import enrich
from shoptally.events.key_index import KeyIndex
from shoptally.events.store import get_event_store, get_quarantine_table
from shoptally.functions.numbers import sum_money, zero_if_null
from shoptally.functions.times import hours_of_day, utc_date
from shoptally.operators.skew import semi_join
from shoptally.plans.ingestion import IngestionResult, ingest_payloads
from shoptally.plans.supervision import RetryPolicy
from shoptally.quality import event_checks
from shoptally.quality.checks import run_checks
from shoptally.quality.report import QualityReport
from shoptally.session import run_concurrently
from shoptally.sources.filesystem import join_path
from shoptally.sources.readers import read_raw
from shoptally.sources.tables import (
    LOAD_ID,
    DailyTable,
    KeyedTable,
    by_day,
    by_month,
    by_year,
    replace_table,
)

INGESTION_RETRY_DELAY = timedelta(seconds=5)


class EventTables:
    """The tables that the event pipeline maintains in its output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.store = get_event_store(spark, join_path(folder, "events"))
        self.quarantine = get_quarantine_table(spark, join_path(folder, "quarantine"))
        self.enriched = DailyTable(
            spark, join_path(folder, "enriched_events"), "event_date"
        )
        self.products = KeyedTable(
            spark,
            join_path(folder, "product_metrics"),
            ["event_date", "product_id"],
            by_month("event_date"),
        )
        self.hours = hourly.get_hourly_table(spark, join_path(folder, "hourly_metrics"))
        self.users = KeyedTable(
            spark,
            join_path(folder, "daily_users"),
            ["event_date"],
            by_year("event_date"),
        )
        # Partition by first_stored, which is stable; a late-arriving event can change a session's start time.
        self.sessions = KeyedTable(
            spark, join_path(folder, "sessions"), ["session_id"], by_day("first_stored")
        )


@dataclass(frozen=True)
class EventPathResult:
    """The ingestion counts, the quality report and the daily report for all stored days."""

    ingestion: IngestionResult
    quality: QualityReport
    daily_report: DataFrame


def run_event_path(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    environment: Environment,
    run_time: datetime,
) -> EventPathResult:
    """Ingest the payloads, refresh all derived tables, and run quality checks.

    Only days containing the input's sessions are read, rebuilt and checked. These days are derived from
    the input rather than from the inserted rows, so a rerun completes the work of an interrupted run.
    """
    tables = EventTables(spark, output_folder)
    payloads = read_raw(spark, input_path, "event_payloads")
    ingestion = RetryPolicy(environment.max_retries, INGESTION_RETRY_DELAY).run(
        "ingestion",
        lambda: ingest_payloads(
            payloads,
            tables.store,
            tables.quarantine,
            strict=environment.strict_validation,
        ),
    )

    valid_payloads = ingestion.validated.filter("is_valid")
    day_events = (
        KeyIndex(tables.store).days_with(valid_payloads, "session_id").drop(LOAD_ID)
    )
    _rebuild_derived_tables(
        tables, semi_join(day_events, valid_payloads, "session_id"), day_events
    )
    return EventPathResult(
        ingestion,
        _run_quality_checks(tables, day_events, run_time),
        daily_report(tables),
    )


def daily_report(tables: EventTables) -> DataFrame:
    """Return traffic, sessions, revenue and the top product by revenue for each day that has events."""
    traffic = (
        tables.hours.read()
        .groupBy(utc_date("hour").alias("event_date"))
        .agg(
            F.sum("total_events").alias("total_events"),
            count_if(col("total_events") > 0).alias("active_hours"),
            F.sum("purchases").alias("purchases"),
            sum_money("total_revenue").alias("total_revenue"),
        )
    )
    revenue_desc = when(col("purchases") > 0, struct(-col("revenue"), "product_id"))
    products = (
        tables.products.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("products"),
            min_by("product_id", revenue_desc).alias("top_product_id"),
        )
    )
    sessions_by_start_date = tables.sessions.read().groupBy(
        utc_date("session_start").alias("event_date")
    )
    report = (
        traffic.join(tables.users.read(), "event_date")
        .join(products, "event_date", "left")
        .join(
            sessions_by_start_date.agg(count("*").alias("sessions_started")),
            "event_date",
            "left",
        )
    )
    return report.select(
        "event_date",
        "total_events",
        "active_hours",
        "unique_users",
        *zero_if_null("products", "sessions_started"),
        "purchases",
        "total_revenue",
        "top_product_id",
    )


def _rebuild_derived_tables(
    tables: EventTables, session_events: DataFrame, day_events: DataFrame
) -> None:
    def upsert_sessions_then_hours() -> None:
        tables.sessions.upsert(
            rollups.sessions(
                session_events, utc_date(F.min("created_at")).alias("first_stored")
            )
        )
        all_hours = (
            day_events.select("event_date")
            .distinct()
            .select(explode(hours_of_day("event_date")).alias("hour"))
        )
        traffic = hourly.compute_traffic_for_hours(day_events, all_hours)
        tables.hours.upsert(
            hourly.with_session_duration(traffic, tables.sessions.read())
        )

    daily_users = day_events.groupBy("event_date").agg(
        count_distinct("user_id").alias("unique_users")
    )
    tasks = [
        upsert_sessions_then_hours,
        lambda: tables.users.upsert(daily_users),
        lambda: tables.enriched.replace_days(enrich(day_events)),
        lambda: tables.products.upsert(rollups.aggregate_product_daily(day_events)),
    ]
    run_concurrently(day_events.sparkSession, tasks)


def _run_quality_checks(
    tables: EventTables, events: DataFrame, run_time: datetime
) -> QualityReport:
    event_results = run_checks(events, event_checks.store_checks(run_time))
    hourly_results = run_checks(tables.hours.read(), event_checks.hourly_checks())
    results = event_results.withColumn("table_name", lit("events")).unionByName(
        hourly_results.withColumn("table_name", lit("hourly_metrics"))
    )
    return QualityReport.of(replace_table(results, tables.folder, "quality_results"))
