"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Each subcommand's options are derived from its function signature. The exit code is 1 if a data
quality check fails, so the scheduler can block downstream jobs.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from shoptally.config import (
    DEFAULT_RULES,
    ENVIRONMENTS,
    PRODUCTION,
    BusinessRules,
    Environment,
)
from shoptally.events import hourly
from shoptally.events.store import get_event_store, get_quarantine_table
from shoptally.plans import (
    backfill,
    catalog,
    ingestion,
    lake,
    nightly,
    release,
    restatement,
)
from shoptally.plans.event_path import run_event_path
from shoptally.quality import event_checks, rules, suites
from shoptally.quality.report import DataQualityError
from shoptally.registry import discover_queries
from shoptally.session import build_session
from shoptally.sources import compaction, order_csv, publishing, readers, text_files
from shoptally.sources.filesystem import exists, join_path
from shoptally.sources.tables import replace_table
from shoptally.streaming import jobs
from shoptally.streaming.runner import StreamRunner
from shoptally.warehouse import documentation, incremental, snapshot, staging
from shoptally.warehouse.models import Warehouse

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

StreamName = Literal[
    "validate",
    "dedupe",
    "windows",
    "late",
    "visits",
    "categories",
    "revenue",
    "carts",
    "alerts",
]


def load_seeds(
    spark: SparkSession, seed_folder: str, lake_folder: str, replace: bool = False
) -> None:
    """Load raw_customers.csv, raw_orders.csv and raw_products.csv into a lake folder; --replace reloads them."""
    existing = [
        table
        for table in staging.STAGED_TABLES
        if exists(spark, readers.table_path(lake_folder, table))
    ]
    if existing and not replace:
        raise SystemExit(
            f"The lake folder already has {', '.join(existing)}; pass --replace to load over them."
        )
    for table in staging.STAGED_TABLES:
        seed = readers.read_seed(spark, join_path(seed_folder, f"{table}.csv"), table)
        print(
            f"{table}: {replace_table(seed, lake_folder, f'{table}.parquet').count()} rows"
        )


def load_orders(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Load incoming order CSV files and quarantine malformed lines."""
    result = order_csv.load_order_lines(
        text_files.read_order_files(spark, input_path), output_path
    )
    print(
        f"{result.orders.count()} orders loaded, {result.rejected_lines.count()} lines rejected"
    )


def build_warehouse(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_time: datetime,
    target: str = "dev",
    keep_going: bool = False,
    register: bool = False,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Build and test the warehouse. --keep-going only reports failing tests; --register catalogs the marts."""
    destination = publishing.Target(target, output_path)
    result = nightly.run_nightly_build(
        spark, lake_folder, destination, run_time, not keep_going, business_rules
    )
    result.models.show(truncate=False)
    result.reconciliation.results.show(truncate=False)
    if register:
        for mart in documentation.MARTS:
            print(f"registered {publishing.register_table(spark, mart, destination)}")


def publish_models(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_time: datetime,
    target: str = "dev",
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Publish the same models as build-warehouse, skipping the freshness check and tests."""
    warehouse = Warehouse(
        spark, lake_folder, run_time.astimezone(timezone.utc).date(), business_rules
    )
    for model, row_count in nightly.publish_models(
        warehouse, publishing.Target(target, output_path)
    ).items():
        print(f"{model}: {row_count} rows")


def write_catalog(
    spark: SparkSession,
    lake_folder: str,
    warehouse_path: str,
    output_path: str,
    target: str = "dev",
) -> None:
    """Write a built warehouse's columns, documentation and lineage to the catalog table under --output-path."""
    published = publishing.Target(target, warehouse_path)
    print(
        f"{catalog.write_catalog(Warehouse(spark, lake_folder), published, output_path).count()} columns listed"
    )


def release_marts(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_date: date,
    target: str = "dev",
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Build both marts and publish them as one release if the row count and revenue checks pass."""
    warehouse = Warehouse(spark, lake_folder, run_date, business_rules)
    print(
        f"release {release.release_marts(warehouse, publishing.Target(target, output_path))} is live"
    )


def roll_back_marts(spark: SparkSession, output_path: str, target: str = "dev") -> None:
    """Roll back the marts to the previous release."""
    print(
        f"release {release.roll_back(spark, publishing.Target(target, output_path))} is live"
    )


def restate_orders(
    spark: SparkSession,
    orders_path: str,
    output_path: str,
    run_time: datetime,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Deduplicate orders, restate daily revenue for re-sent orders, and log the changes per load date."""
    print(
        f"{restatement.restate_orders(spark, orders_path, output_path, run_time, business_rules)} orders written"
    )


def refresh_metrics(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_date: date,
    target: str = "dev",
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Incrementally refresh the build-warehouse metric tables for days and customers with new orders."""
    warehouse = Warehouse(spark, lake_folder, run_date, business_rules)
    day_count, customer_count = nightly.refresh_metrics(
        warehouse, publishing.Target(target, output_path)
    ).values()
    print(f"{day_count} days and {customer_count} customers refreshed")


def extend_revenue(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_number: int,
    lookback_days: int = 0,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Append days after the daily revenue table's latest date and recompute the preceding --lookback-days."""
    table = incremental.daily_revenue_table(spark, output_path)
    warehouse = Warehouse(spark, lake_folder, rules=business_rules)
    day_count = incremental.extend_daily_revenue(
        table, warehouse, run_number, lookback_days
    )
    print(f"{day_count} days written")


def snapshot_customers(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Merge customer extracts into the version history table."""
    extracts = readers.read_raw(spark, input_path, "customer_extracts")
    print(
        f"{snapshot.apply_extracts(snapshot.history_table(spark, output_path), extracts)} versions written"
    )


def aggregate_customers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_date: date,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Write each customer's order summary as of a date."""
    lake.aggregate_customers(spark, input_path, output_path, run_date, business_rules)


def enrich_orders(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    output_path: str,
    run_date: date,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Write orders up to the run date, enriched with product, cost and profit."""
    lake.enrich_orders(
        spark, orders_path, products_path, output_path, run_date, business_rules
    )


def process_events(
    spark: SparkSession,
    input_path: str,
    checkpoint_path: str,
    output_path: str,
    run_date: date,
) -> None:
    """Incrementally aggregate new event files into hourly metrics."""
    lake.process_new_events(spark, input_path, checkpoint_path, output_path, run_date)


def run_lake(
    spark: SparkSession,
    lake_folder: str,
    output_path: str,
    run_date: date,
    business_rules: BusinessRules = DEFAULT_RULES,
) -> None:
    """Run the customer, order and event jobs with retries, and report job metrics."""
    lake.run_lake_jobs(
        spark, lake_folder, output_path, run_date, rules=business_rules
    ).show(truncate=False)


def ingest(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    quarantine_path: str,
    json_lines: bool = False,
) -> None:
    """Validate and store a payload table or, with --json-lines, text files with one event per line."""
    if json_lines:
        store = get_event_store(spark, store_path)
        quarantine = get_quarantine_table(spark, quarantine_path)
        result = ingestion.ingest_payloads(
            text_files.read_payload_files(spark, input_path), store, quarantine
        )
    else:
        result = ingestion.ingest_events(spark, input_path, store_path, quarantine_path)
    print(
        f"{result.total} payloads: {result.valid} valid, {result.invalid} invalid, {result.inserted} inserted"
    )


def analyse_events(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_time: datetime,
    environment: Environment = PRODUCTION,
) -> None:
    """Ingest payloads, update the hourly, product and session tables, and run data quality checks."""
    result = run_event_path(spark, input_path, output_path, environment, run_time)
    result.daily_report.orderBy("event_date", ascending=False).show(MAX_DISPLAY_ROWS)
    result.quality.raise_if_failed()


def aggregate_hours(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start: datetime,
    end: datetime,
    run_number: int,
) -> None:
    """Upsert hourly traffic metrics from --start (inclusive) to --end (exclusive)."""
    events = readers.read_raw(spark, input_path, "raw_events")
    table = hourly.get_hourly_table(spark, output_path)
    print(
        f"{hourly.upsert_hours(table, events, start, end, run_number)} hours processed"
    )


def backfill_hours(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start: datetime,
    end: datetime,
) -> None:
    """Backfill missing and stale hours from --start up to --end, then validate the hourly table."""
    events = readers.read_raw(spark, input_path, "raw_events")
    table = hourly.get_hourly_table(spark, output_path)
    result = backfill.backfill_hours(events, table, start, end)
    print(f"{result.hours_processed} hours processed")
    result.quality.results.show(truncate=False)
    result.quality.raise_if_failed()


def compact_events(
    spark: SparkSession, store_path: str, target_bytes: int = compaction.TARGET_BYTES
) -> None:
    """Compact small files in each daily partition of an event store."""
    result = compaction.compact(get_event_store(spark, store_path), target_bytes)
    print(f"{result.files_before} files before, {result.files_after} after")


def check_events(spark: SparkSession, input_path: str, run_time: datetime) -> None:
    """Run data quality checks on an event table."""
    report = event_checks.check_event_store(
        readers.read_raw(spark, input_path, "raw_events"), run_time
    )
    report.results.show(truncate=False)
    report.raise_if_failed()


def check_suite(spark: SparkSession, input_path: str, suite_file: str) -> None:
    """Run a JSON expectation suite on any Parquet table."""
    report = suites.run_suite(
        spark.read.parquet(input_path), suites.load_suite(suite_file)
    )
    report.results.show(MAX_DISPLAY_ROWS, truncate=False)
    report.raise_if_failed()


def check_rules(spark: SparkSession, lake_folder: str) -> None:
    """Run the rules in the quality_rules table. Rules that can't be evaluated are reported without failing the job."""
    tables = {
        table: readers.read_table(spark, lake_folder, table)
        for table in rules.RULE_TARGET_TABLES
    }
    report = rules.run_all_rules(
        readers.read_table(spark, lake_folder, "quality_rules"), tables
    )
    report.results.show(report.total, truncate=False)
    report.raise_if_failed()


def stream(
    spark: SparkSession,
    job: StreamName,
    lake_folder: str,
    checkpoint_path: str,
    output_path: str,
    environment: Environment = PRODUCTION,
    continuous: bool = False,
) -> None:
    """Run a streaming job on new lake files; --continuous keeps it running at the environment's trigger interval."""
    warehouse = Warehouse(spark, lake_folder)
    table, run_job = {
        "validate": ("event_payloads", partial(jobs.validate, environment=environment)),
        "dedupe": ("raw_events", jobs.deduplicate),
        "windows": (
            "raw_events",
            partial(jobs.window_metrics, environment=environment),
        ),
        "late": ("raw_events", jobs.corrected_hours),
        "visits": ("raw_events", jobs.session_visits),
        "categories": (
            "raw_events",
            lambda *args: jobs.category_metrics(*args, warehouse.stg_products),
        ),
        "revenue": ("raw_orders", jobs.daily_revenue),
        "carts": ("raw_events", jobs.cart_conversions),
        "alerts": ("event_payloads", jobs.quality_alerts),
    }[job]
    if (
        not continuous
        and not readers.read_table(spark, lake_folder, table).inputFiles()
    ):
        print(f"{table} has no files yet")
        return
    source = readers.stream_raw(
        spark,
        readers.table_path(lake_folder, table),
        table,
        environment.files_per_batch,
    )
    runner = StreamRunner(
        checkpoint_path, environment.trigger_seconds if continuous else None, label=job
    )
    run_job(source, output_path, runner).show(MAX_DISPLAY_ROWS)


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(
    spark: SparkSession, name: str, lake_folder: str, output_path: str = ""
) -> None:
    """Run a predefined query and show the result, or save it as a table of the same name under --output-path."""
    if name not in discover_queries():
        raise SystemExit(f"There is no query {name!r}; 'shoptally queries' lists them.")
    result = discover_queries()[name](spark, lake_folder)
    if output_path:
        replace_table(result, output_path, name)
    else:
        result.show(MAX_DISPLAY_ROWS)


COMMANDS = (
    load_seeds,
    load_orders,
    build_warehouse,
    publish_models,
    write_catalog,
    release_marts,
    roll_back_marts,
    restate_orders,
    refresh_metrics,
    extend_revenue,
    snapshot_customers,
    aggregate_customers,
    enrich_orders,
    process_events,
    run_lake,
    ingest,
    analyse_events,
    aggregate_hours,
    backfill_hours,
    compact_events,
    check_events,
    check_suite,
    check_rules,
    stream,
    queries,
    query,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptally").setLevel(logging.INFO)
    parser = argparse.ArgumentParser(
        prog="shoptally", description="Commerce analytics jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subcommands.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or build_session()
    try:
        command(**options)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if param_type is SparkSession:
            continue
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(param_type) is Literal:
            parser.add_argument(flag, choices=get_args(param_type), required=True)
        else:
            parsers = {
                date: date.fromisoformat,
                datetime: _instant,
                Environment: _environment,
                BusinessRules: _rules,
            }
            convert = parsers.get(param_type, param_type)
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag, type=convert, required=is_required, default=parameter.default
            )


def _instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _rules(text: str) -> BusinessRules:
    """Parse a JSON object of overrides for the default business rules."""
    return BusinessRules(**json.loads(text))


def _environment(name: str) -> Environment:
    if name not in ENVIRONMENTS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(ENVIRONMENTS)}")
    return ENVIRONMENTS[name]
