"""Tests for scheduled jobs: quality gates, side outputs, retries and idempotency."""

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from shoptally.config import REPORT_TIME, TESTING
from shoptally.plans import event_path, ingestion, lake, nightly, queries
from shoptally.plans.supervision import (
    Job,
    JobFailedError,
    RetryPolicy,
    run_with_metrics,
)
from shoptally.quality.report import DataQualityError
from shoptally.sources.publishing import Target, read_documentation
from shoptally.sources.tables import AppendTable, KeyedTable, VersionedTable
from shoptally.warehouse.models import Warehouse
from tests.rows import (
    NOON,
    append_raw_file,
    customer,
    event,
    event_id,
    order,
    payload,
    product,
    receipt,
    write_lake,
)
from tests.support import crashing, collect_sorted_rows, collect_sorted_values

IMMEDIATE_RETRIES = RetryPolicy(count=2, delay=timedelta(0))


@pytest.fixture
def tidy_lake(spark, tmp_path):
    """Write a lake with ten orders whose totals match their inferred line item (quantity 3)."""
    orders = [
        order(order_id, order_total=90, shipping_cost=0) for order_id in range(10)
    ]
    products = [product(102, unit_price=30)]
    return write_lake(
        tmp_path / "lake",
        raw_customers=[customer(1)],
        raw_orders=orders,
        raw_products=products,
    )


@pytest.fixture
def target(tmp_path):
    return Target("prod", str(tmp_path / "warehouse"))


def test_stale_orders_fail_build_before_any_write(spark, tidy_lake, target, tmp_path):
    with pytest.raises(nightly.StaleSourceError):
        nightly.run_nightly_build(
            spark, tidy_lake, target, REPORT_TIME + timedelta(hours=24, seconds=1)
        )
    assert not (tmp_path / "warehouse").exists()
    assert (
        queries.warehouse_nightly_build(spark, write_lake(tmp_path / "empty")).count()
        == 0
    )


def test_failed_layer_blocks_downstream_layers(spark, tidy_lake, target, tmp_path):
    append_raw_file(tidy_lake, "raw_orders", [order(99, customer_id=404)])
    with pytest.raises(DataQualityError, match="stg_orders.customer_id relationships"):
        nightly.run_nightly_build(spark, tidy_lake, target, REPORT_TIME)
    assert sorted(path.name for path in (tmp_path / "warehouse").iterdir()) == [
        "audit",
        "staging",
        "test_failures",
    ]
    assert read_documentation(
        spark, target.table_path("stg_customers", "staging")
    ).contains_pii
    assert spark.table("stg_orders").count() == 11


def test_crashed_build_is_logged_and_recovered_by_next_run(spark, tidy_lake, target):
    with crashing(KeyedTable, "_replace_partitions"), patch.object(
        VersionedTable, "upsert", side_effect=OSError
    ):
        nightly.run_nightly_build(spark, tidy_lake, target, REPORT_TIME)
    result = nightly.run_nightly_build(spark, tidy_lake, target, REPORT_TIME)

    assert result.reconciliation.passed
    assert collect_sorted_rows(
        result.models, "model", "row_count", "failures", "amount"
    ) == [
        ("customer_lifetime_value", 1, 0, 900),
        ("daily_revenue", 1, 0, 900),
        ("dim_customers", 1, 0, 900),
        ("fct_orders", 10, 0, 900),
        ("stg_customers", 1, 0, None),
        ("stg_orders", 10, 0, 900),
        ("stg_products", 1, 0, None),
    ]
    audit_df = nightly.audit_log(spark, target).read()
    assert (
        collect_sorted_values(audit_df, "status") == ["completed"] * 12 + ["failed"] * 2
    )
    run_ids_df = (
        spark.read.parquet(target.table_path("fct_orders")).select("run_id").distinct()
    )
    # The crashed run already staged the only date, so the rerun finishes that write and has no new dates to process.
    assert collect_sorted_values(
        audit_df.join(run_ids_df, "run_id"), "rows_affected"
    ) == [0, 1, 1, 1, 1, 10, 10]


def test_builds_and_refreshes_share_tables_and_process_all_files(
    spark, tidy_lake, target
):
    nightly.run_nightly_build(spark, tidy_lake, target, REPORT_TIME)
    backdated = {
        "order_date": date(2023, 1, 5),
        "loaded_at": REPORT_TIME - timedelta(days=9),
    }
    append_raw_file(tidy_lake, "raw_orders", [order(20), order(21, **backdated)])
    rows_written = [
        list(nightly.refresh_metrics(Warehouse(spark, tidy_lake), target).values())
        for _ in range(2)
    ]
    assert rows_written == [[2, 1], [0, 0]]

    append_raw_file(tidy_lake, "raw_orders", [order(22, order_date=date(2024, 6, 30))])
    models_df = nightly.run_nightly_build(
        spark, tidy_lake, target, REPORT_TIME, stop_on_failure=False
    ).models
    assert collect_sorted_rows(
        models_df.filter("layer = 'metrics'"), "row_count", "amount"
    ) == [(1, 1200), (3, 1200)]
    audit_df = (
        nightly.audit_log(spark, target).read().filter("model_name = 'daily_revenue'")
    )
    assert collect_sorted_values(audit_df, "rows_affected") == [0, 1, 1, 2]
    assert (
        spark.read.parquet(target.table_path("daily_revenue"))
        .join(audit_df, "run_id")
        .count()
        == 3
    )


def test_lake_job_overwrites_only_its_run_date(spark, tidy_lake, tmp_path):
    output_path = str(tmp_path / "out")
    earlier_date = date(2024, 6, 29)
    later_date = date(2024, 6, 30)
    lake.aggregate_customers(spark, tidy_lake, output_path, earlier_date)
    lake.aggregate_customers(spark, tidy_lake, output_path, later_date)
    append_raw_file(
        tidy_lake, "raw_orders", [order(50), order(51, order_date=date(2024, 7, 1))]
    )
    stored_df = lake.aggregate_customers(spark, tidy_lake, output_path, later_date)
    assert collect_sorted_rows(stored_df, "run_date", "total_orders") == [
        (earlier_date, 10),
        (later_date, 11),
    ]


def test_event_processor_requires_input_and_processes_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "raw_events.parquet"

    def run() -> list[tuple]:
        paths = str(input_dir), str(tmp_path / "checkpoint"), str(tmp_path / "hours")
        return collect_sorted_rows(
            lake.process_new_events(spark, *paths, NOON.date()),
            "hour",
            "total_events",
            "unique_users",
        )

    with pytest.raises(FileNotFoundError, match="no input"):
        run()
    input_dir.mkdir()
    assert run() == []
    append_raw_file(tmp_path, "raw_events", [event(1), event(2)])
    assert run() == run() == [(NOON, 2, 1)]


def make_flaky_job(spark, name: str, failures: int) -> Job:
    remaining_failures = iter(range(failures))

    def run():
        if next(remaining_failures, None) is not None:
            raise OSError("storage unreachable")
        return spark.range(2)

    return Job(name, lambda: spark.range(5), run)


def test_retried_job_has_single_metrics_record(spark, tmp_path):
    metrics_df = run_with_metrics(
        [[make_flaky_job(spark, "flaky", failures=2)]],
        AppendTable(spark, str(tmp_path)),
        IMMEDIATE_RETRIES,
    )
    [record] = metrics_df.collect()
    assert (
        record.status,
        record.attempts,
        record.records_processed,
        record.records_written,
    ) == ("success", 3, 5, 2)
    assert record.records_per_second == pytest.approx(5 / record.duration_seconds)


def test_exhausted_retries_block_next_stage(spark, tmp_path):
    metrics_table = AppendTable(spark, str(tmp_path))
    stages = [
        [make_flaky_job(spark, "broken", 3), make_flaky_job(spark, "sound", 0)],
        [make_flaky_job(spark, "later", 0)],
    ]
    with pytest.raises(JobFailedError, match="broken: OSError"):
        run_with_metrics(stages, metrics_table, IMMEDIATE_RETRIES)
    assert collect_sorted_rows(metrics_table.read(), "job_name", "status") == [
        ("broken", "failed"),
        ("sound", "success"),
    ]


def test_ingestion_is_idempotent_after_crash(spark, tmp_path):
    # The last body is intentionally truncated JSON.
    payloads = [
        payload(1),
        payload(2, event_id=event_id(1)),
        payload(3),
        receipt(4, "{"),
    ]
    paths = (
        append_raw_file(tmp_path, "event_payloads", payloads),
        str(tmp_path / "store"),
        str(tmp_path / "quarantine"),
    )
    archive_path = append_raw_file(tmp_path, "raw_events", [event(3)])
    with crashing(AppendTable, "append", on_call=2):
        ingestion.ingest_events(spark, *paths, archive_path)
    ingestion.ingest_events(spark, *paths, archive_path)

    result = ingestion.ingest_events(spark, *paths, archive_path)
    assert (result.total, result.valid, result.invalid, result.inserted) == (4, 3, 1, 0)
    assert collect_sorted_rows(result.store.read(), "ingest_id", "event_date") == [
        (1, NOON.date())
    ]
    assert collect_sorted_rows(
        result.quarantine.read(), "receipt_id", "body", "errors"
    ) == [(4, "{", "malformed_json")]


def test_event_pipeline_handles_late_events_after_crash(spark, tmp_path):
    output_path = str(tmp_path / "out")
    environment = replace(TESTING, max_retries=0)

    def run_batch(name: str, payloads: list[dict]):
        batch_path = append_raw_file(tmp_path / name, "event_payloads", payloads)
        return event_path.run_event_path(
            spark, batch_path, output_path, environment, NOON
        )

    purchase_fields = {
        "event_type": "purchase",
        "product_id": "prod_101",
        "price": 10,
        "quantity": 2,
    }
    run_batch(
        "first",
        [
            payload(1, **purchase_fields),
            payload(2, session_id="unset clock", timestamp="0001-01-01T00:00:00+01:00"),
        ],
    )
    # The late event moves the first session's start to the previous day.
    late_payloads = [payload(3, **purchase_fields, timestamp="2024-06-09T23:00:00Z")]
    with crashing(KeyedTable, "upsert"):
        run_batch("second", late_payloads)
    result = run_batch("second again", late_payloads)

    report_df = result.daily_report.filter("year(event_date) = 2024")
    assert collect_sorted_rows(
        report_df, "event_date", "sessions_started", "total_revenue", "top_product_id"
    ) == [
        (date(2024, 6, 9), 1, 20, "prod_101"),
        (date(2024, 6, 10), 0, 20, "prod_101"),
    ]
    tables = event_path.EventTables(spark, output_path)
    assert tables.enriched.read().count() == 3
    assert collect_sorted_values(tables.sessions.read(), "total_revenue") == [0, 40]
    assert collect_sorted_values(
        tables.hours.read().dropna(), "avg_session_duration"
    ) == [0, 13 * 3600]
    assert (
        spark.read.parquet(f"{output_path}/quality_results").count()
        == result.quality.total
    )


def test_batch_reads_only_partitions_for_its_events_and_sessions(spark, tmp_path):
    def run_batch(name: str, payloads: list[dict]):
        batch_path = append_raw_file(tmp_path / name, "event_payloads", payloads)
        return event_path.run_event_path(
            spark,
            batch_path,
            str(tmp_path / "out"),
            replace(TESTING, max_retries=0),
            NOON,
        )

    run_batch(
        "first",
        [
            payload(day, session_id=f"old {day}", timestamp=f"2024-06-0{day}T12:00:00Z")
            for day in (1, 2)
        ],
    )
    # Corrupt the first day's file so that any read of that partition fails.
    [corrupt_file] = tmp_path.glob("out/events/event_date=2024-06-01/*/*.parquet")
    corrupt_file.write_text("not Parquet")
    result = run_batch("second", [payload(3), payload(4, event_id=event_id(2))])

    assert result.ingestion.inserted == 1
    expected = [(date(2024, 6, day), 1, 1) for day in (1, 2, 10)]
    assert (
        collect_sorted_rows(
            result.daily_report, "event_date", "total_events", "unique_users"
        )
        == expected
    )
