"""Tests for table maintenance jobs: backfills, restatements, releases, the catalog and compaction."""

import random
from datetime import date

import pytest

from shoptally.config import utc
from shoptally.events.hourly import get_hourly_table
from shoptally.plans import nightly, release
from shoptally.plans.backfill import backfill_hours
from shoptally.plans.catalog import write_catalog
from shoptally.plans.restatement import RestatementTables, restate_orders
from shoptally.quality import model_checks
from shoptally.sources import tables
from shoptally.sources.compaction import Compaction, compact
from shoptally.sources.publishing import Target, read_documentation
from shoptally.sources.tables import AppendTable, KeyedTable
from shoptally.warehouse.models import Warehouse
from tests.rows import (
    NOON,
    append_raw_file,
    customer,
    event,
    create_dataframe,
    minutes_after_noon,
    order,
    write_lake,
)
from tests.support import crashing, collect_sorted_rows, collect_sorted_values

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (3, 4, 5))


def test_backfill_rewrites_only_old_and_new_session_start_hours(spark, tmp_path):
    table = get_hourly_table(spark, str(tmp_path))
    events = [
        event(1, event_time=minutes_after_noon(70)),
        event(2, event_time=minutes_after_noon(190), session_id="other"),
    ]
    first_run = backfill_hours(
        create_dataframe(spark, events, "raw_events"),
        table,
        NOON,
        minutes_after_noon(240),
    )
    assert (first_run.hours_processed, first_run.quality.failed) == (
        4,
        ("completeness",),
    )

    with_late_event_df = create_dataframe(
        spark, [*events, event(3, event_time=minutes_after_noon(10))], "raw_events"
    )
    runs = [
        backfill_hours(with_late_event_df, table, NOON, minutes_after_noon(300))
        for _ in range(2)
    ]
    assert [run.hours_processed for run in runs] == [3, 0]
    assert collect_sorted_rows(
        runs[-1].hours,
        "hour",
        "avg_session_duration",
        "written_by_run",
        "offended_checks",
    ) == [
        (minutes_after_noon(0), 3600, 2, ""),
        (minutes_after_noon(60), None, 2, ""),
        (minutes_after_noon(120), None, 1, "completeness"),
        (minutes_after_noon(180), 0, 1, ""),
        (minutes_after_noon(240), None, 2, ""),
    ]


def test_restatements_are_independent_of_run_times_and_crashes(spark, tmp_path):
    def make_order_version(order_id, load_day, load_hour, **overrides):
        return order(
            order_id,
            **{
                "order_date": MONDAY,
                "loaded_at": utc(2024, 6, load_day, load_hour),
                **overrides,
            },
        )

    versions = [
        make_order_version(1, 3, 9),
        make_order_version(2, 3, 9),
        make_order_version(3, 3, 9),
        make_order_version(1, 4, 9, order_status="returned"),
    ]
    # Order 2's date changes permanently; order 3's changes on Wednesday morning and reverts that evening.
    versions += [
        make_order_version(2, 4, 9, order_date=TUESDAY),
        make_order_version(3, 5, 9, order_date=WEDNESDAY),
        make_order_version(3, 5, 18),
    ]
    input_path = append_raw_file(tmp_path, "raw_orders", versions)
    output_path = str(tmp_path / "out")
    assert restate_orders(spark, input_path, output_path, utc(2024, 6, 5, 12)) == 3
    append_raw_file(
        tmp_path, "raw_orders", [make_order_version(4, 4, 1, order_total=7)]
    )
    with crashing(KeyedTable, "upsert", on_call=2):
        restate_orders(spark, input_path, output_path)
    assert [restate_orders(spark, input_path, output_path) for _ in range(2)] == [4, 0]

    output_tables = RestatementTables(spark, output_path)
    assert collect_sorted_rows(output_tables.restatements()) == [
        (MONDAY, MONDAY, 3, 0, 3, 300, 300),
        (TUESDAY, MONDAY, 1, 2, 3, 107, -193),
        (TUESDAY, TUESDAY, 0, 1, 1, 100, 100),
    ]
    assert collect_sorted_rows(output_tables.daily_revenue.read()) == [
        (MONDAY, 3, 107),
        (TUESDAY, 1, 100),
        (WEDNESDAY, 0, 0),
    ]
    assert collect_sorted_values(output_tables.orders.read(), "order_date") == [
        MONDAY,
        MONDAY,
        MONDAY,
        TUESDAY,
    ]


def test_only_complete_valid_releases_go_live_and_rollback_does_not_rebuild(
    spark, tmp_path
):
    lake_path = write_lake(
        tmp_path / "lake", raw_customers=[customer(1)], raw_orders=map(order, range(10))
    )
    target = Target("prod", str(tmp_path / "out"))
    manager = release.ReleaseManager(spark, target)
    assert release.release_marts(Warehouse(spark, lake_path), target) == 1
    with pytest.raises(release.ReleaseRejectedError, match="no earlier release"):
        release.roll_back(spark, target)

    append_raw_file(lake_path, "raw_orders", [order(10)])
    with crashing(release, "publish", on_call=2):
        release.release_marts(Warehouse(spark, lake_path), target)
    assert manager.live() == 1
    assert release.release_marts(Warehouse(spark, lake_path), target) == 3

    # A duplicate customer fans out the join and doubles the fact rows.
    append_raw_file(lake_path, "raw_customers", [customer(1)])
    with pytest.raises(release.ReleaseRejectedError, match=r"checks: revenue \(2200"):
        release.release_marts(Warehouse(spark, lake_path), target)
    assert manager.published() == [1, 3]

    files = set(tmp_path.glob("out/**/*.parquet"))
    assert release.roll_back(spark, target) == manager.live() == 1
    assert set(tmp_path.glob("out/**/*.parquet")) == files
    assert manager.read(1)["fct_orders"].count() == 10
    assert read_documentation(
        spark, manager.location(1).table_path("dim_customers", "marts")
    ).contains_pii


def test_catalog_documents_all_tested_columns_after_refresh(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        write_lake(
            tmp_path / "lake", raw_customers=[customer(1)], raw_orders=[order(1)] * 2
        ),
    )
    target = Target("dev", str(tmp_path / "warehouse"))
    nightly.publish_models(warehouse, target)
    nightly.refresh_metrics(warehouse, target)
    catalog_df = write_catalog(warehouse, target, str(tmp_path / "docs"))

    assert collect_sorted_rows(
        catalog_df.select(
            "model", "materialization", "contains_pii", "parents", "row_count"
        ).distinct()
    ) == [
        ("customer_lifetime_value", "incremental", False, "fct_orders", 1),
        ("daily_revenue", "incremental", False, "fct_orders", 1),
        ("dim_customers", "table", True, "stg_customers,stg_orders", 1),
        ("fct_orders", "table", False, "dim_customers,stg_orders,stg_products", 2),
        ("stg_customers", "view", True, "raw_customers", 1),
        ("stg_orders", "view", False, "raw_orders", 2),
        ("stg_products", "view", False, "raw_products", 0),
    ]
    entries = catalog_df.collect()
    for model in (
        *model_checks.staging_layer(
            warehouse.stg_customers,
            warehouse.stg_orders,
            warehouse.stg_products,
            warehouse.as_of,
        ),
        *model_checks.mart_layer(warehouse.dim_customers, warehouse.fct_orders),
        *model_checks.metric_layer(
            warehouse.daily_revenue, warehouse.customer_lifetime_value
        ),
    ):
        entries_by_column = {
            entry.column_name: entry for entry in entries if entry.model == model.name
        }
        assert {
            name: entry.data_type for name, entry in entries_by_column.items()
        } == dict(model.rows.dtypes)
        assert all(
            entries_by_column[column].column_description
            for check in model.checks
            for column in check.columns
        )


def list_live_files(table_dir):
    return set(table_dir.glob("day=*/*/*.parquet"))


def test_compaction_preserves_rows_and_load_ids_after_crash_and_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "day")
    loads = {"a": [(MONDAY, 1), (TUESDAY, 2), (None, 3)], "b": [(MONDAY, 1), (None, 4)]}
    for load_id, rows in loads.items():
        table.append(create_dataframe(spark, rows, "day date, amount int"), load_id)
    rows_before = collect_sorted_rows(table.read())
    tuesday_files = set(tmp_path.glob(f"day={TUESDAY}/*/*.parquet"))

    with crashing(tables, "rename", on_call=2):
        compact(table)
    assert collect_sorted_rows(table.read()) == rows_before
    files = list_live_files(tmp_path)
    assert (
        compact(table) == Compaction(3, 3)
        and list_live_files(tmp_path) == files > tuesday_files
    )

    for load_id, rows in loads.items():
        table.append(create_dataframe(spark, rows, "day date, amount int"), load_id)
    table.append(create_dataframe(spark, [(None, 5)], "day date, amount int"), "c")
    assert compact(table) == Compaction(4, 3)
    assert collect_sorted_rows(table.read()) == [*rows_before, (None, 5, "c")]


def test_compaction_skips_large_files_within_partition(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "day")
    rng = random.Random(0)
    for load_id, num_rows in enumerate([200, 30, 30, 30, 30]):
        rows = [(MONDAY, rng.randbytes(1000)) for _ in range(num_rows)]
        table.append(create_dataframe(spark, rows, "day date, body binary"), load_id)
    rows_before = collect_sorted_rows(table.read())
    large_files = set(tmp_path.glob("day=*/load_id=0/*.parquet"))
    assert compact(table, target_bytes=100_000) == Compaction(5, 3)
    assert (
        list_live_files(tmp_path) > large_files
        and collect_sorted_rows(table.read()) == rows_before
    )
