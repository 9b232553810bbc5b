"""Tests for streaming jobs across micro-batches, restarts and crashes. Each input file is one micro-batch."""

import time
from datetime import date, timedelta

import pytest

from shoptally.config import PRODUCTION
from shoptally.events.hourly import get_hourly_table
from shoptally.sources.readers import stream_raw
from shoptally.sources.replay import replay_table
from shoptally.sources.tables import AppendTable, KeyedTable
from shoptally.streaming import jobs, late_events, queries
from shoptally.streaming.runner import LostCheckpointError, StreamRunner, await_all
from tests.odd_rows import odd_tables
from tests.rows import (
    NOON,
    append_raw_file,
    event,
    event_id,
    minutes_after_noon,
    order,
    payload,
    purchase,
)
from tests.support import crashing, collect_sorted_rows, collect_sorted_values


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends input batches and runs a job from its checkpoint."""

    def append_and_run(job, table_name, batches, *job_args, checkpoint="checkpoint"):
        for batch in batches:
            append_raw_file(tmp_path, table_name, batch)
        stream_df = stream_raw(
            spark,
            str(tmp_path / f"{table_name}.parquet"),
            table_name,
            files_per_batch=1,
        )
        return job(
            stream_df,
            str(tmp_path / "out"),
            StreamRunner(str(tmp_path / checkpoint)),
            *job_args,
        )

    return append_and_run


@pytest.mark.parametrize(
    "afterwards", [False, True], ids=["before the write", "after the write"]
)
def test_users_are_counted_once_per_window_after_crash(run, afterwards):
    batches = [
        [
            event(1),
            event(2, user_id=None),
            event(3, event_time=minutes_after_noon(10**6)),
        ],
        [
            purchase(4, event_time=minutes_after_noon(14.9)),
            event(5, user_id="user_2"),
            event(6, event_time=minutes_after_noon(15)),
        ],
    ]
    with crashing(KeyedTable, "upsert", on_call=2, afterwards=afterwards):
        run(jobs.window_metrics, "raw_events", batches, PRODUCTION)
    assert collect_sorted_rows(
        run(jobs.window_metrics, "raw_events", [], PRODUCTION)
    ) == [
        (minutes_after_noon(0), minutes_after_noon(15), 4, 2, 3, 1, 20),
        (minutes_after_noon(15), minutes_after_noon(30), 1, 1, 1, 0, 0),
        (minutes_after_noon(10**6 - 10), minutes_after_noon(10**6 + 5), 1, 1, 1, 0, 0),
    ]


def test_late_event_merges_two_visits_idempotently_on_replay(run):
    first_batch = [
        event(1),
        event(2, event_time=minutes_after_noon(60)),
        event(3, event_time=minutes_after_noon(90.01)),
    ]
    assert collect_sorted_values(
        run(jobs.session_visits, "raw_events", [first_batch]), "event_count"
    ) == [1, 1, 1]

    late_batch = [
        purchase(
            4, event_time=minutes_after_noon(30), created_at=NOON + timedelta(days=5)
        )
    ]
    with crashing(KeyedTable, "upsert", afterwards=True):
        run(jobs.session_visits, "raw_events", [late_batch])
    assert collect_sorted_rows(run(jobs.session_visits, "raw_events", [])) == [
        ("s1", minutes_after_noon(0), minutes_after_noon(60), 3, 1, 20),
        ("s1", minutes_after_noon(90.01), minutes_after_noon(90.01), 1, 0, 0),
    ]


def test_deduplication_state_persists_across_restarts(run):
    run(
        jobs.deduplicate,
        "raw_events",
        [[event(1, event_time=None), event(2, event_id=None)]],
    )
    second_batch = [
        purchase(3, event_id=event_id(1)),
        *(event(ingest_id, event_id="flood") for ingest_id in range(10, 200)),
    ]
    deduplicated_df = run(jobs.deduplicate, "raw_events", [second_batch])
    assert collect_sorted_rows(
        deduplicated_df, "event_id", "event_type", "event_time"
    ) == [
        (event_id(1), "page_view", None),
        ("flood", "page_view", NOON),
    ]


@pytest.mark.parametrize(
    "afterwards", [False, True], ids=["before the write", "after the write"]
)
def test_replayed_batch_writes_new_ids_exactly_once(run, afterwards):
    with crashing(AppendTable, "append", on_call=2, afterwards=afterwards):
        run(
            jobs.deduplicate,
            "raw_events",
            [[event(5)], [event(1, event_id=event_id(5)), event(2), event(2)]],
        )
    assert collect_sorted_values(
        run(jobs.deduplicate, "raw_events", []), "ingest_id"
    ) == [2, 5]


def test_cart_conversions_join_across_midnight_and_prune_partitions_after_crash(
    run, tmp_path
):
    cart_add = event(
        1, "add_to_cart", product_id="prod_101", event_time=minutes_after_noon(710)
    )
    run(
        jobs.cart_conversions,
        "raw_events",
        [[cart_add, purchase(2, event_time=NOON - timedelta(days=5))]],
    )
    # Corrupt the out-of-range partition so the job fails unless it is pruned.
    [pruned_file] = tmp_path.glob(
        "out/carts_and_purchases/event_date=2024-06-05/*/*.parquet"
    )
    pruned_file.write_text("not Parquet")
    with crashing(AppendTable, "append", on_call=2, afterwards=True):
        run(
            jobs.cart_conversions,
            "raw_events",
            [[purchase(3, event_time=minutes_after_noon(730))]],
        )
    assert collect_sorted_rows(run(jobs.cart_conversions, "raw_events", [])) == [
        (1, 3, "s1", "prod_101", 1200)
    ]


def test_deduplication_keeps_one_unmodified_row_per_id_on_edge_cases(spark, odd_lake):
    result_df = queries.stream_dedupe_events(spark, odd_lake)
    source_rows = {
        tuple(row[column] for column in result_df.columns)
        for row in odd_tables()["raw_events"]
    }
    assert set(collect_sorted_rows(result_df)) <= source_rows
    assert collect_sorted_values(result_df, "event_id") == sorted(
        {row[0] for row in source_rows} - {None}
    )


def test_purchase_joins_cart_add_arriving_after_restart(run):
    purchases = [
        purchase(ingest_id, event_time=minutes_after_noon(offset))
        for ingest_id, offset in enumerate([9, 10, 40, 40.01])
    ]
    assert run(jobs.cart_conversions, "raw_events", [purchases]).count() == 0
    cart_add = event(
        7, "add_to_cart", product_id="prod_101", event_time=minutes_after_noon(10)
    )
    conversions_df = run(
        jobs.cart_conversions,
        "raw_events",
        [[cart_add, cart_add | {"ingest_id": 8, "session_id": "s2"}]],
    )
    assert collect_sorted_rows(
        conversions_df, "cart_ingest_id", "purchase_ingest_id", "seconds_to_purchase"
    ) == [(7, 1, 0), (7, 2, 1800)]


def test_crash_between_sink_writes_leaves_each_payload_in_exactly_one_sink(run):
    with crashing(AppendTable, "append", on_call=2):
        run(
            jobs.validate,
            "event_payloads",
            [[payload(1), payload(1), payload(2, country="")]],
            PRODUCTION,
        )
    assert collect_sorted_rows(
        run(jobs.validate, "event_payloads", [], PRODUCTION),
        "sink",
        "errors",
        "payloads",
    ) == [
        ("quarantine", "bad_country", 1),
        ("store", "", 2),
    ]


def test_streams_sharing_a_sink_do_not_overwrite_each_other(run):
    run(jobs.validate, "event_payloads", [[payload(1)]], PRODUCTION)
    summary_df = run(
        jobs.validate, "event_payloads", [], PRODUCTION, checkpoint="other"
    )
    assert collect_sorted_rows(summary_df, "sink", "payloads") == [("store", 2)]


def test_lost_checkpoint_raises_instead_of_double_counting(run):
    run(jobs.session_visits, "raw_events", [[event(1)]])
    with pytest.raises(LostCheckpointError):
        run(jobs.session_visits, "raw_events", [], checkpoint="new")


def test_replayed_order_batch_is_not_double_counted(run):
    with crashing(KeyedTable, "upsert", on_call=2, afterwards=True):
        run(jobs.daily_revenue, "raw_orders", [[order(1)], [order(2, order_total=50)]])
    revenue_df = run(jobs.daily_revenue, "raw_orders", [])
    assert collect_sorted_rows(
        revenue_df, "date_day", "total_revenue", "avg_order_value"
    ) == [(date(2024, 6, 20), 150, 75.0)]


def test_late_event_corrections_are_preserved_when_on_time_events_follow(run):
    run(
        jobs.corrected_hours,
        "raw_events",
        [[purchase(1, created_at=minutes_after_noon(180))]],
    )
    hourly_df = run(
        jobs.corrected_hours,
        "raw_events",
        [[purchase(2, created_at=minutes_after_noon(179.9), quantity=1)]],
    )
    assert collect_sorted_rows(hourly_df) == [(NOON, 1, 1, 10, 30)]


def test_alert_clears_when_hourly_quality_meets_target(run):
    alerts_df = run(
        jobs.quality_alerts, "event_payloads", [[payload(0, country="", event_id=None)]]
    )
    assert collect_sorted_rows(alerts_df) == [
        (NOON, 1, 1, 0.0, "bad_country,missing_event_id")
    ]
    assert (
        collect_sorted_rows(
            run(jobs.quality_alerts, "event_payloads", [map(payload, range(1, 200))])
        )
        == []
    )


@pytest.mark.parametrize("files", [1, 3])
def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path, files):
    for start in range(files):
        append_raw_file(tmp_path, "raw_orders", map(order, range(start, 9, files)))
    batches = []
    stream_df = replay_table(spark, str(tmp_path), "raw_orders")
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    await_all(
        runner.each_batch(
            stream_df,
            lambda batch_df, _: batches.append(
                collect_sorted_values(batch_df, "order_id")
            ),
        )
    )
    assert len(batches) == 3
    assert sorted(order_id for batch in batches for order_id in batch) == list(range(9))


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    processed_ids = []
    stream_df = stream_raw(
        spark, append_raw_file(tmp_path, "raw_orders", [order(1)]), "raw_orders"
    )
    runner = StreamRunner(str(tmp_path / "checkpoint"), trigger_seconds=1)

    def record_ids_and_append_file(batch_df, batch_id):
        processed_ids.extend(collect_sorted_values(batch_df, "order_id"))
        if batch_id == 0:
            append_raw_file(tmp_path, "raw_orders", [order(2)])

    query = runner.each_batch(stream_df, record_ids_and_append_file)
    deadline = time.monotonic() + 60
    while len(processed_ids) < 2 and time.monotonic() < deadline:
        query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert processed_ids == [1, 2]


def test_running_stream_corrects_hourly_metrics_for_late_events(spark, tmp_path):
    path = append_raw_file(
        tmp_path,
        "raw_events",
        [purchase(1), purchase(2, created_at=minutes_after_noon(180))],
    )
    hourly_table = get_hourly_table(spark, str(tmp_path / "hours"))
    late_table = AppendTable(spark, str(tmp_path / "late"))
    runner = StreamRunner(str(tmp_path / "checkpoint"), trigger_seconds=1)
    for query in late_events.finalize_hourly_metrics(
        stream_raw(spark, path, "raw_events"), hourly_table, late_table, runner
    ):
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(hourly_table.read()) == [(NOON, 1, 1, 20, 40)]
