"""Streaming validation and deduplication of incoming events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from shoptally.events.validation import (
    get_valid_events,
    get_invalid_payloads,
    validate_payloads,
)
from shoptally.operators.frames import filter_not_null
from shoptally.sources.tables import AppendTable
from shoptally.streaming.novelty import is_input_row, is_new_key, with_key_counts
from shoptally.streaming.runner import StreamRunner, append_batch


def route_payloads(
    payloads: DataFrame,
    store: AppendTable,
    quarantine: AppendTable,
    runner: StreamRunner,
    strict: bool = True,
) -> StreamingQuery:
    """Append valid payloads to the event store as typed events, and invalid ones to the quarantine table."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_batch(store, get_valid_events(batch_df), batch_id)
            append_batch(quarantine, get_invalid_payloads(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return runner.each_batch(validate_payloads(payloads, strict), route_batch)


def deduplicate_events(
    events: DataFrame, table: AppendTable, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate the stream by ``event_id`` and append it to ``table``, however far apart duplicates arrive.

    Duplicates may share nothing but their id, so the state keeps one entry per id indefinitely. Within a
    batch, duplicates are combined map-side and shuffled only once.
    """
    runner.require_progress_for(table)
    first_event = F.min(when(is_input_row(), struct(*events.columns)))

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy("event_id").agg(
            first_event.alias("event"), is_new_key().alias("is_new")
        )
        append_batch(
            table, deduplicated_df.filter("is_new").select("event.*"), batch_id
        )

    return runner.each_update(
        with_key_counts(filter_not_null(events, "event_id"), "event_id"),
        append_new_events,
    )
