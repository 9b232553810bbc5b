"""Event payload ingestion: append new valid events to the store and quarantine invalid payloads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptally.events.key_index import KeyIndex
from shoptally.events.store import get_event_store, get_quarantine_table
from shoptally.events.validation import (
    get_valid_events,
    get_invalid_payloads,
    validate_payloads,
)
from shoptally.operators.frames import first_per_key, union_all
from shoptally.operators.skew import prefilter_by_bitmap
from shoptally.session import run_concurrently
from shoptally.sources.readers import read_raw
from shoptally.sources.scratch import materialize
from shoptally.sources.tables import AppendTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Counts and outputs of one ingestion run. ``valid`` minus ``inserted`` is the number of duplicates."""

    total: int
    valid: int
    invalid: int
    inserted: int
    validated: DataFrame
    store: AppendTable
    quarantine: AppendTable

    def outcomes(self) -> DataFrame:
        """Classify each payload in the run as ``inserted``, ``duplicate`` or ``quarantined`` based on stored data."""
        day_events = self.store.read_days(
            self.store.days_of(get_valid_events(self.validated))
        )
        stored = day_events.select(col("ingest_id").alias("receipt_id"), "event_date")
        quarantined = self.quarantine.read().select("receipt_id", "errors")
        payloads = self.validated.select("receipt_id", "event_id")
        joined = payloads.join(stored, "receipt_id", "left").join(
            quarantined, "receipt_id", "left"
        )
        outcome = (
            when(col("errors").isNotNull(), "quarantined")
            .when(col("event_date").isNotNull(), "inserted")
            .otherwise("duplicate")
        )
        errors = coalesce("errors", lit("")).alias("errors")
        return joined.select(
            "receipt_id", outcome.alias("outcome"), "event_id", "event_date", errors
        )


def ingest_events(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    quarantine_path: str,
    archive_path: str | None = None,
) -> IngestionResult:
    """Ingest the payload table at ``input_path`` with strict validation.

    ``archive_path`` points to historical events that predate the store. They count as existing
    events for deduplication, but are read in place, so they don't need to be copied.
    """
    archive = (
        None if archive_path is None else read_raw(spark, archive_path, "raw_events")
    )
    payloads = read_raw(spark, input_path, "event_payloads")
    return ingest_payloads(
        payloads,
        get_event_store(spark, store_path),
        get_quarantine_table(spark, quarantine_path),
        archive,
    )


def ingest_payloads(
    payloads: DataFrame,
    store: AppendTable,
    quarantine: AppendTable,
    archive: DataFrame | None = None,
    strict: bool = True,
) -> IngestionResult:
    """Store the first valid payload for each new event id, and quarantine the invalid payloads.

    Writes to both tables are deduplicated against existing rows, so reruns and restarts are idempotent.
    Store reads are pruned to the days on which the key index contains an incoming event id.
    """
    observation = Observation()
    metrics = count("*").alias("total"), count_if("is_valid").alias("valid")
    # Parsing is the expensive step, so materialize the result once for all downstream steps.
    validated = materialize(
        validate_payloads(payloads, strict).observe(observation, *metrics), "validated"
    )

    existing_events = (
        [KeyIndex(store).days_with(get_valid_events(validated), "event_id")]
        if store.exists()
        else []
    )
    existing_events += [] if archive is None else [archive]
    existing_payloads = [quarantine.read()] if quarantine.exists() else []
    events = first_per_key(get_valid_events(validated), "event_id", "ingest_id")
    events = _filter_new_records(events, "event_id", existing_events, validated)
    rejected = _filter_new_records(
        get_invalid_payloads(validated), "receipt_id", existing_payloads, validated
    )
    inserted, _ = run_concurrently(
        store.spark, [lambda: store.append(events), lambda: quarantine.append(rejected)]
    )

    total = observation.get["total"]
    valid = observation.get["valid"]
    logger.info(
        "%d payloads: %d valid, %d invalid, %d inserted",
        total,
        valid,
        total - valid,
        inserted,
    )
    return IngestionResult(
        total, valid, total - valid, inserted, validated, store, quarantine
    )


def _filter_new_records(
    df: DataFrame, key: str, existing_tables: Sequence[DataFrame], batch: DataFrame
) -> DataFrame:
    """Return rows whose key is not in any existing table. ``df`` must come from ``batch`` and have unique keys."""
    if not existing_tables:
        return df
    existing_keys = prefilter_by_bitmap(
        union_all(table.select(key) for table in existing_tables), batch, key
    )
    return df.join(existing_keys.distinct(), key, "left_anti")
