"""Backfill hourly metrics made stale by late-arriving events, then run quality checks on the table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from shoptally.events import hourly
from shoptally.quality import event_checks
from shoptally.quality.checks import run_checks
from shoptally.quality.report import QualityReport
from shoptally.sources.tables import KeyedTable


@dataclass(frozen=True)
class BackfillResult:
    """The number of hours written, the full table's quality report, and its rows with their ``offended_checks``."""

    hours_processed: int
    quality: QualityReport
    hours: DataFrame


def backfill_hours(
    events: DataFrame, table: KeyedTable, start: datetime, end: datetime
) -> BackfillResult:
    """Write the missing and stale hours from ``start`` up to ``end``, then run the hourly checks on the table.

    The run number is the highest ``written_by_run`` plus one. A run with no hours to refresh is a no-op.
    """
    run_number = (table.high_water_mark("written_by_run") or 0) + 1
    hours_processed = hourly.refresh_hours(table, events, start, end, run_number)
    hourly_metrics = table.read().drop(hourly.SESSIONS_DIGEST)
    quality = QualityReport.of(run_checks(hourly_metrics, event_checks.hourly_checks()))
    return BackfillResult(
        hours_processed, quality, event_checks.with_failed_checks(hourly_metrics)
    )
