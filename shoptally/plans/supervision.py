"""Run jobs with retries and record their metrics."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.functions.numbers import safe_divide
from shoptally.functions.times import seconds_between
from shoptally.operators.frames import create_literal_df
from shoptally.session import run_concurrently
from shoptally.sources.audit import Run, utc_now
from shoptally.sources.tables import LOAD_ID, AppendTable

logger = logging.getLogger(__name__)

T = TypeVar("T")

_JOB_METRICS_SCHEMA = """
    job_name string, stage int, started_at timestamp, ended_at timestamp, attempts int,
    records_processed bigint, records_written bigint, status string, error string
"""


class JobFailedError(RuntimeError):
    """Raised when a job fails after exhausting its retries."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step, and the delay between attempts."""

    count: int
    delay: timedelta

    def run(self, name: str, step: Callable[[], T]) -> T:
        """Return the result of ``step``, which must be idempotent. Retry on failure; the last attempt's error is raised."""
        for attempt in range(1, self.count + 1):
            try:
                return step()
            except Exception:
                logger.exception(
                    "Attempt %d of %s failed; trying again in %s",
                    attempt,
                    name,
                    self.delay,
                )
                time.sleep(self.delay.total_seconds())
        return step()


@dataclass(frozen=True)
class Job:
    """A monitored job: ``read_input`` reads its main input, and ``run`` executes it and returns its output."""

    name: str
    read_input: Callable[[], DataFrame]
    run: Callable[[], DataFrame]


def run_with_metrics(
    stages: Sequence[Sequence[Job]], metrics_table: AppendTable, retries: RetryPolicy
) -> DataFrame:
    """Run the stages in order and each stage's jobs concurrently; append and return a metrics record per job.

    If a job exhausts its retries, its stage is recorded, later stages are skipped, and ``JobFailedError`` is raised.
    """
    spark, run_id, records = metrics_table.spark, Run().run_id, []
    duration = seconds_between("started_at", "ended_at")
    performance_columns = {
        "duration_seconds": duration,
        "records_per_second": safe_divide(col("records_processed"), duration),
    }
    for stage, jobs in enumerate(stages, start=1):
        records += run_concurrently(
            spark, [partial(_measure, job, stage, retries) for job in jobs]
        )
        metrics_table.append(
            create_literal_df(
                spark, map(astuple, records), _JOB_METRICS_SCHEMA
            ).withColumns(performance_columns),
            run_id,
        )
        errors = [
            f"{record.job_name}: {record.error}" for record in records if record.error
        ]
        if errors:
            raise JobFailedError("; ".join(errors))
    return metrics_table.read().filter(col(LOAD_ID) == run_id)


@dataclass
class _JobMetrics:
    """Timestamps and record counts for a job's last attempt."""

    job_name: str
    stage: int
    started_at: datetime | None = None
    ended_at: datetime | None = None
    attempts: int = 0
    records_processed: int | None = None
    records_written: int | None = None
    status: str = "success"
    error: str | None = None


def _measure(job: Job, stage: int, retries: RetryPolicy) -> _JobMetrics:
    record = _JobMetrics(job.name, stage)

    def run_attempt() -> None:
        record.started_at = utc_now()
        record.attempts += 1
        record.records_processed = job.read_input().count()
        record.records_written = job.run().count()

    try:
        retries.run(job.name, run_attempt)
    except Exception as error:
        logger.exception("%s failed for good", job.name)
        record.status, record.error = "failed", f"{type(error).__name__}: {error}"
    record.ended_at = utc_now()
    return record
