"""Audit columns and run logging for tracing rows back to the run that wrote them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptally.operators.frames import create_literal_df
from shoptally.sources.schemas import RAW_SCHEMAS
from shoptally.sources.tables import AppendTable

AUDIT_COLUMNS = ("loaded_at", "run_id")


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass
class ModelRun:
    """Audit log record for one model build attempt."""

    run_id: str
    model_name: str
    run_started_at: datetime
    run_completed_at: datetime | None = None
    rows_affected: int | None = None
    status: str = "running"


class Run:
    """A single job run and its model build attempts."""

    def __init__(self) -> None:
        self.run_id = str(uuid.uuid4())
        self.started_at = utc_now()
        self.model_runs: dict[str, ModelRun] = {}

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``loaded_at`` and ``run_id`` audit columns for this run."""
        return df.withColumns(
            dict(
                zip(
                    AUDIT_COLUMNS, (lit(self.started_at), lit(self.run_id)), strict=True
                )
            )
        )

    def build(self, model_name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build a model and record its timing and status. The caller sets ``rows_affected``."""
        model_run = self.model_runs[model_name] = ModelRun(
            self.run_id, model_name, utc_now()
        )
        try:
            df = build_fn()
        except Exception:
            model_run.status = "failed"
            raise
        finally:
            model_run.run_completed_at = utc_now()
        model_run.status = "completed"
        return df

    def save(self, audit_log: AppendTable) -> None:
        """Append this run's records to the audit log, creating it if needed. Saving again updates them."""
        audit_df = create_literal_df(
            audit_log.spark,
            map(astuple, self.model_runs.values()),
            RAW_SCHEMAS["model_runs"],
        )
        audit_log.append(audit_df, self.run_id)
