"""Atomic mart releases behind a quality gate (write-audit-publish), with rollback.

Each attempt builds in its own numbered folder, which is immutable afterwards. Readers resolve the live
release through an atomically created pointer file, so they always see both tables from the same release,
even if a build fails. Only one job may release to a target at a time.
"""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptally.functions.numbers import sum_money
from shoptally.quality.monitors import MIN_ORDER_FACTS, REVENUE_VARIANCE_LIMIT
from shoptally.quality.report import DataQualityError
from shoptally.sources.audit import Run
from shoptally.sources.filesystem import (
    create_text_file,
    join_path,
    list_folder,
    read_text,
)
from shoptally.sources.publishing import Target, publish
from shoptally.warehouse.documentation import DIM_CUSTOMERS, FCT_ORDERS, MARTS
from shoptally.warehouse.metrics import when_completed
from shoptally.warehouse.models import Warehouse


class ReleaseRejectedError(DataQualityError):
    """Raised when a release or rollback is rejected. The live release is unchanged."""


class ReleaseManager:
    """Manages the releases of a single target."""

    def __init__(self, spark: SparkSession, target: Target) -> None:
        self.spark = spark
        self._target = target
        self._folder = target.schema_folder("releases")
        self._switches = join_path(self._folder, "live")

    def published(self) -> list[int]:
        """Return the published releases that have not been rolled back, with the live release last."""
        version = self._highest(self._switches)
        return (
            json.loads(read_text(self.spark, join_path(self._switches, str(version))))
            if version
            else []
        )

    def live(self) -> int | None:
        """Return the live release number, or ``None`` if nothing is published."""
        return next(reversed(self.published()), None)

    def location(self, release: int) -> Target:
        """Return the target that stores a release's tables and documentation."""
        return replace(self._target, folder=join_path(self._folder, str(release)))

    def read(self, release: int) -> dict[str, DataFrame]:
        """Read a release's marts, keyed by table name."""
        paths = {
            mart.table: self.location(release).table_path(
                mart.table, mart.custom_schema
            )
            for mart in MARTS
        }
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}

    def begin(self, run: Run) -> int:
        """Reserve the next release number for a run. Numbers of failed or rejected attempts are not reused."""
        release = self._highest(self._folder) + 1
        create_text_file(
            self.spark, join_path(self.location(release).folder, "_run_id"), run.run_id
        )
        return release

    def switch(self, published_releases: list[int]) -> None:
        """Write a new pointer file that makes the last of ``published_releases`` live."""
        file_name = str(self._highest(self._switches) + 1)
        create_text_file(
            self.spark,
            join_path(self._switches, file_name),
            json.dumps(published_releases),
        )

    def _highest(self, folder: str) -> int:
        return max(
            (int(name) for name in list_folder(self.spark, folder) if name.isdigit()),
            default=0,
        )


def release_marts(warehouse: Warehouse, target: Target) -> int:
    """Build both marts, make them live if they pass the quality gate, and return the release number.

    Raises ``ReleaseRejectedError``, listing the failed checks, if any check fails.
    """
    manager = ReleaseManager(warehouse.spark, target)
    run = Run()
    release = manager.begin(run)
    publish(
        run.stamp(warehouse.dim_customers), DIM_CUSTOMERS, manager.location(release)
    )
    fct_orders = publish(
        run.stamp(warehouse.fct_orders), FCT_ORDERS, manager.location(release)
    )
    if failed_checks := _get_failed_checks(fct_orders, warehouse.stg_orders):
        raise ReleaseRejectedError(
            f"Release {release} failed its checks: {'; '.join(failed_checks)}"
        )
    manager.switch([*manager.published(), release])
    return release


def roll_back(spark: SparkSession, target: Target) -> int:
    """Roll back to the previous release without rebuilding it, and return its number."""
    manager = ReleaseManager(spark, target)
    previous_releases = manager.published()[:-1]
    if not previous_releases:
        raise ReleaseRejectedError("There is no earlier release to roll back to.")
    manager.switch(previous_releases)
    return previous_releases[-1]


def _get_failed_checks(fct_orders: DataFrame, stg_orders: DataFrame) -> list[str]:
    revenue_expr = sum_money(when_completed("order_total"))
    (row_count, revenue), (staged_revenue,) = (
        fct_orders.agg(count("*"), revenue_expr).first(),
        stg_orders.agg(revenue_expr).first(),
    )
    failed_checks = []
    if row_count < MIN_ORDER_FACTS:
        failed_checks.append(
            f"row_count ({row_count} order facts, {MIN_ORDER_FACTS} needed)"
        )
    if not _is_revenue_reconciled(revenue, staged_revenue):
        failed_checks.append(
            f"revenue ({revenue} in the facts, {staged_revenue} staged)"
        )
    return failed_checks


def _is_revenue_reconciled(
    revenue: Decimal | None, staged_revenue: Decimal | None
) -> bool:
    if revenue is None or staged_revenue is None:
        return False
    return (
        revenue == staged_revenue
        or abs(revenue - staged_revenue)
        < Decimal(str(REVENUE_VARIANCE_LIMIT)) * staged_revenue
    )
