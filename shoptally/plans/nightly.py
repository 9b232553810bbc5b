"""The nightly warehouse build: from raw tables to tested marts and metrics, with an audit trail."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.numbers import MONEY, sum_money
from shoptally.operators.frames import create_literal_df
from shoptally.quality import model_checks, monitors
from shoptally.quality.model_checks import ModelTestSuite
from shoptally.quality.report import DataQualityError, QualityReport
from shoptally.session import run_concurrently
from shoptally.sources.audit import Run
from shoptally.sources.publishing import (
    Documentation,
    Target,
    publish,
    publish_view,
    store_documentation,
)
from shoptally.sources.tables import AppendTable
from shoptally.warehouse import documentation, incremental
from shoptally.warehouse.models import Warehouse

SUMMARY_SCHEMA = f"model string, layer string, row_count bigint, failed_tests bigint, failures bigint, amount {MONEY}"

# Factory for each metric table, taking a session and the table path.
METRIC_TABLES = {
    "daily_revenue": incremental.daily_revenue_table,
    "customer_lifetime_value": incremental.lifetime_value_table,
}

# Maps each model name to a step that writes pending data and returns the model's DataFrame.
_Steps = Mapping[str, Callable[[], DataFrame]]

# The column whose sum serves as each model's control total.
_CONTROL_TOTAL_COLUMNS = {
    "stg_orders": "order_total",
    "dim_customers": "lifetime_value",
    "fct_orders": "order_total",
    "daily_revenue": "total_revenue",
    "customer_lifetime_value": "total_revenue",
}


class StaleSourceError(DataQualityError):
    """Raised when no orders were loaded recently, so a build would publish stale data as current."""


@dataclass(frozen=True)
class NightlyResult:
    """One summary row per model, and the final revenue reconciliation across layers."""

    models: DataFrame
    reconciliation: QualityReport


def run_nightly_build(
    spark: SparkSession,
    input_folder: str,
    target: Target,
    run_time: datetime,
    stop_on_failure: bool = True,
    rules: BusinessRules = DEFAULT_RULES,
) -> NightlyResult:
    """Build and test staging views, then mart tables, then metric tables, and reconcile their revenue.

    Marts are overwritten. Metric tables are updated incrementally, for new days and customers with new orders.

    Raises ``StaleSourceError`` before writing anything if the orders fail the freshness check. With
    ``stop_on_failure``, a layer with a failing test, or a failed reconciliation, raises
    ``DataQualityError``; without it failures are only stored and reported.
    """
    warehouse = Warehouse(
        spark, input_folder, run_time.astimezone(timezone.utc).date(), rules
    )
    if (
        not monitors.check_freshness(warehouse.raw_orders, "loaded_at", run_time)
        .first()
        .is_fresh
    ):
        raise StaleSourceError(
            f"No orders were loaded since {run_time - monitors.FRESHNESS_LIMIT}."
        )

    build = _NightlyBuild(warehouse, target, stop_on_failure)
    build.staging()
    dim_customers, fct_orders = build.marts()
    daily_revenue, lifetime_values = build.metrics()

    reconciliation = monitors.reconcile_revenue(
        warehouse.stg_orders, dim_customers, fct_orders, daily_revenue, lifetime_values
    )
    if stop_on_failure:
        reconciliation.raise_if_failed()
    return NightlyResult(
        create_literal_df(spark, build.summaries, SUMMARY_SCHEMA), reconciliation
    )


def publish_models(
    warehouse: Warehouse, target: Target, run: Run | None = None
) -> dict[str, int]:
    """Publish the nightly models without the freshness check or tests, and return the written row count per model."""
    run = run or Run()
    view_steps = _build_publish_steps(warehouse, target, run, documentation.VIEWS)
    mart_steps = _build_publish_steps(warehouse, target, run, documentation.MARTS)
    metric_steps = _build_metric_steps(
        warehouse, target, run, incremental.extend_daily_revenue
    )
    return _run_audited(
        {**view_steps, **mart_steps, **metric_steps},
        run,
        audit_log(warehouse.spark, target),
    )


def refresh_metrics(
    warehouse: Warehouse, target: Target, run: Run | None = None
) -> dict[str, int]:
    """Merge late-arriving orders into the metric tables between builds, and return the written row count per table."""
    run = run or Run()
    steps = _build_metric_steps(
        warehouse, target, run, incremental.refresh_daily_revenue
    )
    return _run_audited(steps, run, audit_log(warehouse.spark, target))


def audit_log(spark: SparkSession, target: Target) -> AppendTable:
    """Return the target's audit log of model builds, with one row per run and model."""
    return AppendTable(spark, target.table_path("model_runs", "audit"))


def _run_audited(steps: _Steps, run: Run, audit_table: AppendTable) -> dict[str, int]:
    def build_model(name: str) -> int:
        df = run.build(name, steps[name])
        model_run = run.model_runs[name]
        if model_run.rows_affected is None:
            model_run.rows_affected = df.count()
        return model_run.rows_affected

    try:
        return dict(
            zip(
                steps,
                run_concurrently(
                    audit_table.spark, [partial(build_model, name) for name in steps]
                ),
                strict=True,
            )
        )
    finally:
        run.save(audit_table)


def _build_publish_steps(
    warehouse: Warehouse, target: Target, run: Run, model_docs: Sequence[Documentation]
) -> _Steps:
    def publish_model(model_doc: Documentation) -> DataFrame:
        publish_fn = publish_view if model_doc.materialization == "view" else publish
        return publish_fn(
            run.stamp(getattr(warehouse, model_doc.table)), model_doc, target
        )

    return {
        model_doc.table: partial(publish_model, model_doc) for model_doc in model_docs
    }


def _build_metric_steps(
    warehouse: Warehouse, target: Target, run: Run, daily_update_fn: Callable[..., int]
) -> _Steps:
    def update_metric(
        model_doc: Documentation, update_fn: Callable[..., int]
    ) -> DataFrame:
        path = target.table_path(model_doc.table, model_doc.custom_schema)
        table = METRIC_TABLES[model_doc.table](warehouse.spark, path)
        run.model_runs[model_doc.table].rows_affected = update_fn(
            table, warehouse, run=run
        )
        store_documentation(warehouse.spark, path, model_doc)
        return table.read()

    updates = [
        (documentation.DAILY_REVENUE, daily_update_fn),
        (documentation.CUSTOMER_LIFETIME_VALUE, incremental.refresh_lifetime_values),
    ]
    return {
        model_doc.table: partial(update_metric, model_doc, update_fn)
        for model_doc, update_fn in updates
    }


class _NightlyBuild:
    """Builds the layers for a single run, collecting a ``SUMMARY_SCHEMA`` row for each model."""

    def __init__(
        self, warehouse: Warehouse, target: Target, stop_on_failure: bool
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.target = target
        self.stop_on_failure = stop_on_failure
        self.run = Run()
        self.summaries: list[tuple] = []

    def staging(self) -> None:
        steps = _build_publish_steps(
            self.warehouse, self.target, self.run, documentation.VIEWS
        )
        self._layer(
            "staging",
            steps,
            partial(model_checks.staging_layer, as_of=self.warehouse.as_of),
        )

    def marts(self) -> list[DataFrame]:
        steps = _build_publish_steps(
            self.warehouse, self.target, self.run, documentation.MARTS
        )
        return self._layer("marts", steps, model_checks.mart_layer)

    def metrics(self) -> list[DataFrame]:
        steps = _build_metric_steps(
            self.warehouse, self.target, self.run, incremental.extend_daily_revenue
        )
        return self._layer("metrics", steps, model_checks.metric_layer)

    def _layer(
        self,
        layer: str,
        steps: _Steps,
        get_suites: Callable[..., Sequence[ModelTestSuite]],
    ) -> list[DataFrame]:
        """Build a layer's models concurrently, then compute totals and run tests. Always writes the audit log."""
        try:
            model_dfs = run_concurrently(
                self.spark,
                [partial(self.run.build, name, step) for name, step in steps.items()],
            )
            totals_tasks = [
                partial(self._measure, name, df)
                for name, df in zip(steps, model_dfs, strict=True)
            ]
            failed_tests, *totals = run_concurrently(
                self.spark,
                [partial(self._failed, layer, get_suites(*model_dfs)), *totals_tasks],
            )
        finally:
            self.run.save(audit_log(self.spark, self.target))

        for name, (row_count, amount) in zip(steps, totals, strict=True):
            failure_counts = [
                test.failures for test in failed_tests if test.model == name
            ]
            self.summaries.append(
                (
                    name,
                    layer,
                    row_count,
                    len(failure_counts),
                    sum(failure_counts),
                    amount,
                )
            )
        if failed_tests and self.stop_on_failure:
            test_names = sorted(
                f"{test.model}.{test.column_name} {test.test_name}"
                for test in failed_tests
            )
            raise DataQualityError(
                f"The {layer} layer failed its tests: {', '.join(test_names)}"
            )
        return model_dfs

    def _measure(self, name: str, df: DataFrame) -> tuple[int, Decimal | None]:
        control_total = (
            sum_money(_CONTROL_TOTAL_COLUMNS[name])
            if name in _CONTROL_TOTAL_COLUMNS
            else lit(None)
        )
        row_count, amount = df.agg(count("*"), control_total).first()
        if self.run.model_runs[name].rows_affected is None:
            self.run.model_runs[name].rows_affected = row_count
        return row_count, amount

    def _failed(self, layer: str, suites: Sequence[ModelTestSuite]) -> list[Row]:
        results = model_checks.check_models(
            suites, self.target.schema_folder("test_failures"), layer
        )
        return results.filter(~col("passed")).collect()
