"""SCD Type 2 customer history, maintained from periodic extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators.history import Versioning
from shoptally.sources.tables import VersionedTable

CUSTOMER_VERSIONS = Versioning(
    key="customer_id",
    updated_at="updated_at",
    extracted_at="extract_date",
    serial="record_id",
    attributes=("email", "country", "customer_segment"),
)


def history_table(
    spark: SparkSession, path: str, versioning: Versioning = CUSTOMER_VERSIONS
) -> VersionedTable:
    """Return the history table, keyed by business key so that an upsert replaces all versions of a record."""
    return VersionedTable(spark, path, [versioning.key])


def apply_extracts(
    history: VersionedTable,
    extracts: DataFrame,
    versioning: Versioning = CUSTOMER_VERSIONS,
) -> int:
    """Close superseded versions, insert new ones, and return the number of rows written.

    Idempotent: reapplying an extract writes nothing.
    """
    if history.exists():
        return history.upsert(versioning.changes(history.read(), extracts))
    return history.upsert(versioning.history(extracts))
