"""Destination tables for event ingestion."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoptally.sources.tables import AppendTable


def get_event_store(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid events, partitioned by UTC event date."""
    return AppendTable(spark, path, "event_date")


def get_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table, which stores invalid payloads with their bodies and errors."""
    return AppendTable(spark, path)
