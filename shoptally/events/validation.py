"""Validation of incoming event payloads for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_if,
    current_timestamp,
    find_in_set,
    least,
    lit,
    split,
    struct,
    when,
)

from shoptally.config import EVENT_TYPES
from shoptally.functions.measures import is_purchase
from shoptally.functions.numbers import safe_divide
from shoptally.functions.text import concat_flag_labels, is_full_match
from shoptally.functions.times import to_micros, micros_between, shift_time, utc_date
from shoptally.sources.payloads import EVENT_COLUMNS, parse_payloads

# How far a client's clock may run ahead.
CLOCK_SKEW_TOLERANCE = timedelta(hours=1)

# SLA targets: the fraction of payloads that are valid, and of valid payloads that arrive within the maximum lag.
PASS_RATE_TARGET = 0.995
FRESH_RATE_TARGET = 0.95
MAX_FRESHNESS_LAG = timedelta(minutes=5)

_UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

MALFORMED = "malformed_json"
ANONYMOUS = "anonymous_user"

# Validation checks for well-formed payloads, in the order their errors are reported.
_ERROR_CHECKS: dict[str, Callable[[], Column]] = {
    "missing_event_id": lambda: col("event_id").isNull(),
    "missing_event_type": lambda: col("event_type").isNull(),
    "missing_timestamp": lambda: ~col("has_timestamp"),
    "missing_session_id": lambda: col("session_id").isNull(),
    "bad_event_id": lambda: ~is_full_match("event_id", _UUID),
    "bad_event_type": lambda: ~col("event_type").isin(*EVENT_TYPES),
    "bad_timestamp": lambda: col("has_timestamp") & col("event_time").isNull(),
    "future_timestamp": lambda: col("event_time")
    > shift_time("received_at", CLOCK_SKEW_TOLERANCE),
    "bad_price": lambda: coalesce(col("price") < 0, col("has_price")),
    "bad_country": lambda: ~is_full_match("country", "[A-Za-z]{2}"),
    "bad_ip_address": lambda: ~is_full_match("ip_address", _IPV4),
    "incomplete_purchase": lambda: is_purchase()
    & (col("product_id").isNull() | ~col("has_price")),
}

ERROR_CODES = (MALFORMED, *_ERROR_CHECKS)

# Errors in fields that no metric depends on. Lenient mode downgrades them to warnings.
LENIENT_CODES = ("bad_country", "bad_ip_address")


def validate_payloads(payloads: DataFrame, strict: bool = True) -> DataFrame:
    """Parse and validate payloads, adding the event columns, ``errors``, ``warnings`` and ``is_valid``.

    Errors and warnings are comma-separated codes, or an empty string if there are none. A payload is
    valid if it has no errors; its body is then set to null, since the parsed columns make it redundant.
    Timestamps are checked against ``received_at``, so results are deterministic.
    """
    errors = {code: check() for code, check in _ERROR_CHECKS.items()}
    warnings = {} if strict else {code: errors.pop(code) for code in LENIENT_CODES}
    warnings[ANONYMOUS] = col("user_id").isNull()
    is_malformed = col("is_malformed")
    validated = parse_payloads(payloads).select(
        *payloads.columns,
        *EVENT_COLUMNS,
        when(is_malformed, MALFORMED)
        .otherwise(concat_flag_labels(errors))
        .alias("errors"),
        when(is_malformed, "")
        .otherwise(concat_flag_labels(warnings))
        .alias("warnings"),
    )
    is_valid = col("errors") == ""
    return validated.withColumns(
        {"is_valid": is_valid, "body": when(~is_valid, col("body"))}
    )


def has_code(column: str, code: str) -> Column:
    """Check whether a comma-separated errors or warnings column contains ``code``."""
    return find_in_set(lit(code), column) > 0


def is_rescued() -> Column:
    """Check whether a payload passed lenient validation but would fail strict validation."""
    return col("is_valid") & arrays_overlap(
        split("warnings", ","), lit(list(LENIENT_CODES))
    )


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return valid payloads in the event store schema, using ``receipt_id`` as ``ingest_id``."""
    return validated.filter("is_valid").select(
        col("receipt_id").alias("ingest_id"),
        *EVENT_COLUMNS,
        current_timestamp().alias("created_at"),
        "received_at",
        "warnings",
        utc_date("event_time").alias("event_date"),
    )


def get_invalid_payloads(validated: DataFrame) -> DataFrame:
    """Return invalid payloads in the quarantine schema, with the columns needed to fix and replay them."""
    return validated.filter(~col("is_valid")).select(
        "receipt_id", "batch_id", "received_at", "body", "errors", "warnings"
    )


def summarize_batches(validated: DataFrame) -> DataFrame:
    """Compute validation counts and the most frequent error per ingestion batch, breaking ties alphabetically."""
    error_counts = {code: count_if(has_code("errors", code)) for code in ERROR_CODES}
    error_sort_keys = (
        when(count > 0, struct((-count).alias("rarity"), lit(code).alias("code")))
        for code, count in error_counts.items()
    )
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("total_events"),
        count_if("is_valid").alias("valid_events"),
        count_if(~col("is_valid")).alias("invalid_events"),
        count_if(col("warnings") != "").alias("warned_events"),
        least(*error_sort_keys)["code"].alias("top_error"),
    )


def compute_daily_sla_metrics(validated: DataFrame) -> DataFrame:
    """Compute the daily pass rate and freshness rate, and compare them with the SLA targets."""
    is_fresh = col("is_valid") & (
        micros_between("event_time", "received_at") < to_micros(MAX_FRESHNESS_LAG)
    )
    total_count = F.count("*")
    valid_count = count_if("is_valid")
    fresh_count = count_if(is_fresh)
    return validated.groupBy(utc_date("received_at").alias("received_date")).agg(
        total_count.alias("total_events"),
        valid_count.alias("valid_events"),
        safe_divide(valid_count, total_count).alias("pass_rate"),
        (safe_divide(valid_count, total_count) >= PASS_RATE_TARGET).alias(
            "meets_quality"
        ),
        fresh_count.alias("fresh_events"),
        safe_divide(fresh_count, valid_count).alias("fresh_rate"),
        coalesce(
            safe_divide(fresh_count, valid_count) >= FRESH_RATE_TARGET, lit(False)
        ).alias("meets_freshness"),
    )
