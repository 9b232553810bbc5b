"""Row-level enrichment of events with derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shoptally.config import DEVICE_TYPES
from shoptally.functions.numbers import band
from shoptally.functions.text import trim_lower
from shoptally.functions.times import day_of_week, hour_of_day, utc_date, utc_hour

# Minimum price of each tier above "budget".
PRICE_TIERS = ((1000, "luxury"), (200, "premium"), (50, "mid-range"))

_SATURDAY, _SUNDAY = 6, 0


def price_tier(price: Column) -> Column:
    """Map a price to its tier, or to null if the price is null."""
    return when(price.isNotNull(), band(price, PRICE_TIERS, "budget"))


def device_category(device_type: Column) -> Column:
    """Trim and lowercase the device type, mapping null and unrecognized values to ``other``."""
    device = trim_lower(device_type)
    return when(device.isin(*DEVICE_TYPES), device).otherwise("other")


def enrich(events: DataFrame) -> DataFrame:
    """Add UTC calendar columns, a device category and a price tier to each event."""
    event_date = utc_date("event_time")
    return events.withColumns(
        {
            "hour": utc_hour("event_time"),
            "date": event_date,
            "day_of_week": day_of_week(event_date),
            "hour_of_day": hour_of_day("event_time"),
            "is_weekend": day_of_week(event_date).isin(_SATURDAY, _SUNDAY),
            "device_category": device_category(col("device_type")),
            "price_tier": price_tier(col("price")),
        }
    )
