"""Business rules, per-environment settings and default reporting dates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Maps the order system's payment codes to the payment method names used in reports.
PAYMENT_CODES = {
    "cc": "credit_card",
    "db": "debit_card",
    "pp": "paypal",
    "bc": "bitcoin",
}

# Accepted values for categorical fields from the source systems.
ORDER_STATUSES = ("completed", "cancelled", "shipped", "returned", "pending")
CUSTOMER_SEGMENTS = ("standard", "premium", "enterprise")
EVENT_TYPES = (
    "page_view",
    "click",
    "add_to_cart",
    "purchase",
    "search",
    "login",
    "logout",
)
DEVICE_TYPES = ("mobile", "desktop", "tablet")

UNKNOWN = "unknown"


@dataclass(frozen=True)
class BusinessRules:
    """Thresholds and mappings shared by the warehouse models."""

    high_value_threshold: int = 10_000
    medium_value_threshold: int = 1_000
    days_to_churn: int = 90
    days_to_decline: int = 30
    high_return_rate: float = 0.2
    lifetime_value_factor: float = 1.5
    payment_codes: Mapping[str, str] = field(default_factory=PAYMENT_CODES.copy)

    @property
    def payment_methods(self) -> list[str]:
        """Sorted list of the accepted payment methods for staged orders."""
        return sorted({*self.payment_codes.values(), UNKNOWN})


DEFAULT_RULES = BusinessRules()


@dataclass(frozen=True)
class Environment:
    """Event ingestion and aggregation settings for a deployment environment."""

    name: str
    window_minutes: int
    trigger_seconds: int
    files_per_batch: int
    max_retries: int
    strict_validation: bool = True


DEVELOPMENT = Environment(
    "development",
    window_minutes=5,
    trigger_seconds=60,
    files_per_batch=100,
    max_retries=3,
)
PRODUCTION = Environment(
    "production",
    window_minutes=15,
    trigger_seconds=300,
    files_per_batch=1000,
    max_retries=5,
)
TESTING = Environment(
    "testing", window_minutes=1, trigger_seconds=10, files_per_batch=10, max_retries=1
)
ENVIRONMENTS = {
    environment.name: environment for environment in (DEVELOPMENT, PRODUCTION, TESTING)
}


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Build a timezone-aware datetime in UTC, the only time zone this library uses."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


# Fixed as-of timestamp that makes the predefined queries reproducible.
# Models and jobs take the timestamp as an argument instead.
REPORT_TIME = utc(2024, 7, 1, 2)
REPORT_DATE = REPORT_TIME.date()
REPORT_MONTH_START = utc(2024, 6, 1)
REPORT_MONTH_END = utc(2024, 7, 1)
