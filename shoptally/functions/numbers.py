"""Monetary arithmetic, ratios and numeric bucketing."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

PRICE = "decimal(10,2)"
MONEY = "decimal(18,2)"

_CENT = Decimal("0.01")
# Sentinel for an amount that overflows 64 bits, so that its total overflows too.
_OVERFLOW_CENTS = 2**63 - 1


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for totals. Overflow returns null instead of failing the job."""
    return amount.try_cast(MONEY)


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, treating null as 0."""
    amount_in_cents = try_multiply(amount, lit(100)).try_cast("long")
    return when(isnull(amount), 0).otherwise(
        coalesce(amount_in_cents, lit(_OVERFLOW_CENTS))
    )


def sum_cents(amount_in_cents: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum cents into a decimal amount, optionally ``over`` a window. Return 0 for no rows and null on overflow."""
    row_count = count("*")
    total = try_sum(amount_in_cents)
    if over is not None:
        row_count = row_count.over(over)
        total = total.over(over)
    return to_money(when(row_count == 0, 0).otherwise(total) * _CENT)


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum non-null amounts exactly, optionally ``over`` a window. Return 0 if there are none.

    Uses integer cents because a decimal sum widens its type beyond 64 bits and takes more than twice as long.
    """
    return sum_cents(cents(amount), over)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles if the denominator is positive; otherwise return 0."""
    return when(denominator > 0, safe_divide(numerator, denominator)).otherwise(0.0)


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean of non-null amounts as a double, or null if there are none.

    ``avg`` would limit a decimal mean to six decimal places, and a sum of doubles depends on row order.
    """
    return safe_divide(sum_money(amount), count(amount))


def band(
    value: Column, thresholds: Sequence[tuple[float, object]], default: object
) -> Column:
    """Return the label of the first ``(minimum, label)`` threshold met, or ``default`` for null or no match."""
    return coalesce(
        *(when(value >= minimum, lit(label)) for minimum, label in thresholds),
        lit(default),
    )


def in_range(
    value: Column, min_value: object = None, max_value: object = None
) -> Column:
    """Check whether the value is within inclusive bounds. A bound of ``None`` means unbounded."""
    meets_min = lit(True) if min_value is None else value >= lit(min_value)
    meets_max = lit(True) if max_value is None else value <= lit(max_value)
    return meets_min & meets_max


def zero_if_null(*columns: str) -> list[Column]:
    """Replace nulls with 0 in the named columns, typically after an outer join to aggregates."""
    return [coalesce(name, lit(0)).alias(name) for name in columns]
