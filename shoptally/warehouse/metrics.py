"""Revenue metrics computed from the order fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    lag,
    lit,
    trunc,
    when,
)

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.numbers import exact_mean, sum_money, safe_divide

# Dimension values that are pivoted into revenue columns in the daily table.
REVENUE_SPLITS = {
    "payment_method": ("credit_card", "paypal", "debit_card"),
    "customer_segment": ("premium", "enterprise", "standard"),
    "country_code": ("USA", "UK"),
}


def when_completed(column: str) -> Column:
    """Return the column's value for completed orders, and null otherwise."""
    return when(col("is_completed"), col(column))


def revenue_split_aggregates(
    dimension: str, values: Sequence[str] = ()
) -> list[Column]:
    """Build one completed-order revenue aggregate per dimension value, using ``REVENUE_SPLITS`` by default."""
    return [
        sum_money(when(col(dimension) == value, when_completed("order_total"))).alias(
            f"revenue_{value.lower()}"
        )
        for value in values or REVENUE_SPLITS[dimension]
    ]


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate daily order counts and completed-order revenue, split by payment method, segment and country."""
    totals = {
        "total_revenue": "order_total",
        "total_subtotal": "order_subtotal",
        "total_shipping": "shipping_cost",
    }
    return facts.groupBy(col("order_date").alias("date_day")).agg(
        count("*").alias("total_orders"),
        count_if("is_completed").alias("completed_orders"),
        *(
            _sum_completed_amount(amount).alias(total)
            for total, amount in totals.items()
        ),
        exact_mean(when_completed("order_total")).alias("avg_order_value"),
        *(
            column
            for dimension in REVENUE_SPLITS
            for column in revenue_split_aggregates(dimension)
        ),
    )


def calculate_payment_method_revenue(
    orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot monthly completed-order revenue across all payment methods, so the columns sum to the total."""
    return (
        orders.filter("is_completed")
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            sum_money("order_total").alias("total_revenue"),
            *revenue_split_aggregates("payment_method", rules.payment_methods),
        )
    )


def customer_lifetime_value(
    facts: DataFrame, as_of: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Calculate revenue, frequency, recency and a rule-based lifetime value for every customer with orders.

    ``total_completed_orders`` counts distinct purchase dates, so completed orders on the same day count once.
    """
    avg_order_value = exact_mean(when_completed("order_total"))
    purchase_date = when_completed("order_date")
    purchase_days = count_distinct(purchase_date)
    return facts.groupBy("customer_id").agg(
        sum_money(when_completed("order_total")).alias("total_revenue"),
        purchase_days.alias("total_completed_orders"),
        avg_order_value.alias("avg_order_value"),
        F.max(purchase_date).alias("last_purchase_date"),
        date_diff(F.max(purchase_date), F.min(purchase_date)).alias(
            "customer_lifetime_days"
        ),
        (avg_order_value * purchase_days * rules.lifetime_value_factor).alias(
            "predicted_ltv"
        ),
        lit(as_of).alias("last_calculated_date"),
    )


def calculate_revenue_trends(daily_df: DataFrame) -> DataFrame:
    """Calculate moving averages and growth rates of daily revenue, sorted by date descending.

    Offsets are row-based, so days without orders are skipped. The unpartitioned window is safe
    because the input has only one row per day.
    """
    date_window = Window.orderBy("date_day")
    revenue = col("total_revenue")

    def moving_average(days: int) -> Column:
        trailing_window = date_window.rowsBetween(1 - days, Window.currentRow)
        return safe_divide(
            F.sum(revenue).over(trailing_window), count(revenue).over(trailing_window)
        )

    def growth_rate(baseline: Column) -> Column:
        return when(baseline > 0, safe_divide((revenue - baseline) * 100, baseline))

    revenue_month_ago = lag(revenue, 30).over(date_window)
    revenue_year_ago = lag(revenue, 365).over(date_window)
    return daily_df.select(
        "date_day",
        "total_revenue",
        "completed_orders",
        "avg_order_value",
        moving_average(7).alias("revenue_7day_ma"),
        moving_average(30).alias("revenue_30day_ma"),
        revenue_month_ago.alias("revenue_30days_ago"),
        revenue_year_ago.alias("revenue_1year_ago"),
        growth_rate(revenue_month_ago).alias("mom_growth_rate"),
        growth_rate(revenue_year_ago).alias("yoy_growth_rate"),
    ).orderBy(desc("date_day"))


def _sum_completed_amount(column: str) -> Column:
    """Sum a column over completed orders. Return null if every order is completed and has a null amount."""
    return when(
        count(when_completed(column).otherwise(0)) > 0,
        sum_money(when_completed(column)),
    )
