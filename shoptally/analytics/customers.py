"""Customer analytics: RFM scores, cohort retention, churn status transitions and web activity.

Orders are aggregated to one row per customer and month before applying window functions, so
each customer's window partition is bounded by the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from shoptally.config import DEFAULT_RULES, BusinessRules
from shoptally.functions.measures import is_cart_add, is_purchase
from shoptally.functions.numbers import to_money, sum_money, safe_divide, zero_if_null
from shoptally.functions.times import month_number
from shoptally.operators.frames import filter_not_null
from shoptally.operators.quantiles import with_quantile_scores
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import materialize
from shoptally.warehouse.intermediate import customer_status


def build_rfm_profiles(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer with a completed order."""
    return (
        orders.filter("is_completed")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_purchase_date"),
            count_distinct("order_date").alias("purchase_days"),
            sum_money("order_total").alias("total_revenue"),
        )
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Return RFM profiles with an exact quintile score (1 to 5) for each measure."""
    measures = {
        "recency_score": unix_date("last_purchase_date"),
        "frequency_score": col("purchase_days"),
        "monetary_score": col("total_revenue") * 100,
    }
    return with_quantile_scores(
        materialize(build_rfm_profiles(orders), "profiles"), measures, parts=5
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by the month of the first completed order."""
    customer_months = (
        orders.filter("is_completed")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(sum_money("order_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_months = customer_months.groupBy(
        "cohort_month",
        (month_number("month") - month_number("cohort_month")).alias("months_since"),
    ).agg(count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))

    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention_rate"),
        "revenue",
        to_money(F.sum("revenue").over(cohort_window)).alias("cumulative_revenue"),
    )


def count_status_transitions(
    customers: DataFrame,
    orders: DataFrame,
    first_month: date,
    last_month: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers by churn status transition between consecutive month ends.

    Month indexes start at 1 for ``first_month``; all earlier orders are grouped into month 0.
    """

    def to_month_index(day: Column) -> Column:
        return month_number(day) - month_number(lit(first_month)) + 1

    def to_month_end(month: Column) -> Column:
        return last_day(add_months(lit(first_month), month - 1))

    def get_status(month: Column, last_order: Column) -> Column:
        day = to_month_end(month)
        return when(day < col("signup_date"), "not_signed_up").otherwise(
            customer_status(last_order, day, rules)
        )

    last_month_index = to_month_index(lit(last_month))
    valid_customers = filter_not_null(customers, "customer_id")
    signups = valid_customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    order_months = (
        orders.filter(col("order_date") <= to_month_end(last_month_index))
        .groupBy(
            "customer_id",
            greatest(to_month_index(col("order_date")), lit(0)).alias("since"),
        )
        .agg(F.max("order_date").alias("last_order"))
    )

    # Each row is valid from its month until the customer's next month with an order.
    customer_window = Window.partitionBy("customer_id")
    timeline_window = customer_window.orderBy("since", asc_nulls_first("last_order"))
    intervals = order_months.unionByName(
        signups.withColumn("since", lit(0)), allowMissingColumns=True
    ).withColumns(
        {
            "signup_date": F.max("signup_date").over(customer_window),
            "until": coalesce(
                lead("since").over(timeline_window) - 1, last_month_index
            ),
            "order_before": lag("last_order").over(timeline_window),
        }
    )

    month = col("month")
    prev_month_last_order = when(month == col("since"), col("order_before")).otherwise(
        col("last_order")
    )
    return (
        intervals.filter(col("signup_date").isNotNull() & (col("until") >= 1))
        .withColumn("month", explode(sequence(greatest("since", lit(1)), "until")))
        .groupBy(
            to_month_end(month).alias("month_end"),
            get_status(month - 1, prev_month_last_order).alias("from_status"),
            get_status(month, col("last_order")).alias("to_status"),
        )
        .agg(count("*").alias("customers"))
    )


def add_web_activity(dim_customers: DataFrame, events: DataFrame) -> DataFrame:
    """Join web activity metrics to the customer dimension and flag at-risk customers with events for win-back."""
    activity = (
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("session_id").alias("sessions"),
            count_if(is_cart_add()).alias("cart_adds"),
            count_if(is_purchase()).alias("purchases"),
            F.max("created_at").alias("last_seen_at"),
        )
    )
    customers_with_user_id = dim_customers.withColumn(
        "user_id", concat(lit("user_"), "customer_id")
    )
    return (
        join_skewed(customers_with_user_id, activity, ["user_id"], "left")
        .select(
            "customer_id",
            "value_segment",
            "customer_status",
            "lifetime_value",
            *zero_if_null("event_count", "sessions", "cart_adds", "purchases"),
            "last_seen_at",
        )
        .withColumn(
            "is_win_back",
            (col("customer_status") == "at_risk") & (col("event_count") > 0),
        )
    )
