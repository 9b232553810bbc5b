"""Customer churn and revenue prediction from order cadence.

Training examples are point-in-time snapshots: features come from a customer's history up to
an earlier cutoff, and labels come from the period immediately after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    explode,
    least,
    lit,
    log,
    log1p,
    when,
)

from shoptally.functions.numbers import sum_money, safe_divide
from shoptally.learning.regression import (
    fit_poisson_regression,
    fit_logistic_regression,
)
from shoptally.sources.scratch import materialize

# Lookback windows for the activity features.
LOOKBACK_DAYS = (90, 180, 365)

# Training cutoffs are spaced a quarter apart so that the examples cover all seasons.
NUM_TRAINING_CUTOFFS = 4
DAYS_BETWEEN_CUTOFFS = 91

# Prior weight, in purchases, for shrinking a customer's average spend toward the global average.
AVERAGE_PURCHASES = 3


def predict_churn(orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Predict the probability of no orders in the next ``horizon_days`` for each customer who ordered by the cutoff."""
    train_df, scoring_df = _build_customer_snapshots(orders, cutoff, horizon_days)
    churned = col("later_days") == 0
    return scoring_df.select(
        "customer_id",
        col("idle_days").alias("days_since_last_order"),
        churned.alias("churned"),
        fit_logistic_regression(train_df, _order_cadence_features(), churned).alias(
            "churn_probability"
        ),
    )


def predict_revenue(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict revenue over the next ``horizon_days`` for each customer who purchased by the cutoff.

    The prediction is the expected number of purchase days times the customer's smoothed spend per purchase day.
    """
    train_df, scoring_df = _build_customer_snapshots(
        orders.filter("is_completed"), cutoff, horizon_days
    )
    global_avg_spend = scoring_df.agg(
        safe_divide(F.sum("revenue"), F.sum("order_days"))
    ).scalar()
    smoothed_spend = (col("revenue") + global_avg_spend * AVERAGE_PURCHASES) / (
        col("order_days") + AVERAGE_PURCHASES
    )
    purchase_days = least(
        fit_poisson_regression(train_df, _order_cadence_features(), col("later_days")),
        lit(horizon_days),
    )
    return scoring_df.select(
        "customer_id",
        col("revenue").alias("past_revenue"),
        col("later_revenue").alias("actual_revenue"),
        (purchase_days * smoothed_spend).alias("predicted_revenue"),
    )


def _build_customer_snapshots(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return training snapshots, whose label windows all end by ``cutoff``, and scoring snapshots as of ``cutoff``."""
    training_cutoffs = [
        cutoff - timedelta(days=horizon_days + step * DAYS_BETWEEN_CUTOFFS)
        for step in range(NUM_TRAINING_CUTOFFS)
    ]
    age_days = date_diff("cutoff", "order_date")
    is_past = age_days >= 0
    is_in_horizon = age_days.between(-horizon_days, -1)
    histories = (
        orders.groupBy("customer_id", "order_date")
        .agg(sum_money("order_total").alias("spent"))
        .withColumn("cutoff", explode(lit([cutoff, *training_cutoffs])))
        .filter(is_past | is_in_horizon)
        .groupBy("customer_id", "cutoff")
        .agg(
            count_if(is_past).alias("order_days"),
            F.min(when(is_past, age_days)).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            *(
                count_if(age_days.between(0, lookback - 1)).alias(f"days_in_{lookback}")
                for lookback in LOOKBACK_DAYS
            ),
            sum_money(when(is_past, col("spent"))).alias("revenue"),
            count_if(is_in_horizon).alias("later_days"),
            sum_money(when(is_in_horizon, col("spent"))).alias("later_revenue"),
        )
    )
    snapshots = materialize(histories.filter(col("order_days") > 0), "histories")
    return snapshots.filter(col("cutoff") < cutoff), snapshots.filter(
        col("cutoff") == cutoff
    )


def _order_cadence_features() -> list[Column]:
    """Return log-scaled features for order rate, frequency, recency and orders missed since the last one."""
    daily_rate = col("order_days") / (col("tenure_days") + LOOKBACK_DAYS[0])
    missed_orders = col("idle_days") * daily_rate
    return [
        log(daily_rate),
        log("order_days"),
        log1p("idle_days"),
        log1p(missed_orders),
        *(log1p(f"days_in_{lookback}") for lookback in LOOKBACK_DAYS),
    ]
