"""Daily revenue forecasting with a trend and weekly and yearly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    dayofweek,
    greatest,
    lit,
    median,
    tanh,
)

from shoptally.functions.numbers import sum_money, zero_if_null
from shoptally.learning.regression import fit_poisson_regression
from shoptally.operators.frames import with_short_gaps_filled
from shoptally.sources.scratch import materialize

# Longer gaps between orders indicate a shop closure or an outlier date, so they are not treated as zero sales.
MAX_INACTIVITY_GAP = timedelta(days=60)

# Days above this multiple of median revenue are downweighted, so one mistyped total can't distort the fit.
FULL_WEIGHT_LIMIT = 5.0

# The trend feature saturates at about this age. Older days still contribute to the level and seasonality.
TREND_YEARS = 5


def forecast_revenue(
    orders: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue for ``horizon_days`` from ``start_date``, training on all earlier days."""
    offset = col("offset")
    revenue = col("actual_revenue")
    orders_by_day = orders.filter("is_completed").groupBy(
        date_diff("order_date", lit(start_date)).alias("offset")
    )
    daily_revenue = materialize(
        orders_by_day.agg(sum_money("order_total").alias("actual_revenue")),
        "daily_revenue",
    )

    training_days = with_short_gaps_filled(
        daily_revenue.filter(offset < 0), "offset", MAX_INACTIVITY_GAP.days
    )
    day_spine = training_days.union(
        orders.sparkSession.range(horizon_days, numPartitions=1)
    )
    daily = day_spine.join(daily_revenue, "offset", "left").select(
        date_add(lit(start_date), offset.cast("int")).alias("date_day"),
        offset,
        *zero_if_null("actual_revenue"),
    )
    features = [
        TREND_YEARS * tanh(offset / (365 * TREND_YEARS)),
        *(dayofweek("date_day") == weekday for weekday in range(1, 8)),
        *(F.month("date_day") == month for month in range(1, 13)),
    ]
    median_revenue = (
        daily_revenue.filter((offset < 0) & (revenue > 0))
        .agg(median(revenue))
        .first()[0]
        or 1.0
    )
    sample_weight = F.pow(
        greatest(revenue / (median_revenue * FULL_WEIGHT_LIMIT), lit(1.0)), -2
    )
    forecast = (
        fit_poisson_regression(
            daily.filter(offset < 0), features, revenue / median_revenue, sample_weight
        )
        * median_revenue
    )
    return daily.filter(offset >= 0).select(
        "date_day", "actual_revenue", forecast.alias("forecast_revenue")
    )
