"""Purchase propensity prediction from the first events of a session."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
)

from shoptally.functions.measures import is_cart_add, is_purchase
from shoptally.functions.times import seconds_between
from shoptally.learning.regression import fit_logistic_regression
from shoptally.operators.frames import top_per_group, filter_not_null
from shoptally.sources.scratch import materialize

NUM_INITIAL_EVENTS = 3


def predict_purchases(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict purchase probability for sessions starting at or after the cutoff, training on earlier sessions.

    Only sessions that reach ``NUM_INITIAL_EVENTS`` events with no purchase among them are included.
    """
    valid_events = filter_not_null(events, "session_id", "event_time")
    sort_order = asc("event_time"), asc("ingest_id")
    features = {
        "cart_adds": count_if(is_cart_add()),
        "ends_in_cart": count_if(is_cart_add() & (col("place") == NUM_INITIAL_EVENTS)),
        **{
            event_type: count_if(col("event_type") == event_type)
            for event_type in ("click", "search", "login", "logout")
        },
        "product_events": count("product_id"),
        "is_signed_in": count("user_id") > 0,
        **{
            f"on_{device}": bool_or(col("device_type") == device)
            for device in ("mobile", "desktop")
        },
        "log_price": log1p(greatest(F.max("price"), lit(0))),
        "log_seconds": log1p(seconds_between(F.min("event_time"), F.max("event_time"))),
    }
    features_df = (
        top_per_group(
            valid_events, ["session_id"], sort_order, NUM_INITIAL_EVENTS, "place"
        )
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            ((count("*") == NUM_INITIAL_EVENTS) & (count_if(is_purchase()) == 0)).alias(
                "is_undecided"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("is_undecided")
    )
    converted_sessions = (
        valid_events.filter(is_purchase())
        .select("session_id", lit(True).alias("purchased"))
        .distinct()
    )
    sessions = materialize(
        features_df.join(converted_sessions, "session_id", "left").fillna(
            {"purchased": False}
        ),
        "openings",
    )

    is_train = col("session_start") < cutoff
    probability = fit_logistic_regression(
        sessions.filter(is_train), [col(name) for name in features], col("purchased")
    )
    return sessions.filter(~is_train).select(
        "session_id",
        "session_start",
        "purchased",
        probability.alias("purchase_probability"),
    )
