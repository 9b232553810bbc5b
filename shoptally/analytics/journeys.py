"""Clickstream analytics: conversion funnels, cart abandonment, purchase probability and identity resolution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from shoptally.functions.measures import (
    event_position,
    event_value,
    is_cart_add,
    is_page_view,
    is_purchase,
)
from shoptally.functions.numbers import to_money, divide_or_zero, zero_if_null
from shoptally.functions.times import shift_time, utc_date
from shoptally.operators.absorption import compute_success_probabilities
from shoptally.operators.components import connected_components
from shoptally.operators.frames import filter_not_null
from shoptally.operators.ordered import with_next
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import materialize

RECOVERY_WINDOW = timedelta(days=7)


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each step of the ordered funnel (page view, cart add, purchase) by session start date.

    A session converts if and only if a cart add falls between its first view and its last purchase.
    This needs only an aggregation and a join, which avoids sorting each session's events.
    """
    valid_events = filter_not_null(events, "session_id", "event_time")
    position = event_position()
    milestones = valid_events.groupBy("session_id").agg(
        utc_date(F.min("event_time")).alias("session_date"),
        F.min(when(is_page_view(), position)).alias("first_view"),
        F.max(when(is_cart_add(), position)).alias("last_cart_add"),
        F.max(when(is_purchase(), position)).alias("last_purchase"),
    )
    sessions = materialize(milestones, "sessions")
    first_view = col("first_view")
    last_purchase = col("last_purchase")

    daily_sessions = sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        count(first_view).alias("viewed"),
        count_if(first_view < col("last_cart_add")).alias("carted"),
    )
    daily_conversions = (
        join_skewed(
            valid_events.filter(is_cart_add()),
            sessions.filter(first_view < last_purchase),
            ["session_id"],
        )
        .filter((first_view < position) & (position < last_purchase))
        .groupBy("session_date")
        .agg(count_distinct("session_id").alias("purchased"))
    )
    return (
        daily_sessions.join(daily_conversions, "session_date", "left")
        .select(*daily_sessions.columns, *zero_if_null("purchased"))
        .withColumn("conversion_rate", divide_or_zero(col("purchased"), col("viewed")))
    )


def find_abandoned_carts(
    events: DataFrame, recovery_window: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Return the latest cart add per session and product that has no subsequent purchase in that session.

    ``recovered_at`` is the time of the user's next purchase of the product, if within ``recovery_window``.
    """
    activity = filter_not_null(events, "session_id", "product_id", "event_time").filter(
        is_cart_add() | is_purchase()
    )
    cart_add = struct(
        "event_time",
        "ingest_id",
        "user_id",
        to_money(event_value()).alias("cart_value"),
    )
    abandoned = (
        activity.groupBy("session_id", "product_id")
        .agg(
            F.max(when(is_cart_add(), cart_add)).alias("cart"),
            F.max(when(is_purchase(), col("event_time"))).alias("last_purchase"),
        )
        .filter(
            col("last_purchase").isNull()
            | (col("last_purchase") < col("cart.event_time"))
        )
        .select("session_id", "product_id", "cart.*", lit(True).alias("is_cart"))
    )

    # Any later purchase must be in another session, or the cart wouldn't be abandoned. A purchase
    # with the same timestamp sorts before the cart add, so it doesn't count as a recovery.
    purchases = filter_not_null(activity.filter(is_purchase()), "user_id").select(
        "user_id", "product_id", "event_time", "ingest_id", lit(False).alias("is_cart")
    )
    purchases = purchases.withColumn("bought_at", col("event_time"))
    timeline = materialize(
        abandoned.unionByName(purchases, allowMissingColumns=True), "timeline"
    )
    signed_in = filter_not_null(timeline, "user_id")
    anonymous = timeline.filter(col("user_id").isNull())
    order_by = ["event_time", "is_cart", "ingest_id"]
    carts = with_next(
        signed_in, ["user_id", "product_id"], order_by, "bought_at", "next_purchase"
    ).filter("is_cart")

    is_recovered = col("next_purchase") <= shift_time("event_time", recovery_window)
    return carts.unionByName(anonymous, allowMissingColumns=True).select(
        "session_id",
        "product_id",
        "user_id",
        col("event_time").alias("added_at"),
        "cart_value",
        when(is_recovered, col("next_purchase")).alias("recovered_at"),
    )


def compute_page_purchase_probability(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase from each page, modeling page transitions as a Markov chain."""
    transitions = materialize(count_page_transitions(events), "moves")
    pages = transitions.groupBy("state").agg(
        F.sum("moved").alias("step_count"), F.sum("successes").alias("direct_purchases")
    )
    page_probabilities = pages.join(compute_success_probabilities(transitions), "state")
    return page_probabilities.withColumnsRenamed(
        {"state": "page", "probability": "purchase_probability"}
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions as ``moved``; ``next_state`` is null for a purchase or the end of a session."""
    page = substring_index(substring_index("page_url", "?", 1), "#", 1)
    step = struct(
        is_purchase().alias("is_purchase"),
        when(is_purchase(), None).otherwise(page).alias("page"),
    )
    session_steps = (
        filter_not_null(events, "session_id", "event_time")
        .filter(is_purchase() | col("page_url").isNotNull())
        .select("session_id", "event_time", "ingest_id", step.alias("here"))
    )
    return (
        with_next(
            session_steps, ["session_id"], ["event_time", "ingest_id"], "here", "next"
        )
        .filter(col("here.page").isNotNull())
        .groupBy(col("here.page").alias("state"), col("next.page").alias("next_state"))
        .agg(count("*").alias("moved"), count_if("next.is_purchase").alias("successes"))
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Assign each user to an identity group of users linked directly or transitively by shared sessions."""
    session_id = nullif("session_id", lit("")).alias("session_id")
    identified_events = events.filter(col("user_id") != "").select(
        "user_id", session_id
    )
    user_sessions = materialize(identified_events.distinct(), "appearances")

    # Link each user to the session's minimum user ID to connect them without generating all pairs.
    valid_sessions = filter_not_null(user_sessions, "session_id")
    stats = valid_sessions.groupBy("session_id").agg(
        F.min("user_id").alias("lowest"), count("*").alias("users")
    )
    edges = join_skewed(valid_sessions, stats.filter(col("users") > 1), ["session_id"])
    non_roots = connected_components(edges, "user_id", "lowest").toDF(
        "user_id", "group_id"
    )

    sizes = non_roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = join_skewed(non_roots, sizes, ["group_id"]).unionByName(
        sizes.withColumn("user_id", col("group_id"))
    )
    users = user_sessions.groupBy("user_id").agg(count("session_id").alias("sessions"))
    return users.join(members, "user_id", "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "sessions",
    )
