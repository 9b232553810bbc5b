"""Tests for event validation, enrichment and rollups, and for sketch accuracy against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, timestamp_seconds, when

from shoptally.events import enrichment, hourly, queries, rollups, sketches
from shoptally.events.validation import validate_payloads
from tests.odd_rows import odd_tables
from tests.rows import (
    event,
    create_dataframe,
    minutes_after_noon,
    payload,
    purchase,
    receipt,
)
from tests.support import collect_sorted_rows


def verdicts(spark, payloads, strict=True):
    numbered_payloads = [
        row | {"receipt_id": index} for index, row in enumerate(payloads)
    ]
    validated_df = validate_payloads(
        create_dataframe(spark, numbered_payloads, "event_payloads"), strict
    )
    return [
        result[1:]
        for result in collect_sorted_rows(
            validated_df, "receipt_id", "is_valid", "errors", "warnings"
        )
    ]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_invalid_payloads_get_expected_error_codes(spark):
    # Synthetic invalid payloads, keyed by their expected error codes.
    cases = {
        "malformed_json": receipt(1, "{"),
        "missing_event_id,missing_timestamp": payload(
            1, without=["event_id"], timestamp=None
        ),
        "missing_event_type,missing_session_id": payload(
            1, without=["event_type", "session_id"]
        ),
        "bad_event_id": payload(1, event_id="12345"),
        "bad_event_type": payload(1, event_type="Click"),
        "bad_timestamp": payload(1, timestamp=""),
        "future_timestamp": payload(1, timestamp="2024-06-10T13:00:01Z"),
        "bad_price": payload(
            1, event_type="purchase", product_id="prod_101", price="cheap"
        ),
        "bad_country,bad_ip_address": payload(
            1, country="GER", ip_address="192.0.2.256"
        ),
        "bad_price,incomplete_purchase": payload(1, event_type="purchase", price=-0.01),
    }
    assert verdicts(spark, cases.values()) == [(False, errors, "") for errors in cases]


def test_boundary_values_and_anonymous_events_are_valid(spark):
    payloads = [
        payload(1, timestamp="2024-06-10T13:00:00Z", price=0, country="de"),
        payload(2, user_id=None),
    ]
    assert verdicts(spark, payloads) == [(True, "", ""), (True, "", "anonymous_user")]


def test_lenient_validation_downgrades_country_and_ip_errors_to_warnings(spark):
    payloads = [
        payload(1, country="", user_id=None),
        payload(2, ip_address="x", event_id=""),
    ]
    assert verdicts(spark, payloads, strict=False) == [
        (True, "", "bad_country,anonymous_user"),
        (False, "bad_event_id", "bad_ip_address"),
    ]


def test_enrich_assigns_price_tiers(spark):
    tiers = [
        (15, "budget"),
        (75, "mid-range"),
        (350, "premium"),
        (1500, "luxury"),
        (None, None),
    ]
    events_df = create_dataframe(
        spark, [event(1, price=price) for price, _ in tiers], "raw_events"
    )
    assert (
        collect_sorted_rows(enrichment.enrich(events_df), "price", "price_tier")
        == tiers
    )


def test_sessions_use_first_non_null_values_and_count_events_without_timestamps(spark):
    rows = [
        event(1, user_id="untimed", event_time=None),
        event(2, user_id=None),
        purchase(4, user_id="second", event_time=minutes_after_noon(1.5)),
        purchase(3, user_id="first", event_time=minutes_after_noon(1.5), quantity=None),
    ]
    events_df = create_dataframe(spark, rows, "raw_events")
    columns = "user_id", "duration_seconds", "event_count", "purchases", "total_revenue"
    assert collect_sorted_rows(rollups.sessions(events_df), *columns) == [
        ("first", 90.0, 4, 2, 20)
    ]
    assert (
        rollups.count_events(events_df),
        rollups.count_events(events_df, "purchase"),
    ) == (4, 2)


def test_event_stats_counts_distinct_ids_per_type_and_overall(spark):
    event_types = "click", "click", "login", "Click", "", None
    duplicate_id_rows = [
        event(index, event_type, event_id="e", event_time=minutes_after_noon(index))
        for index, event_type in enumerate(event_types)
    ]
    null_id_row = event(
        6, "search", event_id=None, user_id=None, session_id=None, event_time=None
    )
    empty_id_row = event(
        7,
        "click",
        event_id="",
        user_id="",
        session_id="",
        event_time=minutes_after_noon(-1),
    )
    assert collect_sorted_rows(
        rollups.event_stats(
            create_dataframe(
                spark, [*duplicate_id_rows, null_id_row, empty_id_row], "raw_events"
            )
        )
    ) == [
        ("all", None, 8, 2, 2, 2, minutes_after_noon(-1), minutes_after_noon(5)),
        ("type", "", 1, 1, 1, 1, minutes_after_noon(4), minutes_after_noon(4)),
        ("type", "Click", 1, 1, 1, 1, minutes_after_noon(3), minutes_after_noon(3)),
        ("type", "click", 3, 2, 2, 2, minutes_after_noon(-1), minutes_after_noon(1)),
        ("type", "login", 1, 1, 1, 1, minutes_after_noon(2), minutes_after_noon(2)),
        ("type", "search", 1, 0, 0, 0, None, None),
        ("type", None, 1, 1, 1, 1, minutes_after_noon(5), minutes_after_noon(5)),
    ]


def test_event_stats_returns_single_zero_total_for_empty_input(spark):
    assert collect_sorted_rows(
        rollups.event_stats(create_dataframe(spark, [], "raw_events"))
    ) == [("all", None, 0, 0, 0, 0, None, None)]


def test_hourly_metrics_include_empty_hours_and_session_duration_beyond_range(spark):
    events_df = create_dataframe(
        spark, [event(1), purchase(2, event_time=minutes_after_noon(120))], "raw_events"
    )
    assert collect_sorted_rows(
        hourly.hourly_metrics(events_df, minutes_after_noon(0), minutes_after_noon(120))
    ) == [
        (minutes_after_noon(0), 1, 1, 1, 0, 0, 7200.0),
        (minutes_after_noon(60), 0, 0, 0, 0, 0, None),
    ]


def test_approx_active_users_are_close_to_exact_counts_on_edge_cases(spark, odd_lake):
    users_by_day = defaultdict(list)
    for row in odd_tables()["raw_events"]:
        if row["user_id"] is not None and row["event_time"]:
            users_by_day[row["event_time"].date()].append(row["user_id"])
    result = collect_sorted_rows(queries.approx_active_users(spark, odd_lake))
    assert [row[:2] for row in result] == [
        (day, len(user_ids)) for day, user_ids in sorted(users_by_day.items())
    ]
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            active_users = {
                user
                for offset in range(window_days)
                for user in users_by_day.get(day - timedelta(days=offset), ())
            }
            assert is_close(estimate, len(active_users))


def test_high_cardinality_user_sketches_stay_small_and_merge_accurately(spark):
    # Three days of 40,000 users each, with 50% overlap between consecutive days.
    day = floor(col("id") / 40_000)
    events_df = spark.range(120_000).select(
        (col("id") - day * 20_000).cast("string").alias("user_id"),
        timestamp_seconds(day * 86_400).alias("event_time"),
    )
    sketches_df = sketches.build_daily_user_sketches(events_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 20_000
    *_, (_, _, daily_users, weekly_users, _) = collect_sorted_rows(
        sketches.estimate_active_users(sketches_df)
    )
    assert is_close(daily_users, 40_000) and is_close(weekly_users, 80_000)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    page_url = (
        when(bucket < 333, "/")
        .when(bucket < 338, "")
        .when(bucket < 341, "/rare")
        .otherwise(F.hex("id"))
    )
    pages_df = spark.range(200_000).select(
        page_url.alias("page_url"), lit(None).cast("string").alias("user_id")
    )
    heavy_hitters = collect_sorted_rows(
        sketches.find_heavy_hitters(pages_df, pages_df.columns),
        "item_value",
        "estimated_rows",
        "total_rows",
    )
    assert [(value, total) for value, _, total in heavy_hitters] == [
        ("", 200_000),
        ("/", 200_000),
    ]
    assert all(
        abs(row[1] - exact) <= 200 for row, exact in zip(heavy_hitters, (1_000, 66_600))
    )


def test_heavy_hitters_match_brute_force_on_edge_cases(spark, odd_lake):
    expected = []
    for column in ("ip_address", "page_url", "product_id", "user_id"):
        counts = Counter(
            row[column] for row in odd_tables()["raw_events"] if row[column] is not None
        )
        frequent_values = sorted(
            value for value, count in counts.items() if count >= 0.0045 * counts.total()
        )
        expected += [
            (column, value, counts[value], counts.total()) for value in frequent_values
        ]
    assert (
        collect_sorted_rows(queries.approx_heavy_hitters(spark, odd_lake)) == expected
    )


def test_string_column_profile_matches_brute_force_on_edge_cases(spark, odd_lake):
    events = odd_tables()["raw_events"]
    profile = collect_sorted_rows(queries.approx_event_profile(spark, odd_lake))
    assert len(profile) == 10 * len({row["created_at"].date() for row in events})
    for day, column, *exact_stats, distinct_estimate in profile:
        values = [row[column] for row in events if row["created_at"].date() == day]
        distinct_values = set(values) - {None}
        assert exact_stats == [
            len(values),
            values.count(None),
            values.count(""),
            max(map(len, distinct_values), default=None),
        ]
        assert is_close(distinct_estimate, len(distinct_values))
