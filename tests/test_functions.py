"""Tests for column expression helpers."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

from pyspark.sql.functions import col, lit

from shoptally.config import utc
from shoptally.functions import numbers, text, times
from shoptally.functions.measures import event_position, purchase_revenue
from tests.rows import create_dataframe, purchase
from tests.support import collect_sorted_rows


def evaluate_expressions(spark, data_type, cases, *expressions):
    """Evaluate the expressions with each key of ``cases`` as column ``x`` and return a dict of input to result."""
    results = collect_sorted_rows(
        create_dataframe(spark, [(value,) for value in cases], f"x {data_type}").select(
            "x", *expressions
        )
    )
    return {
        value: result[0] if len(result) == 1 else tuple(result)
        for value, *result in results
    }


def test_title_case_name_capitalizes_after_spaces_and_hyphens(spark):
    cases = {
        " aNNa-lena ": "Anna-Lena",
        "JOSÉ  maría": "José  María",
        "o'NEIL\t": "O'neil\t",
        "": "",
        None: None,
    }
    assert (
        evaluate_expressions(spark, "string", cases, text.title_case_name("x")) == cases
    )


def test_full_match_rejects_trailing_newline(spark):
    cases = {"ab": True, "c": True, "ab\n": False, "abc": False, None: None}
    assert (
        evaluate_expressions(spark, "string", cases, text.is_full_match("x", "ab|c"))
        == cases
    )


def test_unmapped_codes_fall_back_to_default(spark):
    cases = {"cc": "card", "CC": "other", None: "other"}
    assert (
        evaluate_expressions(
            spark, "string", cases, text.map_codes(col("x"), {"cc": "card"}, "other")
        )
        == cases
    )


def test_surrogate_key_is_md5_of_concatenated_values(spark):
    cases = {7: md5(b"7-7").hexdigest(), None: md5(b"-").hexdigest()}
    assert (
        evaluate_expressions(spark, "bigint", cases, text.surrogate_key("x", "x"))
        == cases
    )


def test_band_lower_bound_is_inclusive(spark):
    cases = {9: "low", 10: "middle", 100: "high", None: "low"}
    assert (
        evaluate_expressions(
            spark,
            "int",
            cases,
            numbers.band(col("x"), [(100, "high"), (10, "middle")], "low"),
        )
        == cases
    )


def test_division_handles_zero_and_null_denominators(spark):
    cases = {4: (0.25, 0.25), 0: (None, 0.0), -4: (-0.25, 0.0), None: (None, 0.0)}
    ratios = numbers.safe_divide(lit(1), col("x")), numbers.divide_or_zero(
        lit(1), col("x")
    )
    assert evaluate_expressions(spark, "int", cases, *ratios) == cases


def test_sum_money_is_exact_and_defaults_to_zero(spark):
    rows = [
        ("huge", "9999999999999998.99"),
        ("huge", "0.01"),
        ("none", None),
        ("small", "0.1"),
        ("small", "-0.3"),
    ]
    amounts_df = create_dataframe(spark, rows, "name string, x decimal(18,2)")
    assert collect_sorted_rows(
        amounts_df.groupBy("name").agg(numbers.sum_money("x"))
    ) == [
        ("huge", Decimal("9999999999999999.00")),
        ("none", 0),
        ("small", Decimal("-0.20")),
    ]
    assert collect_sorted_rows(
        amounts_df.limit(0).agg(numbers.sum_money("x"), numbers.exact_mean("x"))
    ) == [(0, None)]


def test_purchase_revenue_is_null_on_overflow(spark):
    overflow_values = {"price": 99_999_999.99, "quantity": 2**31 - 1}
    rows = [
        purchase(1, **overflow_values),
        purchase(2),
        purchase(3, session_id="s2", **overflow_values),
        purchase(4, session_id="s3"),
    ]
    totals_df = (
        create_dataframe(spark, rows, "raw_events")
        .groupBy("session_id")
        .agg(purchase_revenue())
    )
    assert collect_sorted_rows(totals_df) == [("s1", None), ("s2", None), ("s3", 20)]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    cases = {
        utc(2024, 6, 1, 23, 59, 59): (date(2024, 6, 1), 23, 6, utc(2024, 6, 1, 23, 45)),
        utc(2024, 6, 2): (date(2024, 6, 2), 0, 0, utc(2024, 6, 2)),
        utc(1970, 1, 1)
        - timedelta(microseconds=1): (
            date(1969, 12, 31),
            23,
            3,
            utc(1969, 12, 31, 23, 45),
        ),
    }
    day = times.utc_date("x")
    quarter_hour = times.floor_time("x", timedelta(minutes=15))
    assert (
        evaluate_expressions(
            spark,
            "timestamp",
            cases,
            day,
            times.hour_of_day("x"),
            times.day_of_week(day),
            quarter_hour,
        )
        == cases
    )


def test_event_position_orders_by_event_time_then_ingest_id(spark):
    timestamps = [
        utc(1900, 1, 1),
        utc(2024, 6, 1),
        utc(2024, 6, 1) + timedelta(microseconds=1),
        utc(9999, 1, 1),
    ]
    rows = [
        (event_time, ingest_id)
        for event_time in timestamps
        for ingest_id in (-(2**63), 0, 2**63 - 1)
    ]
    events_df = create_dataframe(spark, rows, "event_time timestamp, ingest_id bigint")
    positions = [
        position
        for *_, position in collect_sorted_rows(events_df.select("*", event_position()))
    ]
    assert positions == sorted(set(positions))
