"""Tests for the ML models: accuracy on holdout data and absence of data leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shoptally.config import utc
from shoptally.learning import anomalies, queries
from tests import scoring
from tests.odd_rows import odd_tables
from tests.rows import (
    event,
    create_dataframe,
    line,
    order,
    product,
    purchase,
    write_lake,
)
from tests.support import collect_sorted_rows, collect_sorted_values


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_churn_model_meets_auc_threshold_and_beats_base_rate(spark, data_root):
    result_pdf = to_pandas(queries.churn_prediction(spark, str(data_root / "sf0.01")))
    assert scoring.roc_auc(result_pdf.churned, result_pdf.churn_probability) >= 0.85
    assert (
        scoring.relative_brier_score(result_pdf.churned, result_pdf.churn_probability)
        <= 0.7
    )


def test_ltv_model_beats_fixed_multiplier_baseline(spark, data_root):
    result_pdf = to_pandas(queries.ltv_prediction(spark, str(data_root / "sf0.01")))
    baseline = result_pdf.past_revenue.astype(float) / 2
    assert (
        scoring.relative_mean_absolute_error(
            result_pdf.actual_revenue, result_pdf.predicted_revenue, baseline
        )
        <= 0.8
    )


def test_five_clusters_explain_most_of_the_variance(spark, data_root):
    result_pdf = to_pandas(queries.customer_clusters(spark, str(data_root / "sf0.01")))
    unexplained_variance, nearest_centroid_rate = scoring.evaluate_clusters(result_pdf)
    assert set(result_pdf.cluster_id) == set(range(5))
    assert unexplained_variance <= 0.32 and nearest_centroid_rate >= 0.98


def test_recommendations_beat_popularity_baseline(spark, data_root):
    lake_path = str(data_root / "sf0.1")
    result_pdf = to_pandas(queries.product_recommendations(spark, lake_path))
    hits, baseline_hits = scoring.count_recommendation_hits(
        result_pdf, lake_path, queries.LAST_QUARTER_START
    )
    assert hits >= 1.1 * baseline_hits
    assert (
        result_pdf.sort_values("item_rank").groupby("customer_id").score.diff().dropna()
        <= 0
    ).all()


def test_early_session_events_predict_purchase(spark, data_root):
    result_pdf = to_pandas(
        queries.session_purchase_propensity(spark, str(data_root / "sf0.1"))
    )
    assert (
        scoring.roc_auc(result_pdf.purchased, result_pdf.purchase_probability) >= 0.65
    )
    assert (
        scoring.relative_brier_score(
            result_pdf.purchased, result_pdf.purchase_probability
        )
        < 1
    )


def test_forecast_beats_mean_baseline(spark, data_root):
    lake_path = str(data_root / "sf0.1")
    result_pdf = to_pandas(queries.revenue_forecast(spark, lake_path))
    baseline = scoring.mean_daily_revenue(
        lake_path, queries.LAST_FOUR_WEEKS_START, days=28
    )
    assert len(result_pdf) == 28
    assert (
        scoring.relative_mean_absolute_error(
            result_pdf.actual_revenue, result_pdf.forecast_revenue, baseline
        )
        < 1
    )


@pytest.mark.parametrize(
    ("query", "last_seen_day", "key", "prediction"),
    [
        (
            queries.churn_prediction,
            date(2024, 4, 1),
            ["customer_id"],
            "churn_probability",
        ),
        (
            queries.ltv_prediction,
            date(2023, 12, 31),
            ["customer_id"],
            "predicted_revenue",
        ),
        (queries.revenue_forecast, date(2024, 6, 2), ["date_day"], "forecast_revenue"),
        (
            queries.product_recommendations,
            date(2024, 3, 31),
            ["customer_id", "item_rank", "product_id"],
            "score",
        ),
    ],
    ids=["churn", "revenue", "forecast", "recommendations"],
)
def test_future_orders_do_not_leak_into_predictions_on_edge_cases(
    spark, odd_lake, tmp_path, query, last_seen_day, key, prediction
):
    past_orders = [
        row
        for row in odd_tables()["raw_orders"]
        if row["order_date"] and row["order_date"] <= last_seen_day
    ]
    truncated_lake = write_lake(tmp_path, **odd_tables() | {"raw_orders": past_orders})
    with_future, without_future = (
        collect_sorted_rows(query(spark, lake_path), *key, prediction)
        for lake_path in (odd_lake, truncated_lake)
    )
    assert with_future and with_future == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-5)) for row in without_future
    ]
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in with_future)


def test_purchase_propensity_uses_only_first_three_events(spark, tmp_path):
    def make_initial_events(session_id: str, first_id: int) -> list[dict]:
        return [
            event(first_id + offset, session_id=session_id, event_time=utc(2024, 6, 26))
            for offset in range(3)
        ]

    purchase_event = purchase(9000, session_id="buyer", event_time=utc(2024, 6, 27))
    extra_events = [
        *make_initial_events("buyer", 5000),
        purchase_event,
        *make_initial_events("browser", 6000),
        *make_initial_events("brief", 7000)[:2],
    ]
    lake_path = write_lake(
        tmp_path, raw_events=odd_tables()["raw_events"] + extra_events
    )
    result_pdf = to_pandas(
        queries.session_purchase_propensity(spark, lake_path)
    ).set_index("session_id")
    assert (
        "brief" not in result_pdf.index
        and result_pdf.purchase_probability.between(0, 1).all()
    )
    assert result_pdf.purchased["buyer"] and not result_pdf.purchased["browser"]
    assert (
        result_pdf.purchase_probability["buyer"]
        == result_pdf.purchase_probability["browser"]
    )


def test_identical_customers_share_cluster_in_small_dataset(spark, tmp_path):
    orders = [
        order(1, 1),
        order(2, 2),
        order(3, 3, order_total=0),
        order(4, None),
        order(5, 4, order_status=None),
    ]
    result_df = queries.customer_clusters(
        spark, write_lake(tmp_path, raw_orders=orders)
    )
    (_, first_cluster), (_, second_cluster), (_, third_cluster) = collect_sorted_rows(
        result_df, "customer_id", "cluster_id"
    )
    assert first_cluster == second_cluster != third_cluster


def test_small_catalog_returns_fewer_recommendations(spark, tmp_path):
    catalog = [product(1), product(2, category=None), product(3), product(3)]
    orders = [order(1, order_date=date(2024, 3, 31))]
    order_items = [line(1, 1), line(1, 99)]
    lake_path = write_lake(
        tmp_path, raw_orders=orders, raw_order_items=order_items, raw_products=catalog
    )
    assert collect_sorted_values(
        queries.product_recommendations(spark, lake_path), "product_id"
    ) == [2, 3]


def test_flags_outage_and_spike_despite_daily_seasonality(spark):
    rng = Random(5)
    start = utc(2024, 6, 1)
    outage_hour = 24 * 3 + 14
    spike_hour = 24 * 9 + 2
    hourly_counts = [
        (120 if 8 <= hour % 24 < 20 else 10) + rng.randrange(-3, 4)
        for hour in range(24 * 14)
    ]
    hourly_counts[outage_hour], hourly_counts[spike_hour] = 0, 120
    rows = [
        event(
            0, event_time=start + timedelta(hours=hour), session_id=f"{hour}-{i // 4}"
        )
        for hour, count in enumerate(hourly_counts)
        for i in range(count)
    ]
    scored_df = anomalies.score_hours(
        create_dataframe(
            spark, [*rows, event(1, event_time=None, country=None)], "raw_events"
        )
    )
    flagged = collect_sorted_rows(
        scored_df.where("is_anomaly AND country = 'US'"), "hour", "traffic_score"
    )
    assert [(hour, score > 0) for hour, score in flagged] == [
        (start + timedelta(hours=outage_hour), False),
        (start + timedelta(hours=spike_hour), True),
    ]


def test_four_year_old_orders_affect_forecast(spark, tmp_path):
    def run_forecast(name: str, years: list[int]) -> list[float]:
        days = [date(year, 5, day) for year in years for day in (1, 2)]
        orders = [
            order(0, order_date=day, order_total=day.year % 7 * day.day * 20)
            for day in days
        ]
        lake_path = write_lake(tmp_path / name, raw_orders=orders)
        return collect_sorted_values(
            queries.revenue_forecast(spark, lake_path), "forecast_revenue"
        )

    assert run_forecast("old", [2020, 2024]) != pytest.approx(
        run_forecast("young", [2024])
    )
