"""Evaluation metrics for model predictions on the holdout period."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd

from shoptally.definitions import build_sql_definition
from tests.support import connect_duckdb


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def relative_brier_score(labels: pd.Series, probabilities: pd.Series) -> float:
    y_true = labels.astype(float)
    return ((y_true - probabilities) ** 2).mean() / y_true.var(ddof=0)


def relative_mean_absolute_error(
    actual: pd.Series, predicted: pd.Series, baseline
) -> float:
    y_true = actual.astype(float)
    return (y_true - predicted).abs().mean() / (y_true - baseline).abs().mean()


def evaluate_clusters(clusters: pd.DataFrame) -> tuple[float, float]:
    """Return the within-cluster fraction of variance and the fraction of customers assigned to their nearest centroid."""
    features = np.log1p(
        clusters[["recency_days", "purchase_days", "total_revenue"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters.cluster_id).mean()
    assigned_sq_dist = (
        (features.to_numpy() - centroids.loc[clusters.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    return (
        assigned_sq_dist.sum() / (features.to_numpy() ** 2).sum(),
        (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean(),
    )


def count_recommendation_hits(
    recommendations: pd.DataFrame, folder, cutoff: date
) -> tuple[int, int]:
    """Count customers with a holdout hit for the recommendations and for a top-10 popularity baseline.

    The baseline excludes products that the customer bought before ``cutoff``.
    """
    with connect_duckdb(folder) as connection:
        purchases = connection.sql(f"""
            SELECT DISTINCT customer_id, product_id, order_date < DATE '{cutoff}' AS is_history
            FROM ({build_sql_definition("stg_orders")}) JOIN raw_order_items USING (order_id)
            WHERE is_completed AND product_id IN (SELECT product_id FROM ({build_sql_definition("stg_products")}))
            """).df()
    train, holdout = (purchases[purchases.is_history == flag] for flag in (True, False))
    train_items, holdout_items, recommended_items = (
        df.groupby("customer_id").product_id.agg(set)
        for df in (train, holdout, recommendations)
    )
    assert set(recommended_items.index) == set(train_items.index)
    assert all(
        len(recommended_items[customer]) == 10
        and not recommended_items[customer] & train_items[customer]
        for customer in train_items.index
    )

    buyer_counts = Counter(train.product_id)
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train_items.index.intersection(holdout_items.index):
        best_sellers = [
            product
            for product in popularity_ranking[: len(train_items[customer]) + 10]
            if product not in train_items[customer]
        ]
        hits += bool(recommended_items[customer] & holdout_items[customer])
        baseline_hits += bool(set(best_sellers[:10]) & holdout_items[customer])
    return hits, baseline_hits


def mean_daily_revenue(folder, cutoff: date, days: int) -> float:
    with connect_duckdb(folder) as connection:
        [(total,)] = connection.sql(f"""
            SELECT sum(order_total) FROM ({build_sql_definition("stg_orders")})
            WHERE is_completed AND DATE '{cutoff}' - order_date BETWEEN 1 AND {days}
            """).fetchall()
    return float(total) / days
