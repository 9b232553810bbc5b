"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shoptally.analytics.customers import build_rfm_profiles
from shoptally.session import run_concurrently
from shoptally.sources.scratch import materialize

# K-means converges to a local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 100
# A run has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.003


def cluster_customers(
    orders: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Assign each buyer a ``cluster_id`` using k-means on log-transformed, standardised RFM features."""
    recency = greatest(date_diff(lit(as_of), "last_purchase_date"), lit(0)).alias(
        "recency_days"
    )
    rfm_df = build_rfm_profiles(orders).select(
        "customer_id", recency, "purchase_days", "total_revenue"
    )
    profiles = materialize(rfm_df, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))

    log_features = [
        log1p(name) for name in ("recency_days", "purchase_days", "total_revenue")
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*_standardize(profiles, log_features)))
    )
    make_kmeans = partial(
        KMeans,
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    )
    models = run_concurrently(
        orders.sparkSession,
        [
            partial(make_kmeans(seed=seed).fit, features_df)
            for seed in range(NUM_INITIALIZATIONS)
        ],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
