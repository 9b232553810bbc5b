"""Generalised linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, exp, least, lit, log

# Approximate L2 penalty strength in pseudo-examples: it stabilises small samples and has little effect on large ones.
PRIOR_EXAMPLES = 2.0

# Round coefficients to this many decimals so that task completion order doesn't affect predictions.
_DECIMALS = 7
# Keeps predictions finite even for inputs far outside the training range.
_MAX_EXPONENT = 50.0


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression to a boolean label and return the probability column, or 0.5 if ``df`` is empty."""
    log_odds = _fit_linear_predictor(df, features, label, "binomial")
    return lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))


def fit_poisson_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    sample_weight: Column | int = 1,
) -> Column:
    """Fit a Poisson regression to a non-negative label and return the predicted mean, or 0 if ``df`` is empty."""
    log_mean = _fit_linear_predictor(df, features, label, "poisson", sample_weight)
    return lit(0.0) if log_mean is None else exp(least(log_mean, lit(_MAX_EXPONENT)))


def _fit_linear_predictor(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    sample_weight: Column | int = 1,
) -> Column | None:
    """Fit by iteratively reweighted least squares, which needs only a few passes. Null features are treated as 0."""
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    train_df = df.select(
        array_to_vector(array(*feature_cols)), label.cast("double"), lit(sample_weight)
    )
    train_df = train_df.toDF("features", "label", "importance").persist()
    try:
        row_count, min_label, max_label = train_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if row_count == 0:
            return None
        if min_label == max_label:
            return _constant_predictor(min_label, family)
        estimator = GeneralizedLinearRegression(
            family=family, regParam=PRIOR_EXAMPLES / row_count, tol=1e-4
        )
        model = estimator.setWeightCol("importance").fit(train_df)
    finally:
        train_df.unpersist()
    coefficients = (round(float(coef), _DECIMALS) for coef in model.coefficients)
    terms = (
        coef * feature for coef, feature in zip(coefficients, feature_cols, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))


def _constant_predictor(label: float, family: str) -> Column:
    """Return the linear predictor for training data with a constant label, which the solver can't fit."""
    if label == 0:
        return lit(-_MAX_EXPONENT)
    return lit(_MAX_EXPONENT) if family == "binomial" else log(lit(label))
