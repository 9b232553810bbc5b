"""Absorption probabilities for the success outcome of a Markov chain built from observed transitions.

The probabilities solve ``x = success + P x`` and are computed by fixed-point iteration. Each step is one
join and one aggregation, so neither the transitions nor the probabilities have to fit on one machine.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from shoptally.operators.skew import HotKeys, find_hot_keys, join_skewed
from shoptally.sources.scratch import materialize

# Fixed-point steps per pass. Results are materialized and checked for convergence after each pass.
STEPS_PER_PASS = 4

# Relative changes below this threshold are floating-point noise caused by summation order.
_EPSILON = 1e-12


class ConvergenceError(RuntimeError):
    """Raised when the probabilities do not converge within the allowed number of passes."""


def compute_success_probabilities(
    transitions: DataFrame, tolerance: float = 1e-4, max_passes: int | None = None
) -> DataFrame:
    """Return the success ``probability`` of each ``state``, with relative error guaranteed within ``tolerance``.

    ``transitions`` has columns ``state``, ``next_state`` (null for terminal transitions), ``moved`` (the
    transition count) and ``successes`` (how many of those succeeded). States that cannot reach success get
    exactly 0. Iterates until the error bound is met, with no limit unless ``max_passes`` is set.
    """
    equations = materialize(_normalize_transitions(transitions), "equations")
    edges = equations.filter(col("next_state").isNotNull()).select(
        "state", "next_state", "share"
    )
    hot = find_hot_keys(edges, ["next_state"])

    estimates = None
    for _ in islice(count(), max_passes):
        estimates = materialize(
            _run_iteration(equations, edges, estimates, hot), "values"
        )
        remainder_factor = _estimate_remainder_factor(estimates, tolerance)
        if remainder_factor is not None:
            probability = least(col("value") + col("gain") * remainder_factor, lit(1.0))
            return estimates.select("state", probability.alias("probability"))
    raise ConvergenceError(
        f"No convergence within {max_passes * STEPS_PER_PASS} steps."
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Convert transition counts to probabilities. Self-loops are dropped because they only delay the outcome."""
    outgoing = transitions.filter(~col("next_state").eqNullSafe(col("state")))
    totals = outgoing.groupBy("state").agg(F.sum("moved").alias("total"))
    return join_skewed(outgoing, totals, ["state"]).select(
        "state",
        "next_state",
        (col("moved") / col("total")).alias("share"),
        (col("successes") / col("total")).alias("success"),
    )


def _run_iteration(
    equations: DataFrame, edges: DataFrame, previous: DataFrame | None, hot: HotKeys
) -> DataFrame:
    """Advance the estimates by one pass of ``STEPS_PER_PASS`` steps.

    ``value`` is the success probability so far and ``undecided`` is the probability of not yet being absorbed.
    ``gain`` is the increase in ``value`` during this pass, and ``earlier_gain`` the increase during the previous one.
    """
    terminal = equations.filter(col("next_state").isNull()).select(
        "state", col("success").alias("value"), lit(0.0).alias("undecided")
    )
    if previous is None:
        initial_values = {"value": lit(0.0), "undecided": lit(1.0), "gain": lit(0.0)}
        previous = equations.select("state").distinct().withColumns(initial_values)

    current = previous
    for _ in range(STEPS_PER_PASS):
        next_state_values = current.select(
            col("state").alias("next_state"), "value", "undecided"
        )
        contributions = join_skewed(
            edges, next_state_values, ["next_state"], hot=hot
        ).select(
            "state",
            *(
                (col("share") * col(name)).alias(name)
                for name in ("value", "undecided")
            ),
        )
        sums = F.sum("value").alias("value"), F.sum("undecided").alias("undecided")
        current = contributions.unionByName(terminal).groupBy("state").agg(*sums)

    previous_values = previous.select(
        "state", col("value").alias("earlier_value"), col("gain").alias("earlier_gain")
    )
    delta = col("value") - col("earlier_value")
    gain = when(delta > col("value") * _EPSILON, delta).otherwise(0.0)
    return current.join(previous_values, "state").withColumn("gain", gain)


def _estimate_remainder_factor(estimates: DataFrame, tolerance: float) -> float | None:
    """Estimate the total remaining gain as a multiple of the last gain, or return ``None`` if not within tolerance.

    If every ratio of successive gains lies between two bounds, so do all later ratios (the Collatz-Wielandt
    bounds), which puts the remainder between two geometric series. These bounds tighten long before the
    gains vanish. When they don't, the remainder is still bounded by the ``undecided`` probability.
    """
    gain = col("gain")
    previous_gain = col("earlier_gain")
    decay_ratio = when(previous_gain > 0, gain / previous_gain).when(
        gain > 0, float("inf")
    )
    bounds = (
        estimates.filter(col("value") > 0)
        .agg(
            F.min(decay_ratio).alias("fastest"),
            F.max(decay_ratio).alias("slowest"),
            F.max(gain / col("value")).alias("gain"),
            F.max(col("undecided") / col("value")).alias("undecided"),
        )
        .first()
    )
    if not bounds.gain:
        return 0.0
    if bounds.slowest < 1:
        lower, upper = (
            ratio / (1 - ratio) for ratio in (bounds.fastest, bounds.slowest)
        )
        if bounds.gain * (upper - lower) / 2 <= tolerance:
            return (lower + upper) / 2
    # A relative gain of 1 means some state's success probability first became nonzero in this pass.
    return 0.0 if bounds.gain < 1 and bounds.undecided <= tolerance else None
