"""Tests for the generic operators, using brute-force comparisons and skewed data."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when

from shoptally.config import utc
from shoptally.operators.absorption import (
    ConvergenceError,
    compute_success_probabilities,
)
from shoptally.operators.components import connected_components
from shoptally.operators.frames import hour_spine
from shoptally.operators.ordered import with_next, with_rank
from shoptally.operators.pairs import find_frequent_pairs
from shoptally.operators.quantiles import with_quantile_scores
from shoptally.operators.skew import (
    find_hot_keys,
    join_many_to_many,
    join_skewed,
    prefilter_by_bitmap,
)
from shoptally.session import scoped_settings
from tests.rows import create_dataframe
from tests.support import collect_sorted_rows, collect_sorted_values

TRANSITIONS_SCHEMA = "state int, next_state int, moved bigint, successes bigint"


def create_skewed_dataframe(spark, num_rows):
    """Create a DataFrame in which half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 25 != 0, col("id"))
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_regular_join(spark, nothing_is_small, how):
    df = create_skewed_dataframe(spark, 400)
    lookup_df = create_dataframe(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")],
        "key int, label string",
    )
    assert collect_sorted_rows(
        join_skewed(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_hot_keys_on_both_sides_matches_regular_join(
    spark, nothing_is_small, how
):
    left_df = create_skewed_dataframe(spark, 100)
    keys = [0, 3, 999, None] * 20 + list(range(5, 50))
    right_df = create_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key bigint, number int"
    )
    assert collect_sorted_rows(
        join_many_to_many(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = set(
        collect_sorted_values(
            prefilter_by_bitmap(
                spark.range(100_000), spark.range(0, 100_000, 50), "id"
            ),
            "id",
        )
    )
    assert candidate_ids >= set(range(0, 100_000, 50)) and len(candidate_ids) < 2020


@pytest.mark.parametrize(
    "gathered", [False, True], ids=["from all partitions", "from one partition"]
)
def test_skewed_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small, gathered
):
    df = (
        create_skewed_dataframe(spark, 8000).repartition(16, "key")
        if gathered
        else create_skewed_dataframe(spark, 8000)
    )
    lookup_df = df.groupBy("key").count()
    with scoped_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_skewed(df, lookup_df, ["key"]).select(
            spark_partition_id().alias("task"), "count"
        )
        rows_per_task = Counter(task for task, _ in joined_df.collect())
    assert max(rows_per_task.values()) < 0.2 * 8000


def test_uniform_distribution_has_no_hot_keys(spark, nothing_is_small):
    assert find_hot_keys(spark.range(1000), ["id"]) == {}


def test_skewed_join_rejects_join_types_that_would_duplicate_rows(spark):
    with pytest.raises(ValueError, match="full"):
        join_skewed(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_matches_row_number_across_partitions(spark, nothing_is_small, keys):
    df = create_skewed_dataframe(spark, 300).dropna()
    order_by = [(col("id") % 7).desc(), col("id")]
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        with_rank(df, keys, order_by, "rank")
    ) == collect_sorted_rows(expected_df)


def test_finds_next_non_null_value_across_hot_key_partitions(spark, nothing_is_small):
    rng = Random(1)
    rows = [
        (
            rng.choice([0, rng.randrange(99)]),
            position,
            position if rng.random() < 0.03 else None,
        )
        for position in range(900)
    ]
    expected = [
        (
            key,
            position,
            value,
            next(
                (v for k, p, v in rows if k == key and p > position and v is not None),
                None,
            ),
        )
        for key, position, value in sorted(rows)
    ]
    df = create_dataframe(spark, rows, "key int, place int, value int")
    assert (
        collect_sorted_rows(with_next(df, ["key"], ["place"], "value", "next"))
        == expected
    )


@pytest.mark.parametrize(
    ("block_size", "probed"),
    [(256, 16), (4, 3)],
    ids=["small baskets", "tiled and probed"],
)
def test_frequent_pairs_match_brute_force(spark, block_size, probed):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 20, 14, 9, *[1, 2, 3] * 10]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in sorted(pair_counts.items())
        if count > 1
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_dataframe(spark, basket_items, "basket bigint, item bigint"),
        block_size,
        probed,
    )
    assert collect_sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("size", [1, 7, 300])
def test_quantile_scores_match_brute_force(spark, size):
    rng = Random(size)
    values = [
        rng.choice([5, -rng.randrange(9), 10**15 + rng.randrange(99)])
        for _ in range(size)
    ]
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // size)
        for value in sorted(values)
    ]
    df = create_dataframe(spark, [(value,) for value in values], "value bigint")
    assert (
        collect_sorted_rows(with_quantile_scores(df, {"score": col("value")}, parts=5))
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(3).sample(range(40), 40)
    star = [(199, leaf) for leaf in range(100, 150)]
    cycle = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges_df = create_dataframe(
        spark,
        [*zip(chain, chain[1:]), *star, *cycle, (500, 500), (600, None)],
        "a int, b int",
    )
    expected = [
        (node, node // 100 * 100)
        for node in [*range(1, 40), *range(101, 150), 199, 301, 302]
    ]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == expected


def test_success_probabilities_solve_the_linear_system(spark):
    rng, num_states = Random(4), 12
    transition_counts = np.array(
        [
            [rng.choice([0, 0, 1, 9]) for _ in range(num_states)]
            for _ in range(num_states)
        ]
    )
    exit_counts = np.array([rng.randrange(1, 4) for _ in range(num_states)])
    success_counts = np.array([int(state < 2) for state in range(num_states)])
    # The last two states can only transition among themselves or exit.
    transition_counts[-2:, :-2] = 0
    transitions = [
        (src, dst, int(count), 0)
        for (src, dst), count in np.ndenumerate(transition_counts)
        if count
    ]
    transitions += [
        (state, None, int(exit_counts[state]), int(success_counts[state]))
        for state in range(num_states)
    ]

    expected = np.linalg.solve(
        np.diag(transition_counts.sum(axis=1) + exit_counts) - transition_counts,
        success_counts,
    )
    actual = [
        probability
        for _, probability in collect_sorted_rows(
            compute_success_probabilities(
                create_dataframe(spark, transitions, TRANSITIONS_SCHEMA)
            )
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-4)
    assert actual[-2:] == [0, 0]


def test_success_probability_propagates_along_long_chain(spark):
    transitions_df = create_dataframe(
        spark,
        [(0, None, 2, 1), *((state, state - 1, 1, 0) for state in range(1, 11))],
        TRANSITIONS_SCHEMA,
    )
    assert collect_sorted_values(
        compute_success_probabilities(transitions_df), "probability"
    ) == pytest.approx([0.5] * 11)
    with pytest.raises(ConvergenceError):
        compute_success_probabilities(transitions_df, max_passes=1)


def test_hour_spine_excludes_end_and_requires_hour_aligned_bounds(spark):
    hours_df = hour_spine(spark, utc(2024, 1, 15, 10), utc(2024, 1, 15, 13))
    assert collect_sorted_values(hours_df, "hour") == [
        utc(2024, 1, 15, hour) for hour in (10, 11, 12)
    ]
    with pytest.raises(ValueError, match="on the hour"):
        hour_spine(spark, utc(2024, 1, 15, 10, 30), utc(2024, 1, 15, 13))
