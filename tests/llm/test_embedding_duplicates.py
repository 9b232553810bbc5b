"""Tests for near-duplicate embedding detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from shoptally.llm.embedding_duplicates import mark_embedding_duplicates
from shoptally.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    create_dataframe,
    least_id,
    to_multiset,
    write_table,
)


@pytest.mark.parametrize(
    ("width", "block_width", "threshold"), [(64, 8, 0.98), (7, 2, 0.97)]
)
def test_matches_brute_force_with_many_cells_and_skewed_clusters(
    spark, width, block_width, threshold
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(120, width))[
        np.append(rng.integers(0, 120, 400), np.zeros(200, int))
    ]
    vectors = (
        (centroids + rng.normal(0, 0.14, centroids.shape))
        * rng.uniform(0.1, 9, (600, 1))
    ).astype(np.float32)
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        np.add.outer(range(600), range(600)) % 2 == 0
    )
    component_ids = [
        least_id(rows, component)
        for component in find_connected_components(600, lambda a, b: adjacency[a, b])
    ]
    assert 600 < adjacency.sum() and len(set(component_ids)) > 100

    marked_df = mark_embedding_duplicates(
        create_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        threshold,
        "label",
        block_width,
        cell_rows=16,
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert to_multiset(
        marked_df.select("vec_id", "n_links", "component_id", "kept")
    ) == to_multiset(expected)


def test_near_duplicate_embeddings_handles_edge_cases(spark, tmp_path):
    duplicate_rows = [
        (3, [1, 0], 1),
        (3, [1, 0], 1),
        (2, [3e38, 3e36], 1),
        (None, [1e-40, 0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    unmatched_rows = [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [(4, [1, 0], 2), (5, [1, 0], None), (6, [1, 0], None)]
    unmatched_rows += [(7, [1, 0, 0], 1), (8, [-1, 0], 1), (None, [0, 1], 1)]
    schema = f"{EMBEDDINGS_SCHEMA}, n_links string, scope string"
    lake_dir = write_table(
        tmp_path,
        "embeddings",
        [(*row, "clash", "clash") for row in duplicate_rows + unmatched_rows],
        schema,
    )
    expected = [(row[0], 3, 2, row[0] == 2) for row in duplicate_rows] + [
        (row[0], 0, row[0], True) for row in unmatched_rows
    ]
    assert to_multiset(near_duplicate_embeddings(spark, lake_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_embedding_duplicates(
        create_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
