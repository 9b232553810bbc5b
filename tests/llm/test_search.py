"""Tests for exact top-k search against brute force."""

from operator import mul

import duckdb
import numpy as np
from pyspark.sql.functions import col

from shoptally.definitions import build_sql_definition
from shoptally.llm.queries import nearest_embeddings
from shoptally.llm.search import PivotTable, quantize, top_k_search
from tests.llm.support import create_dataframe, to_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>, count string"


def test_multi_block_search_matches_brute_force_with_ties_and_edge_cases(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (150, 4)).tolist())
    )
    valid_rows += [
        (7, valid_rows[7][1]),
        (200, [9, 9]),
        (200, [9, 9]),
        (201, []),
        (202, [0, 0, 0, 0]),
        (203, [2 * 10**9, 1]),
    ]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (300, None),
        (301, [1, None]),
        (302, [2**62, 2**62]),
    ]
    vectors_df = create_dataframe(
        spark, [(*row, "clash") for row in valid_rows + invalid_rows], VECTORS_SCHEMA
    )

    def compute_expected_top_k(query_id, query):
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:5], 1)
        ]

    result_df = top_k_search(
        vectors_df,
        vectors_df,
        k=5,
        pivots=4,
        query_block_rows=60,
        candidate_block_rows=50,
    )
    assert to_multiset(result_df) == to_multiset(
        hit
        for query in dict(valid_rows).items()
        for hit in compute_expected_top_k(*query)
    )


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = create_dataframe(spark, [(1, [1], ""), (2, [-3], "")], VECTORS_SCHEMA)
    assert to_multiset(top_k_search(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()


def test_pivot_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (20, 32))[
        rng.integers(0, 20, 4000)
    ] + rng.integers(-20, 20, (4000, 32))
    table = PivotTable(np.arange(4000), vectors, pivots=32)
    for query in vectors[:20]:
        assert (
            table.search(query, -1, 10)[1].tolist()
            == sorted(vectors @ query, reverse=True)[:10]
        )
    assert table.scored < 0.15 * 20 * 4000


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [None], None]
    embeddings_df = create_dataframe(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0]
        for row in embeddings_df.select(quantize(col("embedding"), 1024)).collect()
    ] == [[512, -1], *[None] * 4]


def test_nearest_embeddings_matches_sql_definition(spark, data_root):
    lake_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{lake_dir}/embeddings.parquet'"
        )
        expected = connection.sql(build_sql_definition("nearest_embeddings")).fetchall()
    assert to_multiset(nearest_embeddings(spark, str(lake_dir))) == to_multiset(
        expected
    )
