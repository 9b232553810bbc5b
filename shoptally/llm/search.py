"""Exact top-k inner product search using pivot tables.

Each candidate block is indexed by its distances to a set of pivots. By the triangle inequality,
``max |d(q, p) - d(x, p)|`` over the pivots is a lower bound on ``d(q, x)``, which gives an upper bound
on the score. Candidates are scored in descending order of that bound until no remaining one can enter
the top k (Micó, Oncina and Vidal, 1994). Pruning works well on clustered vectors but saves little
on uniformly distributed ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    desc,
    floor,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from shoptally.llm.frames import explode_range, is_finite
from shoptally.operators.frames import top_per_group, filter_not_null
from shoptally.session import get_shuffle_partitions
from shoptally.sources.scratch import materialize

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
MAX_SQUARED_LENGTH = 9.2e18

_ROUNDING_MARGIN = 1e-9
_HIT_SCHEMA = "query_id long, vec_id long, score long"
_TILE_KEYS = "query_block", "candidate_block"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize components as ``floor(scale * x)``; return null for a null vector or any null or non-finite component."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    query_block_rows: int = 8192,
    candidate_block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must have ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with
    the same id as the query are excluded, and ties are broken by ascending id. Each task holds one block
    of queries and one of candidates, so neither input has to fit in memory.

    Rows with a null id, vector or component are dropped, as are vectors that reach ``MAX_SQUARED_LENGTH``.
    Shorter vectors are zero-padded. Duplicate candidates count as separate hits, while queries with the
    same id share one ranking. If either input is empty, the result is empty.
    """
    distinct_queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    distinct_candidates = materialize(
        _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count(),
        "candidates",
    )
    num_query_blocks = max(1, math.ceil(distinct_queries.count() / query_block_rows))
    num_candidate_blocks = max(
        1, math.ceil(distinct_candidates.count() / candidate_block_rows)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        block_id = pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
        replicated = df.withColumn(block_col, block_id).withColumn(
            other_block_col, explode_range(num_other_blocks)
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    hits = (
        group_by_tile(
            distinct_queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                distinct_candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k, pivots
            ),
            _HIT_SCHEMA,
        )
    )
    ranked = top_per_group(
        hits, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """Index of integer vectors and their distances to pivots selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        points = vectors.astype(np.float64)
        self._squares = np.square(points).sum(axis=1)
        pivot_points = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(pivots, len(points))):
            pivot_points.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - pivot_points[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivot_points)
        self._distances = np.array(distances)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` indices and scores, highest first. ``scored`` counts the inner products computed."""
        upper_bounds = self._score_bounds(query.astype(np.float64))
        pending = np.argsort(-upper_bounds)
        pending = pending[self.ids[pending] != query_id]
        top_indices = scores = np.empty(0, np.int64)
        batch_size, threshold = 4 * k, -np.inf
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            products = self.vectors[batch] @ query
            meets_threshold = products >= threshold
            top_indices = np.append(top_indices, batch[meets_threshold])
            scores = np.append(scores, products[meets_threshold])
            order = np.lexsort((self.ids[top_indices], -scores))[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            if len(top_indices) == k:
                threshold = scores[-1]
            self.scored += len(batch)
            batch_size *= 2
        return top_indices, scores

    def _score_bounds(self, query: np.ndarray) -> np.ndarray:
        query_distances = np.linalg.norm(self._pivots - query, axis=1)
        distance_lower_bounds = np.abs(self._distances - query_distances[:, None]).max(
            axis=0
        )
        return (
            (self._squares + query @ query) * (1 + _ROUNDING_MARGIN)
            - np.square(distance_lower_bounds)
        ) / 2


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_length = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return filter_not_null(typed, "vec_id").filter(squared_length < MAX_SQUARED_LENGTH)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (queries, candidates)
        )
        pivot_table = PivotTable(
            candidates["vec_id"].to_numpy(),
            _pad_vectors(candidates["vector"], dim),
            pivots,
        )
        copy_counts = np.minimum(candidates["count"].to_numpy(), k)
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _pad_vectors(queries["vector"], dim)
        ):
            top_indices, scores = pivot_table.search(query, query_id, k)
            hits = np.stack(
                [
                    np.full(len(top_indices), query_id),
                    pivot_table.ids[top_indices],
                    scores,
                ]
            )
            results.append(np.repeat(hits, copy_counts[top_indices], axis=1)[:, :k])
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _pad_vectors(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
