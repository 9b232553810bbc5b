"""Cluster embeddings whose cosine similarity meets a threshold, using a subspace pigeonhole join.

For unit vectors, a cosine similarity of at least ``t`` means a squared distance of at most ``2 - 2t``. The
dimensions are split into blocks, each with a proportional share of that distance budget, so a similar pair
must be within budget in at least one block. Range joins on the low-dimensional blocks therefore find every
similar pair, and the candidates are verified with the exact cosine similarity. A random rotation is applied
first so that all blocks are about equally selective.

Each range join is partitioned by a grid. A vector has one home cell per block and is replicated to the
higher-numbered cells within range. Oversized cells are split into tiles. Tasks emit link counts and
spanning edges, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from shoptally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    column,
    label_components,
)
from shoptally.llm.contraction import find_connected_components
from shoptally.llm.frames import join_results, explode_range, is_finite, map_groups
from shoptally.sources.scratch import Materializer, materialize, workspace

# Rotated unit vectors are scaled to this norm and rounded to integers. Their squared distances are then exact in
# single precision, so every task agrees on the first block that finds a pair, and only that block counts it.
_SCALE = 1024
_MAX_SPLITS_PER_AXIS = 2
_BATCH_ROWS = 1024

_CELL_KEYS = ["space", "block", "cell"]
_CELL_ASSIGNMENT_SCHEMA = "space long, node long, copies long, vector binary, rotated binary, block long, cell long, at_home boolean"


def mark_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    block_width: int = 8,
    cell_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate embeddings and add ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum ``vec_id`` in the row's connected component, and ``kept`` is true
    if that is the row's own ID.

    Two rows are linked if their ``embedding`` values have the same dimension and a double-precision cosine
    similarity of at least ``threshold``. If a ``within`` column is given, its values must also be equal and
    non-null. No link is missed; ``block_width`` and ``cell_rows`` affect only performance.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Duplicate rows are linked to each other. A row with a null ID is still compared, but it has a null
    ``component_id`` and is kept only if every ID in its component is null. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not at {threshold}.")
    vector = col("embedding")
    scope = lit(0) if within is None else col(within)
    keys = {"scope": scope, "vector": vector}
    valid_df = df.filter(
        scope.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    distinct_vectors = valid_df.groupBy(
        *(expr.alias(name) for name, expr in keys.items())
    )
    distinct_vectors = distinct_vectors.agg(
        count("*").alias("copies"), F.min(col("vec_id").cast("long")).alias("least_id")
    )
    join = _PigeonholeJoin(threshold, block_width, cell_rows)

    with workspace(df.sparkSession, "embedding-duplicates") as store:
        nodes = store(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        tiles = _assign_tiles(
            store(_assign_cells(nodes, join, store)), cell_rows, store
        )
        tile_results = map_groups(
            tiles,
            [*_CELL_KEYS, "low_lane", "high_lane"],
            join.link,
            "node long, root long, links long",
        )
        clusters = materialize(
            _resolve_components(nodes, store(tile_results), store), "classes"
        )

    marked_df = join_results(df, clusters, keys)
    marked_df = marked_df.fillna(0, ["n_links"]).withColumn(
        "component_id", coalesce("component_id", "vec_id")
    )
    return marked_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _assign_cells(
    nodes: DataFrame, join: _PigeonholeJoin, store: Materializer
) -> DataFrame:
    """Return one row per vector and assigned cell (home or replica). Comparable vectors share a ``space``."""
    nodes_with_width = nodes.withColumn("width", size("vector"))
    spaces = store(
        nodes_with_width.groupBy("scope", "width").agg(
            F.min("node").alias("space"), count("*").alias("size")
        )
    )
    vectors = nodes_with_width.join(spaces, ["scope", "width"])
    vectors = vectors.select(
        "space", "node", "copies", "width", "size", col("vector").cast("array<double>")
    )
    return vectors.mapInArrow(join.place, _CELL_ASSIGNMENT_SCHEMA)


def _assign_tiles(
    assignments: DataFrame, cell_rows: int, store: Materializer
) -> DataFrame:
    bucket_counts = assignments.groupBy(*_CELL_KEYS).agg(
        ceil(count("*") / (2 * cell_rows)).alias("lanes")
    )
    return (
        assignments.join(
            store(bucket_counts.filter(col("lanes") > 1)), _CELL_KEYS, "left"
        )
        .fillna(1, ["lanes"])
        .withColumn("lane", pmod(xxhash64("node"), "lanes"))
        .withColumn("other_lane", explode_range(col("lanes")))
        .withColumns(
            {
                "low_lane": least("lane", "other_lane"),
                "high_lane": greatest("lane", "other_lane"),
            }
        )
        .drop("lanes", "other_lane")
    )


def _resolve_components(
    nodes: DataFrame, tile_results: DataFrame, store: Materializer
) -> DataFrame:
    components = find_connected_components(tile_results.select("node", "root"), store)
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .fillna(0, ["links"])
    )
    members = members.withColumn("component", coalesce("component", "node"))
    members = members.withColumn("n_links", col("links") + col("copies") - 1)
    members = store(members.filter(col("n_links") > 0))
    component_ids = store(
        members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    return members.join(component_ids, "component").select(
        "scope", "vector", "n_links", "component_id"
    )


@dataclass(frozen=True)
class _PigeonholeJoin:
    """Executor-side logic that assigns vectors to grid cells and links similar vectors within each tile."""

    threshold: float
    block_width: int
    cell_rows: int

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for batch in batches:
            split_counts = np.ceil(
                np.log2(np.maximum(column(batch, "size") / self.cell_rows, 1))
            ).astype(int)
            grid_params = np.stack([column(batch, "width"), split_counts], axis=1)
            for width, num_splits in np.unique(grid_params, axis=0).tolist():
                if width not in rotations:
                    rotations[width] = np.linalg.qr(
                        np.random.default_rng(0).standard_normal((width, width))
                    )[0]
                group = batch.filter((grid_params == (width, num_splits)).all(axis=1))
                for start in range(0, len(group), _BATCH_ROWS):
                    yield from self._place_alike(
                        group[start : start + _BATCH_ROWS], rotations[width], num_splits
                    )

    def link(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(tile_offsets):
            tile = batch[start:end].sort_by("node")
            left, right = self._linked_pairs(tile)
            nodes = column(tile, "node")
            copies = column(tile, "copies")
            link_counts = np.zeros_like(copies)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = nodes[label_components(len(tile), left, right)]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    def _blocks(self, width: int) -> list[tuple[slice, int]]:
        """Return each block's dimension slice and squared-distance budget.

        The budget allows for rounding, which adds at most 1 to each coordinate difference.
        """
        budget = (_SCALE * math.sqrt(2 - 2 * self.threshold) + math.sqrt(width)) ** 2
        bounds = [*range(0, width, self.block_width), width]
        return [
            (slice(start, end), math.ceil(budget * (end - start) / width))
            for start, end in pairwise(bounds)
        ]

    def _place_alike(
        self, batch: pa.RecordBatch, rotation: np.ndarray, num_splits: int
    ) -> Iterator[pa.RecordBatch]:
        width = len(rotation)
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, width)
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        rotated = np.rint(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation * _SCALE
        ).astype(np.int16)
        payload = batch.select(["space", "node", "copies"])
        for name, matrix in (("vector", vectors), ("rotated", rotated)):
            payload = payload.append_column(
                name, to_binary_array(matrix.ravel(), np.arange(len(batch) + 1) * width)
            )
        for block, (axes, budget) in enumerate(self._blocks(width)):
            indices, cells, is_home = _cells_in_range(
                rotated[:, axes], budget, num_splits, _SCALE / math.sqrt(width)
            )
            assignments = payload.take(indices).append_column(
                "block", pa.array(np.full(len(cells), block))
            )
            yield assignments.append_column("cell", pa.array(cells)).append_column(
                "at_home", pa.array(is_home)
            )

    def _linked_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the tile's linked pairs, excluding pairs found by an earlier block."""
        rotated = _to_matrix(tile["rotated"], np.int16).astype(np.float32)
        *earlier_blocks, (axes, budget) = self._blocks(rotated.shape[1])[
            : tile["block"][0].as_py() + 1
        ]
        is_home = column(tile, "at_home")
        buckets = column(tile, "lane")
        candidates = np.triu(_pairs_within_distance(rotated[:, axes], budget), 1) & (
            is_home | is_home[:, None]
        )
        if tile["low_lane"][0] != tile["high_lane"][0]:
            candidates &= buckets != buckets[:, None]

        indices = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
        candidates = candidates[np.ix_(indices, indices)]
        for axes, budget in earlier_blocks:
            candidates &= ~_pairs_within_distance(rotated[indices, axes], budget)
        vectors = _to_matrix(tile["vector"], np.float64)[indices]
        norms = np.linalg.norm(vectors, axis=1)
        left, right = np.nonzero(
            candidates
            & (vectors @ vectors.T / np.outer(norms, norms) >= self.threshold)
        )
        return indices[left], indices[right]


def _cells_in_range(
    points: np.ndarray, budget: int, num_splits: int, stddev: float
) -> tuple[np.ndarray, ...]:
    """Find each point's home cell and the higher-numbered cells within the squared-distance budget.

    Returns parallel arrays of point indices, cell IDs and home-cell flags.

    The grid is bisected ``num_splits`` times, cycling through the axes, into bins that are equally likely
    for a random unit vector. Splits per axis are capped because finer bins would be narrower than a
    typical search radius.
    """
    num_points, num_axes = points.shape
    indices = np.arange(num_points)
    sq_distances = np.zeros(num_points)
    cells = home_cells = np.zeros(num_points, np.int64)
    for axis in range(min(num_splits, num_axes)):
        num_bins = 2 ** min(
            math.ceil((num_splits - axis) / num_axes), _MAX_SPLITS_PER_AXIS
        )
        bounds = [
            math.floor(NormalDist(0, stddev).inv_cdf(i / num_bins)) + 0.5
            for i in range(1, num_bins)
        ]
        values = points[indices, axis, None]
        gaps = np.maximum(
            np.maximum(
                np.array([-np.inf, *bounds]) - values,
                values - np.array([*bounds, np.inf]),
            ),
            0,
        )
        bin_sq_distances = sq_distances[:, None] + np.square(gaps)
        rows, bins = np.nonzero(bin_sq_distances <= budget)
        indices = indices[rows]
        cells = cells[rows] * num_bins + bins
        sq_distances = bin_sq_distances[rows, bins]
        home_cells = home_cells * num_bins + np.searchsorted(bounds, points[:, axis])
    mask = cells >= home_cells[indices]
    return indices[mask], cells[mask], (cells == home_cells[indices])[mask]


def _pairs_within_distance(points: np.ndarray, budget: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of points whose squared distance is at most ``budget``."""
    half_sq_norms = np.square(points).sum(axis=1) / 2
    return (
        points @ points.T.copy() - half_sq_norms
        >= (half_sq_norms - budget / 2)[:, None]
    )


def _to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)
