"""Connected components from a pairwise predicate evaluated within groups, without materializing the pairs.

Each task compares the pairs in a small bucket of members (the ``lane`` column) and emits only spanning edges.
A large group is hashed into buckets twice, which connects almost all of a group of near-duplicates. Then only
the members outside its largest component are compared against the whole group, in tiles (pairs of buckets).
Every pair that could change a component is compared, and the cost is linear if the large groups are mostly linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptally.llm.batches import column, label_components, concat_ranges, slices
from shoptally.llm.contraction import find_connected_components
from shoptally.llm.frames import explode_range, map_groups
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import Materializer

# Takes a batch and returns a function that checks which pairs of its row indices are linked.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_PAIR_BATCH_SIZE = 1 << 13
_LINK_SCHEMA = "node long, component long"


def link_within_groups(
    members: DataFrame, test: PairPredicate, bucket_size: int, store: Materializer
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum connected node ID. Minimum nodes themselves are omitted.

    ``members`` must have the long columns ``group`` and ``node``, ``size`` (an upper bound on the group size),
    and the columns that ``test`` reads. A node may belong to multiple groups.
    """
    num_buckets = _lanes(col("size"), bucket_size)
    replicated = members.withColumn("deal", explode_range(least(num_buckets, lit(2))))
    bucket = col("deal") * num_buckets + pmod(
        xxhash64("group", "node", "deal"), num_buckets
    )
    bucketed = replicated.withColumns(
        {"lane": bucket, "other_lane": bucket, "component": col("node")}
    ).drop("deal")
    components = find_connected_components(
        store(_find_spanning_links(bucketed, test)), store
    )

    large_groups = join_skewed(
        members.filter(col("size") > bucket_size), components, ["node"], "left", hot={}
    )
    large_groups = store(
        large_groups.withColumn("component", coalesce("component", "node"))
    )
    disconnected = store(_find_disconnected_groups(large_groups, bucket_size))
    if disconnected.isEmpty():
        return components
    merges = find_connected_components(
        store(_find_spanning_links(_assign_tiles(large_groups, disconnected), test)),
        store,
    )
    relabelled = join_skewed(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    return store(
        relabelled.select(
            "node", coalesce("merged", "component").alias("component")
        ).unionByName(merges)
    )


def _find_disconnected_groups(members: DataFrame, bucket_size: int) -> DataFrame:
    """Return groups with multiple components, with the largest (``main``) and bucket counts inside and outside it."""
    component_sizes = members.groupBy("group", "component").count().groupBy("group")
    summary = component_sizes.agg(
        max_by("component", struct("count", "component")).alias("main"),
        _lanes(F.max("count"), bucket_size).alias("inner_lanes"),
        _lanes(F.sum("count") - F.max("count"), bucket_size).alias("outer_lanes"),
    )
    return summary.filter(col("outer_lanes") > 0)


def _assign_tiles(members: DataFrame, disconnected_groups: DataFrame) -> DataFrame:
    """Pair each bucket with every bucket in its group, unless both belong to the main component."""
    is_main = col("component") == col("main")
    inner = col("inner_lanes")
    outer = col("outer_lanes")
    bucket = when(is_main, outer + pmod(xxhash64("node"), inner)).otherwise(
        pmod(xxhash64("node"), outer)
    )
    return (
        join_skewed(members, disconnected_groups, ["group"])
        .withColumn("lane", bucket)
        .withColumn(
            "other_lane", explode_range(when(is_main, outer).otherwise(outer + inner))
        )
        .drop("main", "inner_lanes", "outer_lanes")
    )


def _find_spanning_links(members: DataFrame, test: PairPredicate) -> DataFrame:
    tile_keys = {
        "low_lane": least("lane", "other_lane"),
        "high_lane": greatest("lane", "other_lane"),
    }
    tiles = members.withColumns(tile_keys).drop("size", "other_lane")
    return map_groups(
        tiles, ["group", *tile_keys], partial(_link_tiles, test=test), _LINK_SCHEMA
    )


def _link_tiles(
    rows: pa.RecordBatch, tiles: np.ndarray, test: PairPredicate
) -> Iterator[pa.RecordBatch]:
    labels, codes = np.unique(column(rows, "component"), return_inverse=True)
    buckets = column(rows, "lane")
    is_diagonal = column(rows, "low_lane") == column(rows, "high_lane")
    indices = np.arange(len(rows))
    num_pairs = np.repeat(tiles[1:], np.diff(tiles)) - indices - 1
    are_linked = test(rows)
    roots = np.arange(len(labels))
    for chunk in slices(num_pairs, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[chunk], num_pairs[chunk])
        right = concat_ranges(indices[chunk] + 1, num_pairs[chunk])
        is_candidate = (roots[codes[left]] != roots[codes[right]]) & (
            is_diagonal[left] | (buckets[left] != buckets[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if (linked := are_linked(left, right)).any():
            roots = label_components(
                len(labels), roots[codes[left[linked]]], roots[codes[right[linked]]]
            )[roots]
    is_merged = roots != np.arange(len(labels))
    yield pa.record_batch(
        {"node": labels[is_merged], "component": labels[roots[is_merged]]}
    )


def _lanes(num_members: Column, bucket_size: int) -> Column:
    return ceil(num_members / bucket_size)
