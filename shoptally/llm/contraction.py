"""Connected components by iterative local graph contraction.

Each task runs union-find over bounded chunks of edges and labels each local component with a root.
A node that appears in several chunks creates edges between their roots, and only these edges are passed to
the next level, partitioned by root. Most nodes therefore drop out after one shuffle, and the remaining graph
shrinks by a constant factor per level, because each level selects roots with a different hash. A level runs
one task per chunk of edges, and the last level has a single task. Labels are then propagated back through
the levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    sort_array,
    when,
)

from shoptally.llm.batches import column, label_components, splitmix64
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import Materializer

# Maximum edges per chunk. A full chunk takes 12 MB.
LINKS_AT_ONCE = 1 << 19


def find_connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum connected node ID. Minimum nodes themselves are omitted.

    ``links`` is an edge list with two non-null long columns. Duplicate edges and self-loops are allowed.
    """
    edges = links.toDF("one", "other").withColumn("lowest", least("one", "other"))
    return store(
        _label_nodes(edges, store, level=0).filter(col("node") != col("component"))
    )


def _label_nodes(
    links: DataFrame, store: Materializer, level: int, is_single_chunk: bool = False
) -> DataFrame:
    """Label every ``node`` with its ``component``: the minimum ``lowest`` value over all edges reachable from it."""
    contract = partial(_contract_edges, level=level, chunk_size=LINKS_AT_ONCE)
    # A retried task may produce different chunks, so materialize the results before shuffling them.
    local_labels = store(
        links.mapInArrow(contract, "node long, root long, lowest long")
    )
    if is_single_chunk:
        return local_labels.select("node", col("lowest").alias("component"))

    roots = sort_array(collect_set("root"))
    # Local components with the same root must still agree on their minimum node, so that root gets a self-loop.
    others = when(F.size(roots) > 1, array_remove(roots, roots[0])).when(
        count("*") > 1, roots
    )
    nodes = (
        local_labels.groupBy("node")
        .agg(roots[0], others, F.min("lowest"))
        .toDF("node", "root", "others", "lowest")
    )
    nodes = store(nodes)

    root_edges = nodes.select(
        col("root").alias("one"), explode("others").alias("other"), "lowest"
    )
    num_chunks = math.ceil(root_edges.count() / LINKS_AT_ONCE)
    if not num_chunks:
        return nodes.select("node", col("lowest").alias("component"))
    partitioned_edges = (
        root_edges.hint("rebalance", "one")
        .coalesce(num_chunks)
        .sortWithinPartitions("one")
    )
    root_labels = _label_nodes(
        partitioned_edges, store, level + 1, num_chunks == 1
    ).withColumnRenamed("node", "root")
    labelled_nodes = join_skewed(nodes.drop("others"), root_labels, ["root"], "left")
    return labelled_nodes.select(
        "node", coalesce("component", "lowest").alias("component")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], level: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_chunks(batches, chunk_size):
        endpoints = np.concatenate([column(edges, "one"), column(edges, "other")])
        hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(level))
        _, first_indices, codes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (src, dst) = endpoints[first_indices], codes.reshape(2, -1)
        roots = label_components(len(nodes), src, dst)
        min_ids = nodes.copy()
        np.minimum.at(min_ids, roots[src], column(edges, "lowest"))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "lowest": min_ids[roots]}
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= size:
            combined = pa.concat_batches(buffer)
            yield combined[:size]
            buffer = [combined[size:]]
            num_rows = num_rows - size
    if num_rows:
        yield pa.concat_batches(buffer)
