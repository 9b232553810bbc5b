"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each document as the k smallest values of one hash function over its shingles, and deduplicate
   identical shingle sets.
2. Build an inverted index on the sketch values, with prefix filtering: similar sketches share many values,
   so a sketch can be omitted from the posting lists of its most frequent values without missing a match.
3. Sketches that share a posting list and may overlap enough are candidates. Connected candidates form a group.
4. Within each candidate group, estimate a pair's Jaccard similarity from the sketch of its union, then
   verify the pairs that pass against the shingles of their full texts.

No step materializes all pairs of a group, and no posting list or group has to fit in one task; see ``linking``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from shoptally.llm.batches import map_slices
from shoptally.llm.frames import join_results, document_key, unique_column_name
from shoptally.llm.linking import link_within_groups
from shoptally.llm.sketches import SKETCH_TYPE, SimilarityConfig
from shoptally.operators.frames import top_per_group
from shoptally.operators.skew import prefilter_by_bitmap, split_by_bitmap
from shoptally.sources.scratch import Materializer, materialize, workspace

DEFAULT_SIMILARITY = SimilarityConfig()

# Bucket sizes for pairwise comparison of sketches and full texts, respectively.
_POSTING_BUCKET_SIZE = 256
_TEXT_BUCKET_SIZE = 64


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicate documents and add ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is true
    if that is the row's own ID.

    Texts may have any length; those that are null or have no words are never linked. Each row is compared
    by its own text even if IDs are duplicated, and identical rows get identical results. A row with a null
    ID is still compared, but it has a null ``component_id`` and is kept only if every ID in its component
    is null. Empty input returns an empty DataFrame.
    """
    clusters = _cluster_documents(docs, similarity).select(
        *document_key(), "n_shingles", "component_id"
    )
    return join_results(docs, clusters, document_key()).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum ID from each cluster of similar documents; see ``mark_near_duplicates``.

    Exactly one row per cluster is kept, even if IDs are null or duplicated. Rows without words are always kept.
    """
    keys = document_key()
    count_col = unique_column_name(docs, "rows")
    rank_col = unique_column_name(docs, "place")
    representatives = _cluster_documents(docs, similarity).filter("leads")
    num_copies = when(col("n_shingles") > 0, col("rows")).otherwise(1)
    counted_df = join_results(
        docs, representatives.select(*keys, num_copies.alias(count_col)), keys
    )
    unique_df = counted_df.filter(col(count_col) == 1).drop(count_col)
    if representatives.filter(num_copies > 1).isEmpty():
        return unique_df
    deduplicated_df = top_per_group(
        counted_df.filter(col(count_col) > 1),
        list(keys.values()),
        [col(count_col)],
        1,
        rank_col,
    )
    return unique_df.union(deduplicated_df.drop(count_col, rank_col))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the row count (``rows``), ``n_shingles`` and ``component_id`` of each distinct document.

    ``leads`` marks the representative document of each component.
    """
    keys = document_key()
    keyed_df = docs.select(
        *(expr.alias(name) for name, expr in keys.items()),
        "doc_id",
        col("text").cast("binary"),
    )

    @arrow_udf(SKETCH_TYPE)
    def sketch(texts: pa.Array) -> pa.Array:
        return map_slices(similarity.sketch, texts)

    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = keyed_df.select(
            *keys, "doc_id", sketch("text").alias("sketch")
        ).select(*keys, "doc_id", "sketch.*")
        sketches = store(sketches.withColumn("row", monotonically_increasing_id()))
        nodes = sketches.filter(col("n_shingles") > 0).withColumnRenamed("row", "node")
        shingle_sets = store(
            nodes.groupBy("digest").agg(
                F.min("node").alias("node"), count("*").alias("copies")
            )
        )

        postings = store(
            _build_postings(_deduplicate_sketches(nodes, shingle_sets), store)
        )
        candidates = link_within_groups(
            postings, similarity.overlap_test, _POSTING_BUCKET_SIZE, store
        )
        texts = _with_texts(
            _group_candidates(candidates, store), nodes, keyed_df.drop("doc_id"), store
        )
        links = link_within_groups(
            texts, similarity.full_test, _TEXT_BUCKET_SIZE, store
        )

        components = shingle_sets.join(links, "node", "left").select(
            "digest", coalesce("component", "node").alias("set")
        )
        members = sketches.join(store(components), "digest", "left").groupBy(
            *keys, "n_shingles"
        )
        members = members.agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("rows"),
            F.min(coalesce("set", "row")).alias("component"),
        )
        return materialize(_with_representatives(store(members), store), "classes")


def _deduplicate_sketches(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Keep one representative node per shingle set, shuffling only the sketches that may be duplicates."""
    possible_duplicates, unique_nodes = split_by_bitmap(
        nodes, shingle_sets.filter(col("copies") > 1), "digest"
    )
    return unique_nodes.unionByName(
        possible_duplicates.join(shingle_sets, "node", "left_semi")
    )


def _build_postings(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Build the inverted index postings, using each sketch value as a ``group``.

    Prefix filtering is safe because two sketches that share ``needed`` values must share one that is not
    among the ``needed - 1`` most frequent values of either.
    """
    nodes = store(nodes.select("node", "values", "n_shingles", "parities", "needed"))
    entries = nodes.select("node", explode("values").alias("group"))
    shared_values = store(
        entries.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("size"), "group")
    )
    ranked_entries = entries.join(shared_values, "group").withColumn(
        "commonness", frequency_rank
    )
    postings = ranked_entries.join(nodes.drop("values"), "node")
    return postings.filter(col("commonness") >= col("needed")).drop("commonness")


def _group_candidates(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Convert each component of the candidate graph to a group, including its minimum node."""
    members = candidates.select(col("component").alias("group"), "node")
    group_sizes = store(members.groupBy("group").agg((count("*") + 1).alias("size")))
    return members.join(group_sizes, "group").unionByName(
        group_sizes.withColumn("node", col("group"))
    )


def _with_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Join group members to their sketches and texts.

    Most documents have no candidate match, so prefiltering avoids shuffling them.
    """
    keys = list(document_key())
    member_sketches = members.join(prefilter_by_bitmap(nodes, members, "node"), "node")
    member_sketches = store(
        member_sketches.select(
            "group", "node", "size", "n_shingles", "values", "needed", *keys
        )
    )
    joined_df = member_sketches.join(
        prefilter_by_bitmap(texts, member_sketches, "doc_number"), keys
    )
    return store(joined_df.dropDuplicates(["node"]).drop(*keys))


def _with_representatives(members: DataFrame, store: Materializer) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives = store(
        members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    joined_df = members.join(representatives, "component")
    return joined_df.withColumns(
        {"component_id": col("leader.doc_id"), "leads": sort_key == col("leader")}
    )
