"""Queries that run the LLM operators on data lake corpus tables, replacing large outputs with digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from shoptally.llm.bpe import BytePairCodec, token_count
from shoptally.llm.chat import format_conversations, extract_masked_texts, parse_turns
from shoptally.llm.embedding_duplicates import mark_embedding_duplicates
from shoptally.llm.near_duplicates import mark_near_duplicates
from shoptally.llm.packing import split_into_chunks, pack_chunks
from shoptally.llm.repeats import repeated_spans, remove_spans
from shoptally.llm.search import quantize, top_k_search
from shoptally.llm.sharding import ShardSet, reshard
from shoptally.llm.sketches import SimilarityConfig
from shoptally.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from shoptally.sources.readers import table_path
from shoptally.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
SHARDS = 16

_DOCUMENT_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the default tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return BytePairCodec.from_file(Path(folder, TOKENIZER_FILE))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed from the output and the text selected by the loss mask."""
    formatted = col("formatted")
    parsed = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(formatted),
            "trained": array_join(
                extract_masked_texts(formatted, col("loss_mask")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "escaped_turns",
        "round_trip",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by inner product, quantizing vectors to 1/1024."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(col("embedding"), 1024).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard ``documents`` into 16 shards of equal byte size and return each document's shard and slot."""
    source_shards = ShardSet.of_table(
        spark, table_path(data_dir, "documents"), _DOCUMENT_SIZE_EXPR, SHARDS
    )
    target_shards = reshard(
        source_shards,
        source_shards.equal_capacities(SHARDS),
        create_scratch_folder(spark, "shards"),
    )
    return target_shards.read().select(
        "doc_id",
        expr(_DOCUMENT_SIZE_EXPR).cast("long").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the remaining bytes."""
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(col("text"), spans), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.withColumn("tokens", default_codec().round_trip(col("text"))).select(
        "doc_id",
        token_count(col("tokens.ids")).alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks = split_into_chunks(
        read_corpus_table(spark, data_dir, "documents"),
        default_codec(),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose sets of two-word shingles are at least 80% similar."""
    marked = mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses the default threshold; ``rejected`` uses the threshold for the document's language.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return classify_toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.threshold",
        "toxicity.rejected",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 and return each one's link count and cluster."""
    marked = mark_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")
