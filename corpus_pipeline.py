"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data lake directory. See the underlying
operators for how nulls, duplicate rows and empty text are handled. Every stage except the last preserves its
input columns, including any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shoptally.llm.near_duplicates import drop_near_duplicates
from shoptally.llm.packing import split_into_chunks, pack_chunks
from shoptally.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    default_codec,
    read_corpus_table,
)
from shoptally.llm.repeats import remove_repeats
from shoptally.llm.sketches import SimilarityConfig
from shoptally.llm.toxicity import drop_toxic
from shoptally.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table and per-language thresholds."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars`` for non-null text."""
    deduped = remove_repeats(docs, length=200)
    return (
        deduped.withColumn("n_chars", coalesce(length("text"), "n_chars"))
        if "n_chars" in deduped.columns
        else deduped
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_chunks(
        split_into_chunks(docs, default_codec(), END_ID, SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("minhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
