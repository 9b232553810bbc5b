"""Score documents for toxicity with a convolutional classifier and filter them with per-language thresholds.

The classifier is trained on a bounded sample of labelled documents, with text as its only input. One in
eight labelled documents is held out. The entire holdout set, regardless of size, is used to calibrate the
per-language thresholds, because languages with few labels get less confident scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from shoptally.llm.batches import map_slices
from shoptally.llm.frames import join_results, unique_column_name
from shoptally.llm.text_cnn import TextCnn, TrainingConfig, train
from shoptally.operators.frames import top_per_group, with_expensive_column
from shoptally.sources.scratch import materialize, workspace

DEFAULT_THRESHOLD = 0.3
DEFAULT_TRAINING_CONFIG = TrainingConfig()

_FOLDS = 8
_SCORE_BINS = 100


def classify_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, output_col: str = "toxicity"
) -> DataFrame:
    """Train on ``labels_df`` (``doc_id, toxic``) and add the struct ``output_col`` (``score, threshold, rejected``).

    ``docs_df`` must have ``doc_id``, ``text`` and ``lang``. Texts are scored without truncation, and null text
    is treated as empty. Null or uncalibrated languages use the default threshold, and scores at or above the
    threshold are rejected. Every row is scored regardless of its ID. Without labels nothing is rejected, and
    empty input produces empty output.
    """
    is_holdout = pmod(xxhash64(col("doc_id").cast("long")), lit(_FOLDS)) == 0
    score = toxicity_score(
        fit_classifier(docs_df, labels_df.filter(~is_holdout)), col("text")
    )
    holdout_df = docs_df.filter(is_holdout).select(
        "doc_id", "lang", score.alias("score")
    )
    thresholds_df = materialize(
        calibrate_thresholds(holdout_df, labels_df.filter(is_holdout)), "thresholds"
    )

    joined_df = join_results(
        docs_df,
        thresholds_df.withColumnRenamed("threshold", output_col),
        {"lang": col("lang")},
    )
    score_struct = struct(
        score.alias("score"),
        coalesce(output_col, lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )
    result_struct = col(output_col).withField(
        "rejected", col(output_col)["score"] >= col(output_col)["threshold"]
    )
    return with_expensive_column(joined_df, output_col, score_struct).withColumn(
        output_col, result_struct
    )


def drop_toxic(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Drop the documents that ``classify_toxicity`` rejects, preserving the input columns."""
    toxicity_col = unique_column_name(docs_df, "toxicity")
    return (
        classify_toxicity(docs_df, labels_df, toxicity_col)
        .filter(~col(toxicity_col)["rejected"])
        .drop(toxicity_col)
    )


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    examples_per_label: int = 3000,
    max_sample_bytes: int = 24 << 20,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> TextCnn:
    """Train on a sample of full texts, capped at ``examples_per_label`` per label and ``max_sample_bytes`` in total.

    Texts larger than 1/16 of the byte limit are excluded. Labels that are not 0 or 1, or have no matching document,
    are ignored. Conflicting labels resolve to 1, and duplicate IDs resolve to the lexicographically smallest text.
    """
    matched_labels_df = (
        _clean_labels(labels_df)
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id"))
    )
    count_by_label = dict(matched_labels_df.groupBy("toxic").count().collect())
    label_counts = [count_by_label.get(label, 0) for label in (0, 1)]
    positive_rate = label_counts[1] / max(sum(label_counts), 1)
    sampled_labels_df = _sample_per_label(
        matched_labels_df, label_counts, examples_per_label
    )
    with workspace(docs_df.sparkSession, "toxicity") as checkpoint:
        # Each sample rank (the "draw" column) has at most two rows, one per label.
        examples_df = docs_df.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        examples_df = checkpoint(
            examples_df.groupBy("draw", "toxic").agg(
                F.min(coalesce("text", lit(""))).alias("text")
            )
        )
        examples_df = examples_df.filter(octet_length("text") <= max_sample_bytes // 16)
        bytes_per_rank = (
            examples_df.groupBy("draw").agg(F.sum(octet_length("text"))).collect()
        )
        ranks, byte_counts = np.array(sorted(bytes_per_rank), np.int64).reshape(-1, 2).T
        max_rank = int(ranks[np.cumsum(byte_counts) <= max_sample_bytes].max(initial=0))
        sample = (
            examples_df.filter(col("draw") <= max_rank)
            .toArrow()
            .sort_by("toxic")
            .sort_by("draw")
        )
    return train(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        positive_rate,
        config,
    )


def toxicity_score(model: TextCnn, text: Column) -> Column:
    """Return the predicted probability, from 0 to 1, that a text is toxic."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(lambda batch: pa.array(model.score(batch)), texts)

    return score(text)


def calibrate_thresholds(
    scored_df: DataFrame, labels_df: DataFrame, min_per_label: int = 10
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximises F1 for each ``lang`` with enough examples of both labels.

    Thresholds are multiples of 0.01. Ties resolve to the threshold closest to the default.
    """
    examples_df = (
        scored_df.select("doc_id", "lang", "score")
        .dropna()
        .join(_clean_labels(labels_df), "doc_id")
    )
    grouped_by_bin = examples_df.groupBy(
        "lang", floor(col("score") * _SCORE_BINS).alias("bin")
    )
    histogram_df = grouped_by_bin.agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    grouped_by_threshold = histogram_df.withColumn(
        "cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1)))
    ).groupBy("lang", "cut")
    true_positives, predicted_positives = (
        F.sum((col("bin") >= col("cut")).cast("int") * col(name))
        for name in ("toxic", "all")
    )
    metrics_df = grouped_by_threshold.agg(
        try_divide(2 * true_positives, predicted_positives + F.sum("toxic")).alias(
            "f1"
        ),
        least(F.sum("toxic"), F.sum("all") - F.sum("toxic")).alias("rarer"),
    )
    threshold = col("cut") / _SCORE_BINS
    ranking_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    eligible_df = metrics_df.filter(col("rarer") >= min_per_label)
    return eligible_df.groupBy("lang").agg(
        max_by(threshold, ranking_key).alias("threshold")
    )


def _sample_per_label(
    labels_df: DataFrame, label_counts: list[int], sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` rows per label with the smallest ``lot`` hash, ranked in column ``draw``.

    Hashes are uniform, so a prefilter with a margin of eight standard deviations limits the rows to be ranked.
    """
    fractions = lit(
        [(math.sqrt(sample_size) + 4) ** 2 / max(count, 1) for count in label_counts]
    )
    candidates_df = labels_df.filter(
        col("lot") / 2.0**64 + 0.5 <= get(fractions, "toxic")
    )
    return top_per_group(candidates_df, ["toxic"], [col("lot")], sample_size, "draw")


def _clean_labels(labels_df: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    return (
        labels_df.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
