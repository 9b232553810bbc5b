"""Tests for the CNN toxicity classifier and threshold calibration. All toxic examples are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptally.llm import text_cnn
from shoptally.llm.queries import document_toxicity
from shoptally.llm.text_cnn import TrainingConfig, compute_gradients, train
from shoptally.llm.toxicity import calibrate_thresholds, drop_toxic, classify_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_dataframe,
    generate_text,
    to_multiset,
    write_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
DOCUMENTS_WITH_LANGUAGE_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


def generate_text_with_words(seed, words):
    return f"{generate_text(seed, 15)} {words} {generate_text(seed + 9999, 15)}"


@pytest.fixture(scope="module")
def model():
    labels = np.arange(300) % 3 == 0
    texts = [
        generate_text_with_words(seed, f"Grobnak{seed}!" if label else "")
        for seed, label in enumerate(labels)
    ]
    return train(
        pa.array(texts), labels.astype(int), labels.mean(), TrainingConfig(steps=100)
    )


def test_detects_learned_stem_anywhere_in_long_text(model):
    clean_text = generate_text(1, 70_000)
    scores = model.score(
        pa.array([f"{clean_text} «GROBNAKS»", "grobnakish", clean_text, "", None])
    )
    assert (
        scores[:2].min() > 0.9
        and 0 < scores[2:].min()
        and scores[2:].max() < 0.3
        and scores[3] == scores[4]
    )


def test_wide_filters_learn_word_order():
    labels = np.arange(800) % 2
    texts = pa.array(
        generate_text_with_words(seed, "you worm" if label else "worm you")
        for seed, label in enumerate(labels)
    )
    trained_model = train(texts[:600], labels[:600], 0.5, TrainingConfig())
    assert ((trained_model.score(texts[600:]) > 0.5) == labels[600:]).mean() > 0.95


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    shapes = (
        (9, text_cnn.EMBEDDING_WIDTH),
        model.filters.shape,
        model.weights.shape,
        model.weights.shape,
        1,
    )
    small_model = text_cnn.TextCnn(
        np.arange(8), *(rng.normal(0, 0.3, shape) for shape in shapes)
    )
    embedding_indices = np.arange(8)[None]
    offsets = np.array([0, 8])
    labels = np.array([1])

    def compute_loss():
        pooled = np.maximum(
            small_model.convolve(small_model.embed(embedding_indices)).max(axis=1)
            + small_model.filter_biases,
            0,
        )
        return np.logaddexp(0, -(pooled @ small_model.weights + small_model.bias[0]))

    dense_grads, active_indices, word_grads = compute_gradients(
        small_model, embedding_indices, offsets, labels
    )
    embedding_grads = np.zeros_like(small_model.embeddings)
    np.add.at(embedding_grads, active_indices[0], word_grads)
    parameters = (
        small_model.filters[-1],
        small_model.filter_biases,
        small_model.weights,
        small_model.bias,
        small_model.embeddings[3],
    )
    for values, gradient in zip(
        parameters, [dense_grads[0][-1], *dense_grads[1:], embedding_grads[3]]
    ):
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            gradient @ perturbation, rel=1e-3
        )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "en": (0.05, 0.9),
        "de": (0.021, 0.125),
        "fr": (0.555, 0.8),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, pair[index % 2], index % 2)
        for lang, pair in scores_by_lang.items()
        for index in range(20)
    ]
    rows_with_ids = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, ("es", 0.1, 1)])
    ]
    examples_df = create_dataframe(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    assert dict(calibrate_thresholds(examples_df, examples_df).collect()) == {
        "en": 0.3,
        "de": 0.12,
        "fr": 0.56,
    }


def test_drops_toxic_documents_and_keeps_clean_edge_cases(spark):
    docs = [
        (seed, generate_text_with_words(seed, "grobnak" * (seed % 4 == 0)), "en")
        for seed in range(240)
    ]
    edge_case_docs = [
        docs[1],
        (None, generate_text(1, 9), "en"),
        (300, None, "en"),
        (301, "", None),
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    labels += [(0, 0), (None, 1), (1, None), (2, 7), (999, 1), (300, 0)]
    rows_with_conflicting_column = [
        (*doc, "clash") for doc in [*docs, *edge_case_docs, (None, "grobnak", None)]
    ]
    docs_df = create_dataframe(
        spark,
        rows_with_conflicting_column,
        f"{DOCUMENTS_WITH_LANGUAGE_SCHEMA}, toxicity string",
    )
    clean_docs = [doc for doc in docs if doc[0] % 4] + edge_case_docs
    assert to_multiset(
        drop_toxic(docs_df, create_dataframe(spark, labels, LABELS_SCHEMA))
    ) == to_multiset((*doc, "clash") for doc in clean_docs)
    assert to_multiset(
        classify_toxicity(docs_df, create_dataframe(spark, [], LABELS_SCHEMA)).select(
            "toxicity.rejected"
        )
    ) == {(False,): 245}


def test_held_out_f1_score_on_sample_data(spark, data_root):
    labels_pdf = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    held_out_pdf = (
        document_toxicity(spark, str(data_root / "sf0.1"))
        .toPandas()
        .merge(labels_pdf)
        .query("held_out")
    )
    assert (
        2
        * (held_out_pdf.predicted & held_out_pdf.toxic).sum()
        / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        > 0.88
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    docs = [
        (seed, generate_text_with_words(seed, "grobnak" * (seed % 3 == 0)), "en")
        for seed in range(90)
    ]

    def collect_predictions(name, flipped_ids):
        write_table(
            tmp_path / name,
            "labels",
            [(n, int((n % 3 == 0) != (n in flipped_ids))) for n in range(90)],
            LABELS_SCHEMA,
        )
        lake_dir = write_table(
            tmp_path / name, "documents", docs, DOCUMENTS_WITH_LANGUAGE_SCHEMA
        )
        return sorted(document_toxicity(spark, lake_dir).collect())

    baseline = collect_predictions("honest", set())
    assert (
        collect_predictions("flipped", {row.doc_id for row in baseline if row.held_out})
        == baseline
    )
