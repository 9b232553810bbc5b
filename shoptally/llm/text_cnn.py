"""A small convolutional text classifier (Kim, 2014) in NumPy.

A word's embedding is the sum of the vectors for its full hash and its prefix hashes, so an unseen
inflection shares features with its stem. Filters of several widths are convolved over the full text,
followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from shoptally.llm.batches import (
    TokenizedTexts,
    decode_utf8,
    flatten_bytes,
    changes,
    hash_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    split_words_in_slices,
    split_words,
)

EMBEDDING_WIDTH = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored at the maximum width; this mask keeps the unused taps of narrower filters at zero.
_FILTER_MASK = (
    np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_WIDTH)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WINDOWS_PER_CHUNK = 1 << 15
_NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…"


@dataclass(frozen=True)
class TrainingConfig:
    """Optimiser settings. Embedding updates are damped unless the document frequency is well above ``common_texts``."""

    steps: int = 300
    batch_size: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.3
    common_texts: int = 100
    seed: int = 0


@dataclass
class TextCnn:
    """Model weights. Row ``i`` of ``embeddings`` maps to ``hashes[i]``; unknown hashes use the final, all-zero row."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation. Nulls are treated as empty strings."""
        tokens = split_words(texts, _NORMALIZATION_TABLE)
        vectors = self.embed(
            _lookup_embedding_rows(self.hashes, _hash_words(tokens.vocabulary))
        )
        token_ids, offsets = _pad_sequences(tokens)
        pooled = np.empty((len(texts), len(self.filters)), np.float32)
        for text_index, (start, end) in enumerate(pairwise(offsets.tolist())):
            chunk_starts = range(start, end - _MAX_FILTER_WIDTH + 1, _WINDOWS_PER_CHUNK)
            chunks = (
                token_ids[
                    chunk_start : min(
                        chunk_start + _WINDOWS_PER_CHUNK + _MAX_FILTER_WIDTH - 1, end
                    )
                ]
                for chunk_start in chunk_starts
            )
            pooled[text_index] = np.max(
                [
                    self.convolve(vectors.take(chunk, axis=0)).max(axis=1)
                    for chunk in chunks
                ],
                axis=0,
            )
        return _sigmoid(
            np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.bias
        )

    def embed(self, embedding_rows: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing its embeddings across hash types."""
        return sum(self.embeddings.take(rows, axis=0) for rows in embedding_rows)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply every filter to each window of consecutive word vectors."""
        num_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        return (
            self.filters
            @ np.hstack(
                [vectors[tap : tap + num_windows] for tap in range(_MAX_FILTER_WIDTH)]
            ).T
        )


def train(
    texts: pa.Array, labels: np.ndarray, positive_rate: float, config: TrainingConfig
) -> TextCnn:
    """Train a model by backpropagation on class-balanced batches.

    The output bias is then adjusted to the class prior ``positive_rate``. If either class has no
    examples, the model predicts that prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    tokens = split_words_in_slices(texts, _NORMALIZATION_TABLE)
    word_hashes = _hash_words(tokens.vocabulary)
    pa.default_memory_pool().release_unused()
    model, embedding_scales = _initialize_model(
        tokens, word_hashes, labels, config, rng
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        trainer = _Trainer(
            model,
            embedding_scales,
            _lookup_embedding_rows(model.hashes, word_hashes),
            tokens,
            config,
        )
        pa.default_memory_pool().release_unused()
        for step in range(config.steps):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, config.batch_size // 2)
                    for indices in class_indices
                ]
            )
            trainer.step(batch_indices, labels[batch_indices], 1 - step / config.steps)
    else:
        model.weights[:] = model.bias[:] = 0
    prior = np.clip(positive_rate, 1e-6, 1 - 1e-6)
    model.bias += np.log(prior / (1 - prior))
    return model


class _Trainer:
    """Applies Adam to the dense weights and sparse SGD to the embeddings selected by max pooling."""

    def __init__(
        self,
        model: TextCnn,
        embedding_scales: np.ndarray,
        embedding_rows: np.ndarray,
        tokens: TokenizedTexts,
        config: TrainingConfig,
    ) -> None:
        self.model = model
        self.trust = embedding_scales
        self.rows = embedding_rows
        self.settings = config
        self.codes, self.offsets = _pad_sequences(tokens)
        self.dense = [model.filters, model.filter_biases, model.weights, model.bias]
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.dense
        ]

    def step(
        self, batch_indices: np.ndarray, labels: np.ndarray, lr_scale: float
    ) -> None:
        lengths = self.offsets[batch_indices + 1] - self.offsets[batch_indices]
        token_ids = self.codes[concat_ranges(self.offsets[batch_indices], lengths)]
        dense_grads, active_rows, word_grads = compute_gradients(
            self.model,
            self.rows.take(token_ids, axis=1),
            lengths_to_offsets(lengths),
            labels,
        )
        for param, grad, (first_moment, second_moment) in zip(
            self.dense, dense_grads, self.moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (np.square(grad) - second_moment)
            param -= (
                lr_scale
                * self.settings.rate
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        for rows in active_rows:
            learning_rates = lr_scale * self.settings.embedding_rate * self.trust[rows]
            np.subtract.at(self.model.embeddings, rows, learning_rates * word_grads)


def compute_gradients(
    model: TextCnn, embedding_rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss. Return the dense gradients and the pooled words' embedding rows and gradients."""
    vectors = model.embed(embedding_rows)
    feature_maps = model.convolve(vectors)
    max_indices = np.array(
        [
            start + feature_maps[:, start : end - _MAX_FILTER_WIDTH + 1].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    window_indices = max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
    windows = vectors[window_indices].reshape(*max_indices.shape, -1)
    pooled = np.maximum((windows * model.filters).sum(axis=2) + model.filter_biases, 0)

    logit_grads = (
        (_sigmoid(pooled @ model.weights + model.bias) - labels) / len(labels)
    ).astype(np.float32)
    preactivation_grads = logit_grads[:, None] * model.weights * (pooled > 0)
    filter_grads = (preactivation_grads[:, :, None] * windows).sum(
        axis=0
    ) * _FILTER_MASK
    word_grads = (preactivation_grads[:, :, None] * model.filters).reshape(
        -1, EMBEDDING_WIDTH
    )
    dense_grads = [
        filter_grads,
        preactivation_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]
    return dense_grads, embedding_rows[:, window_indices.ravel()], word_grads


def _initialize_model(
    tokens: TokenizedTexts,
    word_hashes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Warm-start the model so that it can be trained on few labels.

    Embedding channel 0 holds each hash's noisy-OR probability, and one filter per width reads that channel.
    Only hashes with a document frequency of at least 2 get an embedding. Each has a scale factor from 0 to 1,
    applied to its random initialisation and its updates, to prevent overfitting on rare words.
    """
    hashes = np.sort(word_hashes, axis=None)
    hashes = hashes[changes(hashes)]
    hash_ids = np.stack(
        [np.searchsorted(hashes, hash_row).astype(np.int32) for hash_row in word_hashes]
    )
    doc_freqs = np.zeros(len(hashes))
    positive_docs = []
    for (start, end), label in zip(pairwise(tokens.offsets), labels):
        doc_hash_ids = np.sort(hash_ids[:, tokens.codes[start:end]], axis=None)
        doc_freqs[doc_hash_ids] += 1
        if label:
            positive_docs.append(doc_hash_ids[changes(doc_hash_ids)])
    in_vocab = doc_freqs >= 2
    hash_probs = _fit_noisy_or(positive_docs, doc_freqs, in_vocab)

    embedding_scales = np.append(
        np.square(doc_freqs / (doc_freqs + config.common_texts))[in_vocab], 0
    )[:, None]
    embeddings = rng.normal(0, 0.1, (len(embedding_scales), EMBEDDING_WIDTH))
    embeddings *= embedding_scales
    embeddings[:-1, 0] = hash_probs[in_vocab]
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    weights = rng.normal(0, 0.1, len(_FILTER_MASK))
    filters[::FILTERS_PER_WIDTH, ::EMBEDDING_WIDTH] = weights[::FILTERS_PER_WIDTH] = 1
    parameters = (
        embeddings,
        filters * _FILTER_MASK,
        np.zeros(len(_FILTER_MASK)),
        weights,
        np.array([-1.5]),
    )
    return TextCnn(
        hashes[in_vocab], *(param.astype(np.float32) for param in parameters)
    ), embedding_scales.astype(np.float32)


def _fit_noisy_or(
    positive_docs: list[np.ndarray],
    doc_freqs: np.ndarray,
    is_active: np.ndarray,
    num_iterations: int = 40,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximisation, returning each hash's probability of causing a positive label.

    Unlike a count ratio, this discounts a rare word that merely co-occurs with a predictive one. To save memory,
    hashes that start or become inactive are pruned from ``positive_docs`` in place.
    """
    hash_probs = np.full(len(doc_freqs), 1e-3)
    for _ in range(num_iterations):
        log_negative_probs = np.log1p(-hash_probs)
        inverse_prob_sums = np.zeros(len(hash_probs))
        for doc_index, hash_ids in enumerate(positive_docs):
            positive_docs[doc_index] = hash_ids = hash_ids[is_active[hash_ids]]
            inverse_prob_sums[hash_ids] -= 1 / math.expm1(
                log_negative_probs[hash_ids].sum() - 1e-3
            )
        hash_probs *= inverse_prob_sums / (doc_freqs + 2)
        is_active = hash_probs > 1e-7
    return hash_probs


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of full-word hashes, followed by one row of prefix hashes per stem length."""
    data, offsets = flatten_bytes(
        pc.utf8_lower(pc.utf8_trim(decode_utf8(vocabulary), _UNICODE_PUNCTUATION))
    )
    lengths = np.diff(offsets)
    prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets[:-1]] * (
        np.arange(8) < lengths[:, None]
    )
    stem_hashes = [
        splitmix64(prefixes.view("<u8").ravel() << 64 - 8 * stem_length)
        + np.uint64(stem_length)
        for stem_length in STEM_BYTE_LENGTHS
    ]
    return np.stack([hash_bytes(data, offsets[:-1], lengths), *stem_hashes])


def _lookup_embedding_rows(
    vocab_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Look up the embedding row of each hash, appending a column for the padding token (ID -1)."""
    rows = (
        pc.index_in(word_hashes.ravel(), pa.array(vocab_hashes))
        .fill_null(-1)
        .to_numpy()
        .reshape(word_hashes.shape)
    )
    return np.pad(rows, ((0, 0), (0, 1)), constant_values=-1)


def _pad_sequences(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and offsets with each text padded on both sides, so every token reaches every filter tap."""
    boundaries = np.concatenate([tokens.offsets[:-1], tokens.offsets[1:]])
    return np.insert(
        tokens.codes, boundaries.repeat(_MAX_FILTER_WIDTH - 1), -1
    ), lengths_to_offsets(np.diff(tokens.offsets) + 2 * (_MAX_FILTER_WIDTH - 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))
