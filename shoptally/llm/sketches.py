"""Bottom-k sketches of word shingles, and the three similarity checks used for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from shoptally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    changes,
    column,
    hash_bytes,
    splitmix64,
    lengths_to_offsets,
    split_words,
)

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, values: array<long>, parities: binary, needed: long>"

_LOWER_CASE = bytes(range(256)).lower()
_PARITY_BITS_PER_VALUE = 4
_NO_VALUE = np.iinfo(np.int64).max
_CACHED_SETS = 192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if the Jaccard index of their shingle sets is at least ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all words of a shorter text. A sketch holds the ``sketch_size`` smallest hashes of a set.
    The false negative probability is at most ``miss_chance`` for a pair exactly at the threshold, and
    much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.percent <= 100 and self.sketch_size > 0
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100."
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def needed_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return, per set size, the minimum number of union sketch values a set must share with a similar set.

        The union's sketch is a random sample of the union, so a binomial tail gives a probabilistic bound.
        A small union has so few unshared elements that a tighter, deterministic bound applies.
        """
        k = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
            for hits in range(k + 1)
        )
        probabilistic_bound = max(
            1, sum(probability <= self.miss_chance for probability in cdf)
        )
        deterministic_bound = k - set_sizes * (100 - self.percent) // self.percent
        return np.minimum(
            -(-set_sizes * self.percent // 100),
            np.maximum(probabilistic_bound, deterministic_bound),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit set digest, bottom-k hashes, parities and minimum overlap.

        The parities are a bitmap in which each sketch value flips one bit.
        """
        hash_sets = self._hashed_sets(texts)
        set_sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
        sketch_lengths = np.minimum(set_sizes, self.sketch_size)
        values = np.concatenate(
            [set_sizes[:0], *(hashes[: self.sketch_size] for hashes in hash_sets)]
        )
        words_per_bitmap = math.ceil(self.sketch_size * _PARITY_BITS_PER_VALUE / 64)
        parities = np.zeros((len(hash_sets), words_per_bitmap), np.int64)
        row_indices = np.repeat(np.arange(len(hash_sets)), sketch_lengths)
        np.bitwise_xor.at(
            parities,
            (row_indices, (values >> 6) % words_per_bitmap),
            1 << (values & 63),
        )
        fields = {
            "n_shingles": pa.array(set_sizes),
            "digest": pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            "values": pa.ListArray.from_arrays(
                lengths_to_offsets(sketch_lengths).astype(np.int32), values
            ),
            "parities": to_binary_array(
                parities.ravel(), np.arange(len(hash_sets) + 1) * words_per_bitmap
            ),
            "needed": pa.array(self.needed_overlap(set_sizes)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def overlap_test(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a prefilter that bounds overlap by set size and parity: each differing bit implies an unshared value."""
        set_sizes = column(batch, "n_shingles")
        min_overlap = column(batch, "needed")
        sketch_lengths = np.minimum(set_sizes, self.sketch_size)
        parities = (
            flatten_bytes(batch["parities"])[0].view(np.uint64).reshape(len(batch), -1)
        )

        def may_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = sketch_lengths[left] + sketch_lengths[
                right
            ] - hamming_distance >= 2 * np.maximum(
                min_overlap[left], min_overlap[right]
            )
            return is_candidate & self._reaches(
                np.minimum(set_sizes[left], set_sizes[right]),
                np.maximum(set_sizes[left], set_sizes[right]),
            )

        return may_overlap

    def full_test(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate that estimates similarity from the union sketch, then verifies the exact Jaccard index."""
        min_overlap = column(batch, "needed")
        texts = batch["text"]
        sketches = np.full((len(batch), self.sketch_size), _NO_VALUE)
        is_filled = np.arange(self.sketch_size) < column(batch, "n_shingles")[:, None]
        sketches[is_filled] = batch["values"].flatten().to_numpy()
        get_shingles = lru_cache(_CACHED_SETS)(
            lambda row: self.shingles(texts[row].as_py())
        )

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = count_shared_in_union(
                sketches[left], sketches[right]
            ) >= np.maximum(min_overlap[left], min_overlap[right])
            for pair in np.flatnonzero(is_match):
                left_set = get_shingles(int(left[pair]))
                right_set = get_shingles(int(right[pair]))
                intersection_size = len(left_set & right_set)
                is_match[pair] = self._reaches(
                    intersection_size,
                    len(left_set) + len(right_set) - intersection_size,
                )
            return is_match

        return are_similar

    def _reaches(self, numerator, denominator):
        return 100 * numerator >= self.percent * denominator

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = split_words(texts, _LOWER_CASE)
        data, offsets = flatten_bytes(tokens.vocabulary)
        # ngram_hashes[n] holds the hash of the (n + 1)-gram starting at each position.
        ngram_hashes = [hash_bytes(data, offsets[:-1], np.diff(offsets))[tokens.codes]]
        for shift in range(1, self.shingle_words):
            ngram_hashes.append(
                splitmix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][shift:]
            )
        hash_sets = []
        for start, end in zip(
            tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist()
        ):
            ngram_index = max(min(self.shingle_words, end - start) - 1, 0)
            hashes = np.sort(
                ngram_hashes[ngram_index][start : end - ngram_index].view(np.int64)
            )
            hash_sets.append(hashes[changes(hashes)])
        return hash_sets


def count_shared_in_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count, per row, how many of the k smallest values in the union of two sketches appear in both."""
    merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
    is_new = merged[:, 1:] != merged[:, :-1]
    in_bottom_k = np.cumsum(is_new, axis=1, dtype=np.int32) < left.shape[1]
    return (~is_new & in_bottom_k & (merged[:, 1:] != _NO_VALUE)).sum(axis=1)
