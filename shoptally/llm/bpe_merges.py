"""Vectorised BPE merging over batches of words, pre-split at boundaries that no merge can cross.

A merge combines two tokens into another vocabulary token. If two bytes are never adjacent in any
token, no merge can span them. The fragments on either side can therefore be encoded
independently, and their ids concatenated, without changing the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptally.llm.batches import flatten_bytes, lengths_to_offsets

# Fragments up to this length are batched into matrices; longer ones are merged individually using a heap.
_MATRIX_BYTES = 48
_REMOVED = -1

# In a byte-level vocabulary, printable non-space bytes map to themselves and the rest to characters from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_ALPHABET = [
    (
        chr(256 + _NON_PRINTABLE_BYTES.index(byte))
        if byte in _NON_PRINTABLE_BYTES
        else chr(byte)
    )
    for byte in range(256)
]
_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def tokens_to_bytes(tokens: Iterable[str]) -> list[bytes]:
    """Convert tokens from the byte-level alphabet to raw bytes."""
    return [token.translate(_TO_BYTE).encode("latin-1") for token in tokens]


class MergeTable:
    """The vocabulary and ranked merges of a byte-level model. If set, ``end_of_word_suffix`` marks a word's last token."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._inner = np.array([vocabulary[char] for char in BYTE_ALPHABET], np.int32)
        self._final = np.array(
            [vocabulary[char + end_of_word_suffix] for char in BYTE_ALPHABET], np.int32
        )
        # Ranks index _pairs and _results in reverse merge order, so higher ranks merge first; -1 means no merge.
        pair_to_id = {}
        for left, right in reversed(merges):
            pair_to_id.setdefault(
                vocabulary[left] << 32 | vocabulary[right], vocabulary[left + right]
            )
        self._pairs = pd.Index(list(pair_to_id), dtype="int64")
        self._results = np.array(list(pair_to_id.values()), np.int32)

        data, offsets = flatten_bytes(
            pa.array(
                tokens_to_bytes(
                    token.removesuffix(end_of_word_suffix) for token in vocabulary
                )
            )
        )
        continuation_idx = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        self._joinable = np.zeros((256, 256), dtype=bool)
        self._joinable[data[continuation_idx - 1], data[continuation_idx]] = True

    def fragment_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return fragment start offsets: word starts and boundaries that no merge can cross."""
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary[:-1])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning the concatenated token ids and their per-word offsets."""
        symbols = self._inner[data]
        last_byte_idx = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_byte_idx] = self._final[data[last_byte_idx]]
        starts = self.fragment_starts(data, offsets)
        lengths = np.diff(starts, append=len(data))

        merged = np.full(len(data), _REMOVED, np.int32)
        is_short = lengths <= _MATRIX_BYTES
        self._merge_short(symbols, starts[is_short], lengths[is_short], merged)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged[start : start + length] = self._merge_long(
                symbols[start : start + length]
            )
        is_token = merged != _REMOVED
        return merged[is_token], lengths_to_offsets(is_token)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.int32).reshape(pairs.shape)
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Merge fragments in equal-length batches, longest first. Each merge moves a fragment into the next batch."""
        max_length = int(lengths.max(initial=0))
        positions = starts[:0]
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_positions = starts[lengths == width]
            new_tokens = symbols[new_positions[:, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, -1)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            positions, tokens, ranks = map(
                np.concatenate,
                ([positions, new_positions], [tokens, new_tokens], [ranks, new_ranks]),
            )

            best_idx = ranks.argmax(axis=1)
            best_rank = ranks[np.arange(len(best_idx)), best_idx]
            can_merge = best_rank >= 0
            merged[positions[~can_merge, None] + np.arange(width)] = tokens[~can_merge]
            if width == 1:
                return
            keep_mask = can_merge[:, None] & (np.arange(width) != best_idx[:, None] + 1)
            positions = positions[can_merge]
            best_idx = best_idx[can_merge]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]

            merge_idx = np.arange(len(best_idx)) * (width - 1) + best_idx
            tokens[merge_idx], ranks[merge_idx] = (
                self._results[best_rank[can_merge]],
                -1,
            )
            stale_idx = np.concatenate(
                [merge_idx[best_idx > 0] - 1, merge_idx[best_idx < width - 2]]
            )
            ranks[stale_idx] = self._ranks(tokens[stale_idx], tokens[stale_idx + 1])
            tokens = tokens.reshape(-1, width - 1)
            ranks = ranks.reshape(-1, width - 1)

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        tokens, end = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), -1]
        heap = [(-rank, pos) for pos, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            priority, pos = heapq.heappop(heap)
            if ranks[pos] != -priority:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._results[-priority]), _REMOVED
            ranks[pos] = ranks[right] = -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else -1
                    )
                    if ranks[left] >= 0:
                        heapq.heappush(heap, (-ranks[left], left))
        return tokens
