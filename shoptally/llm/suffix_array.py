"""Vectorised DC3 suffix array construction, with difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from shoptally.llm.batches import changes

# Recursion base case: up to this length, the padded sample is no shorter than the input.
_SHORT_INPUT_LENGTH = 10


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols must be positive; values and length must be below 2**31."""
    ranks = _suffix_ranks(symbols)
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    return order


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    length = len(symbols)
    if length <= _SHORT_INPUT_LENGTH:
        return np.argsort(
            sorted(range(length), key=lambda start: symbols[start:].tolist())
        )
    # Pad so that every residue class has the same number of suffixes and its last suffix starts in the padding.
    class_size = (length + 5) // 3
    padded = np.zeros(3 * class_size + 2, np.int64)
    padded[:length] = symbols
    symbols_at = [padded[shift : shift + 3 * class_size : 3] for shift in range(5)]

    # Rank the triples at the sampled positions, and recurse on the ranks if there are ties.
    triple_ranks = _rank_triples(
        *(
            np.concatenate([symbols_at[shift], symbols_at[shift + 1]])
            for shift in (1, 2, 3)
        )
    )
    sample_ranks = (
        triple_ranks
        if triple_ranks.max() + 1 == len(triple_ranks)
        else _suffix_ranks(triple_ranks + 1)
    )
    mod1_ranks = sample_ranks[:class_size]
    mod2_ranks = sample_ranks[class_size:]
    sample_order = np.empty_like(sample_ranks)
    sample_order[sample_ranks] = np.arange(len(sample_ranks))
    mod1_order = sample_order[sample_order < class_size]
    mod2_order = sample_order[sample_order >= class_size] - class_size

    # Compare suffixes by (first symbol, next suffix's rank). Merge classes 0 and 1, then use those ranks against class 2.
    mod0_keys = symbols_at[0] << 32 | mod1_ranks
    mod0_order = np.argsort(mod0_keys)
    mod1_preceding = np.searchsorted(
        (symbols_at[1] << 32 | mod2_ranks)[mod1_order], mod0_keys[mod0_order]
    )
    mod0_merged_ranks, mod1_merged_ranks = _merge_ranks(
        mod1_preceding, mod0_order, mod1_order
    )
    mod2_next_ranks = np.append(mod0_merged_ranks[1:], 0)
    mod2_preceding = np.searchsorted(
        (symbols_at[2] << 32 | mod2_next_ranks)[mod2_order],
        (symbols_at[0] << 32 | mod1_merged_ranks)[mod0_order],
    )
    mod0_ranks, sample_ranks = _merge_ranks(
        mod1_preceding + mod2_preceding, mod0_order, sample_order
    )

    ranks = np.stack(
        [mod0_ranks, sample_ranks[:class_size], sample_ranks[class_size:]], axis=1
    ).ravel()
    return ranks[:length] - (3 * class_size - length)


def _rank_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Return the dense lexicographic rank of each triple."""
    bits = int(max(first.max(), second.max(), third.max())).bit_length()
    pairs = first << bits | second
    return _dense_ranks(
        (pairs if 3 * bits < 64 else _dense_ranks(pairs)) << bits | third
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(changes(keys[order])) - 1
    return ranks


def _merge_ranks(
    preceding_counts: np.ndarray, left_order: np.ndarray, right_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged ranks of two sorted lists, given how many right elements precede each left element."""
    left_positions = preceding_counts + np.arange(len(left_order))
    is_right = np.ones(len(left_order) + len(right_order), dtype=bool)
    is_right[left_positions] = False
    left_ranks = np.empty_like(left_order)
    right_ranks = np.empty_like(right_order)
    left_ranks[left_order], right_ranks[right_order] = left_positions, np.flatnonzero(
        is_right
    )
    return left_ranks, right_ranks
