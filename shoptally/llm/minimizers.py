"""Minimizers: content-defined keys for sliding windows of text, typically shared by adjacent windows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shoptally.llm.batches import changes, splitmix64

# Periodic text has the same key throughout, so cap the number of windows to keep each run short.
_MAX_RUN_WINDOWS = 1024

_POSITION_BITS = 24
_BYTE_HASHES = splitmix64(np.arange(256, dtype=np.uint64))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same key. ``recurs`` marks runs whose key comes from multiple positions."""

    segment: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


def find_minimizer_runs(
    text: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> MinimizerRuns:
    """Group windows of ``length`` bytes into runs, keyed by the minimum hash of their ``anchor``-byte substrings.

    The text must be under 16 MB. ``offsets`` splits it into segments that are each at least one window long.
    Windows never cross segment boundaries.
    """
    hashes = _rolling_reduce(_BYTE_HASHES[text], anchor, _combine_hashes)
    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _rolling_reduce(packed_hashes, length - anchor + 1, np.minimum)

    is_start = changes(minimizers)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    segments = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)), offsets[segments + 1] - length + 1
    )
    starts, stops, segments = (
        values[starts < stops] for values in (starts, stops, segments)
    )

    keys = hashes[minimizers[starts] & np.uint64((1 << _POSITION_BITS) - 1)].view(
        np.int64
    )
    relative_starts = starts - offsets[segments]
    first_idx = np.flatnonzero(
        changes(keys, segments, relative_starts // _MAX_RUN_WINDOWS)
    )
    last_idx = np.append(first_idx[1:], len(keys)) - 1
    return MinimizerRuns(
        segments[first_idx],
        relative_starts[first_idx],
        stops[last_idx] - starts[first_idx],
        keys[first_idx],
        last_idx > first_idx,
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the two halves of the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= _MULTIPLIER
    combined += right
    combined *= _MULTIPLIER
    return combined
