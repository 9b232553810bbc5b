"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes that a task processes at once. A longer text is never split across slices.
SLICE_BYTES = 4 << 20

_HASH_BYTES = 1 << 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first item and each item where any key differs from the previous item."""
    mask = np.ones(len(keys[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary_values = values.cast(pa.large_binary())
    if binary_values.null_count:
        binary_values = binary_values.fill_null(b"")
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a numeric array into one binary value per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode non-null binary values as UTF-8, replacing invalid bytes with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to string or binary values in slices of about ``limit`` bytes to bound memory usage."""
    return pa.concat_arrays([func(chunk) for chunk in _iter_slices(values, limit)])


def _iter_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    for part in list(
        slices(pc.binary_length(values).fill_null(0).to_numpy(), limit)
    ) or [slice(0, 0)]:
        yield values[part]
        # Arrow's memory pool retains freed memory, so release it for NumPy to use.
        pa.default_memory_pool().release_unused()


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> TokenizedTexts:
    """Split texts on ASCII whitespace, after applying the optional byte translation table."""
    data, offsets = flatten_bytes(texts)
    if translation_table is not None:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    word_lists = pc.ascii_split_whitespace(
        to_binary_array(data, offsets).view(pa.string())
    )
    encoded = word_lists.values.view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty words produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, b"").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_words_in_slices(
    texts: pa.Array, translation_table: bytes | None = None, limit: int = SLICE_BYTES
) -> TokenizedTexts:
    """Return the same result as ``split_words``, processing about ``limit`` bytes at a time to bound memory usage."""
    parts = [
        split_words(chunk, translation_table) for chunk in _iter_slices(texts, limit)
    ]
    encoded = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    vocab_offsets = lengths_to_offsets(
        np.array([len(part.vocabulary) for part in parts])
    )
    codes = np.concatenate(
        [
            encoded.indices.to_numpy()[start:][part.codes]
            for start, part in zip(vocab_offsets, parts)
        ]
    )
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        lengths_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, with its published constants, to 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    hashes = np.empty(len(starts), np.uint64)
    for part in slices(lengths, _HASH_BYTES):
        indexed_bytes = (
            concat_ranges(0, lengths[part]) << 8
            | data[concat_ranges(starts[part], lengths[part])]
        )
        hashes[part] = splitmix64(
            wrapping_sums(
                splitmix64(indexed_bytes.view(np.uint64)),
                lengths_to_offsets(lengths[part]),
            )
        )
    return hashes


def wrapping_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, modulo 2**64."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets])


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, yielding each batch with its group offsets.

    Unlike ``applyInArrow``, this lets one call handle many small groups.
    """
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = np.flatnonzero(changes(*(column(rows, key) for key in keys)))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending_group = rows[starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
