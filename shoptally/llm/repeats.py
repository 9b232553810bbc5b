"""Find and remove exact duplicate substrings in a corpus using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. It is repeated if an identical window exists, and
identical windows are adjacent in the suffix array. The array is built in buckets, partitioned so that
identical windows always share a bucket:

1. A window's *key* is its minimizer: the minimum hash of its substrings of a given anchor length.
   Consecutive windows usually share a key, so they are shuffled together as one *chunk* (or *piece*).
2. A chunk whose key occurs only once cannot contain a repeated window. Counting keys alone prunes
   most of a corpus before any chunk's text is extracted.
3. The remaining chunks are deduplicated with a count and grouped by key. A skewed key, one that still
   has too much text, is split again with a longer anchor. The longest anchor is the whole window,
   which leaves one chunk per key.
4. Each bucket sorts its suffixes with the difference-cover algorithm and compares adjacent windows.

Hashes only determine a window's bucket; duplicates are detected by comparing bytes. Every step emits
the *unique* windows, because only those map back to a single source location.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from shoptally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    changes,
    column,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from shoptally.llm.frames import (
    join_results,
    document_key,
    unique_column_name,
    let,
    map_groups,
)
from shoptally.llm.minimizers import find_minimizer_runs
from shoptally.llm.suffix_array import build_suffix_array
from shoptally.operators.frames import union_all, with_expensive_column
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import Materializer, materialize, workspace

_DOCUMENT_KEYS = ["doc_number", "text_hash"]
_RANGE_SCHEMA = "doc_number long, text_hash long, start int, end int"
_KEYED_RANGE_SCHEMA = f"{_RANGE_SCHEMA}, key long, recurs boolean"
_CHUNK_SCHEMA = f"{_KEYED_RANGE_SCHEMA}, copies long, data binary"

_INITIAL_ANCHOR_LENGTH = 32
# Batch sizes small enough for the working arrays to fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_SORT_BYTES = 1 << 16


def repeated_spans(
    docs: DataFrame,
    length: int = 200,
    bucket_bytes: int = 1 << 17,
    output: str = "repeated_spans",
) -> DataFrame:
    """Add column ``output`` with the maximal UTF-8 byte spans (``start``, ``end``) covered by repeated windows.

    ``docs`` must have ``doc_id`` and ``text``. Every occurrence is marked, including overlapping ones and
    repeats within a document; spans never cross documents. Texts may have any length, and those that are
    null or shorter than ``length`` have no spans. Each row counts as a separate document regardless of its
    id, so duplicate rows are repeats of each other. Empty input produces empty output. ``bucket_bytes``
    limits the amount of text per key and does not affect the result.
    """
    keys = document_key()
    texts = docs.select(*keys.values(), col("text").cast("binary")).toDF(*keys, "data")
    texts = texts.filter(F.length("data") >= length).withColumns(
        {"start": lit(0), "copies": lit(1).cast("long")}
    )
    with workspace(docs.sparkSession, "repeats") as store:
        first_anchor, *longer_anchors = _get_anchor_lengths(length)
        pruned_by_doc = store(
            _merge_adjacent_ranges(_find_unique_key_ranges(texts, length, first_anchor))
        )
        candidates = _with_gaps(
            texts.join(pruned_by_doc, _DOCUMENT_KEYS, "left"), length
        ).filter(F.size("firsts") > 0)
        pieces = store(_deduplicate_chunks(candidates, length, first_anchor))
        buckets = _split_skewed_keys(
            pieces, length, longer_anchors, bucket_bytes, store
        )
        unique_ranges = map_groups(
            buckets,
            ["key"],
            partial(_find_unique_windows, length=length),
            _RANGE_SCHEMA,
        )
        pruned_ranges = pruned_by_doc.select(
            *_DOCUMENT_KEYS, inline(arrays_zip("starts", "ends")).alias("start", "end")
        )
        merged_ranges = _merge_adjacent_ranges(unique_ranges.unionByName(pruned_ranges))
        merged_ranges = materialize(
            merged_ranges.select(
                *_DOCUMENT_KEYS, struct("starts", "ends").alias(output)
            ),
            "unique-windows",
        )
    spans = _covered_spans(col(output), octet_length("text"), length)
    return with_expensive_column(join_results(docs, merged_ranges, keys), output, spans)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated spans from each document's ``text``; see ``repeated_spans``.

    A character partly covered by a span is removed entirely. Documents left with no text are dropped,
    while documents without spans are returned unchanged, even if their text is null or empty.
    """
    spans_col = unique_column_name(docs, "spans")
    marked = repeated_spans(docs, length, output=spans_col)
    remaining_text = remove_spans(
        col("text"), col(spans_col), whole_characters=True
    ).cast("string")
    has_no_repeats = F.size(spans_col) == 0
    deduplicated = with_expensive_column(
        marked, "text", when(has_no_repeats, col("text")).otherwise(remaining_text)
    )
    return deduplicated.filter(has_no_repeats | (col("text") != "")).drop(spans_col)


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, optionally dropping characters split by a span boundary."""

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in row_spans for bound in (span["start"], span["end"])),
            len(data),
        ]
        parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.fill_null(b"").to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                strip_spans(data, row_spans) if row_spans else data
                for data, row_spans in pairs
            ],
            pa.binary(),
        )

    return strip_spans_udf(text.cast("binary"), spans)


def _get_anchor_lengths(length: int) -> list[int]:
    """Return increasing anchor lengths ending at ``length``, each leaving at most a quarter of the previous slack."""
    slack = length - min(_INITIAL_ANCHOR_LENGTH, (length + 1) // 2)
    anchors = [length - slack]
    while slack:
        slack = slack // 4 if slack > 16 else 0
        anchors.append(length - slack)
    return anchors


def _find_unique_key_ranges(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return the window ranges whose key occurs only once in the corpus."""
    keyed_ranges = _with_full_range(texts, length).mapInArrow(
        partial(_split_by_minimizer, length=length, anchor=anchor, with_data=False),
        _KEYED_RANGE_SCHEMA,
    )
    key_counts = keyed_ranges.groupBy("key").agg(
        F.sum(col("recurs").cast("int") + 1).alias("uses"), *_any_location()
    )
    return key_counts.filter(col("uses") == 1)


def _deduplicate_chunks(regions: DataFrame, length: int, anchor: int) -> DataFrame:
    projected = regions.select(
        *_DOCUMENT_KEYS, "start", "copies", "data", "firsts", "stops"
    )
    pieces = projected.mapInArrow(
        partial(_split_by_minimizer, length=length, anchor=anchor, with_data=True),
        _CHUNK_SCHEMA,
    )
    return pieces.groupBy("key", "recurs", "data").agg(
        F.sum("copies").alias("copies"), *_any_location()
    )


def _any_location() -> list[Column]:
    """Return aggregates for a single-row group's location. The values are meaningless and unused for larger groups."""
    return [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "end")]


def _split_skewed_keys(
    pieces: DataFrame,
    length: int,
    anchors: list[int],
    max_bytes: int,
    store: Materializer,
) -> DataFrame:
    non_skewed_parts = []
    for anchor in anchors:
        key_sizes = pieces.groupBy("key").agg(F.sum(F.length("data")).alias("size"))
        skewed_keys = store(key_sizes.filter(col("size") > max_bytes).select("key"))
        if skewed_keys.isEmpty():
            break
        non_skewed_parts.append(join_skewed(pieces, skewed_keys, ["key"], "left_anti"))
        skewed_rows = join_skewed(pieces, skewed_keys, ["key"], "left_semi")
        pieces = store(
            _deduplicate_chunks(_with_full_range(skewed_rows, length), length, anchor)
        )
    return union_all([*non_skewed_parts, pieces])


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges and return their sorted ``starts`` and ``ends``."""
    bounds = ranges.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list("start").alias("opens"), collect_list("end").alias("closes")
    )
    starts = array_except("opens", "closes")
    ends = array_except("closes", "opens")
    return bounds.select(
        *_DOCUMENT_KEYS,
        sort_array(starts).alias("starts"),
        sort_array(ends).alias("ends"),
    )


def _find_gaps(
    starts: Column, ends: Column, text_size: Column, length: int
) -> tuple[Column, Column]:
    """Return the starts and ends of a text's window ranges not covered by the given ranges, which may be null."""
    empty_array = array().cast("array<int>")
    gap_starts = array_prepend(coalesce(ends, empty_array), 0)
    gap_ends = array_append(
        coalesce(starts, empty_array), greatest(text_size - length + 1, lit(0))
    )
    return array_except(gap_starts, gap_ends), array_except(gap_ends, gap_starts)


def _with_gaps(texts: DataFrame, length: int) -> DataFrame:
    gap_starts, gap_ends = _find_gaps(
        col("starts"), col("ends"), F.length("data"), length
    )
    return texts.withColumns({"firsts": gap_starts, "stops": gap_ends})


def _with_full_range(texts: DataFrame, length: int) -> DataFrame:
    return texts.withColumns(
        {"firsts": array(lit(0)), "stops": array(F.length("data") - length + 1)}
    )


def _covered_spans(unique_ranges: Column, text_size: Column, length: int) -> Column:
    """Return the maximal byte spans covered by non-unique windows."""

    def merge_spans(spans: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: coalesce(
                get(spans, i - 1)["end"] < span["start"], lit(True)
            ),
        )
        last_spans = F.filter(
            spans,
            lambda span, i: coalesce(
                get(spans, i + 1)["start"] > span["end"], lit(True)
            ),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: _span_struct(first["start"], last["end"]),
        )

    gap_starts, gap_ends = _find_gaps(
        unique_ranges["starts"], unique_ranges["ends"], text_size, length
    )
    return let(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: _span_struct(start, end + length - 1),
        ),
        merge_spans,
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _split_by_minimizer(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    """Split the windows between each row's ``firsts`` and ``stops`` into chunks with one minimizer key each."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        locations = batch.select([*_DOCUMENT_KEYS, "start", "copies"])
        row_indices, segment_starts, window_counts = _get_scan_segments(batch)
        for part in slices(window_counts + length, _SCAN_WINDOWS):
            byte_starts, sizes = (
                offsets[row_indices[part]] + segment_starts[part],
                window_counts[part] + length - 1,
            )
            text = np.concatenate(
                [
                    data[byte_start : byte_start + size]
                    for byte_start, size in zip(byte_starts, sizes)
                ]
            )
            runs = find_minimizer_runs(text, lengths_to_offsets(sizes), length, anchor)
            source = locations.take(row_indices[part][runs.segment])
            start = (
                column(source, "start")
                + segment_starts[part][runs.segment]
                + runs.first
            )
            fields = _build_range_columns(source, start, runs.windows) | {
                "key": runs.key,
                "recurs": runs.recurs,
            }
            if with_data:
                lengths = runs.windows + length - 1
                content = text[
                    concat_ranges(
                        lengths_to_offsets(sizes)[runs.segment] + runs.first, lengths
                    )
                ]
                fields |= {
                    "copies": source["copies"],
                    "data": to_binary_array(content, lengths_to_offsets(lengths)),
                }
            yield pa.record_batch(fields)


def _get_scan_segments(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first window and window count of each segment to scan.

    Long ranges are split relative to their own start rather than their position in the batch, so the
    splits are deterministic across task retries.
    """
    row_indices = pc.list_parent_indices(batch["firsts"]).to_numpy()
    starts, ends = (
        batch[name].flatten().to_numpy().astype(np.int64)
        for name in ("firsts", "stops")
    )
    segment_counts = -((starts - ends) // _SCAN_WINDOWS)
    starts = (
        np.repeat(starts, segment_counts)
        + concat_ranges(0, segment_counts) * _SCAN_WINDOWS
    )
    return (
        np.repeat(row_indices, segment_counts),
        starts,
        np.minimum(np.repeat(ends, segment_counts) - starts, _SCAN_WINDOWS),
    )


def _find_unique_windows(
    pieces: pa.RecordBatch, groups: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of unique windows in a batch of complete key groups."""
    group_sizes = np.diff(groups)
    is_single_copy = column(pieces, "copies") == 1
    has_unique_key = np.repeat(group_sizes == 1, group_sizes) & ~column(
        pieces, "recurs"
    )
    yield pieces.select([*_DOCUMENT_KEYS, "start", "end"]).filter(
        has_unique_key & is_single_copy
    )

    pieces = pieces.filter(
        ~has_unique_key
        & np.repeat(np.logical_or.reduceat(is_single_copy, groups[:-1]), group_sizes)
    )
    groups = np.append(np.flatnonzero(changes(column(pieces, "key"))), len(pieces))
    for part in slices(np.diff(flatten_bytes(pieces["data"])[1][groups]), _SORT_BYTES):
        yield _sort_bucket(pieces[groups[part.start] : groups[part.stop]], length)


def _sort_bucket(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(pieces["data"])
    window_counts = np.diff(offsets) - length + 1
    is_window_start = np.zeros(len(data), dtype=bool)
    is_window_start[concat_ranges(offsets[:-1], window_counts)] = True
    suffix_order = build_suffix_array(data.astype(np.int64) + 1)
    suffix_order = suffix_order[is_window_start[suffix_order]]

    prefixes = (
        sliding_window_view(data, length)[suffix_order].view(f"S{length}").ravel()
    )
    is_first = changes(prefixes)
    unique_starts = np.sort(suffix_order[is_first & np.append(is_first[1:], True)])
    row_indices = np.searchsorted(offsets, unique_starts, side="right") - 1
    is_unique = column(pieces, "copies")[row_indices] == 1
    unique_starts = unique_starts[is_unique]
    row_indices = row_indices[is_unique]

    run_starts = np.flatnonzero(
        changes(unique_starts - np.arange(len(unique_starts)), row_indices)
    )
    source = pieces.select([*_DOCUMENT_KEYS, "start"]).take(row_indices[run_starts])
    start = (
        column(source, "start")
        + unique_starts[run_starts]
        - offsets[row_indices[run_starts]]
    )
    return pa.record_batch(
        _build_range_columns(
            source, start, np.diff(run_starts, append=len(unique_starts))
        )
    )


def _build_range_columns(
    source: pa.RecordBatch, start: np.ndarray, window_counts: np.ndarray
) -> dict:
    bounds = {
        "start": start.astype(np.int32),
        "end": (start + window_counts).astype(np.int32),
    }
    return {name: source[name] for name in _DOCUMENT_KEYS} | bounds
