"""Pack tokenized documents into as few fixed-size training sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Each sequence starts
with the longest remaining chunk, and a subset-sum over the other lengths minimizes the unused capacity.
Chunks of equal length are interchangeable, so planning needs only a length histogram, which has at most
one entry per possible length regardless of corpus size. Spark then ranks the chunks within each length
and joins them to the plan to assign their positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
)

from shoptally.llm.bpe import ID_TYPE, BytePairCodec, token_count
from shoptally.llm.frames import join_results, unique_column_name
from shoptally.operators.ordered import with_rank
from shoptally.sources.scratch import materialize, workspace


def split_into_chunks(
    docs: DataFrame, codec: BytePairCodec, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``; other columns are ignored. A null or empty text yields
    one chunk containing only ``end_id``. Each row is chunked independently, even if its id is null or duplicated.
    """
    chunk_bytes = capacity * ID_TYPE.itemsize
    end_bytes = ID_TYPE.type(end_id).tobytes()

    @arrow_udf("array<binary>")
    def split_tokens(encoded: pa.Array) -> pa.Array:
        terminated = (ids + end_bytes for ids in encoded.to_pylist())
        chunks = [
            [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]
            for ids in terminated
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = docs.select(
        "doc_id",
        posexplode_outer(split_tokens(codec.encode(col("text")))).alias(
            "piece", "token_ids"
        ),
    )
    start = col("piece").cast("long") * capacity
    length = token_count(col("token_ids"))
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a zero-based ``sequence_id`` and the ``offset`` within that sequence.

    Sequences have no gaps and hold at most ``capacity`` tokens. Chunks of equal length are assigned in input
    order, and duplicate rows each get their own position. Both columns are null if the length is null, below 1
    or above ``capacity``. Empty input produces empty output.
    """
    spark = chunks.sparkSession
    row_id_col = unique_column_name(chunks, "row")
    with workspace(spark, "packing"):
        indexed_chunks = materialize(
            chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
        )
        lengths = indexed_chunks.select(
            col(row_id_col).alias("row"), col("length").cast("long")
        )
        valid_lengths = lengths.filter(col("length").between(1, capacity))
        slots = _build_packing_slots(
            spark, dict(valid_lengths.groupBy("length").count().collect()), capacity
        )
        ranked = with_rank(valid_lengths, ["length"], [col("row")], "rank").join(
            slots, "length"
        )
        index_in_slot = col("rank") - col("first_rank")
        assignments = ranked.filter(index_in_slot.between(0, col("pieces") - 1)).select(
            "row",
            (
                col("first_sequence")
                + call_function("div", index_in_slot, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + index_in_slot % col("per_sequence") * col("length")
            ).alias("offset"),
        )
        assignments = materialize(assignments, "places")
    return join_results(indexed_chunks, assignments, {"row": col(row_id_col)}).drop(
        row_id_col
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = (
        packed_chunks.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(length combination, sequence count)`` pairs that together cover every chunk in the histogram."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        combination = find_best_fit_combination(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        combination[longest] += 1
        # The same combination remains the best fit as long as enough of its chunks are left.
        num_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_sequences * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_sequences


def find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the available lengths with the largest sum up to ``capacity``, preferring those listed first.

    Solves subset-sum with a bitset in which bit ``s`` is set if sum ``s`` is reachable. The count of each
    length is split into groups of 1, 2, 4, ... (binary splitting).
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def _build_packing_slots(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the packing plan: one row per combination and length, with the range of chunk ranks assigned to it."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for combination, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    num_sequences * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * count
            offset += count * length
        sequence_id += num_sequences
    names = [
        "length",
        "first_rank",
        "pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    table = pa.table(
        [
            pa.array([slot[field] for slot in slots], pa.int64())
            for field in range(len(names))
        ],
        names,
    )
    # Safe to broadcast: each combination at least halves some length's count, so there are at most 64 per length.
    return broadcast(spark.createDataFrame(table))
