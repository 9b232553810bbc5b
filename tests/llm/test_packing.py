"""Tests for minimum-bin-slack sequence packing."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, product

import numpy as np
from tokenizers import Tokenizer

from shoptally.llm.bpe import ID_TYPE
from shoptally.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    find_best_fit_combination,
    pack_chunks,
    plan_sequences,
)
from shoptally.llm.queries import TOKENIZER_FILE, default_codec, packed_documents
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_dataframe,
    generate_text,
    to_multiset,
    write_table,
)


def get_validated_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its chunks are contiguous and fit within ``capacity``."""
    sequence_lengths = []
    for _, chunks in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_best_fit_combination_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        length_counts, capacity = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 30), 3)
        }, rng.randint(0, 70)
        candidates = product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        )
        best_fit = find_best_fit_combination(length_counts, capacity)
        assert best_fit <= Counter(length_counts)
        assert sum(best_fit.elements()) == max(
            total for total in map(sum, candidates) if total <= capacity
        )


def test_plan_beats_first_fit_decreasing_and_stays_compact_for_large_counts():
    large_count = 10**12
    plan = list(
        plan_sequences(
            {5: large_count, 4: large_count, 3: 3 * large_count, 2: large_count}, 10
        )
    )
    assert len(plan) <= 4 and sum(repeats for _, repeats in plan) == 2 * large_count
    assert all(sum(combination.elements()) == 10 for combination, _ in plan)


def test_packs_skewed_chunk_lengths_into_minimum_number_of_sequences(
    spark, nothing_is_small
):
    rng = random.Random(0)
    lengths = [7] * 1500 + [rng.randint(1, 64) for _ in range(3000)] + [128]
    schema = "length int, row string, rank string"
    chunks_df = create_dataframe(
        spark, [(length, "a", "b") for length in [*lengths, None, 0, 129]], schema
    )
    rows = pack_chunks(chunks_df, 128).collect()
    assert to_multiset((row.length, row.row, row.rank) for row in rows) == to_multiset(
        chunks_df
    )
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 129}
    assert len(
        get_validated_sequence_lengths(
            [row for row in rows if row.sequence_id is not None], 128
        )
    ) == math.ceil(sum(lengths) / 128)


def test_packed_documents_handles_edge_cases(spark, tmp_path, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    docs = [(1, "a " * 4095), (2, "a " * 4096), (3, generate_text(3, 6000))]
    docs += [(4, None), (5, ""), (None, "no id"), (6, "twice"), (6, "twice")]
    rows = packed_documents(
        spark, write_table(tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    ).collect()

    def build_expected_chunks(doc_id, text):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        chunks = np.split(ids, range(4096, len(ids), 4096))
        return [
            (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]

    assert to_multiset(row[:5] for row in rows) == to_multiset(
        chunk for doc in docs for chunk in build_expected_chunks(*doc)
    )
    sequence_lengths = get_validated_sequence_lengths(rows, 4096)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 4096)


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark, tokenizer_dir):
    docs_df = create_dataframe(
        spark,
        [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(12)],
        DOCUMENTS_SCHEMA,
    )
    packed_df = pack_chunks(
        split_into_chunks(docs_df, default_codec(tokenizer_dir), end_id=1, capacity=16),
        16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
