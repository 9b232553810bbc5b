"""Tests for byte-pair encoding and decoding against the tokenizers library."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shoptally.llm.batches import flatten_bytes, map_slices
from shoptally.llm.bpe import ID_TYPE, BytePairCodec
from shoptally.llm.queries import TOKENIZER_FILE, default_codec, token_digests
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, to_multiset, write_table

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "  It's THEY'RE 'S ''s don't!'ll 1234 ½² ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "İSTANBUL ΟΔΥΣΣΕΥΣ Straße é ́x Привет 漢字 😀👍🏽",
    "no break em\x85next\x1cfile\x00nul​zero﻿",
    "a" * 3001,
    "".join(random.Random(0).choices("aeinrst", k=4000)),
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(tokenizer_dir, data_root, name):
    codec = BytePairCodec.from_file(tokenizer_dir / name)
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    texts = EDGE_CASE_TEXTS + [
        f"A{chr(code)}{chr(code)}b {chr(code)}.1{chr(code)}" for code in range(0x2100)
    ]
    texts += pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    packed_ids = map_slices(codec.encode_array, pa.array(texts), limit=100_000)
    assert [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in packed_ids.to_pylist()
    ] == expected
    assert codec.decode_array(packed_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_splits_words_at_unmergeable_byte_pairs(tokenizer_dir):
    merges = default_codec(tokenizer_dir).merges
    assert merges.fragment_starts(
        *flatten_bytes(pa.array([b"the\x01end", b"then"]))
    ).tolist() == [0, 3, 4, 7]


def test_handles_invalid_utf8_and_unknown_token_ids(tokenizer_dir):
    codec = default_codec(tokenizer_dir)
    assert codec.encode_array(pa.array([b"a\xffb"])) == codec.encode_array(
        pa.array(["a�b"])
    )
    packed_ids = pa.array([np.array([0, 10**6, 1], ID_TYPE).tobytes(), None])
    assert codec.decode_array(packed_ids).to_pylist() == ['! "', ""]


def test_token_digests_handles_edge_cases(spark, tmp_path, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, "same id"),
        (0, "same id"),
        (None, None),
        (99, generate_text(1, 50_000)),
    ]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            sha256(np.array(ids, ID_TYPE)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    for name, rows in {"odd": docs, "empty": []}.items():
        rows_with_conflicting_column = [(*row, "clash") for row in rows]
        lake_dir = write_table(
            tmp_path / name,
            "documents",
            rows_with_conflicting_column,
            f"{DOCUMENTS_SCHEMA}, ids string",
        )
        assert to_multiset(token_digests(spark, lake_dir)) == to_multiset(
            build_expected_row(*row) for row in rows
        )
