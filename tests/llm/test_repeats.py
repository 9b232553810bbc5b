"""Tests for suffix array construction and repeated passage removal against brute force."""

import random
from hashlib import sha256

import numpy as np
import pytest

from shoptally.llm.queries import repeated_passages
from shoptally.llm.repeats import remove_repeats, repeated_spans
from shoptally.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    find_duplicate_spans,
    replace_random_words,
    create_dataframe,
    generate_text,
    to_multiset,
    write_table,
)


@pytest.mark.parametrize("alphabet", [[1], [1, 2], [1, 2, 3, 4], [5, 2**30, 2**31 - 1]])
def test_suffix_array_matches_naive_sort(alphabet):
    for length in range(150):
        symbols = random.Random(length).choices(alphabet, k=length)
        assert build_suffix_array(np.array(symbols)).tolist() == sorted(
            range(length), key=lambda start: symbols[start:]
        )


def test_repeated_passages_matches_brute_force_on_edge_cases(spark, tmp_path):
    passage = generate_text(0, 60)
    digits = "".join(random.Random(0).choices("0123456789", k=700))
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed - 99, 40)}"
        for seed in range(1, 6)
    ]
    texts += [
        f"a{digits[:200]}b",
        f"c{digits[:200]}d",
        f"e{digits[200:399]}f",
        f"g{digits[200:399]}h",
    ]
    texts += [
        digits[400:550],
        digits[550:],
        digits[400:],
        "z" * 200,
        "y" * 201,
        "ab" * 40_000,
    ]
    texts += ["", None, "short", "short"]
    texts += [
        generate_text(7, 300),
        replace_random_words(generate_text(7, 300), 1, 6),
        f"{generate_text(8, 50)}|{generate_text(8, 50)}",
        generate_text(9, 20_000) + passage,
    ]
    docs = [
        *enumerate(texts),
        (0, generate_text(10, 50)),
        (None, passage),
        (None, generate_text(11, 50)),
        *[(99, generate_text(12, 50))] * 2,
    ]

    def build_expected_row(doc, spans):
        data = (doc[1] or "").encode()
        remaining_bytes = bytes(
            byte
            for offset, byte in enumerate(data)
            if not any(start <= offset < end for start, end in spans)
        )
        return (
            doc[0],
            len(data),
            len(data) - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )

    result_df = repeated_passages(
        spark, write_table(tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        map(
            build_expected_row,
            docs,
            find_duplicate_spans([text for _, text in docs], 200),
        )
    )


@pytest.mark.parametrize("length", [13, 200])
def test_splitting_hot_keys_preserves_spans(spark, nothing_is_small, length):
    rng = random.Random(length)
    texts = [
        f"{generate_text(n, 30)} {replace_random_words(generate_text(0, 90), n, n % 3)} {generate_text(n + 99, 30)}"
        for n in range(1, 40)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(20)]
    texts += ["a" * size for size in range(190, 230)]
    spans_df = repeated_spans(
        create_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        length,
        bucket_bytes=3 * length,
    )
    assert [
        row.repeated_spans for row in sorted(spans_df.collect())
    ] == find_duplicate_spans(texts, length)


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    docs = [
        (1, "AéxxyyzzéB"),
        (2, "CũxxyyzzèD"),
        (3, "a copy"),
        (4, "a copy"),
        (5, None),
        (6, ""),
        (7, "clean"),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, spans string, key string, text_hash string"
    docs_df = create_dataframe(spark, [(*doc, "a", "b", "c") for doc in docs], schema)
    expected_docs = [(1, "AB"), (2, "CD"), (5, None), (6, ""), (7, "clean")]
    result_df = remove_repeats(docs_df, length=6)
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset((*doc, "a", "b", "c") for doc in expected_docs)
