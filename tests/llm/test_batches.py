"""Tests for the array helpers shared by tasks."""

from itertools import pairwise

import pyarrow as pa
import pytest

from shoptally.llm.batches import split_words_in_slices, split_words
from tests.llm.support import generate_text


@pytest.mark.parametrize("limit", [1, 100, 10**6])
@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None],
        [" ", generate_text(0, 50), None, "", "a\tb a ", generate_text(0, 500), "b"],
    ],
)
def test_words_and_codes_are_independent_of_slice_size(texts, limit):
    text_array = pa.array(texts, pa.string())
    words = split_words_in_slices(text_array, limit=limit)
    actual = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert actual == [(text or "").encode().split() for text in texts]
    assert words.vocabulary == split_words(text_array).vocabulary
