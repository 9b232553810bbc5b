"""Byte-pair encoding and decoding as column functions, with the results of the tokenizers library.

Ids are kept in a binary column as little-endian unsigned 32-bit integers, the layout that training
code reads. Built-in functions can count, cut, join and hash them there. Nothing is shuffled.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length

from shoptally.llm.batches import (
    decode_utf8,
    to_binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from shoptally.llm.bpe_merges import MergeTable, tokens_to_bytes
from shoptally.llm.pre_tokenizer import ADDED_TOKEN_MARKER, PreTokenizer

ID_TYPE = np.dtype("<u4")


class BytePairCodec:
    """A byte-level BPE tokenizer, with or without a mark for word ends. It adds no tokens of its own to a text."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain BPE models are supported.")
        decoder = (definition["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The {decoder} decoder is not supported.")
        self._pre_tokenizer = PreTokenizer(definition)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

        added = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._added_words = pa.array(
            [ADDED_TOKEN_MARKER + content for content in added.values()], pa.binary()
        )
        self._added_ids = np.array(list(added), np.int32)

        # Without a decoder, a text is its tokens as the vocabulary spells them, with spaces between.
        self._separator = b"" if decoder else b" "
        spelled = (
            tokens_to_bytes(model["vocab"])
            if decoder
            else map(str.encode, model["vocab"])
        )
        spellings = dict(zip(model["vocab"].values(), spelled)) | added
        self._spellings = pa.array(
            map(spellings.get, range(max(spellings) + 2)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a ``tokenizer.json``. Only the submitting machine needs the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column) -> Column:
        """The ids of a whole text of any length. Null is empty, and bytes that are not UTF-8 are read as U+FFFD."""

        @arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return map_slices(self.encode_array, texts)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The text of some ids, special tokens included. Null is empty, and unknown ids are passed over."""

        @arrow_udf("string")
        def decode_ids(packed: pa.Array) -> pa.Array:
            return map_slices(self.decode_array, packed)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """A text's ``ids`` and the text ``decoded`` from them, in one pass; this shows what a tokenizer loses."""

        def both(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_array(ids)], ["ids", "decoded"]
            )

        @arrow_udf("struct<ids: binary, decoded: string>")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            return map_slices(both, texts)

        return encode_and_decode(text)

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """``encode`` for one batch. Each distinct word in it is merged once."""
        chunks = self._pre_tokenizer.chunks(texts)
        lists = self._pre_tokenizer.words(chunks.vocabulary)
        words = lists.values.dictionary_encode()
        ids, offsets = self.merges.encode(*flatten_bytes(words.dictionary))
        starts = offsets[:-1].copy()
        lengths = np.diff(offsets)

        added = (
            pc.index_in(words.dictionary, self._added_words).fill_null(-1).to_numpy()
        )
        starts[added >= 0], lengths[added >= 0] = len(ids) + added[added >= 0], 1
        ids = np.concatenate([ids, self._added_ids]).astype(ID_TYPE)

        for codes, bounds in (
            (words.indices.to_numpy(), lists.offsets.to_numpy()),
            (chunks.codes, chunks.offsets),
        ):
            counts = lengths[codes]
            ids = ids[concat_ranges(starts[codes], counts)]
            offsets = lengths_to_offsets(counts)[bounds]
            starts, lengths = offsets[:-1], np.diff(offsets)
        return to_binary_array(ids, offsets)

    def decode_array(self, packed: pa.Array) -> pa.Array:
        """``decode`` for one batch."""
        data, offsets = flatten_bytes(packed)
        tokens = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        offsets = offsets // ID_TYPE.itemsize
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
            pa.scalar(self._separator),
        )
        return decode_utf8(joined)


def token_count(ids: Column) -> Column:
    """The number of ids in a packed column."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")
