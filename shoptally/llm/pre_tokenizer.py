"""Pre-tokenize text into words for byte-pair encoding, as configured by a ``tokenizer.json``."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptally.llm.batches import TokenizedTexts, decode_utf8, split_words
from shoptally.llm.bpe_merges import tokens_to_bytes

# This byte never occurs in valid UTF-8, so it can safely mark a word as an added token.
ADDED_TOKEN_MARKER = b"\xff"

# Normalizer and pre-tokenizer settings of tokenizers that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Cyrillic and common punctuation: precomposed, no whitespace, and identical in all Unicode versions in use.
_STABLE_RANGES = ((0x21, 0x7E), (0xA1, 0x24F), (0x400, 0x45F), (0x2010, 0x2027))


class PreTokenizer:
    """Applies the added tokens, normalizer and pre-tokenizer of a tokenizer definition.

    Normalization and pre-tokenization are delegated to the tokenizers library because the results depend
    on its Unicode tables. If the tokenizer drops whitespace, each distinct whitespace-delimited chunk is
    processed once, and chunks containing only stable characters take a regex fast path.
    """

    def __init__(self, definition: dict) -> None:
        added_tokens = definition["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their neighbours are not supported."
            )
        normalizer = definition["normalizer"] or {}
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if normalizer and any(token["normalized"] for token in added_tokens):
            raise ValueError(
                "Added tokens that are matched after normalizing are not supported."
            )
        if (
            pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
            != "ByteLevel"
        ):
            raise ValueError("Only byte-level tokenizers are supported.")

        contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = (
            re.compile(f"({'|'.join(map(re.escape, contents))})") if contents else None
        )
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._settings = json.dumps(definition | empty_vocab_overrides)
        self._drops_space = (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(contents))
        )
        stable_chars = "".join(
            chr(code) for low, high in _STABLE_RANGES for code in range(low, high + 1)
        )
        self._unusual = "|".join(
            [f"[^{re.escape(stable_chars)}]", *map(re.escape, contents)]
        )
        self._find_words = re.compile(
            re.sub(
                r"\\p\{(.)\}",
                lambda m: _chars_in_category(stable_chars, m[1]),
                _WORD_PATTERN,
            )
        ).findall

    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into chunks that can be tokenized independently."""
        if self._drops_space:
            return split_words(texts)
        return TokenizedTexts(
            texts.cast(pa.binary()).fill_null(b""),
            np.arange(len(texts)),
            np.arange(len(texts) + 1),
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Return the words of each chunk as bytes."""
        tokenizer = Tokenizer.from_str(self._settings)
        texts = decode_utf8(chunks)
        fallback_mask = pc.match_substring_regex(
            texts, self._unusual if self._drops_space else ""
        )
        pairs = zip(
            *(
                values.to_numpy(zero_copy_only=False).tolist()
                for values in (texts, fallback_mask)
            )
        )
        find_words = self._find_words
        word_lists = (
            (
                self._by_library(text, tokenizer)
                if use_fallback
                else find_words(text.lower())
            )
            for text, use_fallback in pairs
        )
        return pa.array(word_lists, pa.list_(pa.binary()), size=len(texts))

    def _by_library(self, text: str, tokenizer: Tokenizer) -> list[bytes]:
        words = []
        for index, part in enumerate(
            self._added.split(text) if self._added else [text]
        ):
            if index % 2:
                words.append(ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    part
                    if tokenizer.normalizer is None
                    else tokenizer.normalizer.normalize_str(part)
                )
                words += tokens_to_bytes(
                    word
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words


def _chars_in_category(characters: str, category: str) -> str:
    """Lowercase the characters and return the distinct ones in the given Unicode category."""
    return "".join(
        sorted(
            char
            for char in set(characters.lower())
            if unicodedata.category(char).startswith(category)
        )
    )
