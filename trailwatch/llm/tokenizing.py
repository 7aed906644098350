"""Encode batches of texts as token ids, caching the result for each distinct word."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trailwatch.llm.texts import WordCache, split_words

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Normalizers and initial pre-tokenizers that never look ahead into the whitespace after a word.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder(ABC):
    """Encodes texts using the contents of a ``tokenizer.json`` file, without truncation or padding.

    If the config guarantees that no token spans two words, texts are encoded word by word through
    a cache, which gives the same ids several times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._by_word = _supports_word_level_encoding(json.loads(definition))

    def __reduce__(self):
        return type(self), (self.definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words, bounds = split_words(texts)
        values, indices = self._cache.look_up(words)
        token_ids = values.take(indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(bounds), token_ids.values
        )

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        """Encode each text independently and return its token ids."""

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)


class HuggingFaceEncoder(Encoder):
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens."""

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _supports_word_level_encoding(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= first_step.items()
            for supported in _WORD_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )
