"""Byte-pair encoding with a priority queue of merges, and decoding by joining token strings."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from trailwatch.llm.texts import ship_package, with_text_udf_columns
from trailwatch.llm.tokenizing import TOKEN_IDS_TYPE, Encoder

Merges = dict[tuple[int, int], tuple[int, int]]

_REMOVED_SYMBOL = -1
_PIECE_CACHE_SIZE = 1 << 16
_DECODE_BATCH_SIZE = 1000
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def apply_merges(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first and leftmost first on ties.

    ``merges`` maps a pair of token IDs to its rank and merged ID. The symbols form a doubly linked
    list. The heap uses lazy deletion: entries invalidated by a merge stay in place and are skipped
    when popped.
    """
    heap = [
        (rule, index)
        for index, rule in enumerate(map(merges.get, pairwise(symbols)))
        if rule
    ]
    heapify(heap)
    # One sentinel terminates both ends of the list, as index -1 and as index len(symbols).
    symbols = [*symbols, _REMOVED_SYMBOL]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols)))
    while heap:
        rule, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not rule:
            continue
        merged = symbols[left] = rule[1]
        symbols[right] = _REMOVED_SYMBOL
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if rule := merges.get((symbols[before], merged)):
            heappush(heap, (rule, before))
        if rule := merges.get((merged, symbols[after])):
            heappush(heap, (rule, left))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class BytePairCodec(Encoder):
    """A BPE encoder and decoder using the vocabulary and merges of a ``tokenizer.json`` file.

    The ``tokenizers`` library is used only for normalisation and pre-tokenisation, so the Unicode
    tables match those used to train the vocabulary. Unsupported options raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = (config["decoder"] or {}).get("type")
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if any(t[option] for t in added_tokens)
        ]
        unsupported += {model["type"], decoder_type} - {"BPE", "ByteLevel", None}
        if unsupported:
            raise ValueError(
                f"the tokenizer needs what is not supported: {', '.join(unsupported)}"
            )

        vocab = self._ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = vocab.get(model.get("unk_token"))
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._decodes_bytes = decoder_type == "ByteLevel"
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._piece_ids = lru_cache(_PIECE_CACHE_SIZE)(self._encode_piece)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a ``tokenizer.json`` file. Executors receive its contents rather than its path."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs.

        A byte-level decoder concatenates the token bytes. With no decoder, tokens are joined with
        spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        if tokens.null_count:
            offsets = np.r_[0, np.cumsum(tokens.is_valid())][offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(token_lists, b"" if self._decodes_bytes else b" ")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            # Fall back to decoding in Python only when the IDs leave a UTF-8 character incomplete.
            return pa.array(
                [text.as_py().decode(errors="replace") for text in joined], pa.string()
            )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._encode_text(text) for text in texts], TOKEN_IDS_TYPE)

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            if self._splitter is None:
                ids += self._encode_piece(segment) if segment else ()
                continue
            for piece, _ in self._splitter.pre_tokenize_str(segment):
                ids += self._piece_ids(piece)
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        chars = [*piece[:-1], piece[-1] + self._word_end]
        symbols = [self._ids.get(char, self._unknown) for char in chars]
        return apply_merges(
            [symbol for symbol in symbols if symbol is not None], self._merges
        )

    @cached_property
    def _strings(self) -> pa.Array:
        char_to_byte = _byte_alphabet() if self._decodes_bytes else {}
        vocab = self._ids | self._added
        id_to_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = all(char in char_to_byte for char in token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(id_to_bytes, pa.binary())


def encode(
    docs_df: DataFrame, codec: BytePairCodec, *, decode_again: bool = False
) -> DataFrame:
    """Add or replace the ``ids`` column with the token IDs of the full ``text``, without a shuffle.

    ``decode_again`` also adds ``decoded``, the round-tripped text, in the same pass. Null or empty
    text produces no IDs. Special tokens in the text map to their own IDs, and none are inserted.
    Each input row, including duplicates, produces one output row with its other columns preserved,
    so an empty input produces an empty result.
    """
    schema = "ids array<int>" + ", decoded string" * decode_again
    return with_text_udf_columns(
        docs_df, partial(_encode_slice, codec, decode_again), schema
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``ids``. Null or empty arrays decode to ``''``."""
    ship_package(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield broadcast_codec.value.decode(
                    ids[start : start + _DECODE_BATCH_SIZE]
                )

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def _encode_slice(
    codec: BytePairCodec, decode_again: bool, texts: pa.Array
) -> list[pa.Array]:
    ids = codec.encode(texts)
    return [ids, codec.decode(ids)] if decode_again else [ids]


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Non-printable bytes and space start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
