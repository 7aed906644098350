"""Vectorized word tokenization, lowercasing and hashing over Arrow string buffers."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def build_word_byte_mask(pattern: str) -> np.ndarray:
    """Return a mask of the byte values allowed in a word. ``pattern`` may exclude only ASCII."""
    return np.array([bool(re.fullmatch(pattern, chr(byte))) for byte in range(256)])


def extract_lowercase_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Extract maximal runs of bytes allowed by ``word_byte_mask``, lowercasing ASCII letters.

    Returns the flattened words and their bounds: text ``i`` covers ``bounds[i]:bounds[i + 1]``.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    is_word_byte = word_byte_mask[data]
    is_word_start = _word_start_mask(is_word_byte, offsets)
    word_bytes = _LOWERCASE_TABLE[data[is_word_byte]]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words.dictionary_encode(), np.flatnonzero(is_word_start).searchsorted(
        offsets
    )


def count_words(texts: pa.Array, word_byte_mask: np.ndarray) -> np.ndarray:
    """Count the words in each text, using the same tokenization as ``extract_lowercase_words``."""
    data, offsets = _get_bytes_and_offsets(texts)
    return np.diff(
        np.flatnonzero(_word_start_mask(word_byte_mask[data], offsets)).searchsorted(
            offsets
        )
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each non-empty word to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = _get_bytes_and_offsets(words)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        splitmix64((256 * positions + data).view(np.uint64)), offsets[:-1]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _word_start_mask(is_word_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    return is_word_byte & ~follows_word_byte[:-1]


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
