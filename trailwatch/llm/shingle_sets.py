"""Convert texts to sets of word n-grams, partitioned into fragments of one global ordering.

Each n-gram, or *shingle*, is represented by a 64-bit hash and ordered by that hash. Equal hash
ranges therefore hold equal shares of any corpus, so choosing boundaries requires no statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from trailwatch.llm.tables import WORD_PATTERN
from trailwatch.llm.texts import with_text_udf_columns
from trailwatch.llm.words import (
    extract_lowercase_words,
    splitmix64,
    build_word_byte_mask,
    hash_words,
)

_IS_WORD_BYTE = build_word_byte_mask(WORD_PATTERN)


def with_segments(
    docs: DataFrame, shingle_words: int, fragments: int, wanted: int
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and ``segments``.

    A segment is the subset of shingles that falls in one fragment. Only the segments of the first
    ``wanted`` fragments are returned.
    """
    segment_fn = partial(_compute_segments, shingle_words, fragments, wanted)
    schema = "size long, digest binary, segments array<array<long>>"
    return with_text_udf_columns(docs, segment_fn, schema).drop("text")


def _compute_segments(
    shingle_words: int, fragments: int, wanted: int, texts: pa.Array
) -> list[pa.Array]:
    boundaries = np.array(
        [(i << 64) // fragments for i in range(1, fragments)], np.uint64
    )
    sizes, digests, segments = [], [], []
    for shingles in _sorted_shingle_sets(texts, shingle_words):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        split_points = [0, *shingles.searchsorted(boundaries).tolist(), len(shingles)]
        segments += [
            shingles[start:stop] for start, stop in pairwise(split_points[: wanted + 1])
        ]
    offsets = np.cumsum([0, *map(len, segments)], dtype=np.int32)
    inner = pa.ListArray.from_arrays(offsets, np.concatenate(segments).view(np.int64))
    outer = pa.ListArray.from_arrays(
        wanted * np.arange(len(texts) + 1, dtype=np.int32), inner
    )
    return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), outer]


def _sorted_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words, bounds = extract_lowercase_words(texts, _IS_WORD_BYTE)
    # ``ngram_hashes[n - 1][i]`` is the hash of the n-gram starting at position i.
    ngram_hashes = [hash_words(words.dictionary)[words.indices.to_numpy()]]
    for length in range(1, shingle_words):
        ngram_hashes.append(
            splitmix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:]
        )
    for start, stop in pairwise(bounds.tolist()):
        length = max(1, min(shingle_words, stop - start))
        shingles = np.sort(ngram_hashes[length - 1][start : stop - length + 1])
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]
