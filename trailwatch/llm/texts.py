"""Utilities for Python UDFs over text columns: size-bounded batching and per-word caching."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from trailwatch.sources.files import Folder
from trailwatch.sources.scratch import get_shared_folder

SLICE_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_BLOCKS_PER_CACHE = 32
_WORD_BATCH_SIZE = 10_000
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_configured_sessions = WeakSet()


def normalized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it even where it is not installed."""
    sc = spark.sparkContext
    if sc in _configured_sessions:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, get_shared_folder(spark).temporary_child())
        zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
        folder.create_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(folder.qualified(zip_name))
    _configured_sessions.add(sc)


def with_text_udf_columns(
    docs: DataFrame, compute_fn: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute_fn`` to slices of texts.

    Only the text is sent to Python. ``compute_fn`` is broadcast, so its size must be bounded. Its
    caches persist across tasks on the same worker, but its working memory is released.
    """
    ship_package(docs.sparkSession)
    broadcast_fn = docs.sparkSession.sparkContext.broadcast(compute_fn)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker still holds the previous job's model, in a reference cycle with its cache.
        gc.collect()
        # Arrow retains freed pages until told to release them, even while idle during JVM stages.
        pool = pa.default_memory_pool()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                pool.release_unused()
                yield pa.StructArray.from_arrays(
                    broadcast_fn.value(batch[batch_slice]), output_schema.names
                )
        pool.release_unused()

    results = text_udf(normalized_text())
    return docs.withColumns({name: results[name] for name in output_schema.names})


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive texts, each exceeding ``SLICE_BYTES`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows non-whitespace, without copying the data.

    Each word keeps its leading whitespace, so concatenating a text's words restores the text.
    Returns the words of all texts and their bounds: text ``i`` spans ``bounds[i]:bounds[i + 1]``.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    split_points = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 0x20)) + 1
    may_follow_space = (data[split_points - 1] >= 0x80) & np.isin(
        data[split_points - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~may_follow_space]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ), word_offsets.searchsorted(offsets)


class WordCache:
    """Size-bounded cache of a function's per-word results, backed by Arrow arrays.

    Entries are stored in small blocks, so the whole cache is never copied and evicted entries are
    freed immediately. When full, it keeps the older half, which holds the most frequent words.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], pa.Array], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._no_values = compute_fn([])
        self._blocks: list[pa.RecordBatch] = []

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words and each input word's index into them."""
        encoded = words.dictionary_encode()
        hit_indices, cached_values = self._recall(encoded.dictionary)
        positions = np.full(len(encoded.dictionary), -1)
        positions[hit_indices] = np.arange(len(hit_indices))
        misses = encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(misses))
        batches = (
            self._compute(misses[start : start + _WORD_BATCH_SIZE].to_pylist())
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        computed_values = pa.concat_arrays([self._no_values, *batches])
        self._remember(pa.record_batch({"word": misses, "value": computed_values}))
        return (
            pa.concat_arrays([*cached_values, computed_values]).take(positions),
            encoded.indices.to_numpy(),
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of the cache hits in ``words`` and their values in the same order."""
        cached_words = pa.chunked_array(
            [block["word"] for block in self._blocks], words.type
        )
        matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        values, start = [], 0
        for block in self._blocks:
            block_hits = np.flatnonzero(matches[start : start + len(block)] >= 0)
            values.append(block["value"].take(block_hits))
            start += len(block)
        return matches[matches >= 0], values

    def _remember(self, entries: pa.RecordBatch) -> None:
        blocks = self._blocks
        if blocks and blocks[-1].nbytes < self._max_bytes / _BLOCKS_PER_CACHE:
            entries = pa.concat_batches([blocks.pop(), entries])
        blocks.append(entries)
        cumulative_bytes = np.cumsum([block.nbytes for block in blocks])
        if cumulative_bytes[-1] > self._max_bytes:
            del blocks[cumulative_bytes.searchsorted(self._max_bytes / 2, "right") :]
