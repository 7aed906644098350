"""Store a corpus as flat files of token ids that a training loop can memory-map.

The output folder contains a ``manifest`` table and three files per manifest row:

- ``<name>.bin``: little-endian unsigned token ids, 16-bit if all ids fit and 32-bit otherwise;
- ``<name>.idx``: 64-bit offsets, in tokens, of each document's start and of the end of the file;
- ``<name>.arrow``: the documents' ``doc_id`` values, as an Arrow file.

The manifest's ``base`` is the token count of all preceding files, so a document's global offset is
its file's base plus its local offset. Each task attempt writes to unique file names, and only the
attempt Spark commits is recorded in the manifest, so orphaned files from a lost executor are never
read. Executors open the folder with PyArrow, so it must be a mounted path, HDFS or an object store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from trailwatch.llm.tables import with_prefix_sums
from trailwatch.llm.texts import ship_package, iter_batch_slices, normalized_text
from trailwatch.llm.tokenizing import HuggingFaceEncoder
from trailwatch.sources.files import Folder
from trailwatch.sources.scratch import materialize

_FILE_SCHEMA = (
    "part int, number int, name string, dtype string, documents long, tokens long"
)
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenFile:
    """A single token file. ``file[i]`` returns a view of the ``i``-th document's token ids."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, dtype: str) -> TokenFile:
        """Memory-map a file listed in the manifest, or read it into memory if it is remote."""
        fs, root = _resolve_filesystem(folder)
        opener = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )

        def read_buffer(suffix: str) -> pa.Buffer:
            with opener(f"{root}/{name}.{suffix}") as file:
                return file.read_buffer()

        doc_ids = pa.ipc.open_file(read_buffer("arrow")).get_batch(0)["doc_id"]
        offsets = np.frombuffer(read_buffer("idx"), "<i8")
        return cls(doc_ids, offsets, np.frombuffer(read_buffer("bin"), dtype))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest. A file is closed once it reaches ``tokens_per_file`` tokens or its
    partition ends. A null or empty text is encoded as just ``end_id``. Null ids sort first, ties
    are broken by text hash, and duplicate rows are all written. Empty input gives an empty
    manifest. Other columns are ignored. Raises ``FileExistsError`` if a manifest already exists.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.has("manifest"):
        raise FileExistsError(output_dir / "manifest")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    ship_package(spark)
    encoder = HuggingFaceEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    dtype = "<u2" if max(encoder.largest_id(), end_id) < 1 << 16 else "<u4"
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    output_uri = output_dir.qualified("")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        file_index = tokens_in_file = 0
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                token_ids = broadcast_encoder.value.encode(batch["text"][batch_slice])
                offsets = token_ids.offsets.to_numpy()
                flat_ids = np.insert(
                    token_ids.values.to_numpy().astype(dtype), offsets[1:], end_id
                )
                yield file_index, batch["doc_id"][batch_slice], np.diff(
                    offsets
                ) + 1, flat_ids
                tokens_in_file += len(flat_ids)
                if tokens_in_file >= tokens_per_file:
                    file_index, tokens_in_file = file_index + 1, 0

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:12]
        for file_index, chunks in groupby(encode_batches(batches), itemgetter(0)):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}"
            num_docs, num_tokens = _write_file(
                output_uri, name, (chunk[1:] for chunk in chunks)
            )
            entry = {
                "part": np.int32(partition_id),
                "number": np.int32(file_index),
                "name": name,
            }
            entry |= {"dtype": dtype, "documents": num_docs, "tokens": num_tokens}
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = "doc_id", xxhash64("text")
    files_df = materialize(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), normalized_text().alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_SCHEMA)
    )
    sum_exprs = {"base": col("tokens"), "first_document": col("documents")}
    with_prefix_sums(files_df, ["part", "number"], sum_exprs).write.parquet(
        output_dir / "manifest"
    )
    return spark.read.parquet(output_dir / "manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian 32-bit integers, regardless of their
    stored width. Pass ``with_ids=False`` to validate a corpus without transferring the ids.
    """
    ship_package(spark)
    input_dir = Folder(spark, folder)
    input_uri = input_dir.qualified("")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                token_file = TokenFile.open(input_uri, entry["name"], entry["dtype"])
                yield from _iter_document_batches(token_file, entry["base"], with_ids)

    manifest_df = spark.read.parquet(input_dir / "manifest").select(
        "name", "dtype", "base"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return manifest_df.repartition(max(1, manifest_df.count()), "name").mapInArrow(
        read_partition, schema + ", ids array<long>" * with_ids
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_file(
    folder: str, name: str, chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> tuple[int, int]:
    """Stream ``(doc_ids, lengths, ids)`` chunks to a file; return its document and token counts."""
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    doc_ids, lengths = [], [[0]]
    with fs.open_output_stream(f"{root}/{name}.bin") as file:
        for chunk_doc_ids, chunk_lengths, token_ids in chunks:
            file.write(token_ids)
            # Copy the ids, because a slice would keep the whole batch's texts in memory.
            doc_ids.append(pa.concat_arrays([chunk_doc_ids]))
            lengths.append(chunk_lengths)
    offsets = np.cumsum(np.concatenate(lengths), dtype="<u8")
    with fs.open_output_stream(f"{root}/{name}.idx") as file:
        file.write(offsets)
    doc_id_batch = pa.record_batch({"doc_id": pa.concat_arrays(doc_ids)})
    with fs.open_output_stream(f"{root}/{name}.arrow") as file:
        with pa.ipc.new_file(file, doc_id_batch.schema) as writer:
            writer.write(doc_id_batch)
    return len(doc_id_batch), int(offsets[-1])


def _iter_document_batches(
    token_file: TokenFile, base_offset: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(token_file.offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*batch_starts, len(token_file.doc_ids)]):
        offsets = token_file.offsets[start : stop + 1]
        columns = {
            "doc_id": token_file.doc_ids[start:stop],
            "start": base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(token_file[index].astype("<u4"))
                for index in range(start, stop)
            ],
        }
        if with_ids:
            token_ids = token_file.ids[offsets[0] : offsets[-1]].astype(np.int64)
            columns["ids"] = pa.ListArray.from_arrays(offsets - offsets[0], token_ids)
        yield pa.record_batch(columns)
