"""Tests that shards are contiguous, balanced by byte size and numbered without gaps."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm.corpus import make_document, write_data_dir, create_docs_df
from tests.results import values
from trailwatch.llm import queries, sharding


def test_shards_match_sequential_assignment_in_id_order(
    spark, tmp_path, mixed_bag, many_partitions
):
    texts = sorted((doc["doc_id"], (doc["text"] or "").encode()) for doc in mixed_bag)
    total_bytes = sum(len(text) + 16 for _, text in texts)
    offset = 0
    row_counts = Counter()
    shard_sizes = Counter()
    expected = []
    for doc_id, text in texts:
        size = len(text) + 16
        shard = int((offset + size / 2) / total_bytes * 40)
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text),
                "bytes",
                shard,
                row_counts[shard],
                None,
                offset,
            )
        )
        row_counts[shard], shard_sizes[shard], offset = (
            row_counts[shard] + 1,
            shard_sizes[shard] + size,
            offset + size,
        )
    assert (
        values(queries.shard_assignments(spark, write_data_dir(tmp_path, mixed_bag)))
        == expected
    )
    max_doc_size = max(size for _, size, *_ in expected)
    assert all(
        abs(shard_sizes[shard] - total_bytes / 40) < max_doc_size for shard in range(40)
    )


def test_duplicates_and_null_ids_get_distinct_slots(spark, out):
    docs = [
        make_document(None, "same"),
        *[make_document(1, "same")] * 3,
        *[make_document(2, "éé")] * 2,
    ]
    docs_df = create_docs_df(
        spark, docs, clashing=["size", "shard", "slot", "start", "part", "first_slot"]
    )
    sharded_df = sharding.assign_shards(docs_df, 3)
    expected = [(n // 2, n % 2, doc["doc_id"], "extra") for n, doc in enumerate(docs)]
    assert values(sharded_df, "shard", "slot", "doc_id", "part") == expected

    sharding.write_shards(sharded_df, out)
    files = sorted(Path(out).glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [doc["doc_id"] for doc in docs]


def test_large_totals_do_not_overflow(spark):
    df = spark.range(4).toDF("doc_id")
    sharded_df = sharding.assign_shards(df, 1_000_000, lit(10**17))
    assert values(sharded_df, "shard") == [125_000, 375_000, 625_000, 875_000]
