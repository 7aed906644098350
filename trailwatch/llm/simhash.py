"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer in one of their segments (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each fingerprint
therefore enumerates a small Hamming ball around each of its segments, an equi-join finds candidates
with a matching segment, and the candidates are filtered by full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trailwatch.llm.tables import skew_join, unique_column_name
from trailwatch.llm.texts import with_text_udf_columns
from trailwatch.operators.graphs import connected_components
from trailwatch.operators.grouping import top_n_per_group
from trailwatch.sources.scratch import materialize

FINGERPRINT_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle counts as one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the SimHash of the full ``text``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_text_udf_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def hamming_links(
    nodes_df: DataFrame, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return ``(node, parent)`` edges, larger id first, for fingerprints within ``max_distance``.

    ``nodes_df`` must be unique on ``fingerprint``. The result may contain duplicate edges. Work per
    fingerprint is bounded without losing any edge: if a bucket holds more fingerprints than a full
    Hamming ball, they are excluded from the hash tables and probe their full Hamming ball instead.
    """
    if max_distance < 0 or not 1 <= segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"the distance cannot be negative, and there are 1 to {FINGERPRINT_BITS} segments"
        )
    # Pigeonhole principle: sum(radius + 1) == max_distance + 1, so no match exceeds every radius.
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    tables = [
        (range(i, FINGERPRINT_BITS, segments), radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]
    segment_masks = _long_array_literal(
        [sum(1 << bit for bit in bits) for bits, _ in tables]
    )
    flip_masks = array(
        *(
            _long_array_literal(_hamming_ball_masks(bits, radius))
            for bits, radius in tables
        )
    )

    def explode_segment_keys(df: DataFrame) -> DataFrame:
        key = col("fingerprint").bitwiseAND(col("key"))
        exploded_df = df.select(
            "node", "fingerprint", posexplode(segment_masks).alias("table", "key")
        )
        return exploded_df.withColumn("key", key)

    ball_size = sum(
        comb(FINGERPRINT_BITS, num_flips) for num_flips in range(max_distance + 1)
    )
    bucket_counts_df = (
        explode_segment_keys(nodes_df)
        .groupBy(struct("table", "key").alias("bucket"))
        .count()
    )
    hot_buckets_df = materialize(
        bucket_counts_df.filter(col("count") > float(ball_size))
    )
    hot_nodes_df = None
    if not hot_buckets_df.isEmpty():
        bucketed_df = explode_segment_keys(nodes_df).withColumn(
            "bucket", struct("table", "key")
        )
        members_df = skew_join(
            bucketed_df, hot_buckets_df, "bucket", hot_buckets_df
        ).select("node", "fingerprint")
        hot_nodes_df = materialize(members_df.distinct())
    sparse_df = (
        nodes_df
        if hot_nodes_df is None
        else nodes_df.join(hot_nodes_df, "fingerprint", "left_anti")
    )

    # When two segment keys differ, probe only from the larger one to avoid symmetric pairs.
    probe_key = col("key").bitwiseXOR(col("flips"))
    probes_df = (
        explode_segment_keys(sparse_df)
        .withColumn("flips", explode(flip_masks[col("table")]))
        .filter(probe_key <= col("key"))
        .withColumn("key", probe_key)
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("match")))
    is_canonical_pair = (col("flips") != 0) | (col("fingerprint") > col("match"))
    pairs_df = (
        probes_df.join(
            explode_segment_keys(sparse_df).toDF("other", "match", "table", "key"),
            ["table", "key"],
        )
        .filter(is_canonical_pair & (distance <= max_distance))
        .select("node", "other")
    )
    if hot_nodes_df is not None:
        pairs_df = pairs_df.union(
            _hamming_ball_pairs(hot_nodes_df, nodes_df, max_distance)
        )
    return pairs_df.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Identical fingerprints collapse into one
    node, so exact duplicates are never compared pairwise. Null texts and texts without words have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved; rows that share an id
    are treated as one document. A row with a null id joins the group of an identical fingerprint,
    if any, and adds no edges. Empty input gives no rows, and other columns are ignored.
    """
    fingerprints_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("rows")
        )
    )
    components_df = connected_components(
        hamming_links(nodes_df, max_distance, segments)
    )
    groups_df = (
        nodes_df.join(components_df, "node", "left")
        .filter((col("rows") > 1) | isnotnull("parent"))
        .select("fingerprint", coalesce("parent", "node").alias("component_id"))
    )
    joined_df = skew_join(
        fingerprints_df,
        groups_df,
        "fingerprint",
        nodes_df.select("fingerprint", "rows"),
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    return joined_df.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Options are passed to ``near_duplicate_groups``. Rows that share an id are deduplicated. Rows
    with a null id cannot represent a group and are dropped.
    """
    groups_df = near_duplicate_groups(docs, **options)
    canonical_ids_df = groups_df.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    temp_col = unique_column_name(docs, "rank")
    deduped_df = top_n_per_group(
        docs, ["doc_id"], [xxhash64("text")], 1, temp_col
    ).drop(temp_col)
    return deduped_df.join(
        canonical_ids_df.toDF(temp_col), col("doc_id") == col(temp_col), "left_semi"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return [
        pa.array([fingerprint(text, shingle_words) for text in text_bytes], pa.int64())
    ]


def _hamming_ball_pairs(
    query_df: DataFrame, nodes_df: DataFrame, radius: int
) -> DataFrame:
    probes_df = query_df.withColumn(
        "flips",
        explode(
            _long_array_literal(_hamming_ball_masks(range(FINGERPRINT_BITS), radius))
        ),
    )
    probes_df = probes_df.withColumn(
        "fingerprint", col("fingerprint").bitwiseXOR(col("flips"))
    )
    lookup_df = nodes_df.select("fingerprint", col("node").alias("other"))
    return probes_df.join(lookup_df, "fingerprint").select("node", "other")


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the given bit positions."""
    subsets = (
        subset
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    )
    return [sum(1 << bit for bit in subset) for subset in subsets]


def _long_array_literal(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))
