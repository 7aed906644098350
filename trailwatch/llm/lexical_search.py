"""Exact top-k BM25 search for large query sets, e.g. to detect benchmark contamination.

Uses a forward index with one row per document: its terms, their impact scores (the
query-independent part of BM25) and a sketch of those impacts. There are no posting lists, so common
terms do not cause skew. Queries are broadcast in size-limited blocks. Each task computes score
upper bounds from the sketches, then scores documents exactly in descending bound order until no
remaining document can enter its top k. Only each task's top k results are shuffled. Scores are
integers, so sums are exact regardless of order.

A term is a maximal sequence of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z
are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    ln,
    octet_length,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    translate,
    zeroifnull,
)
from pyspark.sql.types import StructType

from trailwatch.llm import max_sketches
from trailwatch.llm.tables import skew_join, with_prefix_sums
from trailwatch.llm.texts import ship_package, normalized_text, with_text_udf_columns
from trailwatch.llm.words import (
    count_words,
    extract_lowercase_words,
    build_word_byte_mask,
    hash_words,
)
from trailwatch.operators.grouping import top_n_per_group, union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 8 << 20
_BATCH_BYTES = 128 << 10
_MERGE_BUCKETS = 256
_IS_TERM_BYTE = build_word_byte_mask(TERM_PATTERN)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as fixed-point integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"out of range: {self}")

    def weight(self, doc_freq: Column, documents: int) -> Column:
        """Return the inverse document frequency (IDF), scaled by 1000."""
        return floor(1000 * ln(lit(2.0 * documents + 2) / (2 * doc_freq + 1)))

    def damping(self, length: int, documents: int, total_length: int) -> int:
        """Return the length normalization term of the BM25 denominator, scaled by 1000."""
        relative_length = self.b_percent * length * documents // max(total_length, 1)
        return self.k1_tenths * (100 - self.b_percent + relative_length)


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index held in two DataFrames, which can be saved anywhere and reused across searches.

    ``documents`` has columns ``doc_id``, ``terms``, ``impacts`` and ``sketch``. ``vocabulary`` has
    ``term``, ``holders`` (document frequency) and ``weight`` (IDF).
    """

    documents: DataFrame
    vocabulary: DataFrame


def build_index(docs: DataFrame, scoring: Bm25 = Bm25()) -> LexicalIndex:
    """Build a BM25 index from ``doc_id`` and the untruncated ``text``. Other columns are ignored.

    Texts that are null or have no terms are excluded from results and corpus statistics. Duplicate
    rows are counted separately. Rows with a null id count in the statistics but are never returned.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    lengths = with_text_udf_columns(texts, _count_terms, "length long")
    corpus_stats = lengths.agg(
        count_if(col("length") > 0), zeroifnull(F.sum("length"))
    ).first()
    entries = with_text_udf_columns(
        texts,
        partial(_entries, scoring, *corpus_stats),
        "terms array<string>, impacts array<int>, sketch binary",
    )
    documents = materialize(entries.drop("text"))
    vocabulary = (
        documents.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("holders"))
        .withColumn("weight", scoring.weight(col("holders"), corpus_stats[0]))
    )
    return LexicalIndex(documents.filter(isnotnull("doc_id")), materialize(vocabulary))


def search(
    index: LexicalIndex, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the exact top ``k`` documents for each ``item_id``, using its ``text`` as the query.

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by
    ascending ``doc_id``. Documents that score 0 are excluded, so empty input or an item with no
    indexed terms yields no rows. Query terms are deduplicated. Rows with the same ``item_id``,
    including null, are merged into one query. Other columns are ignored.

    The index is scanned once per block of queries. The driver collects and broadcasts only one
    block at a time, and a block exceeds ``block_bytes`` by at most one query.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be positive")
    queries = _weighted_queries(index, items, k)
    block_ids = queries.select(expr(f"start div {block_bytes}")).distinct().collect()
    block_starts = [block_id * block_bytes for (block_id,) in block_ids] or [0]
    return union_all(
        _rank_block(
            index,
            queries.filter(col("start").between(start, start + block_bytes - 1)),
            k,
        )
        for start in block_starts
    )


def _count_terms(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(count_words(texts, _IS_TERM_BYTE))]


def _entries(
    scoring: Bm25, documents: int, total_length: int, texts: pa.Array
) -> list[pa.Array]:
    words, word_offsets = extract_lowercase_words(texts, _IS_TERM_BYTE)
    lengths = np.diff(word_offsets)
    doc_term_keys = (
        np.repeat(np.arange(len(texts)), lengths) << 32
    ) | words.indices.to_numpy()
    postings, term_freqs = np.unique(doc_term_keys, return_counts=True)
    doc_indices = postings >> 32
    term_ids = postings & 0xFFFFFFFF
    length_norms = np.array(
        [scoring.damping(n, documents, total_length) for n in lengths.tolist()]
    )
    impacts = (
        max_sketches.MAX_IMPACT
        * 1000
        * term_freqs
        // (1000 * term_freqs + length_norms[doc_indices])
    )
    offsets = doc_indices.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    return [
        pa.ListArray.from_arrays(
            offsets, words.dictionary.cast(pa.string()).take(term_ids)
        ),
        pa.ListArray.from_arrays(offsets, impacts.astype(np.int32)),
        max_sketches.build_sketches(
            hash_words(words.dictionary)[term_ids], impacts, np.diff(offsets)
        ),
    ]


def _weighted_queries(index: LexicalIndex, items: DataFrame, k: int) -> DataFrame:
    """Return each item's indexed ``terms``, their ``weights`` and its byte offset (``start``)."""
    lowercase_text = translate(normalized_text(), ascii_uppercase, ascii_lowercase)
    terms = array_distinct(regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0))
    query_terms = materialize(
        items.select("item_id", explode(terms).alias("term")).distinct()
    )
    indexed_terms = lookup_join(
        index.vocabulary,
        query_terms.select("term").distinct(),
        ["term"],
        "left_semi",
        1,
    )
    queries = (
        skew_join(query_terms, indexed_terms.filter(col("weight") > 0), "term")
        .groupBy("item_id")
        .agg(collect_list(struct("term", "weight")).alias("parts"))
        .selectExpr("item_id", "parts.term AS terms", "parts.weight AS weights")
    )
    query_bytes = (
        octet_length(array_join("terms", "")) + 12 * size("terms").cast("long") + 16 * k
    )
    return materialize(with_prefix_sums(queries, ["item_id"], {"start": query_bytes}))


def _rank_block(index: LexicalIndex, queries: DataFrame, k: int) -> DataFrame:
    spark = queries.sparkSession
    ship_package(spark)
    broadcast_queries = spark.sparkContext.broadcast(queries.toArrow())

    def rank_partition(
        doc_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rankers = [
            max_sketches.TopKRanker(batch, k)
            for batch in _split_query_batches(broadcast_queries.value)
        ]
        for documents in doc_batches:
            for ranker in rankers:
                ranker.offer(documents)
        yield from (ranker.best() for ranker in rankers)

    schema = (
        StructType([queries.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )
    candidates = index.documents.mapInArrow(rank_partition, schema)
    # Every task emits its own top k for every item, so merge them in two stages.
    bucketed = candidates.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
    order = [desc("score"), "doc_id"]
    top_per_bucket = top_n_per_group(bucketed, ["item_id", "lane"], order, k)
    ranked = top_n_per_group(top_per_bucket, ["item_id"], order, k)
    result = materialize(ranked.select("item_id", "rank", "doc_id", "score"))
    broadcast_queries.destroy()
    return result


def _split_query_batches(queries: pa.Table) -> Iterator[pa.RecordBatch]:
    batch_ids = queries["start"].to_numpy() // _BATCH_BYTES
    for batch_id in np.unique(batch_ids):
        yield from queries.filter(batch_ids == batch_id).combine_chunks().to_batches()
