"""Tests that sketch-based search produces the same rankings as brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    create_docs_df,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.results import rows, values
from trailwatch.llm import lexical_search, max_sketches, queries
from trailwatch.llm.lexical_search import Bm25, LexicalIndex
from trailwatch.llm.words import hash_words


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    docs: list[dict], items: list[tuple], k=10, k1=8, b=90
) -> Counter:
    doc_stats = [(doc["doc_id"], Counter(extract_terms(doc["text"]))) for doc in docs]
    doc_stats = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, term_freqs in doc_stats
        if term_freqs
    ]
    num_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    query_terms = defaultdict(set)
    rankings = Counter()
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))
    for item_id, terms in query_terms.items():
        scored_docs = []
        for doc_id, term_freqs, length in doc_stats:
            length_norm = 100 - b + b * length * num_docs // total_length
            score = sum(
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + k1 * length_norm)
                )
                for term in terms & term_freqs.keys()
            )
            if score > 0 and doc_id is not None:
                scored_docs.append((-score, doc_id))
        top_k = enumerate(sorted(scored_docs)[:k], 1)
        rankings.update(
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k
        )
    return rankings


def create_items_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def to_row_counter(df) -> Counter:
    return Counter(tuple(row.values()) for row in rows(df))


def test_sample_corpus_ranking_matches_brute_force(spark, test_data):
    data_dir = test_data / "sf0.01"
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(data_dir, "benchmark")
    ]
    result_df = queries.benchmark_matches(spark, str(data_dir))
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        to_row_counter(result_df)
        == brute_force_search(read_table_rows(data_dir), items)
        != Counter()
    )


def test_score_matches_hand_computed_value(spark):
    index = lexical_search.build_index(
        create_docs_df(spark, make_documents(["Fox, fox; den", "owl"]))
    )
    # IDF weight = floor(1000 ln 2) = 693, length norm = 10 + 135, impact = 2e9 div 3160.
    result_df = lexical_search.search(index, create_items_df(spark, [(7, "FOX fox")]))
    assert values(result_df) == [(7, 1, 0, 693 * 632_911)]


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 400])
def test_handles_edge_cases_ties_and_duplicates_across_block_sizes(
    spark, mixed_bag, many_partitions, block_bytes
):
    duplicates = [make_document(9000 - n, "tied words here") for n in range(100)]
    long_doc = make_document(9001, f"{generate_text(60_000, 1)} lastword")
    docs = [
        *mixed_bag,
        *duplicates,
        duplicates[-1],
        long_doc,
        make_document(None, "tied tied nameless"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "tied"),
        (20, "HERE"),
        (None, "lastword"),
        (22, "unknown"),
    ]
    items += [(23, "nameless"), (23, "nameless")]
    conflicting_columns = ["terms", "impacts", "sketch", "length", "score", "item_id"]
    index = lexical_search.build_index(
        create_docs_df(spark, docs, conflicting_columns), Bm25(12, 75)
    )
    items_df = create_items_df(spark, items).withColumns(
        {"term": lit(1), "start": lit(2)}
    )
    actual = to_row_counter(lexical_search.search(index, items_df, 4, block_bytes))
    assert actual == brute_force_search(docs, items, 4, 12, 75)
    tied_rows = sorted(row for row in actual if row[0] == 20)
    assert [doc_id for _, _, doc_id, _ in tied_rows] == [8901, 8901, 8902, 8903]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_rows(spark, texts, items):
    index = lexical_search.build_index(create_docs_df(spark, make_documents(texts)))
    assert rows(lexical_search.search(index, create_items_df(spark, items))) == []


def test_reloaded_index_supports_string_item_ids(spark, out):
    index = lexical_search.build_index(
        create_docs_df(spark, make_documents(["red fox", "red owl", "grey owl"]))
    )
    index.documents.write.parquet(f"{out}/documents")
    index.vocabulary.write.parquet(f"{out}/vocabulary")
    reloaded_index = LexicalIndex(
        *(spark.read.parquet(f"{out}/{t}") for t in ("documents", "vocabulary"))
    )
    items_df = spark.createDataFrame([("q", "grey owl")], "item_id string, text string")
    result_df = lexical_search.search(reloaded_index, items_df)
    assert values(result_df, "item_id", "rank", "doc_id") == [("q", 1, 2), ("q", 2, 1)]


def test_upper_bounds_hold_and_prune_most_documents():
    rng = random.Random(5)
    vocabulary = list(dict.fromkeys(generate_text(5000, 5).split()))
    doc_vectors = [
        {
            word: rng.randint(0, 10**6)
            for word in rng.sample(vocabulary, rng.randint(1, 90))
        }
        for _ in range(3000)
    ]
    term_impacts = [entry for vector in doc_vectors for entry in vector.items()]
    sketches = max_sketches.build_sketches(
        hash_words(pa.array([word for word, _ in term_impacts])),
        np.array([impact for _, impact in term_impacts]),
        np.array([len(vector) for vector in doc_vectors]),
    )
    query_terms = [rng.sample(vocabulary, 8) for _ in range(30)]
    query_batch = {
        "item_id": range(30),
        "terms": query_terms,
        "weights": [[1000] * 8] * 30,
    }
    ranker = max_sketches.TopKRanker(pa.record_batch(query_batch), k=1)
    exact_scores = 1000 * np.array(
        [
            [sum(vector.get(t, 0) for t in query) for vector in doc_vectors]
            for query in query_terms
        ]
    )
    assert (ranker.upper_bounds(sketches) >= exact_scores).all()

    terms = [list(vector) for vector in doc_vectors]
    impacts = [list(vector.values()) for vector in doc_vectors]
    index = {
        "doc_id": range(3000),
        "terms": terms,
        "impacts": impacts,
        "sketch": sketches,
    }
    ranker.offer(pa.record_batch(index))
    assert ranker.best()["doc_id"].to_pylist() == exact_scores.argmax(axis=1).tolist()
    assert ranker.rescored < 0.05 * exact_scores.size
