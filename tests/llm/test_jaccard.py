"""Tests that the Jaccard join's links and components match a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    create_docs_df,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.results import rows, values
from trailwatch.llm import jaccard, queries
from trailwatch.llm.jaccard import JaccardConfig


def shingles(text: str | None, length: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    starts = range(max(1, len(words) - length + 1) if words else 0)
    return frozenset(words[start : start + length] for start in starts)


def brute_force_links(
    docs: list[dict], config: JaccardConfig
) -> tuple[list[frozenset], list[tuple]]:
    shingle_sets = [shingles(doc["text"], config.shingle_words) for doc in docs]

    def meets_threshold(a: frozenset, b: frozenset) -> bool:
        if not a or 100 * min(len(a), len(b)) < config.percent * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return 100 * overlap >= config.percent * (len(a) + len(b) - overlap)

    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if meets_threshold(a, b)
    ]


def brute_force_components(docs: list[dict], config: JaccardConfig) -> Counter:
    shingle_sets, links = brute_force_links(docs, config)
    components = [{row} for row in range(len(docs))]
    for left, right in links:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    doc_ids = [doc["doc_id"] for doc in docs]
    component_ids = [
        min({doc_ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
    return Counter(zip(doc_ids, map(len, shingle_sets), component_ids))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def generate_overlapping_docs(seed: int) -> list[dict]:
    """Generate short texts from 12 words, so none is rare and many pairs are near the threshold."""
    rng = random.Random(seed)
    word_lists = (rng.sample("abcdefghijkl", rng.randint(1, 9)) for _ in range(150))
    return make_documents(map(" ".join, word_lists))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass of the join."""
    pair_counts = []
    links_among = jaccard._JoinTables.links_among

    def spy_links_among(join_tables, pairs):
        pair_counts.append(pairs.count())
        return links_among(join_tables, pairs)

    monkeypatch.setattr(jaccard._JoinTables, "links_among", spy_links_among)
    return pair_counts


def test_sample_corpus_components_match_brute_force(spark, test_data):
    actual = values(queries.similar_text_components(spark, str(test_data / "sf0.01")))
    assert Counter(actual) == brute_force_components(
        read_table_rows(test_data / "sf0.01"), queries.JACCARD_CONFIG
    )
    assert any(doc_id != component_id for doc_id, _, component_id in actual)


def test_handles_edge_cases_ties_and_transitive_links_without_broadcast(
    spark, many_partitions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words = [f"w{n}" for n in range(60)]
    long_text = generate_text(40_000, 1)
    # Sets of 18 and 20 trigrams are exactly at the threshold; 16 and 18 fall just below it.
    prefixes = [
        " ".join(words[: num_trigrams + 2]) for num_trigrams in (16, 18, 20, 22, 24)
    ]
    texts = [
        *prefixes,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
    ]
    docs = make_documents(texts)
    docs += [
        docs[1],
        make_document(None, prefixes[0]),
        make_document(None, "alone"),
        make_document(None, None),
    ]
    docs += [make_document(3, "another text with the same id")]
    conflicting_columns = [
        "size",
        "digest",
        "segments",
        "origin",
        "row",
        "class_id",
        "component_id",
    ]
    actual = values(
        jaccard.jaccard_components(
            create_docs_df(spark, docs, conflicting_columns), queries.JACCARD_CONFIG
        )
    )
    assert Counter(actual) == brute_force_components(docs, queries.JACCARD_CONFIG)
    assert {(0, 16, 0), (1, 18, 1), (4, 24, 1)} <= set(actual)


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(1, 80, 1), JaccardConfig(2, 40, 7)]
)
def test_finds_links_that_bypass_representative_sets(spark, compared, similarity):
    docs = generate_overlapping_docs(1)
    result_df = jaccard.jaccard_components(create_docs_df(spark, docs), similarity)
    assert Counter(values(result_df)) == brute_force_components(docs, similarity)
    assert all(compared)


def test_join_returns_all_links_and_counts_duplicates(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 2)
    docs = generate_overlapping_docs(2) + [
        make_document(150, None),
        make_document(151, ""),
    ]
    config = JaccardConfig(1, 70, 3)
    shingle_sets, links = brute_force_links(docs, config)
    result = jaccard.jaccard_join(create_docs_df(spark, docs), config)

    degrees = Counter(row for link in links for row in link)
    expected_docs = [
        (row, len(shingle_set), degrees[row])
        for row, shingle_set in enumerate(shingle_sets)
    ]
    assert values(result.documents, "doc_id", "n_shingles", "n_links") == expected_docs
    classes = defaultdict(set)
    for doc_id, class_id in values(result.documents, "doc_id", "class_id"):
        classes[class_id].add(shingle_sets[doc_id])
    assert len(classes) == len(set(shingle_sets))
    distinct_pairs = {
        frozenset({shingle_sets[i], shingle_sets[j]})
        for i, j in links
        if shingle_sets[i] != shingle_sets[j]
    }
    actual_links = [
        (frozenset(classes[a] | classes[b]), *sizes)
        for a, b, *sizes in values(result.links)
    ]
    expected_links = [
        (frozenset({a, b}), len(a & b), len(a | b)) for a, b in distinct_pairs
    ]
    assert Counter(actual_links) == Counter(expected_links)


def test_avoids_all_pairs_comparison_for_duplicates_near_duplicates_and_shared_passages(
    spark, compared
):
    rng = random.Random(3)
    original = generate_text(150, 3)
    passage = generate_text(80, 4)
    texts = [original] * 300 + [
        apply_random_edits(original, 1 + n % 4, rng) for n in range(600)
    ]
    texts += [f"{passage} {generate_text(20, seed)}" for seed in range(100, 400)]
    docs = make_documents(texts)
    result_df = jaccard.jaccard_components(
        create_docs_df(spark, docs), queries.JACCARD_CONFIG
    )
    assert Counter(values(result_df)) == brute_force_components(
        docs, queries.JACCARD_CONFIG
    )
    assert sum(compared) < 5 * len(docs)


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard.jaccard_components(create_docs_df(spark, []))) == []
    assert rows(jaccard.jaccard_join(create_docs_df(spark, [])).documents) == []
