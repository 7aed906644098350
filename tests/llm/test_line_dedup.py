"""Tests that line templates recurring across documents are removed and other lines are kept."""

from __future__ import annotations

import random
import re
from bisect import insort
from collections import defaultdict
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, log2, shiftrightunsigned, xxhash64

from tests.llm.corpus import (
    make_document,
    create_docs_df,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.results import plan_of, rows, values
from trailwatch.llm import line_dedup, queries
from trailwatch.llm.line_dedup import WILDCARD, TemplateTreeConfig

NAMES = ["ada", "bob", "cyd", "dee"]
TREE = TemplateTreeConfig(min_documents=4)


def reference_dropped_lines(
    spark, texts: dict[int, str], config=TemplateTreeConfig()
) -> dict:
    """Return dropped line numbers per document, comparing each shape to its leaf's leaders."""
    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            tokens = re.findall(r"[^ \t-\r]+", line)
            masked = [
                WILDCARD if re.search("[0-9]", token) else token for token in tokens
            ]
            is_message = 3 * sum(map(str.__ne__, tokens, masked)) <= 2 * len(tokens)
            occurrences[tuple(masked if is_message else tokens)].append(
                (doc_id, line_no)
            )
    occurrences.pop((), None)

    table = pa.table(
        {
            "tokens": list(occurrences),
            "lines": [len(locs) for locs in occurrences.values()],
        }
    )
    sort_keys = ceil(log2("lines")), shiftrightunsigned(xxhash64("tokens"), 8)
    leaves = defaultdict(lambda: defaultdict(list))
    for row in rows(spark.createDataFrame(table).orderBy(*sort_keys, ascending=False)):
        shape, depth = tuple(row["tokens"]), config.leading_tokens
        min_matches = max(1, round(config.similarity * (len(shape) - depth), 6))
        templates = leaves[len(shape), shape[:depth]]
        similar = (
            t
            for t in templates
            if sum(map(str.__eq__, t[depth:], shape[depth:])) >= min_matches
        )
        templates[next(similar, shape)].append(shape)

    recurring = []
    for members in (
        members for templates in leaves.values() for members in templates.values()
    ):
        lines = [loc for shape in members for loc in occurrences[shape]]
        if len({doc_id for doc_id, _ in lines}) >= config.min_documents:
            recurring.append(lines)
        elif len(members[0]) > config.passage_words:
            per_shape = (occurrences[shape] for shape in members)
            recurring += [
                locs
                for locs in per_shape
                if len({texts[doc_id] for doc_id, _ in locs}) > 1
            ]
    dropped = {doc_id: [] for doc_id in texts}
    for lines in recurring:
        for doc_id, line_no in lines:
            if doc_id != min(lines)[0]:
                insort(dropped[doc_id], line_no)
    return dropped


def test_variable_fields_become_wildcards_within_a_leaf(spark, many_partitions):
    pages = [
        [
            f"Page {n} of 12",
            f"Posted by {name} in the open forum",
            f"Posted by robots under rule {name} only",
            f"Posted by {generate_text(5, n)}",
            f"{n}:00 session closed for user {name}",
            f"{n} {2 * n} {3 * n} 7",
            "Seen in three" if n else "Seen in three documents",
        ]
        for n, name in enumerate(NAMES)
    ]
    docs_df = create_docs_df(spark, make_documents("\n".join(page) for page in pages))
    result = line_dedup.find_recurring_lines(docs_df, TREE)
    assert values(result.templates, "template", "documents") == [
        ("<*> session closed for user <*>", 4),
        ("Page <*> of <*>", 4),
        ("Posted by <*> in the open forum", 4),
        ("Posted by robots under rule <*> only", 4),
    ]
    assert values(result.lines, "line_no") == sorted([0, 1, 2, 4] * 4)


def test_large_leaf_finds_all_matches_with_few_comparisons(
    spark, many_partitions, monkeypatch
):
    pair_counts = []
    similar_pairs = line_dedup._similar_pairs

    def similar_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("shape", "leader").distinct().count())
        return similar_pairs(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar_pairs", similar_pairs_spy)
    rng = random.Random(3)
    vocab = [f"w{a}{b}" for a in "abcde" for b in "abcdefgh"]
    lines = [rng.choices(vocab, k=10) for _ in range(3000)]
    for seed in range(30):
        fixed = rng.choices(vocab, k=9)
        lines += [
            [*fixed[:4], word, *fixed[4:]] for word in generate_text(8, seed).split()
        ]
    word_ids = np.unique(lines, return_inverse=True)[1].reshape(len(lines), -1)
    expected = [
        n
        for n, line in enumerate(word_ids)
        if ((word_ids == line).sum(axis=1) >= 6).sum() >= 7
    ]
    docs_df = create_docs_df(
        spark, make_documents(f"2024-05-01 12:00 {' '.join(line)}" for line in lines)
    )
    actual = values(
        line_dedup.find_recurring_lines(docs_df).lines.select("document.doc_id"),
        "doc_id",
    )
    assert len(actual) == len(expected) == 240
    assert actual == expected
    assert sum(pair_counts) < 0.005 * comb(len(lines), 2)


def test_overlapping_templates_match_sequential_reference(spark, many_partitions):
    rng = random.Random(5)
    config = TemplateTreeConfig(min_documents=3)
    lines = (rng.choices("abcd", k=rng.randint(3, 11)) for _ in range(300))
    texts = {n: f"{n} at {' '.join(line)}" for n, line in enumerate(lines)}
    cleaned_df = line_dedup.drop_recurring_lines(
        create_docs_df(spark, make_documents(texts.values())), config
    )
    actual = dict(values(cleaned_df, "doc_id", "dropped_lines"))
    assert actual == reference_dropped_lines(spark, texts, config)
    assert 30 < sum(map(len, actual.values())) < 270


def test_template_with_two_variable_words_is_not_split(spark):
    words = list(dict.fromkeys(generate_text(700, 4).split()))
    posts = [
        f"Posted by {words[n % 100]} in the forum about {words[100 + n]}"
        for n in range(500)
    ]
    result = line_dedup.find_recurring_lines(
        create_docs_df(spark, make_documents(posts))
    )
    assert result.lines.count() == 500
    assert values(result.templates, "template") == [
        "Posted by <*> in the forum about <*>"
    ]


def test_template_membership_is_not_transitive(spark):
    # Each variant is similar only to adjacent ones, and the more frequent one becomes the leader.
    variant_counts = {
        "a b c d e": 9,
        "a b c x y": 5,
        "p q c x y": 3,
        "p r c x y": 1,
        "p r c v w": 1,
    }
    lines = [
        f"Sent from {variant}"
        for variant, count in variant_counts.items()
        for _ in range(count)
    ]
    lines[-2] += f"\n{lines[-2]}"
    result = line_dedup.find_recurring_lines(
        create_docs_df(spark, make_documents(lines)), TREE
    )
    assert values(result.templates, "template", "documents") == [
        ("Sent from a b c <*> <*>", 14),
        ("Sent from p <*> c x y", 4),
    ]


def test_drops_passage_but_not_short_line_shared_by_two_distinct_texts(spark):
    passage = generate_text(51, 1)
    short_line = generate_text(50, 2)
    duplicate = generate_text(80, 3)
    texts = [
        f"ada\n{passage}\n{short_line}",
        f"bob\n{passage}\n{short_line}",
        duplicate,
        duplicate,
    ]
    cleaned_df = line_dedup.drop_recurring_lines(
        create_docs_df(spark, make_documents(texts))
    )
    assert [row["dropped_lines"] for row in rows(cleaned_df.orderBy("doc_id"))] == [
        [],
        [1],
        [],
        [],
    ]


def test_similar_passages_are_not_merged_into_one_template(spark):
    prefix = generate_text(125, 1)
    first, second, third = (f"{prefix} {generate_text(75, seed)}" for seed in (2, 3, 4))
    # Repeats within one text raise the leaf's line count, but the template is in too few documents.
    texts = [
        "\n".join([first] * 5),
        second,
        third,
        f"{third}\nelsewhere",
        f"{first}\nagain",
    ]
    result = line_dedup.find_recurring_lines(
        create_docs_df(spark, make_documents(texts))
    )
    assert values(result.templates, "template", "documents") == sorted(
        [(first, 2), (third, 2)]
    )
    assert set(values(result.lines, "document.doc_id", "first_doc_id")) == {
        (0, 0),
        (4, 0),
        (2, 2),
        (3, 2),
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_only_recurring_lines_from_edge_case_rows(spark, keep_first):
    long_text = "\n".join(generate_text(6, seed) for seed in range(3000))
    cases = [
        (1, "Buy now\nfirst", "Buy now\nfirst" if keep_first else "first"),
        (2, "a\r\n\n  Buy   now\r\n \nb\nBuy now\n", "a\r\n\n \nb\n"),
        (3, "Buy now", ""),
        (3, "Buy now", ""),
        (3, "same id\nBuy now", "same id"),
        (4, f"{long_text}\nBuy now", long_text),
        (None, "Buy now\nno id", "no id"),
        (5, None, None),
        (6, "", ""),
        *[(7, "echo\necho\necho\necho", "echo\necho\necho\necho")] * 4,
    ]
    docs = [make_document(doc_id, text) for doc_id, text, _ in cases]
    docs_df = create_docs_df(
        spark, docs, clashing=["document", "line", "dropped_lines", "shape"]
    )
    cleaned_df = line_dedup.drop_recurring_lines(docs_df, TREE, keep_first=keep_first)
    expected = [(doc_id, text, "extra") for doc_id, _, text in cases]
    assert values(cleaned_df, "doc_id", "text", "document") == [
        expected.pop(6),
        *expected,
    ]


@pytest.mark.parametrize(("copies", "left"), [(2, "Buy now\nfirst"), (3, "")])
def test_exact_duplicates_stay_identical_below_recurrence_threshold(
    spark, copies, left
):
    other_texts = [f"{name}\nBuy now" for name in NAMES]
    docs = [
        make_document(None, "Buy now"),
        *make_documents(["Buy now\nfirst"] * (1 + copies) + other_texts),
    ]
    cleaned_df = line_dedup.drop_recurring_lines(
        create_docs_df(spark, docs), TREE, keep_copies_equal=True
    )
    texts = [row["text"] for row in rows(cleaned_df.orderBy("doc_id"))]
    assert texts == ["", "Buy now\nfirst", *[left] * copies, *NAMES]


def test_removes_boilerplate_and_keeps_unique_lines_in_sample_corpus(spark, test_data):
    lines_by_doc = {
        doc["doc_id"]: doc["text"].split("\n")
        for doc in read_table_rows(test_data / "sf0.01")
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in filter(str.strip, lines):
            doc_ids_by_line[line].add(doc_id)
    cleaned_df = queries.deduplicated_lines(spark, str(test_data / "sf0.01"))
    assert not re.search("Python|Arrow", plan_of(cleaned_df))

    texts = {doc_id: "\n".join(lines) for doc_id, lines in lines_by_doc.items()}
    expected = reference_dropped_lines(spark, texts)
    assert dict(values(cleaned_df, "doc_id", "dropped_lines")) == expected

    boilerplate_dropped, unique_dropped = [], []
    for row in rows(cleaned_df):
        lines, dropped = lines_by_doc.pop(row["doc_id"]), set(row["dropped_lines"])
        assert row["text"] == "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        for line_no, line in enumerate(lines):
            if len(doc_ids_by_line[line]) >= 7 and row["doc_id"] > min(
                doc_ids_by_line[line]
            ):
                boilerplate_dropped.append(line_no in dropped)
            elif len(doc_ids_by_line[line]) == 1:
                unique_dropped.append(line_no in dropped)
    assert not lines_by_doc and boilerplate_dropped and all(boilerplate_dropped)
    assert sum(unique_dropped) < 0.01 * len(unique_dropped)
