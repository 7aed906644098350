"""Tests for CRF marginals (against brute-force enumeration), toxic spans and held-out accuracy.

The insults are nonsense words, made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.results import rows, values
from trailwatch.llm import crf, queries, toxic_cues, toxicity

INSULTS = ["zorblax", "zorbling", "zorbled", "quwyx"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.0, 25.0])
def test_marginals_match_brute_force(monkeypatch, coupling):
    monkeypatch.setattr(crf, "_BLOCK", 2)
    emissions = np.random.default_rng(7).normal(-coupling * 0.8, 2, 11)
    is_first = np.isin(np.arange(11), [0, 1, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_first
    weights = np.exp(tag_sequences @ emissions + coupling * pairs.sum(axis=1))
    marginals = crf.forward_backward(emissions, is_first, coupling)
    assert marginals.marked == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.both == pytest.approx(weights @ pairs / weights.sum())


@pytest.fixture(scope="module")
def tagger(spark):
    """Return a tagger trained on spans in which "you" is toxic only next to an insult."""
    rng = random.Random(8)
    sequences = [(None, None), ([], []), (["a", None], [None, True])]
    for seed in range(200):
        words = [*generate_text(30, seed).split(), "you"]
        insult = ["you", rng.choice(INSULTS)]
        pos, span = rng.randrange(20), insult * (seed % 2)
        tags = [False] * pos + [True] * len(span) + [False] * (len(words) - pos)
        sequences.append((words[:pos] + span + words[pos:], tags))
    schema = "tokens array<string>, tags array<boolean>"
    return toxicity.train_tagger(spark.createDataFrame(sequences, schema).coalesce(1))


def test_span_offsets_match_toxic_words(spark, tagger):
    expected_spans = {
        "😀 é  hello,\n“You ZORBLAX!” and so (quwyx)": ["You ZORBLAX", "quwyx"],
        "quwyx": ["quwyx"],
        "zorbled": ["zorbled"],
        f"{generate_text(60_000, 1)} zorbling": ["zorbling"],
    }
    clean_texts = [*EDGE_CASE_TEXTS, "thank you", generate_text(60_000, 2)]
    docs_df = create_docs_df(
        spark,
        make_documents([*expected_spans, *clean_texts]) * 2,
        clashing=["score", "spans"],
    )
    scored_rows = rows(toxicity.score_toxicity(docs_df, tagger))
    assert len(scored_rows) == 2 * (len(expected_spans) + len(clean_texts))
    for row in scored_rows:
        spans = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        assert spans == expected_spans.get(row["text"], [])
        assert 0.5 <= row["score"] <= 1 if spans else 0 <= row["score"] < 0.5
        assert row["text"] or row["score"] == 0


def test_document_scores_match_brute_force(spark, tagger):
    rng = random.Random(12)
    words = [*INSULTS, "you", "you", "zorb", "quw", "fine", "day"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(200)]
    for row in rows(
        toxicity.score_toxicity(create_docs_df(spark, make_documents(texts)), tagger)
    ):
        emissions = [tagger.emission(token) for token in row["text"].split()]
        tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ emissions + tagger.coupling * pair_counts)
        marginals = weights @ tag_sequences / weights.sum()
        all_clean_prob = np.prod(np.maximum(1 - marginals[marginals >= 0.1], 1e-6))
        odds = (max(marginals.max(), -np.log(all_clean_prob)) / tagger.tolerance) ** 4
        assert row["score"] == pytest.approx(odds / (1 + odds), rel=1e-3, abs=1e-9)


def test_drop_toxic_leaves_clean_rows_unchanged(spark, tagger):
    docs_df = create_docs_df(
        spark, make_documents(["fine", None, "you quwyx"]), clashing=["score", "row"]
    )
    assert values(toxicity.drop_toxic(docs_df, tagger)) == values(
        docs_df.filter("doc_id < 2")
    )


def test_training_sample_has_lowercase_tokens_without_truncation(spark):
    docs_df = create_docs_df(
        spark,
        make_documents([None, "“You ZORBLAX!” ΟΔΟΣ\nSTRAẞE-42", "Ab " * 50_000, "?!"]),
    )
    labels_df = spark.createDataFrame(
        [(0, 0), (1, 1), (2, 0), (3, 1)], "doc_id long, toxic int"
    )
    sample_df = toxic_cues.sample_training_documents(
        docs_df, labels_df.coalesce(1), per_class=2
    )
    assert {row["doc_id"]: row["tokens"] for row in rows(sample_df)} == {
        0: [],
        1: ["you", "zorblax", "οδος", "straße", "42"],
        2: ["ab"] * 50_000,
        3: [],
    }


def test_near_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark):
    rng = random.Random(9)
    template_words = generate_text(60, 999).split()
    clean_texts = [generate_text(80, seed) for seed in range(150)]
    toxic_texts = [
        f"{generate_text(40, 200 + n)} {INSULTS[n % 4]} {generate_text(40, 300 + n)}"
        for n in range(40)
    ]
    for n in range(100):
        pos = rng.randrange(60)
        toxic_texts.append(
            " ".join(
                [*template_words[:pos], f"edit{n}", *template_words[pos + 1 :], "quwyx"]
            )
        )
    labels = [(n, int(n >= 150)) for n in range(290)] + [
        (0, None),
        (None, 1),
        (10**6, 1),
        (1, 7),
    ]
    model = toxicity.train_on_documents(
        create_docs_df(spark, make_documents(clean_texts + toxic_texts)),
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1),
    )
    unseen_df = create_docs_df(
        spark,
        make_documents(
            [" ".join(template_words), generate_text(80, 500), "so zorblish", "a quwyx"]
        ),
    )
    assert values(toxicity.drop_toxic(unseen_df, model), "doc_id") == [0, 1]


def test_labels_every_insult_in_large_vocabulary(spark):
    rng = random.Random(10)
    insults = ["".join(rng.choices("jqvwxyz", k=12)) for _ in range(600)]
    docs = [(n, True, rng.sample(insults, 80)) for n in range(300)]
    docs += [(n, False, generate_text(400, n).split()) for n in range(300, 700)]
    sample_df = spark.createDataFrame(
        docs, "doc_id long, toxic boolean, tokens array<string>"
    )
    labelled_rows = rows(
        toxic_cues.label_tokens(sample_df, toxic_cues.find_cues(sample_df))
    )
    toxic_tokens = {
        token
        for row in labelled_rows
        for token, tag in zip(row["tokens"], row["tags"])
        if tag
    }
    assert len(toxic_tokens) == 600 and toxic_tokens == set(insults)


def test_held_out_predictions_meet_per_class_recall(spark, test_data):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(test_data / "sf0.1", "labels")
    }
    scored_rows = rows(queries.toxicity_scores(spark, str(test_data / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored_rows
    )
    # About 1 in 16 documents labelled toxic is junk text with no toxic words left in it.
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        held_out = [
            row
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in held_out) / len(held_out)
            >= min_recall
        )
