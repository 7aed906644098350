"""Tests for text signals, label model accuracy estimates and quality filtering decisions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_document,
    create_docs_df,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.results import get_single_row, plan_of, rows, values
from trailwatch.llm import quality, queries

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_text_signals(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated),
    )


def test_text_signals_match_reference_without_udfs_or_shuffles(
    spark, mixed_bag, test_data
):
    rng = random.Random(5)
    fragments = ["a ", "b ", "A", "\n", "\r\n", "#", "😀 "]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    docs = make_documents(
        [*(doc["text"] for doc in mixed_bag), *fuzz_texts, "x x x", "x " * 100_000]
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = values(
        quality.text_signals(create_docs_df(spark, docs)), "doc_id", *signal_cols
    )
    assert actual == [
        (doc["doc_id"], *reference_text_signals(doc["text"])) for doc in docs
    ]

    docs_df = queries.read_table(spark, str(test_data / "sf0.001"), "documents")
    assert not re.search(
        "Python|Arrow|Exchange", plan_of(quality.text_signals(docs_df))
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(6)
    accuracies = (0.97, 0.9, 0.75, 0.6, 0.6)

    def sample_votes() -> tuple[int, ...]:
        label = 1 if rng.random() < 0.7 else -1
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    model = quality.fit_label_model(
        Counter(sample_votes() for _ in range(60_000)), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)

    cases = {
        "outvoted": [1, 0, 0, -1, -1],
        "silent": [0] * 5,
        "vetoed": [-1, 0, 0, 1, 1],
    }
    posteriors = (
        model.posterior(lit(votes)).alias(name) for name, votes in cases.items()
    )
    actual = get_single_row(spark.range(1).select(*posteriors))
    assert actual["outvoted"] > 0.9 and actual["vetoed"] < 0.5
    assert actual["silent"] == pytest.approx(model.good_share)


def test_base_filter_applies_thresholds_and_keeps_clean_documents(spark):
    repeated = generate_text(25, 1)
    texts = [
        None,
        "",
        generate_text(49, 2),
        f"{repeated} {generate_text(49, 3)} {repeated}",
    ]
    texts += [
        f"{repeated} {generate_text(50, 3)} {repeated}",
        generate_text(50, 2),
        *(generate_text(200, s) for s in range(30)),
    ]
    docs = [*make_documents(texts), *[make_document(None, generate_text(80, 1))] * 2]
    scored_df, _ = quality.assess_quality(
        create_docs_df(spark, docs, clashing=["words", "votes", "kept"])
    )
    actual = values(scored_df, "doc_id", "base_failed", "kept")
    assert [doc_id for doc_id, failed, _ in actual if failed] == [0, 1, 2, 3]
    assert [doc_id for doc_id, _, kept in actual if not kept] == [0, 1, 2, 3]
    assert len(actual) == len(docs)


def test_predictions_match_held_out_labels(spark, test_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(test_data / "sf0.01", "labels")
    }
    scored_rows = rows(queries.quality_verdicts(spark, str(test_data / "sf0.01")))
    eval_rows = [
        row for row in scored_rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    for label in (0, 1):
        correct = [
            row["kept"] == label for row in eval_rows if labels[row["doc_id"]] == label
        ]
        assert len(correct) > 20 and sum(correct) / len(correct) > 0.95


def test_predictions_match_per_document_em_reference(spark, mixed_bag):
    scored_rows = rows(quality.assess_quality(create_docs_df(spark, mixed_bag))[0])
    pos_votes, neg_votes = (
        np.array([row["votes"] for row in scored_rows]) == vote for vote in (1, -1)
    )
    prior, acc_good, acc_bad = 0.8, 0.8, 0.8
    for _ in range(200):
        joint_good = prior * (acc_good**pos_votes * (1 - acc_good) ** neg_votes).prod(
            axis=1
        )
        joint_bad = (1 - prior) * (
            acc_bad**neg_votes * (1 - acc_bad) ** pos_votes
        ).prod(axis=1)
        posteriors = joint_good / (joint_good + joint_bad)
        prior = (posteriors.sum() + 4) / (len(posteriors) + 5)
        acc_good = (posteriors @ pos_votes + 4) / (
            posteriors @ (pos_votes | neg_votes) + 5
        )
        acc_bad = ((1 - posteriors) @ neg_votes + 4) / (
            (1 - posteriors) @ (pos_votes | neg_votes) + 5
        )
    assert [row["quality"] for row in scored_rows] == pytest.approx(
        posteriors, abs=1e-4
    )
    texts = {doc["doc_id"]: doc["text"] for doc in mixed_bag}
    for row, posterior in zip(scored_rows, posteriors):
        n_words, *_, n_repeated = reference_text_signals(texts[row["doc_id"]])
        assert row["kept"] == (
            n_words >= 50 and 2 * n_repeated <= n_words and posterior >= 0.5
        )
