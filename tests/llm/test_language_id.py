"""Tests for language identification: hand-computed scores, backoff order and held-out accuracy."""

from __future__ import annotations

import pickle
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from math import exp, log
from statistics import fmean

import pytest
import regex

from tests.llm.corpus import (
    make_document,
    create_docs_df,
    make_documents,
    read_table_rows,
)
from tests.results import rows, values
from trailwatch.llm import language_id, queries
from trailwatch.llm.language_tables import LanguageTable

FREQUENCY_FLOOR = 0.001


def train_small_model(spark, **options):
    docs = [
        make_document(1, "Abab, abab abab cd!", "xx"),
        make_document(2, "cd ÉFÉ", "yy"),
    ]
    docs += [
        make_document(3, "zzz", None),
        make_document(4, None, "none"),
        make_document(5, "123", "digits"),
    ]
    return language_id.train_language_model(
        create_docs_df(spark, docs), min_frequency=10 * FREQUENCY_FLOOR, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_small_model(spark)


def test_unknown_word_backs_off_to_longest_known_ngrams(model):
    assert model.languages == ["xx", "yy"]
    ngram_by_row = {row: ngram for ngram, row in model.gram_rows.items()}
    assert model.evidence("abab") == [model.word_rows["abab"]]
    for word, ngrams in {
        "abax": [" aba"],
        "qbabq": ["bab"],
        "qcdq": ["cd"],
        "qf": ["f"],
    }.items():
        assert [ngram_by_row[row] for row in model.evidence(word)] == ngrams
    assert model.evidence("zzz") == []
    # " abab " has five character bigrams and " cd " has three.
    expected = [log(6 / 18), log(FREQUENCY_FLOOR)]
    assert model.log_frequencies(model.gram_rows["ab"]) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_scores_are_based_on_mean_log_frequencies(spark, model, as_table):
    model = train_small_model(spark, max_bytes=0) if as_table else model
    texts = ["CD", "abab cd", "qféq", "漢字", "cd " * 50_000 + "abab " * 10_000]
    texts += [None, "", "1 + 2 😀"]
    docs_df = create_docs_df(
        spark, make_documents(texts) * 2, clashing=["score", "lang_pred"]
    )
    actual = values(
        language_id.identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert actual[::2] == actual[1::2]
    _, languages, scores = zip(*actual[::2])
    assert languages == ("yy", "xx", "yy", "xx", "xx", "und", "und", "und")
    xx_score = (0.75 * 0.25) ** 0.5
    yy_score = (FREQUENCY_FLOOR * 0.5) ** 0.5
    assert scores[:2] == pytest.approx(
        [0.5 / 0.75, xx_score / (xx_score + yy_score)], rel=1e-5
    )
    assert scores[3] == 0.5 and scores[5:] == (0, 0, 0)


def test_predicts_undetermined_without_labelled_training_data(spark):
    docs_df = create_docs_df(spark, [make_document(1, "words", None)])
    result_df = language_id.identify_language(
        docs_df, language_id.train_language_model(docs_df)
    )
    assert values(result_df, "lang_pred", "score") == [("und", 0)]


def test_oversized_model_falls_back_to_table_with_same_results(
    spark, test_data, configure
):
    docs = read_table_rows(test_data / "sf0.001")
    train_df = create_docs_df(spark, docs[::2])
    test_df = create_docs_df(spark, docs[1::4])
    local_model = language_id.train_language_model(train_df, min_frequency=3e-4)
    insufficient_bytes = len(pickle.dumps(local_model))
    table_model = language_id.train_language_model(
        train_df, min_frequency=3e-4, max_bytes=insufficient_bytes
    )
    assert isinstance(table_model, LanguageTable)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected, actual = (
        values(
            language_id.identify_language(test_df, language_model),
            "doc_id",
            "lang_pred",
            "score",
        )
        for language_model in (local_model, table_model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-4
    )


def test_model_storage_is_sparse_with_200_languages(spark):
    rng = random.Random(0)

    # Each synthetic language has its own disjoint 12-letter alphabet.
    def make_text(language: int) -> str:
        letters = [chr(0x4E00 + 12 * language + i) for i in range(12)]
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(120))

    train_docs, test_docs = (
        [make_document(n, make_text(n), f"l{n}") for n in range(200)] for _ in range(2)
    )
    model = language_id.train_language_model(create_docs_df(spark, train_docs))
    # A dense table would take 800 bytes per feature.
    assert len(pickle.dumps(model)) < 50 * (len(model.word_rows) + len(model.gram_rows))
    result_df = language_id.identify_language(
        create_docs_df(spark, test_docs).coalesce(1), model
    )
    assert values(result_df, "doc_id", "lang_pred") == [
        (n, f"l{n}") for n in range(200)
    ]


def test_held_out_accuracy_exceeds_threshold(spark, test_data):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(test_data / "sf0.01")
    }
    predictions = rows(queries.predicted_languages(spark, str(test_data / "sf0.01")))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_training_and_scoring_match_reference_implementation(spark, test_data):
    docs = read_table_rows(test_data / "sf0.001")
    min_frequency = 3e-4

    def tokenize(text: str) -> list[str]:
        return regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())

    def extract_features(word: str, order: int) -> list[str]:
        starts = range(len(word) + 3 - order)
        return (
            [f" {word} "[start : start + order] for start in starts]
            if order
            else [word]
        )

    counts = defaultdict(Counter)
    frequencies = defaultdict(dict)
    for doc, order in product(docs[::2], range(5)):
        for word in tokenize(doc["text"]):
            counts[doc["lang"], order].update(
                filter(" ".__ne__, extract_features(word, order))
            )
    for (lang, order), feature_counts in counts.items():
        total = feature_counts.total()
        for feature in (
            feature
            for feature in feature_counts
            if feature_counts[feature] / total >= min_frequency
        ):
            frequencies[order, feature][lang] = feature_counts[feature] / total

    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            if matches := [
                frequencies[order, f]
                for f in extract_features(word, order)
                if (order, f) in frequencies
            ]:
                return fmean(
                    log(freq_by_lang.get(lang, min_frequency / 10))
                    for freq_by_lang in matches
                )
        return 0.0

    model = language_id.train_language_model(
        create_docs_df(spark, docs[::2]), min_frequency=min_frequency
    )
    for row in rows(
        language_id.identify_language(create_docs_df(spark, docs[1::4]), model)
    ):
        words = tokenize(row["text"])
        scores = {
            lang: exp(fmean(score_word(w, lang) for w in words))
            for lang in model.languages
        }
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert row["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )
