"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", 2016. A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its known n-grams, using the highest
order that has a match. The predicted language is the one with the highest mean word score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
)

from trailwatch.llm.language_tables import (
    LETTERS_PATTERN,
    UNDETERMINED,
    WORD_ORDER,
    LanguageTable,
    sliding_ngrams,
)
from trailwatch.llm.texts import (
    WordCache,
    split_words,
    normalized_text,
    with_text_udf_columns,
)
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

MAX_MODEL_BYTES = 256 << 20
# Upper bounds on worker memory: per (feature, language) entry, and per language for batch totals.
_BYTES_PER_ENTRY = 160
_BYTES_PER_LANGUAGE = 256 << 10
_MAX_CELLS_PER_BATCH = 4 << 20
_find_words = regex.compile(LETTERS_PATTERN).findall


@dataclass
class LanguageModel:
    """A sparse (CSR) matrix with one row per word or n-gram and one column per language.

    The entries of row ``r`` are the slice ``starts[r]:starts[r + 1]`` of ``language_of`` and
    ``gains``. A gain is a log frequency minus ``floor``, the log frequency of unseen features. The
    floor contributes equally to every language's score, so scoring omits it.
    """

    languages: list[str]
    word_rows: dict[str, int]
    gram_rows: dict[str, int]
    starts: np.ndarray
    language_of: np.ndarray
    gains: np.ndarray
    floor: float
    longest_gram: int

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's predicted language and confidence (softmax of mean word scores)."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        words, offsets = split_words(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        totals = np.zeros((len(self.languages) + 1, len(texts)))
        for chunk in self._parts(len(words)):
            values, indices = self._cache.look_up(words[chunk])
            columns = values.flatten().to_numpy().reshape(-1, len(totals)).T
            for total, column in zip(totals, columns):
                total += np.bincount(text_indices[chunk], column[indices], len(texts))
        word_counts = totals[0]
        means = totals[1:] / np.maximum(totals[0], 1)
        predictions = np.where(
            word_counts > 0, means.argmax(axis=0), len(self.languages)
        )
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return [
            labels.take(predictions),
            pa.array(np.where(word_counts > 0, confidence, 0.0)),
        ]

    def log_frequencies(self, row: int) -> np.ndarray:
        """Return the log frequency of one word or n-gram in each language."""
        entries = slice(*self.starts[row : row + 2])
        gains = np.bincount(
            self.language_of[entries], self.gains[entries], len(self.languages)
        )
        return self.floor + gains

    def evidence(self, word: str) -> list[int]:
        """Return the word's feature row, backing off to the rows of its longest known n-grams."""
        if word in self.word_rows:
            return [self.word_rows[word]]
        padded, vocab = f" {word} ", self.gram_rows
        for n in range(self.longest_gram, 0, -1):
            ngrams = [padded[i : i + n] for i in range(len(padded) - n + 1)]
            if rows := [vocab[ngram] for ngram in ngrams if ngram in vocab]:
                return rows
        return []

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._score_pieces)

    def _score_pieces(self, tokens: list[str]) -> pa.Array:
        """Return each token's word count, followed by its summed word scores per language."""
        token_indices, feature_counts, rows = [], [], []
        for index, token in enumerate(tokens):
            for word in _find_words(token.lower()):
                feature_rows = self.evidence(word)
                token_indices.append(index)
                feature_counts.append(len(feature_rows))
                rows += feature_rows
        token_indices, feature_counts, rows = (
            np.array(values, np.int64)
            for values in (token_indices, feature_counts, rows)
        )
        row_tokens = np.repeat(token_indices, feature_counts)
        divisor = np.repeat(feature_counts, feature_counts)
        width = len(self.languages) + 1
        scores = np.bincount(
            token_indices * width, minlength=len(tokens) * width
        ).astype(np.float64)
        for chunk in self._parts(len(rows)):
            row_starts = self.starts[rows[chunk]]
            lengths = self.starts[rows[chunk] + 1] - row_starts
            entries = np.repeat(row_starts - np.cumsum(lengths) + lengths, lengths)
            entries += np.arange(len(entries))
            flat_indices = (
                np.repeat(row_tokens[chunk] * width + 1, lengths)
                + self.language_of[entries]
            )
            weighted_gains = self.gains[entries] / np.repeat(divisor[chunk], lengths)
            scores += np.bincount(flat_indices, weighted_gains, len(scores))
        return pa.FixedSizeListArray.from_arrays(scores.astype(np.float32), width)

    def _parts(self, n: int) -> list[slice]:
        """Split ``n`` items into chunks that bound the size of an item-by-language matrix."""
        chunk_size = max(1, _MAX_CELLS_PER_BATCH // len(self.languages))
        return [slice(start, start + chunk_size) for start in range(0, n, chunk_size)]


def train_language_model(
    docs: DataFrame,
    *,
    max_order: int = 4,
    min_frequency: float = 5e-6,
    max_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel | LanguageTable:
    """Train a model from word and n-gram counts over the full ``text`` of rows with a ``lang``.

    Words are lowercased runs of letters. Each language keeps the features whose relative frequency
    within their type (words, or n-grams of one order) is at least ``min_frequency``. This caps each
    type at ``1 / min_frequency`` features regardless of corpus size; rarer words are handled by
    backoff. Unseen features are assigned a tenth of ``min_frequency``. Duplicate rows each count.

    The model size is estimated before collecting it to the driver. If it would need more than
    ``max_bytes`` on a worker, it is returned as a distributed ``LanguageTable``, which gives the
    same results and scales to any number of languages.
    """
    if max_order < 1 or not 0 < min_frequency < 1:
        raise ValueError(
            "longest_gram must be positive, and min_frequency between 0 and 1"
        )
    words = regexp_extract_all(normalized_text(), lit(LETTERS_PATTERN), 0)
    word_counts = materialize(
        docs.filter(isnotnull("lang"))
        .select(col("lang").cast("string").alias("lang"), explode(words).alias("word"))
        .groupBy("lang", lit(WORD_ORDER).alias("order"), lower("word").alias("feature"))
        .count()
    )
    feature_counts = word_counts.unionByName(
        materialize(_count_ngrams(word_counts, max_order))
    )
    totals = materialize(
        feature_counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    frequency = col("count") / col("total")
    floor = log(min_frequency / 10)
    gains = materialize(
        lookup_join(feature_counts, totals, ["lang", "order"], "inner")
        .filter(frequency >= min_frequency)
        .select("lang", "order", "feature", (F.log(frequency) - floor).alias("gain"))
    )

    languages_df = totals.filter(col("order") == WORD_ORDER).select("lang")
    n_languages, first_language = languages_df.agg(count("*"), F.min("lang")).first()
    entry_bytes = (
        gains.agg(F.sum(octet_length("feature") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if entry_bytes + n_languages * _BYTES_PER_LANGUAGE > max_bytes:
        return LanguageTable(gains, n_languages, first_language, max_order)
    languages = sorted(row.lang for row in languages_df.collect())
    return _build_sparse_model(gains.toArrow(), languages, floor, max_order)


def identify_language(
    docs: DataFrame, model: LanguageModel | LanguageTable
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), computed from the full ``text`` only.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Ties are broken alphabetically by language. Every input row, including
    duplicates, is preserved with its other columns; empty input gives empty output. There is no
    shuffle unless the model is a ``LanguageTable``.
    """
    if isinstance(model, LanguageTable):
        return model.identify(docs)
    return with_text_udf_columns(docs, model.identify, "lang_pred string, score double")


def _build_sparse_model(
    entries: pa.Table, languages: list[str], floor: float, max_order: int
) -> LanguageModel:
    word_rows, gram_rows, rows = {}, {}, []
    for order, feature in zip(
        entries["order"].to_pylist(), entries["feature"].to_pylist()
    ):
        vocab = word_rows if order == WORD_ORDER else gram_rows
        rows.append(vocab.setdefault(feature, len(word_rows) + len(gram_rows)))
    sort_order = np.argsort(rows, kind="stable")
    starts = np.searchsorted(
        np.take(rows, sort_order), np.arange(len(word_rows) + len(gram_rows) + 1)
    )
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()[sort_order]
    gains = entries["gain"].to_numpy()[sort_order].astype(np.float32)
    return LanguageModel(
        languages,
        word_rows,
        gram_rows,
        starts,
        language_indices,
        gains,
        floor,
        max_order,
    )


def _count_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams from the distinct word counts, which are far smaller than the raw texts."""
    windows = sliding_ngrams("feature", max_order)
    return (
        word_counts.select("lang", "count", explode(windows).alias("head"))
        .groupBy("lang", "head")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", explode(sequence(lit(1), length("head"))))
        .groupBy("lang", "order", left("head", "order").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .filter(col("feature") != " ")
    )
