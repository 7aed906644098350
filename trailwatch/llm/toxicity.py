"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import repeat
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    col,
    exists,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from trailwatch.llm import crf
from trailwatch.llm.texts import WordCache, split_words, with_text_udf_columns
from trailwatch.llm.toxic_cues import (
    STEM_LENGTHS,
    TOKEN_PATTERN,
    find_cues,
    label_tokens,
    sample_training_documents,
)
from trailwatch.sources.scratch import materialize

_RESULT_SCHEMA = (
    "score double, spans array<struct<start int, end int, probability double>>"
)
_TOKENS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "emission": pa.float32()})
)
_BIAS_FEATURE = ""
_WINDOW_TOKENS = 32
# Marginals below this threshold are noise. Summing them would flag every long text as toxic.
_SUSPECT_THRESHOLD = 0.1
_MAX_PROBABILITY = 1 - 1e-6
_STEEPNESS = 4
_PASSAGE_TOKENS = 200
# Search grid for the tolerance. The lowest value flags a text when P(any toxic token) >= 0.5.
_TOLERANCES = np.geomspace(log(2), 20, 20).tolist()


def token_features(token: str) -> tuple[str, ...]:
    """Return bias, token, suffix and prefix features. The affixes generalize to unseen forms."""
    prefixes = ("<" + token[:length] for length in STEM_LENGTHS if length <= len(token))
    return _BIAS_FEATURE, "=" + token, ">" + token[-4:], *prefixes


class _TaggedBatch(NamedTuple):
    """The flattened tokens of a batch of texts, with per-token marginals and per-text evidence."""

    words: pa.Array
    word_bounds: np.ndarray
    tokens_by_word: pa.ListArray
    text_of: np.ndarray
    marginals: np.ndarray
    evidence: np.ndarray


@dataclass
class ToxicityTagger:
    """A CRF toxicity model and its score calibration. An untrained tagger flags nothing.

    A passage's evidence is the negative log probability that none of its suspect tokens is toxic.
    A text takes the maximum over its passages, so clean text cannot dilute a toxic passage.
    The score is 0.5 when the evidence equals ``tolerance``.
    """

    weights: dict[str, float] = field(default_factory=lambda: {_BIAS_FEATURE: -20.0})
    coupling: float = 0.0
    tolerance: float = log(2)

    def weigh(self, texts: pa.Array) -> list[pa.Array]:
        """Return the toxicity evidence for each text."""
        return [pa.array(self._read(texts).evidence)]

    def tag(self, texts: pa.Array) -> list[pa.Array]:
        """Return the toxicity score and toxic spans for each text."""
        batch = self._read(texts)
        return [pa.array(self.score(batch.evidence)), _spans(batch)]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Map evidence to a score between 0 (no evidence) and 1."""
        odds = (evidence / self.tolerance) ** _STEEPNESS
        return odds / (1 + odds)

    def emission(self, token: str) -> float:
        """Return the CRF emission score for labelling the token as toxic."""
        return sum(map(self.weights.get, token_features(token.lower()), repeat(0.0)))

    def _read(self, texts: pa.Array) -> _TaggedBatch:
        words, word_bounds = split_words(texts)
        values, indices = self._cache.look_up(words)
        tokens_by_word = values.take(indices)
        token_counts = np.diff(tokens_by_word.offsets.to_numpy()[word_bounds])
        text_indices = np.repeat(np.arange(len(texts)), token_counts)
        emissions = tokens_by_word.values.field("emission").to_numpy()
        is_first = np.diff(text_indices, prepend=-1) != 0
        marginals = crf.forward_backward(emissions, is_first, self.coupling).marked

        suspect_indices = np.flatnonzero(marginals >= _SUSPECT_THRESHOLD)
        surprisals = -np.log1p(
            -np.minimum(marginals[suspect_indices], _MAX_PROBABILITY)
        )
        # Summing float32 terms in float64 is exact, so a score does not depend on earlier texts.
        prefix_sums = np.r_[
            0, np.cumsum(surprisals.astype(np.float32), dtype=np.float64)
        ]
        # Offset each text by one passage length so that no passage overlaps the previous text.
        positions = suspect_indices + _PASSAGE_TOKENS * text_indices[suspect_indices]
        passage_evidence = (
            prefix_sums[1:]
            - prefix_sums[positions.searchsorted(positions - _PASSAGE_TOKENS, "right")]
        )
        evidence = np.zeros(len(texts))
        np.maximum.at(evidence, text_indices, marginals)
        np.maximum.at(evidence, text_indices[suspect_indices], passage_evidence)
        return _TaggedBatch(
            words, word_bounds, tokens_by_word, text_indices, marginals, evidence
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._tokens_of)

    def _tokens_of(self, words: list[str]) -> pa.Array:
        tokens = [
            [(*m.span(), self.emission(m[0])) for m in TOKEN_PATTERN.finditer(word)]
            for word in words
        ]
        return pa.array(tokens, _TOKENS_TYPE)


def train_tagger(sequences: DataFrame, *, max_tokens: int = 400_000) -> ToxicityTagger:
    """Fit the CRF on rows of equal-length ``tokens`` and ``tags`` arrays (true means toxic).

    Rows are split into windows and sampled by hash, up to ``max_tokens`` tokens. A quarter of the
    sample is reserved for windows with a toxic token, which are rare, and another quarter for hard
    negatives (clean uses of those tokens). Null tokens and tags are dropped. Returns an untrained
    tagger if there are no toxic tokens.
    """
    pairs = F.filter(
        arrays_zip("tokens", "tags"),
        lambda p: isnotnull(p["tokens"]) & isnotnull(p["tags"]),
    )
    starts = sequence(lit(1), greatest(size("pairs"), lit(1)), lit(_WINDOW_TOKENS))
    slices = transform(starts, lambda start: F.slice("pairs", start, _WINDOW_TOKENS))
    pairs_df = sequences.select(pairs.alias("pairs"))
    windows = materialize(pairs_df.select(explode(slices).alias("window")))
    has_toxic = array_contains(col("window.tags"), True)
    quarter_size = max_tokens // _WINDOW_TOKENS // 4

    def sample_windows(condition: Column, limit: int) -> pa.ListArray:
        sampled = windows.filter(condition).orderBy(xxhash64("window")).limit(limit)
        return sampled.toArrow()["window"].combine_chunks()

    toxic_windows = sample_windows(has_toxic, quarter_size)
    if not len(toxic_windows):
        return ToxicityTagger()
    toxic_tokens = pc.filter(*toxic_windows.flatten().flatten()).unique().to_pylist()
    is_hard = exists(col("window.tokens"), lambda token: token.isin(toxic_tokens))
    clean_windows = sample_windows(~has_toxic & is_hard, quarter_size), sample_windows(
        ~has_toxic & ~is_hard, 2 * quarter_size
    )
    sample = pa.concat_arrays([toxic_windows, *clean_windows])

    tokens, tags = sample.flatten().flatten()
    encoded_tokens = tokens.dictionary_encode()
    feature_ids = {}
    features = [
        [
            feature_ids.setdefault(feature, len(feature_ids))
            for feature in token_features(token.lower())
        ]
        for token in encoded_tokens.dictionary.to_pylist()
    ]
    weights, coupling = crf.fit(
        features,
        encoded_tokens.indices.to_numpy(),
        tags.to_numpy(zero_copy_only=False),
        np.diff(sample.value_parent_indices().to_numpy(), prepend=-1) != 0,
    )
    return ToxicityTagger(dict(zip(feature_ids, weights.tolist())), coupling)


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 3000,
    max_tokens: int = 400_000,
) -> ToxicityTagger:
    """Train a tagger from document-level ``labels`` with ``doc_id`` and ``toxic`` columns.

    Samples up to ``documents_per_class`` documents from each class, derives token labels from the
    cues found in them, and tunes the tolerance on the same sample. Labels that are not 0 or 1, or
    that match no document, are ignored. Returns an untrained tagger unless both classes are
    present.
    """
    sample = sample_training_documents(docs, labels, documents_per_class)
    tagger = train_tagger(
        label_tokens(sample, find_cues(sample)), max_tokens=max_tokens
    )
    texts = sample.select("toxic", array_join("tokens", " ").alias("text"))
    evidence_df = with_text_udf_columns(texts, tagger.weigh, "evidence double").drop(
        "text"
    )
    toxic, evidence = (column.to_numpy() for column in evidence_df.toArrow().columns)
    candidates = [replace(tagger, tolerance=tolerance) for tolerance in _TOLERANCES]
    errors = [
        np.square(candidate.score(evidence) - toxic).sum() for candidate in candidates
    ]
    # Pick the lowest tolerance whose squared error is within 1 (one document) of the minimum.
    return next(
        candidate
        for candidate, error in zip(candidates, errors)
        if error <= min(errors) + 1
    )


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add or replace ``score`` and ``spans``, computed from the full ``text`` without a shuffle.

    A span is a run of tokens with marginals of at least 0.5. It holds zero-based, end-exclusive
    code point offsets and its highest marginal. See ``ToxicityTagger`` for how the marginals are
    aggregated into the score. Null or empty text scores 0 and has no spans. Each input row,
    including duplicates, yields one output row with its other columns preserved, so an empty input
    gives an empty result.
    """
    return with_text_udf_columns(docs, tagger.tag, _RESULT_SCHEMA)


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), tagger)
    return scored.filter(col("score") < threshold).select("row.*")


def _spans(batch: _TaggedBatch) -> pa.ListArray:
    toxic_indices = np.flatnonzero(batch.marginals >= 0.5)
    text_indices = batch.text_of[toxic_indices]
    tokens_by_word = batch.tokens_by_word
    span_starts = np.flatnonzero(
        (np.diff(toxic_indices, prepend=-2) > 1)
        | (np.diff(text_indices, prepend=-1) != 0)
    )
    char_offsets = np.r_[0, np.cumsum(pc.utf8_length(batch.words).to_numpy())]
    word_indices = (
        tokens_by_word.offsets.to_numpy().searchsorted(toxic_indices, side="right") - 1
    )
    word_offsets = (
        char_offsets[word_indices] - char_offsets[batch.word_bounds[text_indices]]
    )
    starts, ends = (
        word_offsets + tokens_by_word.values.field(name).to_numpy()[toxic_indices]
        for name in ("start", "end")
    )
    spans = pa.StructArray.from_arrays(
        [
            starts[span_starts].astype(np.int32),
            np.maximum.reduceat(ends, span_starts).astype(np.int32),
            np.maximum.reduceat(batch.marginals[toxic_indices], span_starts),
        ],
        ["start", "end", "probability"],
    )
    list_offsets = text_indices[span_starts].searchsorted(
        np.arange(len(batch.evidence) + 1)
    )
    return pa.ListArray.from_arrays(list_offsets, spans)
