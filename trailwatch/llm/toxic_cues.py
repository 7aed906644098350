"""Derive weak token labels from document labels, to train a tagger without span annotations.

A cue is a word or prefix that occurs in toxic documents but rarely in clean ones. Tokens in a toxic
document that match a cue are labeled toxic, and all others clean. There is no built-in word list:
cues for every language are learned from the labels.
"""

from __future__ import annotations

from collections.abc import Collection
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    inline,
    least,
    left,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from trailwatch.llm.texts import with_text_udf_columns
from trailwatch.operators.grouping import top_n_per_group
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
STEM_LENGTHS = range(3, 11)
_WORD_END = "$"
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 15
# Log-likelihood ratio thresholds: the first accepts a cue outright, and the second accepts one that
# is needed to cover some of the remaining toxic documents.
_CERTAIN, _LIKELY = 14.0, 7.0
_MAX_CONTEXTS_PER_DOCUMENT = 4
_MIN_UNCOVERED_FRACTION = 0.05


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and ``tokens`` for up to ``per_class`` documents per label.

    Documents are sampled by id hash and deduplicated by MinHash, so that rare words in a heavily
    duplicated text are not mistaken for cues. Tokenization and lowercasing run in Python so that
    they use the same Unicode tables as scoring.
    """
    valid_labels_df = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("label")
    ).dropna()
    clean_df, toxic_df = (
        valid_labels_df.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    selected_df = docs.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    tokenized_df = with_text_udf_columns(
        selected_df, _tokenize_lowercase, "tokens array<string>"
    )
    sample_df = tokenized_df.select(
        "doc_id", (col("label") == 1).alias("toxic"), "tokens"
    )
    shingles = transform(
        "tokens",
        lambda token, i: xxhash64(token, get("tokens", i + 1), get("tokens", i + 2)),
    )
    minhash_df = sample_df.withColumn("signature", array_min(shingles))
    deduped_df = top_n_per_group(minhash_df, ["toxic", "signature"], ["doc_id"], 1)
    return materialize(deduped_df.select("doc_id", "toxic", "tokens"))


def find_cues(sample_df: DataFrame) -> set[str]:
    """Find the cues in the output of ``sample_training_documents``.

    Whole-word cues end in ``$``; all others are prefixes.
    """
    token_counts_df = (
        sample_df.select("toxic", explode(array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("in_toxic", "in_clean"))
    stem_counts_df = materialize(
        _explode_stems(token_counts_df).groupBy("stem").agg(*sum_exprs)
    )
    total_toxic, total_clean = stem_counts_df.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not total_toxic or not total_clean:
        return set()
    # Amount that each toxic occurrence adds to, and each clean occurrence subtracts from, a stem's
    # log-likelihood ratio.
    toxic_weight = log(
        (total_toxic + total_clean) / (total_toxic + total_clean / _MIN_LIFT)
    )
    clean_penalty = log(_MIN_LIFT) - toxic_weight
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    candidates_df = stem_counts_df.filter(
        (in_toxic > 1) & (in_toxic / total_toxic >= _MIN_LIFT * in_clean / total_clean)
    )
    # Stems with less support can never be selected, so prune them before collecting to the driver.
    min_support = floor((_LIKELY + clean_penalty * in_clean) / toxic_weight)
    candidates_df = materialize(
        candidates_df.filter(_MAX_CONTEXTS_PER_DOCUMENT * in_toxic >= min_support)
    )
    stats_df = _candidate_occurrence_stats(
        sample_df.filter("toxic"), candidates_df
    ).filter(col("contexts") >= min_support)
    return _select_cues(stats_df.toArrow().sort_by("stem"), toxic_weight, clean_penalty)


def label_tokens(sample_df: DataFrame, cues: Collection[str]) -> DataFrame:
    """Return the sample's ``tokens`` and ``tags``, dropping toxic documents that match no cue."""
    pattern = f"^(?:{'|'.join(sorted(cues)) or '(?!)'})"
    tags = transform("tokens", lambda token: col("toxic") & token.rlike(pattern))
    tagged_df = sample_df.withColumn("tags", tags)
    return tagged_df.filter(~col("toxic") | array_contains("tags", True)).select(
        "tokens", "tags"
    )


def _tokenize_lowercase(texts: pa.Array) -> list[pa.Array]:
    tokens = [
        [token.lower() for token in TOKEN_PATTERN.findall(text)]
        for text in texts.to_pylist()
    ]
    return [pa.array(tokens, pa.list_(pa.string()))]


def _explode_stems(tokens_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``stem`` of its token: its prefixes and the whole word."""
    length = col("length")
    whole_word = concat("token", lit(_WORD_END))
    return (
        tokens_df.withColumn("length", explode(lit([0, *STEM_LENGTHS])))
        .filter(length <= F.length("token"))
        .withColumn(
            "stem", when(length > 0, left("token", length)).otherwise(whole_word)
        )
    )


def _candidate_occurrence_stats(
    toxic_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the toxic documents containing each candidate and its number of distinct contexts.

    The context count is the smaller of the numbers of distinct preceding and following tokens.
    """
    tokens_with_context = transform(
        "tokens",
        lambda token, i: struct(
            token.alias("token"),
            F.hash(get("tokens", i - 1)).alias("before"),
            F.hash(get("tokens", i + 1)).alias("after"),
        ),
    )
    occurrences_df = _explode_stems(
        toxic_df.select("doc_id", inline(tokens_with_context))
    )
    return (
        lookup_join(occurrences_df, candidates_df, ["stem"], "inner")
        .groupBy("stem", "in_clean")
        .agg(
            collect_set(xxhash64("doc_id")).alias("documents"),
            least(count_distinct("before"), count_distinct("after")).alias("contexts"),
        )
    )


def _select_cues(
    candidates: pa.Table, toxic_weight: float, clean_penalty: float
) -> set[str]:
    """Select high-confidence cues, then greedily add cues that cover the remaining toxic documents.

    A stem is scored by its distinct contexts, capped per document. An insult that recurs in varied
    contexts therefore scores higher, while a passage duplicated across documents counts only once.
    """
    if not candidates.num_rows:
        return set()
    doc_lists = candidates["documents"].combine_chunks()
    stem_indices = doc_lists.value_parent_indices().to_numpy()
    doc_hashes, doc_indices = np.unique(
        doc_lists.flatten().to_numpy(), return_inverse=True
    )
    context_counts = candidates["contexts"].to_numpy()
    penalties = clean_penalty * candidates["in_clean"].to_numpy()

    doc_counts = np.bincount(stem_indices)
    score_per_doc = toxic_weight * np.minimum(
        context_counts / doc_counts, _MAX_CONTEXTS_PER_DOCUMENT
    )
    is_selected = score_per_doc * doc_counts - penalties >= _CERTAIN
    while True:
        is_uncovered = np.ones(len(doc_hashes), bool)
        is_uncovered[doc_indices[is_selected[stem_indices]]] = False
        coverage_gain = np.bincount(stem_indices, is_uncovered[doc_indices])
        scores = score_per_doc * coverage_gain - penalties
        has_min_coverage = coverage_gain >= max(
            2, _MIN_UNCOVERED_FRACTION * is_uncovered.sum()
        )
        eligible = np.flatnonzero(has_min_coverage & (scores >= _LIKELY))
        if not len(eligible):
            break
        is_selected[
            max(eligible, key=lambda index: (scores[index], context_counts[index]))
        ] = True
    cues = set(candidates["stem"].filter(is_selected).to_pylist())
    return {
        cue
        for cue in cues
        if not any(cue[:length] in cues for length in range(len(cue)))
    }
