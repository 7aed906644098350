"""Join-based word and n-gram backoff scoring, for language models too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    unhex,
    zeroifnull,
)

from trailwatch.functions.vectors import bind_once
from trailwatch.llm.tables import unique_column_name
from trailwatch.llm.texts import normalized_text
from trailwatch.operators.grouping import union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

UNDETERMINED = "und"
LETTERS_PATTERN = r"\p{L}[\p{L}\p{M}]*"
WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageTable:
    """A language model stored as a DataFrame of ``lang``, ``order``, ``feature`` and ``gain``.

    A gain is a feature's log frequency minus the log frequency assigned to unseen features.
    """

    gains: DataFrame
    n_languages: int
    first_language: str | None
    longest_gram: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``. Each distinct word is scored once."""
        if not self.n_languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        key_col = unique_column_name(docs, "key")
        result_col = unique_column_name(docs, "result")
        digest = unhex(sha2(normalized_text(), 256))
        words = regexp_extract_all(lower(normalized_text()), lit(LETTERS_PATTERN), 0)
        # Duplicate texts are aggregated together, which does not change their mean scores.
        word_counts = materialize(
            docs.select(digest.alias("digest"), words.alias("words"))
            .select("digest", explode("words").alias("word"))
            .groupBy("digest", "word")
            .count()
        )
        predictions = self._verdicts(word_counts).toDF(key_col, result_col)
        joined = lookup_join(
            docs.withColumn(key_col, digest), materialize(predictions), [key_col]
        )
        output_columns = {
            "lang_pred": coalesce(col(result_col)["lang"], lit(UNDETERMINED)),
            "score": coalesce(col(result_col)["score"], lit(0.0)),
        }
        return joined.withColumns(output_columns).drop(key_col, result_col)

    def _verdicts(self, word_counts: DataFrame) -> DataFrame:
        word_scores = self._word_scores(word_counts.select("word").distinct())
        total_gains = (
            lookup_join(word_counts, word_scores, ["word"], "inner")
            .select("digest", "count", inline("gains"))
            .groupBy("digest", "lang")
            .agg(F.sum(col("count") * col("gain")).alias("gain"))
        )
        text_lengths = word_counts.groupBy("digest").agg(
            F.sum("count").alias("n_words")
        )
        # A language with no matching features for a text has no row here; its likelihood is 1.
        likelihood = exp(col("gain") / col("n_words"))
        best_language = min_by("lang", struct(-col("gain"), "lang"))
        normalizer = zeroifnull(F.sum(likelihood)) + self.n_languages - count("lang")
        prediction = struct(
            coalesce(best_language, lit(self.first_language)).alias("lang"),
            (coalesce(F.max(likelihood), lit(1.0)) / normalizer).alias("score"),
        )
        return (
            text_lengths.join(total_gains, "digest", "left")
            .groupBy("digest")
            .agg(prediction)
        )

    def _word_scores(self, words: DataFrame) -> DataFrame:
        """Return ``gains``, the mean gain per language, for each word with a matching feature."""
        features = materialize(_group_gains(self.gains, "order", "feature"))
        unmatched_words, matches_by_order = words, []
        for order in (WORD_ORDER, *range(self.longest_gram, 0, -1)):
            unmatched_words = materialize(unmatched_words)
            word_features = unmatched_words.select(
                "word", explode(_extract_features(order)).alias("feature")
            )
            vocab = features.filter(col("order") == order).drop("order")
            matches = materialize(
                lookup_join(
                    word_features.groupBy("word", "feature").count(),
                    vocab,
                    ["feature"],
                    "inner",
                )
            )
            matches_by_order.append(matches)
            unmatched_words = unmatched_words.join(matches, "word", "left_anti")
        all_matches = union_all(matches_by_order)
        match_counts = all_matches.groupBy("word").agg(F.sum("count").alias("size"))
        mean_gains = (
            all_matches.select("word", "count", inline("gains"))
            .groupBy("word", "lang")
            .agg(F.sum(col("count") * col("gain")).alias("gain"))
            .join(match_counts, "word")
            .withColumn("gain", col("gain") / col("size"))
        )
        return materialize(_group_gains(mean_gains, "word"))


def sliding_ngrams(word_col: str, length: int) -> Column:
    """Return a window of up to ``length`` characters at each position of the space-padded word."""

    # Slicing a character array takes constant time; slicing a string scans it from the start.
    def build_windows(chars: Column) -> Column:
        return transform(
            chars, lambda _, i: array_join(F.slice(chars, i + 1, length), "")
        )

    return bind_once(split(concat(lit(" "), word_col, lit(" ")), ""), build_windows)


def _extract_features(order: int) -> Column:
    if order == WORD_ORDER:
        return array("word")
    return F.filter(
        sliding_ngrams("word", order), lambda ngram: F.length(ngram) == order
    )


def _group_gains(gains: DataFrame, *keys: str) -> DataFrame:
    return gains.groupBy(*keys).agg(collect_list(struct("lang", "gain")).alias("gains"))
