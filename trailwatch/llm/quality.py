"""Document quality by weak supervision: rules vote, and their accuracies are learned unlabelled.

Each rule calls a document good or bad, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates from the rules' agreement how often each is right on good and on bad documents.
The posterior then weighs the votes, so one unreliable rule cannot reject a document by itself.
Everything that touches documents is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trailwatch.functions.vectors import bind_once
from trailwatch.llm.tables import WORD_PATTERN
from trailwatch.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
_REPEAT_WINDOW_WORDS = 3
# Every estimate starts from five imagined cases of which four are good, or rightly judged. This
# tells the two classes apart, and keeps the estimates sane on a small corpus.
_PRIOR_CASES, _PRIOR_RATE = 5, 0.8


@dataclass(frozen=True)
class LabellingRule:
    """Two SQL conditions on the columns of ``text_signals``. If neither holds, it abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)

    @classmethod
    def on_ratio(
        cls, name: str, part: str, whole: str, good: str, bad: str
    ) -> LabellingRule:
        """A rule that compares ``part / whole``, and abstains where the whole is 0."""
        ratio = f"try_divide({part}, {whole})"
        return cls(name, f"{ratio} {good}", f"{ratio} {bad}")


RULES = (
    LabellingRule("length", good="n_words >= 100", bad="n_words < 20"),
    LabellingRule.on_ratio(
        "word_length",
        "word_chars",
        "n_words",
        "BETWEEN 3 AND 9",
        "NOT BETWEEN 2 AND 14",
    ),
    LabellingRule.on_ratio("symbols", "n_symbols", "n_words", "< 0.03", "> 0.1"),
    LabellingRule.on_ratio("letters", "n_letters", "word_chars", "> 0.9", "< 0.75"),
    LabellingRule.on_ratio("capitals", "n_capitals", "n_letters", "< 0.15", "> 0.5"),
    LabellingRule.on_ratio(
        "function_words", "n_short_words", "n_words", "> 0.1", "< 0.02"
    ),
    LabellingRule.on_ratio(
        "sentences",
        "n_sentences",
        "n_words",
        "BETWEEN 0.02 AND 0.25",
        "NOT BETWEEN 0.004 AND 0.5",
    ),
    LabellingRule.on_ratio(
        "repeated_lines", "n_dup_lines", "n_lines", "< 0.2", "> 0.5"
    ),
    LabellingRule.on_ratio(
        "repeated_phrases", "n_repeat_words", "n_words", "< 0.25", "> 0.45"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and per rule how often its votes are right on each class."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Per rule, what each vote adds to the log-odds that a document is good."""
        return [
            {
                GOOD: log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def prior_log_odds(self) -> float:
        """The log-odds of a document on which all rules abstain."""
        return log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with this array of votes is good."""
        log_odds = lit(self.prior_log_odds())
        for rule, adds in enumerate(self.evidence()):
            vote = votes[rule]
            log_odds += (
                when(vote == GOOD, adds[GOOD]).when(vote == BAD, adds[BAD]).otherwise(0)
            )
        return 1 / (1 + exp(-log_odds))


def text_signals(docs: DataFrame) -> DataFrame:
    """For each row its ``doc_id`` and counts over its whole text, all 0 for a null or empty one.

    Words end at ASCII white space. ``n_dup_lines`` counts the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in three-word windows that occur more than once.
    ``n_short_words`` counts words of up to three small letters, which stand in for the function
    words of any alphabetic language.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    parts = docs.select(
        "doc_id",
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    word_chars = length(array_join("words", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_letters": word_chars - matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_short_words": matches(r"\s\p{Ll}{1,3}+(?!\S)"),
        "n_sentences": matches(r"[.!?。](?!\S)"),
    }
    return parts.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int],
    n_rules: int,
    *,
    max_passes: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Run expectation-maximisation on the number of documents with each pattern of votes.

    An abstention says nothing about a document. It stops when no estimate moves by ``tolerance``.
    """

    def rate(hits: float, misses: float) -> float:
        return (hits + _PRIOR_CASES * _PRIOR_RATE) / (hits + misses + _PRIOR_CASES)

    def estimates(model: LabelModel) -> tuple[float, ...]:
        return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad

    model = LabelModel(_PRIOR_RATE, (_PRIOR_RATE,) * n_rules, (_PRIOR_RATE,) * n_rules)
    for _ in range(max_passes):
        evidence, all_good = model.evidence(), 0.0
        on_good = [dict.fromkeys(adds, 0.0) for adds in evidence]
        on_bad = [dict.fromkeys(adds, 0.0) for adds in evidence]
        for votes, documents in sorted(patterns.items()):
            log_odds = model.prior_log_odds() + sum(
                adds[v] for adds, v in zip(evidence, votes)
            )
            good = documents * (1 + tanh(log_odds / 2)) / 2
            all_good += good
            for rule, vote in enumerate(votes):
                on_good[rule][vote] += good
                on_bad[rule][vote] += documents - good
        before = estimates(model)
        model = LabelModel(
            rate(all_good, sum(patterns.values()) - all_good),
            tuple(rate(cast[GOOD], cast[BAD]) for cast in on_good),
            tuple(rate(cast[BAD], cast[GOOD]) for cast in on_bad),
        )
        if all(
            abs(old - new) < tolerance for old, new in zip(before, estimates(model))
        ):
            break
    return model


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> tuple[DataFrame, LabelModel]:
    """Judge every row by a label model that is fitted to the votes on all of them.

    Returns the model, after a table of ``text_signals`` with ``votes``, ``quality`` (the
    posterior), ``base_failed`` (too short or too repetitive for any vote to save it) and ``kept``.
    Null and empty texts fail the base. Repeated rows each count and each give a row, an empty
    table gives no rows, and other columns are ignored.

    The texts are read once and never shuffled. The fit sees only the counts of the vote patterns,
    of which there are at most three to the power of the number of rules.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    votes = array(*(rule.vote() for rule in rules))
    voted = materialize(text_signals(docs)).withColumn("votes", votes)
    patterns = {
        tuple(cast): count for cast, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(patterns, len(rules))

    words = col("n_words")
    failed = (words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * words
    )
    judged = voted.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": failed}
    )
    kept = ~col("base_failed") & (col("quality") >= min_probability)
    return judged.withColumn("kept", kept), model


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, so a text of n words costs n log n."""
    count = size(words) - (_REPEAT_WINDOW_WORDS - 1)
    windows = transform(
        sequence(lit(0), count - 1),
        lambda at: struct(
            concat_ws(" ", *(words[at + i] for i in range(_REPEAT_WINDOW_WORDS))).alias(
                "words"
            ),
            at.alias("at"),
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = get(ordered, i - 1)["words"]
            after = get(ordered, i + 1)["words"]
            return (window["words"] == before) | (window["words"] == after)

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda at, i: least(get(starts, i + 1) - at, lit(_REPEAT_WINDOW_WORDS)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    starts = bind_once(sort_array(windows), repeated_starts)
    return when(count > 1, bind_once(starts, covered)).otherwise(0)
