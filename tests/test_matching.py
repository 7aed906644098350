"""Tests for term and keyword matching, using examples and a naive reference implementation."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import array_contains, lit, regexp_like

from tests.results import get_single_row, rows
from trailwatch.functions import matching

ALPHANUMERIC = string.ascii_letters + string.digits
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def holds(spark, matcher, text, terms) -> bool:
    return get_single_row(
        spark.range(1).select(matcher(lit(text), terms).alias("found"))
    )["found"]


def reference_match(text: str, term: str, word_characters: str) -> bool:
    text, term = f" {text.translate(ASCII_LOWERCASE_MAP)} ", term.translate(
        ASCII_LOWERCASE_MAP
    )
    return any(
        text.startswith(term, i)
        and text[i - 1] not in word_characters
        and text[i + len(term)] not in word_characters
        for i in range(1, len(text) - len(term))
    )


@pytest.fixture(scope="module")
def jumbles(spark):
    """Generate random strings from near matches, separators and case-folding edge cases."""
    fragments = [
        "add",
        "ADD",
        "member",
        "role",
        "a.b",
        "aXb",
        "é",
        "É",
        "K",
        "K",
        "İ",
        "😀",
    ]
    fragments += ["_", "1", " ", " ", "  ", "\t", "\n", "\x0b", " ", "[", "(*)", "\\E"]
    fragments += ["add member", "Add\t Member\nrole", "member  ROLE"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(3000)]
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("payments.Transactions", True),
        ("[transactions]", True),
        ("Transactions_old", True),
        ("éTransactions😀", True),
        ("TransactionsArchive", False),
        ("Transactions2", False),
        ("", False),
    ],
)
def test_has_term_requires_word_boundaries(spark, text, expected):
    assert holds(spark, matching.has_term, text, ["Transactions"]) is expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("alter\r\n\tTABLE t", True),
        ("SELECT 1 -- drop", True),
        ("DROPPED", False),
        ("drop_date", False),
        ("ALTER INDEX", False),
    ],
)
def test_has_keyword_spans_whitespace_and_treats_underscore_as_word_char(
    spark, text, expected
):
    assert holds(spark, matching.has_keyword, text, ["ALTER TABLE", "DROP"]) is expected


def test_has_prefix_requires_only_leading_word_boundary(spark):
    assert holds(spark, matching.has_prefix, "FROM HR.Rosters", ["hr."])
    assert not holds(spark, matching.has_prefix, "FROM chr.Timeline", ["hr."])


def test_has_substring_matches_inside_words(spark):
    assert holds(
        spark, matching.has_substring, "OldTRANSACTIONSArchive", ["Transactions"]
    )


@pytest.mark.parametrize(
    "test",
    [
        matching.has_term,
        matching.has_keyword,
        matching.has_prefix,
        matching.has_substring,
    ],
)
@pytest.mark.parametrize("sought", [[], [""]])
def test_empty_search_terms_never_match(spark, test, sought):
    assert not holds(spark, test, "a  b", sought)


def test_matches_keyword_at_end_of_very_long_text(spark):
    text = "ALTER" + " " * 200_000 + "x, " * 100_000 + "ALTER ROLE"
    assert holds(spark, matching.has_keyword, text, ["ALTER ROLE"])


@pytest.mark.parametrize(
    "term", ["add", "a.b", "add member", "é", "k", "(*)", "\\E", "_1"]
)
def test_term_matchers_agree_with_reference_implementation(jumbles, term):
    matches_df = jumbles.select(
        "text",
        matching.has_term("text", [term]).alias("by_literal"),
        regexp_like("text", matching.term_pattern(lit([term]))).alias("by_column"),
        array_contains(matching.words("text"), matching.longest_word(lit(term))).alias(
            "joins"
        ),
    )
    results = rows(matches_df)
    assert any(row["by_literal"] for row in results)
    for row in results:
        expected = reference_match(row["text"], term, ALPHANUMERIC)
        assert (row["by_literal"], row["by_column"]) == (expected, expected), row
        assert row["joins"] or not expected, row


@pytest.mark.parametrize("keyword", ["ADD", "ADD MEMBER", "MEMBER ROLE", "ROLE"])
def test_extract_keywords_preserves_keyword_matches(jumbles, keyword):
    extracted_keywords = matching.extract_keywords(
        "text", ["ADD", "ADD MEMBER", "MEMBER ROLE", "ROLE"]
    )
    matches_df = jumbles.select(
        "text",
        matching.has_keyword("text", [keyword]).alias("in_text"),
        matching.has_keyword(extracted_keywords, [keyword]).alias("in_summary"),
    )
    results = rows(matches_df)
    assert any(row["in_text"] for row in results)
    for row in results:
        single_spaced = b" ".join(row["text"].encode().split()).decode()
        expected = reference_match(single_spaced, keyword, ALPHANUMERIC + "_")
        assert (row["in_text"], row["in_summary"]) == (expected, expected), row
