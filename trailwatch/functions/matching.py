"""Term and keyword matching for detections.

Both ignore ASCII case. Neither parses SQL, so text in comments and literals also matches.

* A *term* must not be adjacent to an ASCII letter or digit: ``Transactions`` matches
  ``Transactions_old`` but not ``TransactionsArchive``.
* A *keyword* must not be adjacent to an underscore either, and a space in it matches any run of
  whitespace: ``GRANT`` does not match ``grant_date``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
)

from trailwatch.functions.columns import (
    ColumnOrName,
    column,
    quote_identifier,
    sql_text,
)

_TERM_START = r"\P{Alnum}"
_TERM_END = r"(?!\p{Alnum})"
_KEYWORD_START, _KEYWORD_END = r"\W", r"(?!\w)"
_ANY_TERM_FROM = f"(?:^|{_TERM_START})(?i:"
_ANY_TERM_TO = f"){_TERM_END}"


def has_term(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term. Terms are literals; an empty one never matches."""
    return _prepend_space(text).rlike(term_regex(terms))


def has_prefix(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Match like ``has_term``, but with no trailing boundary: ``hr.`` matches ``hr.Rosters``."""
    return _prepend_space(text).rlike(_TERM_START + _literal_alternation(prefixes))


def has_substring(text: ColumnOrName, parts: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    return column(text).rlike(_literal_alternation(parts))


def has_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords."""
    return _prepend_space(text).rlike(keyword_regex(keywords))


def term_regex(terms: Iterable[str]) -> str:
    """Build the regex for ``has_term``. The searched text must have a space prepended."""
    return _TERM_START + _literal_alternation(terms) + _TERM_END


def keyword_regex(keywords: Iterable[str]) -> str:
    """Build the regex for ``has_keyword``. The searched text must have a space prepended."""
    return _KEYWORD_START + _keyword_alternation(keywords) + _KEYWORD_END


def extract_keywords(text: ColumnOrName, vocabulary: Iterable[str]) -> Column:
    """Extract the matching keywords as a semicolon-separated string, which is usually empty.

    For keywords in the vocabulary, ``has_keyword`` gives the same result on this string as on the
    original text, so a long statement is scanned only once however many keyword lists are checked.
    """
    longest_first = sorted(
        vocabulary, key=lambda keyword: len(keyword.split()), reverse=True
    )
    # Capturing inside a lookahead also finds overlapping keywords.
    pattern = (
        f"{_KEYWORD_START}(?=({_keyword_alternation(longest_first)}){_KEYWORD_END})"
    )
    return array_join(regexp_extract_all(_prepend_space(text), lit(pattern), 1), ";")


def term_pattern(terms: ColumnOrName) -> Column:
    """Build a ``regexp_like`` pattern matching any term in an array column of non-empty terms."""
    escaped = transform(terms, lambda term: regexp_replace(term, r"\p{Punct}", r"\\$0"))
    alternation = array_join(escaped, "|")
    return concat(lit(_ANY_TERM_FROM), alternation, lit(_ANY_TERM_TO))


def term_pattern_sql(terms: str) -> str:
    """Return ``term_pattern`` for the named column as a Spark SQL expression."""
    escape_lambda = r"term -> regexp_replace(term, r'\p{Punct}', r'\\$0')"
    alternation = (
        f"array_join(transform({quote_identifier(terms)}, {escape_lambda}), '|')"
    )
    return (
        f"concat({sql_text(_ANY_TERM_FROM)}, {alternation}, {sql_text(_ANY_TERM_TO)})"
    )


def words(text: ColumnOrName) -> Column:
    """Split the text into distinct lowercase ASCII alphanumeric words, always including ''.

    If a text contains a term, its words always include that term's ``longest_word``. This allows
    matching against a table of terms with an equi-join.
    """
    normalized = lower(regexp_replace(text, r"\P{Alnum}+", " "))
    return array_distinct(split(concat(normalized, lit(" ")), " "))


def longest_word(term: ColumnOrName) -> Column:
    """Return the longest ASCII alphanumeric word in lowercase, or '' if there is none."""
    words_with_length = transform(
        words(term), lambda word: struct(length(word), word.alias("word"))
    )
    return array_max(words_with_length)["word"]


def _prepend_space(text: ColumnOrName) -> Column:
    """Prepend a space so that every word follows a separator that a pattern can match first.

    This is about three times as fast as using a lookbehind.
    """
    return concat(lit(" "), text)


def _keyword_alternation(keywords: Iterable[str]) -> str:
    return _literal_alternation(
        (" ".join(keyword.split()) for keyword in keywords), space=r"\s++"
    )


def _literal_alternation(literals: Iterable[str], space: str = " ") -> str:
    """Build a regex alternation of literals, with a prefix lookahead to reject most words early."""
    split_literals = [literal.split(" ") for literal in literals if literal]
    if not split_literals:
        return "(?!)"
    chars_by_position = (
        "".join(chars) for chars in zip(*(parts[0][:3] for parts in split_literals))
    )
    char_classes = (
        "".join(sorted(set(chars + chars.swapcase()))) for chars in chars_by_position
    )
    prefix_pattern = "".join(
        f"[{re.escape(char_class)}]" for char_class in char_classes
    )
    alternation = "|".join(
        space.join(map(re.escape, parts)) for parts in split_literals
    )
    return f"(?={prefix_pattern})(?i:{alternation})"
