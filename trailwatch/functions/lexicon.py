"""Single-pass text search for any number of terms and keywords.

The phrases are merged into a trie and compiled to one regular expression, so the search runs in
the JVM. At each word the regex follows a single path through the trie, whereas a flat alternation
would try every phrase in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count, groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from trailwatch.functions.columns import ColumnOrName, quote_identifier, sql_text

_BOUNDARY_PATTERN = r"\P{Alnum}"
_ATOM_PATTERN = re.compile(r"(?<=\S)(\s+)|(.)", re.ASCII | re.DOTALL)


class Lexicon:
    """A multi-pattern matcher for terms and keywords (see ``trailwatch.functions.matching``)."""

    def __init__(self, terms: Iterable[str] = (), keywords: Iterable[str] = ()) -> None:
        normalized_keywords = (" ".join(keyword.split()) for keyword in keywords)
        phrases = {
            phrase.encode().lower().decode()
            for phrase in (*terms, *normalized_keywords)
            if phrase
        }
        trie_pattern = (
            _build_trie_pattern(sorted(set(map(_split_into_atoms, phrases))))
            if phrases
            else "(?!)"
        )
        self.pattern = f"{_BOUNDARY_PATTERN}(?i:{trie_pattern}){_BOUNDARY_PATTERN}"
        candidates = ("x" * length for length in count(1))
        self._filler = next(
            word for word in candidates if not any(word in phrase for phrase in phrases)
        )

    def gist(self, text: str) -> Column:
        """Reduce the named column to its matching phrases, usually only a few characters.

        For terms and keywords in the lexicon, ``has_term``, ``has_keyword`` and ``term_pattern``
        give the same result on the reduced text as on the original. The longest match at each
        start position is kept, along with the character on either side. Everything else is replaced
        by a filler word that occurs in no phrase, so a match cannot span removed text.
        """
        return expr(self.gist_sql(text))

    def gist_sql(self, text: str) -> str:
        """Return ``gist`` as Spark SQL. Capturing in a lookahead also finds overlapping phrases."""
        pattern = sql_text(f"(?=({self.pattern}))")
        filler = sql_text(self._filler)
        matches = f"regexp_extract_all(concat(' ', {quote_identifier(text)}, ' '), {pattern}, 1)"
        return f"concat({filler}, array_join({matches}, {filler}), {filler})"

    def may_be_in(self, text: ColumnOrName) -> Column:
        """Check whether the text may contain a phrase. Near matches can give false positives."""
        return concat(lit(" "), text, lit(" ")).rlike(self.pattern)


def _split_into_atoms(phrase: str) -> tuple[str, ...]:
    """Split a phrase into regex atoms, one per character or non-leading run of whitespace."""
    return tuple(
        r"\s+" if whitespace else re.escape(char)
        for whitespace, char in _ATOM_PATTERN.findall(phrase)
    )


def _build_trie_pattern(paths: list[tuple[str, ...]]) -> str:
    """Build a longest-match regex from sorted paths: their common prefix, then the branches."""
    prefix = commonprefix(paths)
    suffixes = [path[len(prefix) :] for path in paths]
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(filter(None, suffixes), itemgetter(0))
    ]
    if not branches:
        return "".join(prefix)
    return f"{''.join(prefix)}(?:{'|'.join(branches)}){'' if suffixes[0] else '?'}"
