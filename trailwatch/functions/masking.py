"""Masking of SQL literals and comments, which may contain personal data or secrets.

A statement is tokenised from left to right into strings, comments, numbers and other text, so no
token starts inside another: an apostrophe in a comment or quoted identifier does not open a string.
A string becomes ``'?'``, a number ``?`` and a comment one space. Unterminated strings and comments
extend to the end of the input, so an excerpt is masked as safely as a full statement. Masking is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from trailwatch.functions.columns import ColumnOrName, first_match
from trailwatch.functions.vectors import bind_once

_STRING = r"'(?:[^']++|'')*+'?"
_COMMENT = r"--[^\r\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_NUMBER = r"[0-9][A-Za-z0-9.]*+"
_QUOTED_NAME = r'"[^"]*+"'
_BRACKETED_NAME = r"\[[^\]]*+\]"
_WORD = r"[\p{L}_][\p{L}0-9_]*+"
_UNMASKED_TOKEN = rf"{_QUOTED_NAME}|{_WORD}|[^'0-9/\[-]|-(?!-)|/(?!\*)"
_MASKED_TOKEN = f"{_STRING}|{_COMMENT}|{_NUMBER}"
# If one bracket is unclosed, all later ones are too. The remainder is then tokenised without
# scanning for each closing bracket, which would take quadratic time.
_TOKEN_OR_REMAINDER = (
    rf"{_MASKED_TOKEN}|(?:{_BRACKETED_NAME}|{_UNMASKED_TOKEN})++|\[(?s:.*+)"
)
_REMAINDER_TOKEN = rf"{_MASKED_TOKEN}|(?:\[|{_UNMASKED_TOKEN})++"


def mask_statement_with_counts(statement: ColumnOrName = "statement") -> Column:
    """Return a struct of ``masked_statement``, ``masked_values`` and ``removed_comments``."""

    def mask_token(piece: Column) -> Column:
        replacements = [
            (_is_string(piece), "'?'"),
            (_is_number(piece), "?"),
            (_is_comment(piece), " "),
        ]
        return first_match(replacements, piece)

    def build_result(tokens: Column) -> Column:
        literals = F.filter(tokens, lambda piece: _is_string(piece) | _is_number(piece))
        return struct(
            concat_ws("", transform(tokens, mask_token)).alias("masked_statement"),
            size(literals).alias("masked_values"),
            size(F.filter(tokens, _is_comment)).alias("removed_comments"),
        )

    def tokenize_remainder(tokens: Column) -> Column:
        last_token = try_element_at(tokens, lit(-1))
        remainder_tokens = regexp_extract_all(last_token, lit(_REMAINDER_TOKEN), 0)
        all_tokens = concat(F.slice(tokens, 1, size(tokens) - 1), remainder_tokens)
        return when(
            last_token.startswith("[") & ~last_token.contains("]"), all_tokens
        ).otherwise(tokens)

    tokens = regexp_extract_all(statement, lit(_TOKEN_OR_REMAINDER), 0)
    return bind_once(bind_once(tokens, tokenize_remainder), build_result)


def mask_statement(statement: ColumnOrName = "statement") -> Column:
    """Return the statement with its literals and comments masked."""
    return mask_statement_with_counts(statement)["masked_statement"]


def _is_string(piece: Column) -> Column:
    return piece.startswith("'")


def _is_number(piece: Column) -> Column:
    return substring(piece, 1, 1).between("0", "9")


def _is_comment(piece: Column) -> Column:
    return piece.startswith("--") | piece.startswith("/*")
