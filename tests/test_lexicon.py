"""Tests that a gist (condensed text) has the same term and keyword matches as the full text. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, array_contains, lit, regexp_like

from tests.results import get_single_row
from trailwatch.functions.lexicon import Lexicon
from trailwatch.functions.matching import has_keyword, has_term, term_pattern

TERMS = [
    "add",
    "ADD member",
    "member role",
    "a.b",
    "a.",
    ".b",
    "a_",
    "x",
    "xx x",
    "é",
    "K",
    "😀",
]
TERMS += [" add", "add ", "add  member", "(*)", "\\E", "_", " ", ""]
KEYWORDS = ["ADD", "add member", "add\tmember role", "MEMBER  ROLE", "a_b", "role"]


def compute_gist(spark, lexicon: Lexicon, text: str | None) -> str | None:
    text_df = spark.range(1).select(lit(text).cast("string").alias("text"))
    return get_single_row(text_df.select(lexicon.gist("text").alias("gist")))["gist"]


def test_pattern_merges_common_prefixes():
    lexicon = Lexicon(["Drop", "deny"], ["DROP  TABLE", "drop user"])
    assert (
        lexicon.pattern == r"\P{Alnum}(?i:d(?:eny|rop(?:\s+(?:table|user))?))\P{Alnum}"
    )


@pytest.mark.parametrize(
    ("text", "gist"),
    [
        ("ALTER ROLE r ADD\nMEMBER [hr]", "x ALTER ROLE x ADD\nMEMBER x[hr]x"),
        ("SELECT three FROM altered", "xx"),
        ("alter_hr", "x alter_x_hr x"),
        (None, None),
    ],
)
def test_gist_keeps_only_phrases_and_boundary_characters(spark, text, gist):
    lexicon = Lexicon(["hr"], ["ALTER", "ALTER ROLE", "ADD MEMBER"])
    assert compute_gist(spark, lexicon, text) == gist


def test_gist_preserves_overlapping_and_punctuated_matches(spark):
    tokens = [
        "add",
        "ADD",
        "member",
        "Role",
        "a",
        "b",
        "x",
        "X",
        "é",
        "É",
        "k",
        "K",
        "😀",
        "1",
    ]
    tokens += [".", "_", " ", " ", " ", "  ", "\t", "\n", "\x00", "\xa0", "(*)", "\\E"]
    tokens += ["add member", "add  member", "Add\t member\nrole", "a.b", "a_b", "xx x"]
    rng = random.Random(11)
    texts = [
        ("".join(rng.choices(tokens, k=rng.randint(0, 9))),) for _ in range(20_000)
    ]
    lexicon = Lexicon(TERMS, KEYWORDS)

    def build_match_flags(col_name: str):
        return array(
            *(has_term(col_name, [term]) for term in TERMS),
            *(
                regexp_like(col_name, term_pattern(lit([term])))
                for term in TERMS
                if term
            ),
            *(has_keyword(col_name, [keyword]) for keyword in KEYWORDS),
        )

    gist_df = spark.createDataFrame(texts, "text string").withColumn(
        "gist", lexicon.gist("text")
    )
    has_match = array_contains(build_match_flags("text"), True)
    is_mismatch = (build_match_flags("text") != build_match_flags("gist")) | (
        has_match & ~lexicon.may_be_in("text")
    )
    assert gist_df.filter(is_mismatch).take(3) == []
    assert 0 < gist_df.filter(has_match).count() < len(texts)


def test_handles_large_lexicon_and_long_text(spark):
    lexicon = Lexicon(f"s{n % 70}.Table{n}" for n in range(10_000))
    text = "s1.Table s2.Table3 " * 50_000 + "S59.table9999"
    assert compute_gist(spark, lexicon, text) == "x S59.table9999 x"


def test_sql_special_characters_in_terms_are_escaped(spark):
    term = 'it\'s ${spark.master} \\u0041 `a` \\% "b"'
    assert compute_gist(spark, Lexicon([term]), f"({term})") == f"x({term})x"


def test_empty_lexicon_matches_nothing(spark):
    assert spark.range(1).filter(Lexicon([""]).may_be_in(lit(""))).isEmpty()
