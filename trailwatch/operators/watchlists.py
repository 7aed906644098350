"""Match events against watchlist tables: per-role forbidden terms and catalogued objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lit,
    lower,
    nullif,
    pmod,
    regexp_like,
    split,
    when,
    zeroifnull,
)

from trailwatch.functions.matching import longest_word, term_pattern, words
from trailwatch.functions.signals import is_after_hours
from trailwatch.operators.findings import BEHAVIOUR_LAYER, SUBJECT_COLUMNS, Detector
from trailwatch.operators.grouping import filter_without_pushdown
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.profiles import with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy

_WORD_SLOTS = 1 << 18

CROSS_DOMAIN_ACCESS = Detector(
    name="cross_domain_access",
    layer=BEHAVIOUR_LAYER,
    detection_name="Cross-domain access anomaly",
    risk_category="SegregationOfDuties",
    base_score=72,
    reason="The user's role must keep out of this data: {label}",
    recommended_action="Ask the user's manager why duties that are kept apart were mixed",
)


def watchlist_prefilter(watchlist: DataFrame, term: str) -> Column:
    """Build a cheap watchlist predicate with no false negatives and few false positives.

    It drops most events before the join. The longest word of each term is hashed into a fixed
    number of slots, and each event's words are checked against the occupied slots, so the cost per
    event does not depend on the size of the watchlist.
    """

    def hash_slot(word: Column) -> Column:
        return pmod(F.hash(lower(word)), _WORD_SLOTS)

    occupied_slots = (
        _build_term_lookup(watchlist, term)
        .select(hash_slot(col("word")))
        .distinct()
        .collect()
    )
    # The trailing space adds an empty token to every event, which matches terms that have no words.
    event_words = split(concat(_searched_text(), lit(" ")), r"\P{Alnum}+")
    return exists(
        event_words,
        lambda word: hash_slot(word).isin([slot for (slot,) in occupied_slots]),
    )


def cross_domain_access(
    events: DataFrame, profiles: DataFrame, forbidden_terms: DataFrame
) -> DataFrame:
    """Return one finding per event and matching ``forbidden_terms`` row for the user's role."""
    return detect_forbidden_access(
        filter_without_pushdown(
            events, watchlist_prefilter(forbidden_terms, "forbidden_term")
        ),
        profiles,
        forbidden_terms,
    )


def detect_forbidden_access(
    candidates: DataFrame,
    profiles: DataFrame,
    forbidden_terms: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``cross_domain_access`` findings for events that are already prefiltered."""
    term_lookup = _build_term_lookup(
        forbidden_terms, "forbidden_term", "role_name", "term_id", "label"
    )
    return (
        lookup_join(
            with_profile(candidates, profiles), term_lookup, ["role_name"], "inner"
        )
        .filter(lower(_searched_text()).contains(col("word")) & _matches_pattern())
        .select(*SUBJECT_COLUMNS, *keep, "term_id", "label")
        .transform(CROSS_DOMAIN_ACCESS.report)
    )


def summarize_catalog_exposure(
    events: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return access counts, distinct users and the last access time for each catalogue row.

    The join key is a word shared by the event and the object name, so the cost per event does not
    grow with the catalogue.
    """
    candidates = filter_without_pushdown(
        events, watchlist_prefilter(catalog, "object_name")
    )
    event_words = candidates.withColumn("word", explode(words(_searched_text())))
    user_stats = (
        lookup_join(
            event_words,
            _build_term_lookup(catalog, "object_name", "catalog_id"),
            ["word"],
            "inner",
        )
        .filter(_matches_pattern())
        .groupBy("catalog_id", "user_name")
        .agg(
            count("*").alias("accesses"),
            count_if(is_after_hours(policy)).alias("after_hours"),
            F.max("event_time").alias("last_seen"),
        )
    )
    count_exprs = {
        "accesses": F.sum("accesses"),
        "privileged_accesses": F.sum(when(col("is_privileged_user"), col("accesses"))),
        "after_hours_accesses": F.sum("after_hours"),
        "users": count_distinct(nullif("user_key", lit(""))),
    }
    object_stats = (
        with_profile(user_stats, profiles)
        .groupBy("catalog_id")
        .agg(
            *(count_exprs[name].alias(name) for name in count_exprs),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return catalog.join(object_stats, "catalog_id", "left").select(
        "catalog_id",
        "object_name",
        "sensitivity_level",
        "business_owner",
        *(zeroifnull(name).alias(name) for name in count_exprs),
        "last_seen",
    )


def _build_term_lookup(watchlist: DataFrame, term: str, *keep: str) -> DataFrame:
    return watchlist.filter(col(term) != "").select(
        *keep,
        longest_word(term).alias("word"),
        term_pattern(array(term)).alias("pattern"),
    )


def _searched_text() -> Column:
    return concat_ws(" ", "object_name", "statement")


def _matches_pattern() -> Column:
    return regexp_like("object_name", "pattern") | regexp_like("statement", "pattern")
