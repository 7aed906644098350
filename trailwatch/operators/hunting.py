"""Exploratory threat-hunting queries. Names are grouped verbatim, including the empty string."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from trailwatch.functions.columns import switch
from trailwatch.functions.matching import has_keyword, has_term
from trailwatch.functions.signals import newest_first, worst_first
from trailwatch.functions.times import BaselineSplit, as_utc, timestamp_literal
from trailwatch.operators.enrichment import CHANGE_CATEGORIES
from trailwatch.operators.grouping import (
    count_and_list_distinct,
    filter_without_pushdown,
    explode_matching_tags,
    union_all,
)
from trailwatch.operators.profiles import has_role, is_outside_scope, with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.term_index import INDEXED_COLUMNS, TermQuery

_SORT_ORDERS = {"time": newest_first, "score": worst_first}


def build_hunt_filters(
    baseline_split: BaselineSplit, policy: Policy = DEFAULT_POLICY
) -> dict[str, Column]:
    """Return the filter on enriched events for each event-level hunt, keyed by hunt name."""
    is_sensitive = col("is_sensitive_object")
    return {
        "off_hours_privileged": col("is_privileged_user") & col("is_after_hours"),
        "change_trail": col("risk_category").isin(*CHANGE_CATEGORIES),
        "first_sensitive_access": baseline_split.is_recent()
        & is_sensitive
        & ~col("in_baseline"),
        "duty_breach": is_sensitive
        & (col("object_name") != "")
        & (col("profile_name") == col("user_name"))
        & has_role(policy.segregated_roles)
        & is_outside_scope("object_name", "schema_name"),
    }


def run_hunts(
    enriched_events: DataFrame,
    baseline_split: BaselineSplit,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all hunts in a single scan, returning one row per event and matching hunt."""
    return explode_matching_tags(
        enriched_events, build_hunt_filters(baseline_split, policy), "hunt"
    ).select(
        "hunt",
        "record_id",
        "event_time",
        "user_name",
        "database_name",
        "schema_name",
        "object_name",
        "action_name",
        "risk_category",
        "statement",
    )


def summarize_user_activity(
    flagged_events: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count each user's total, sensitive and after-hours events, and distinct objects and IPs."""
    totals = flagged_events.groupBy("user_name").agg(
        count("*").alias("events"),
        count_distinct("object_name").alias("distinct_objects"),
        count_if("is_sensitive_object").alias("sensitive_hits"),
        count_if("is_after_hours").alias("after_hours"),
        count_distinct("client_ip").alias("distinct_client_ips"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return with_profile(totals, profiles).select(
        "user_name", "is_privileged_user", *totals.columns[1:]
    )


def find_rare_objects(events: DataFrame, max_users: int = 2) -> DataFrame:
    """Return the objects accessed by at most ``max_users`` distinct users, listing those users."""
    return (
        count_and_list_distinct(
            events.filter(col("object_name") != ""),
            ["object_name"],
            "user_name",
            count_as="users",
            list_as="user_list",
            limit=max_users,
            totals={"accesses": (F.sum, lit(1))},
        )
        .filter(col("users") <= max_users)
        .select("object_name", "users", "accesses", "user_list")
    )


def detect_client_ip_fanout(events: DataFrame, min_ips: int = 2) -> DataFrame:
    """Return the accounts used from at least ``min_ips`` distinct IPs, listing up to 20 IPs."""
    events_with_ip = events.filter(col("client_ip") != "")
    return count_and_list_distinct(
        events_with_ip,
        ["user_name"],
        "client_ip",
        count_as="ip_count",
        list_as="ips",
        limit=20,
    ).filter(col("ip_count") >= min_ips)


@dataclass(frozen=True, kw_only=True)
class Search:
    """Criteria for an event search. Filters are combined with AND; omitted ones are ignored.

    The time range is ``(after, until]``. Each entry of ``terms`` pairs a column with a list of
    terms, at least one of which must match. ``keywords`` (any may match) and ``pattern`` apply to
    the statement. A search with a limit and no order returns the most recent events.
    """

    after: datetime | None = None
    until: datetime | None = None
    users: Sequence[str] | None = None
    detections: Sequence[str] | None = None
    terms: Sequence[tuple[str, Sequence[str]]] = ()
    keywords: Sequence[str] | None = None
    pattern: str | None = None
    order: Literal["time", "score"] | None = None
    limit: int | None = None

    def event_test(self) -> Column:
        """Return the predicate that needs no labels, and so can be applied before enrichment."""
        conditions = []
        if self.after is not None:
            conditions.append(col("event_time") > timestamp_literal(self.after))
        if self.until is not None:
            conditions.append(col("event_time") <= timestamp_literal(self.until))
        if self.users is not None:
            conditions.append(col("user_name").isin(list(self.users)))
        conditions += [has_term(name, terms) for name, terms in self.terms]
        if self.keywords is not None:
            conditions.append(has_keyword("statement", self.keywords))
        if self.pattern is not None:
            conditions.append(col("statement").rlike(self.pattern))
        return reduce(and_, conditions, lit(True))

    def demand(self) -> TermQuery:
        """Return the part of the search that can be pushed down to the term index."""
        indexed_terms = [terms for name, terms in self.terms if name in INDEXED_COLUMNS]
        return (
            indexed_terms if self.keywords is None else [*indexed_terms, self.keywords]
        )

    def label_test(self) -> Column:
        """Return the predicate on detection labels, which requires enriched events."""
        if self.detections is None:
            return lit(True)
        return col("detection_name").isin(list(self.detections))

    def is_ranked(self) -> bool:
        """Return whether the search has an order or a limit."""
        return self.order is not None or self.limit is not None

    def rank(self, matches: DataFrame) -> DataFrame:
        """Apply the search's sort order and limit."""
        ordered = (
            matches.orderBy(*_SORT_ORDERS[self.order or "time"]())
            if self.is_ranked()
            else matches
        )
        return ordered if self.limit is None else ordered.limit(self.limit)


def search_events(events: DataFrame, search: Search) -> DataFrame:
    """Return the events that match the search, with its sort order and limit applied."""
    return search.rank(events.filter(search.event_test() & search.label_test()))


def run_searches(
    load_events: Callable[[datetime | None, Sequence[TermQuery]], DataFrame],
    searches: Mapping[str, Search],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the enriched results of several searches, tagged with ``search_name``.

    Unranked searches share one scan. Each ranked search has its own scan, and its limit is applied
    before enrichment if it does not depend on labels. Nothing is written to storage.
    """
    results = []
    if unranked := {
        name: search for name, search in searches.items() if not search.is_ranked()
    }:
        start_times = [search.after for search in unranked.values()]
        term_queries = [search.demand() for search in unranked.values()]
        events = load_events(
            min(map(as_utc, start_times)) if all(start_times) else None, term_queries
        )
        matches = explode_matching_tags(
            events,
            {name: s.event_test() for name, s in unranked.items()},
            "search_name",
        )
        has_label = switch(
            "search_name", {name: s.label_test() for name, s in unranked.items()}
        )
        results.append(enrich(matches).filter(has_label))
    for name, search in searches.items():
        if not search.is_ranked():
            continue
        matches = filter_without_pushdown(
            load_events(search.after, [search.demand()]), search.event_test()
        )
        if (
            search.limit is not None
            and search.detections is None
            and search.order != "score"
        ):
            matches = search.rank(matches)
        # Tagging after the limit stops the enrichment flags from being pushed down below it,
        # which would defeat the top-k optimization.
        tagged = explode_matching_tags(matches, {name: lit(True)}, "search_name")
        results.append(search.rank(enrich(tagged).filter(search.label_test())))
    return union_all(results)
