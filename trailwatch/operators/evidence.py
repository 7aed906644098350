"""Select events for review by an analyst or a language model, and serialize them as JSON."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    when,
)

from trailwatch.functions.columns import first_match
from trailwatch.functions.documents import to_json_object
from trailwatch.functions.matching import has_keyword, has_term
from trailwatch.functions.signals import (
    NO_DETECTION,
    is_break_glass,
    is_suspicious_delete,
    newest_first,
    reads_customer_data,
    statement_has_keyword,
    object_or_statement_has_term,
    worst_first,
)
from trailwatch.functions.times import DAY, is_within_lookback
from trailwatch.operators.enrichment import (
    add_content_flags,
    score_events,
    severe_detection_rules,
)
from trailwatch.operators.grouping import count_and_list_distinct, top_n_per_group
from trailwatch.operators.identity import filter_risky_events
from trailwatch.operators.profiles import with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

MAX_BUNDLE_CHARS = 24_000
EVENT_FIELDS = (
    "record_id",
    "event_time",
    "user_name",
    "database_name",
    "object_name",
    "client_ip",
)
LABEL_FIELDS = ("risk_category", "detection_name", "anomaly_score")
EVIDENCE_FIELDS = (*EVENT_FIELDS, "statement", *LABEL_FIELDS)

# Maximum excerpt lengths. Predicates are always evaluated on the full statement.
_EXCERPT_CHARS = 400
_SUMMARY_EXCERPT_CHARS = 300


def statement_excerpt(length: int = _EXCERPT_CHARS) -> Column:
    """Truncate ``statement`` to its first ``length`` characters."""
    return substring("statement", 1, length).alias("statement")


def evidence_candidates(
    events: DataFrame,
    profiles: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the last day's candidate events as ``EVIDENCE_FIELDS``, scored without a baseline."""
    is_candidate = (
        is_break_glass(policy)
        | object_or_statement_has_term(policy.restricted_objects)
        | has_keyword("statement", [*policy.evidence_keywords, *policy.grant_keywords])
        | is_suspicious_delete(policy)
    )
    is_grant = statement_has_keyword(policy.grant_keywords)
    detection_rules = [
        *severe_detection_rules(policy),
        (is_grant, "Permission escalation"),
        (col("is_high_risk_statement"), "High-risk statement"),
    ]
    category_rules = [
        (is_grant | statement_has_keyword(policy.revoke_keywords), "PermissionChange"),
        (col("is_break_glass"), "BreakGlass"),
        (col("is_sensitive_object"), "SensitiveDataAccess"),
        (statement_has_keyword(policy.modification_keywords), "DataModification"),
    ]
    evidence_policy = replace(
        policy,
        sensitive_objects=policy.restricted_objects,
        high_risk_keywords=policy.evidence_keywords,
    )
    return (
        add_content_flags(
            events.filter(is_within_lookback(DAY, as_of) & is_candidate),
            evidence_policy,
        )
        .transform(with_profile, profiles)
        .transform(
            score_events, policy, ["is_outside_expected_role", "is_new_object_for_user"]
        )
        .select(
            *EVENT_FIELDS,
            statement_excerpt(),
            first_match(category_rules, "Normal").alias("risk_category"),
            first_match(detection_rules, "Sensitive object access").alias(
                "detection_name"
            ),
            "anomaly_score",
        )
    )


def merge_evidence(
    history: DataFrame,
    live: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union two days of anomalies from the labelled history with one day of risky live events."""
    is_break_glass_event = is_break_glass(policy)
    is_customer_object = has_term("object_name", policy.customer_objects)
    live_labels = {
        "detection_name": first_match(
            [
                (is_break_glass_event, "Break-glass account used"),
                (is_customer_object, "Sensitive object access"),
            ],
            "High-risk statement",
        ),
        "risk_category": first_match(
            [
                (is_break_glass_event, "BreakGlass"),
                (is_customer_object, "SensitiveDataAccess"),
            ],
            "HighRiskStatement",
        ),
        "anomaly_score": lit(80),
    }
    fields = [*EVENT_FIELDS, statement_excerpt(_SUMMARY_EXCERPT_CHARS), *LABEL_FIELDS]
    history_evidence = history.filter(
        is_within_lookback(2 * DAY, as_of) & (col("detection_name") != NO_DETECTION)
    )
    live_evidence = filter_risky_events(live, as_of, policy).withColumns(live_labels)
    return history_evidence.select(lit("history").alias("origin"), *fields).unionByName(
        live_evidence.select(lit("live").alias("origin"), *fields)
    )


def summarize_privileged_activity(
    events: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize each privileged user's activity over the last day, listing up to 15 objects."""
    return count_and_list_distinct(
        with_profile(events.filter(is_within_lookback(DAY, as_of)), profiles).filter(
            "is_privileged_user"
        ),
        ["user_name"],
        "object_name",
        count_as="distinct_objects",
        list_as="objects",
        limit=15,
        totals={
            "events": (F.sum, lit(1)),
            "first_seen": (F.min, "event_time"),
            "last_seen": (F.max, "event_time"),
        },
    ).select("user_name", "events", "objects", "first_seen", "last_seen")


def collect_sensitive_evidence(
    events: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY, limit: int = 50
) -> DataFrame:
    """Return the last day's latest accesses to the customer table or its monitored fields."""
    monitored_fields = [*policy.private_fields, *policy.vip_markers]
    accesses = events.filter(
        is_within_lookback(DAY, as_of) & reads_customer_data(policy, monitored_fields)
    )
    return (
        accesses.select(*EVENT_FIELDS, statement_excerpt())
        .orderBy(*newest_first())
        .limit(limit)
    )


def user_evidence(
    events: DataFrame,
    as_of: datetime,
    users: Sequence[str] | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return each user's latest events from the last day, optionally filtered to ``users``."""
    recent_events = events.filter(is_within_lookback(DAY, as_of)).select(
        *EVENT_FIELDS, statement_excerpt()
    )
    if users is not None:
        recent_events = recent_events.filter(col("user_name").isin(list(users)))
    ranked = top_n_per_group(
        recent_events, ["user_name"], newest_first(), limit, "evidence_rank"
    )
    return ranked.select(
        "user_name", "evidence_rank", *recent_events.drop("user_name").columns
    )


def evidence_bundles(
    evidence: DataFrame,
    group_keys: Sequence[str],
    max_chars: int = MAX_BUNDLE_CHARS,
    fields: Sequence[str] = EVIDENCE_FIELDS,
) -> DataFrame:
    """Serialize each group's evidence, most severe first, as a JSON array within ``max_chars``.

    Truncation drops whole objects from the end, so the JSON stays valid. The field names set a
    minimum object length, which bounds how many rows can fit; only that many are ranked,
    regardless of group size. The evidence is materialized once for both the ranking and the count.
    """
    evidence = materialize(evidence)
    min_object_chars = sum(len(f'"{name}":0,') for name in fields)
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Every object is followed by a comma or the closing bracket.
    is_within_limit = (
        len("[") + F.sum(F.length("item") + 1).over(running_window) <= max_chars
    )
    included_item = when(col("fits"), struct("rank", "item"))
    joined_items = array_join(sort_array(collect_list(included_item))["item"], ",")
    bundles = (
        top_n_per_group(
            evidence, group_keys, worst_first(), max(1, max_chars // min_object_chars)
        )
        .withColumn("item", to_json_object(*fields))
        .withColumn("fits", is_within_limit)
        .groupBy(*group_keys)
        .agg(
            F.max("anomaly_score").alias("top_score"),
            min_by("record_id", "rank").alias("first_record_id"),
            count_if("fits").alias("kept_rows"),
            concat(lit("["), joined_items, lit("]")).alias("bundle"),
        )
    )
    return (
        evidence.groupBy(*group_keys)
        .agg(count("*").alias("total_rows"))
        .join(bundles, list(group_keys))
    )
