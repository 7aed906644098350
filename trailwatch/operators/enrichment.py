"""Enrich events into the unified table with flags, category, detection, score and explanation.

Every step outputs one row per input row, passes other columns through, and supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, concat, lit, lower, struct, when

from trailwatch.functions.columns import first_match
from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import (
    NO_DETECTION,
    is_after_hours,
    is_break_glass,
    is_suspicious_delete,
    action_or_statement_has_term,
    statement_has_keyword,
    statement_keywords,
    object_or_statement_has_term,
)
from trailwatch.functions.times import BaselineSplit
from trailwatch.operators.grouping import count_and_list_distinct
from trailwatch.operators.joins import can_broadcast, lookup_join
from trailwatch.operators.profiles import has_role, is_outside_scope, with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.schemas import EVENT_COLUMNS
from trailwatch.sources.scratch import materialize

FLAG_COLUMNS = (
    "is_privileged_user",
    "is_sensitive_object",
    "is_after_hours",
    "is_new_object_for_user",
    "is_outside_expected_role",
    "is_high_risk_statement",
)
UNIFIED_COLUMNS = (
    *(name for name in EVENT_COLUMNS if name != "raw_record"),
    "risk_category",
    "detection_name",
    *FLAG_COLUMNS,
    "anomaly_score",
    "behavior_explanation",
    "raw_record",
)

CHANGE_CATEGORIES = ("PermissionChange", "SchemaChange")
LOGIN_TERMS = ("LOGIN",)

PAIRS_PER_PROFILE = 64
_USER_OBJECT_KEY = ("user_name", "object_name")

Transform = Callable[[DataFrame], DataFrame]

# Description of each flag, in the order used in ``behavior_explanation``.
FLAG_DESCRIPTIONS = {
    "is_privileged_user": "privileged user",
    "is_sensitive_object": "sensitive object",
    "is_after_hours": "after-hours",
    "is_outside_expected_role": "out-of-role for user",
    "is_new_object_for_user": "first-time access",
    "is_high_risk_statement": "high-risk statement",
}


def enrich(
    events: DataFrame,
    profiles: DataFrame,
    baseline: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the events with all ``UNIFIED_COLUMNS``, the user's profile and ``in_baseline``.

    ``baseline`` comes from ``build_sensitive_baseline``. It is passed separately so that a subset
    or stream of events can be compared against a baseline built from all sources.
    """
    return make_enricher(profiles, baseline, policy)(events)


def make_enricher(
    profiles: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Transform:
    """Return an ``enrich`` transform whose lookup tables are prepared once for all batches."""
    return partial(
        _enrich, with_context=_make_context_lookup(profiles, baseline), policy=policy
    )


def enrich_bucketed(
    events: DataFrame,
    key: Sequence[str],
    profiles: DataFrame,
    baseline_split: BaselineSplit,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Enrich a full event log bucketed by ``key``, which must include the user and the object.

    The profile and baseline are looked up once per distinct key. Only that small lookup table is
    shuffled to match the log's buckets for a hash join, so the events are not shuffled or sorted.
    """
    distinct_keys = materialize(events.select(*key).distinct())
    baseline = build_sensitive_baseline(events, baseline_split, policy).withColumn(
        "in_baseline", lit(True)
    )
    context = with_profile(
        lookup_join(distinct_keys, materialize(baseline), _USER_OBJECT_KEY), profiles
    )
    context = context.fillna(False, ["in_baseline"]).hint("shuffle_hash")
    return _enrich(
        events, lambda flagged: flagged.join(context, list(key), "left"), policy
    )


def _enrich(events: DataFrame, with_context: Transform, policy: Policy) -> DataFrame:
    return (
        add_content_flags(events, policy)
        .transform(classify_risk, policy)
        .transform(with_context)
        .transform(flag_outside_role)
        .transform(flag_new_object)
        .transform(label_detection, policy)
        .transform(score_events, policy)
        .transform(explain_signals)
    )


def build_sensitive_baseline(
    events: DataFrame, baseline_split: BaselineSplit, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distinct (user, object) pairs from sensitive events in the baseline period."""
    sensitive_events = events.filter(
        baseline_split.is_baseline()
        & object_or_statement_has_term(policy.sensitive_objects)
    )
    return sensitive_events.select("user_name", "object_name").distinct()


def add_content_flags(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the flags that depend only on the event's own columns."""
    return events.withColumn("keywords", statement_keywords(policy)).withColumns(
        {
            "is_sensitive_object": object_or_statement_has_term(
                policy.sensitive_objects
            ),
            "is_after_hours": is_after_hours(policy),
            "is_high_risk_statement": statement_has_keyword(policy.high_risk_keywords),
            "is_break_glass": is_break_glass(policy),
        }
    )


def flag_outside_role(flagged: DataFrame) -> DataFrame:
    """Flag sensitive events that reference none of the schemas allowed by the user's profile."""
    is_outside_role = col("is_sensitive_object") & is_outside_scope(
        "object_name", "statement"
    )
    return flagged.withColumn("is_outside_expected_role", is_outside_role)


def flag_new_object(flagged: DataFrame) -> DataFrame:
    """Flag sensitive events on objects missing from the user's baseline, regardless of age."""
    is_new = (
        col("is_sensitive_object") & (col("object_name") != "") & ~col("in_baseline")
    )
    return flagged.withColumn("is_new_object_for_user", is_new)


def priority_category_rules(policy: Policy) -> list[tuple[Column, str]]:
    """Return the top-priority category rules in order. ``keywords`` is the only derived input."""
    is_permission_action = has_term("action_name", policy.permission_actions)
    is_schema_action = has_term("action_name", policy.schema_actions)
    return [
        (
            statement_has_keyword(policy.permission_keywords) | is_permission_action,
            "PermissionChange",
        ),
        (is_break_glass(policy), "BreakGlass"),
        (
            statement_has_keyword(policy.schema_keywords) | is_schema_action,
            "SchemaChange",
        ),
    ]


def classify_risk(flagged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``risk_category`` from the first matching rule. Requires only ``add_content_flags``."""
    rules = [
        *priority_category_rules(policy),
        (col("is_sensitive_object"), "SensitiveDataAccess"),
        (statement_has_keyword(policy.modification_keywords), "DataModification"),
        (action_or_statement_has_term(LOGIN_TERMS), "Authentication"),
    ]
    return flagged.withColumn("risk_category", first_match(rules, "Normal"))


def severe_detection_rules(policy: Policy) -> list[tuple[Column, str]]:
    """Return the top-priority detection rules, most severe first."""
    is_sensitive = col("is_sensitive_object")
    return [
        (col("is_break_glass"), "Break-glass account used"),
        (
            col("is_privileged_user") & is_sensitive & col("is_after_hours"),
            "DBA after-hours sensitive access",
        ),
        (
            has_role(policy.front_line_roles) & is_sensitive,
            "Normal user accessing sensitive table",
        ),
        (is_suspicious_delete(policy), "Suspicious DELETE on financial object"),
    ]


def label_detection(
    classified: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``detection_name`` from the first matching rule, defaulting to the string 'None'."""
    rules = [
        *severe_detection_rules(policy),
        (col("risk_category") == "PermissionChange", "Permission escalation"),
        (col("is_outside_expected_role"), "Out-of-role data access"),
        (col("is_new_object_for_user"), "First-time sensitive object access"),
        (col("is_high_risk_statement"), "High-risk statement"),
    ]
    return classified.withColumn("detection_name", first_match(rules, NO_DETECTION))


def weights(policy: Policy) -> dict[str, int]:
    """Return the score weight of each flag."""
    return {
        "is_privileged_user": policy.privileged_weight,
        "is_sensitive_object": policy.sensitive_weight,
        "is_after_hours": policy.after_hours_weight,
        "is_high_risk_statement": policy.high_risk_weight,
        "is_outside_expected_role": policy.outside_role_weight,
        "is_new_object_for_user": policy.new_object_weight,
        "is_break_glass": policy.break_glass_weight,
    }


def score_events(
    flagged: DataFrame, policy: Policy = DEFAULT_POLICY, without: Sequence[str] = ()
) -> DataFrame:
    """Add ``anomaly_score``: the uncapped sum of the weights of the true flags."""
    flag_weights = weights(policy)
    score = sum(
        col(flag).cast("int") * flag_weights[flag]
        for flag in flag_weights
        if flag not in without
    )
    return flagged.withColumn("anomaly_score", score)


def explain_signals(flagged: DataFrame) -> DataFrame:
    """Add ``behavior_explanation``: a semicolon-terminated description of each true flag."""
    descriptions = (
        when(col(flag), f"{text}; ").otherwise("")
        for flag, text in FLAG_DESCRIPTIONS.items()
    )
    return flagged.withColumn("behavior_explanation", concat(*descriptions))


def _make_context_lookup(profiles: DataFrame, baseline: DataFrame) -> Transform:
    """Return a transform that adds the user's profile and ``in_baseline``.

    The events are normally shuffled at most once. A baseline too large to broadcast is embedded in
    the profiles as a bounded array per user. A second join is then needed only if some users have
    more than ``PAIRS_PER_PROFILE`` pairs.
    """
    pair, in_profile_pairs = struct(*_USER_OBJECT_KEY), lit(False)
    baseline_lookup = baseline.withColumn("is_known", lit(True))
    if not can_broadcast(baseline_lookup):
        pairs = materialize(
            baseline_lookup.withColumns({"user_key": lower("user_name"), "pair": pair})
        )
        pairs_by_user = count_and_list_distinct(
            pairs,
            ["user_key"],
            "pair",
            count_as="n_pairs",
            list_as="pairs",
            limit=PAIRS_PER_PROFILE,
        )
        profiles = materialize(profiles.join(pairs_by_user, "user_key", "full"))
        in_profile_pairs = array_contains("pairs", pair)
        overflow_users = profiles.filter(col("n_pairs") > PAIRS_PER_PROFILE)
        overflow_pairs = pairs.join(overflow_users, "user_key", "left_semi").select(
            *_USER_OBJECT_KEY, "is_known"
        )
        baseline_lookup = None if overflow_users.isEmpty() else overflow_pairs

    def with_context(events: DataFrame) -> DataFrame:
        joined = with_profile(events, profiles)
        is_known = in_profile_pairs
        if baseline_lookup is not None:
            joined = lookup_join(joined, baseline_lookup, _USER_OBJECT_KEY)
            is_known = in_profile_pairs | col("is_known")
        joined = joined.withColumn("in_baseline", is_known.eqNullSafe(True))
        return joined.drop("n_pairs", "pairs", "is_known")

    return with_context
