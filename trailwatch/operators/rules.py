"""Row-level detection rules. Any number of rules can be evaluated in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, when

from trailwatch.functions.columns import switch
from trailwatch.functions.matching import has_keyword, has_prefix, has_term
from trailwatch.functions.signals import (
    is_after_hours,
    is_break_glass,
    reads_customer_data,
    statement_has_keyword,
    statement_keywords,
    object_or_statement_has_term,
)
from trailwatch.functions.times import utc_hour
from trailwatch.operators.findings import (
    BEHAVIOUR_LAYER,
    RULE_LAYER,
    SUBJECT_COLUMNS,
    Detector,
)
from trailwatch.operators.grouping import explode_matching_tags
from trailwatch.operators.joins import can_broadcast, flag_by_key_bitmap
from trailwatch.operators.profiles import has_role, is_outside_scope, with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy

Test = Callable[[Policy], Column]


@dataclass(frozen=True)
class Rule:
    """An event predicate, plus an optional predicate evaluated after joining the user's profile."""

    event_test: Test
    profile_test: Test | None = None


@dataclass(frozen=True, kw_only=True)
class RowDetector(Detector):
    """A single-rule detector. ``details`` returns the columns used in its reason template."""

    rule: Rule
    details: Callable[[], dict[str, Column]] = dict


def match_rules(
    events: DataFrame,
    rules: Mapping[str, Rule],
    profiles: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per event and matching rule, identified by ``rule_name``. Supports streaming.

    Profiles are joined only to events that match an event predicate.
    """
    return filter_by_profile(
        match_events(events, rules, policy), rules, profiles, policy
    )


def match_events(
    events: DataFrame, rules: Mapping[str, Rule], policy: Policy
) -> DataFrame:
    """Apply the event predicates. This is the first step of ``match_rules``."""
    predicates = {name: rule.event_test(policy) for name, rule in rules.items()}
    return explode_matching_tags(
        events.withColumn("keywords", statement_keywords(policy)),
        predicates,
        "rule_name",
    )


def filter_by_profile(
    hits: DataFrame,
    rules: Mapping[str, Rule],
    profiles: DataFrame | None,
    policy: Policy,
) -> DataFrame:
    """Apply the profile predicates. This is the second step of ``match_rules``."""
    profile_predicates = {
        name: rule.profile_test(policy)
        for name, rule in rules.items()
        if rule.profile_test
    }
    if not profile_predicates:
        return hits
    if profiles is None:
        raise ValueError(f"these rules need profiles: {', '.join(profile_predicates)}")
    return with_profile(hits, profiles).filter(
        switch("rule_name", profile_predicates, otherwise=True)
    )


def run_row_detectors(
    events: DataFrame,
    detectors: Sequence[RowDetector],
    profiles: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per event and triggered detector, identified by ``detector``.

    ``extra_columns`` lists additional event columns to include in the output.
    """
    if OUTSIDE_WORKING_HOURS in detectors and "may_be_off_duty" not in events.columns:
        events = flag_off_duty_candidates(events, profiles, events)
    hits = match_events(
        events, {detector.name: detector.rule for detector in detectors}, policy
    )
    return hits_to_findings(hits, detectors, profiles, policy, extra_columns)


def hits_to_findings(
    hits: DataFrame,
    detectors: Sequence[RowDetector],
    profiles: DataFrame | None,
    policy: Policy,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Like ``run_row_detectors``, for rows that already match their ``rule_name``'s event predicate."""
    hits = filter_by_profile(
        hits, {detector.name: detector.rule for detector in detectors}, profiles, policy
    )
    details = {
        name: value
        for detector in detectors
        for name, value in detector.details().items()
    }
    verdict = switch(
        "rule_name", {detector.name: detector.verdict() for detector in detectors}
    )
    return (
        hits.withColumns(details)
        .withColumns({"detector": col("rule_name"), "verdict": verdict})
        .select("detector", *SUBJECT_COLUMNS, *extra_columns, *details, "verdict.*")
    )


def is_off_duty() -> Column:
    """Check whether the event is outside the profile's working hours.

    A ``start_hour`` greater than ``end_hour`` denotes an overnight shift.
    """
    before_start = utc_hour() < col("start_hour")
    after_end = utc_hour() >= col("end_hour")
    is_night_shift = col("start_hour") > col("end_hour")
    return when(is_night_shift, before_start & after_end).otherwise(
        before_start | after_end
    )


def flag_off_duty_candidates(
    events: DataFrame, profiles: DataFrame, activity: DataFrame
) -> DataFrame:
    """Add the ``may_be_off_duty`` prefilter flag without shuffling the events.

    The flag is true for every off-duty event, but may include a few false positives.
    If the profiles cannot be broadcast, they are joined only to each user's distinct active hours.
    These are derived from the ``user_name`` and ``event_time`` columns of ``activity``.
    """
    if can_broadcast(profiles):
        off_duty_flag = is_off_duty().alias("may_be_off_duty")
        return with_profile(events, profiles).select(*events.columns, off_duty_flag)
    user_hour_key = [col("user_name"), utc_hour().alias("hour")]
    active_hours = activity.groupBy(*user_hour_key).agg(
        F.min("event_time").alias("event_time")
    )
    off_duty_hours = with_profile(active_hours, profiles).filter(is_off_duty())
    return flag_by_key_bitmap(events, off_duty_hours, user_hour_key, "may_be_off_duty")


def is_administrator(policy: Policy) -> Column:
    """Check whether the user is privileged and is not a break-glass account."""
    return col("is_privileged_user") & ~is_break_glass(policy)


HIGH_RISK_STATEMENTS = RowDetector(
    name="high_risk_statements",
    layer=RULE_LAYER,
    rule=Rule(
        lambda policy: statement_has_keyword(policy.destructive_keywords)
        | (
            statement_has_keyword(policy.delete_keywords)
            & has_term("statement", policy.financial_objects)
        )
    ),
    detection_name="High-risk statement",
    risk_category="HighRiskStatement",
    base_score=80,
    reason="The statement destroys data or changes privileges",
    recommended_action="Find the change request that covers this statement",
)

BROAD_RISK_STATEMENTS = RowDetector(
    name="broad_risk_statements",
    layer=BEHAVIOUR_LAYER,
    rule=Rule(lambda policy: statement_has_keyword(policy.broad_keywords)),
    detection_name="High-risk statement anomaly",
    risk_category="HighRiskStatement",
    base_score=80,
    reason="The statement deletes, alters, drops or changes access",
    recommended_action="Check that such statements are part of this user's work",
)

UNPRIVILEGED_SENSITIVE_ACCESS = RowDetector(
    name="unprivileged_sensitive_access",
    layer=RULE_LAYER,
    rule=Rule(
        lambda policy: object_or_statement_has_term(policy.closed_to_standard_roles),
        lambda policy: has_role(policy.standard_roles),
    ),
    detection_name="Normal user accessing sensitive table",
    risk_category="SensitiveDataAccess",
    base_score=75,
    reason="An account with the standard role {role_name} touched a sensitive table",
    recommended_action="Ask for the business need, and withdraw the permission if there is none",
)

BREAK_GLASS_MENTIONS = RowDetector(
    name="break_glass_mentions",
    layer=RULE_LAYER,
    rule=Rule(
        lambda policy: is_break_glass(policy)
        | has_term("statement", policy.break_glass_accounts)
    ),
    detection_name="Break-glass account used",
    risk_category="BreakGlass",
    base_score=100,
    reason="The emergency account ran the statement or is named in it",
    recommended_action="Match it to a declared incident, then change the account's secret",
)

BREAK_GLASS_ACTIVITY = RowDetector(
    name="break_glass_activity",
    layer=BEHAVIOUR_LAYER,
    rule=Rule(is_break_glass),
    detection_name="Break-glass account used",
    risk_category="BreakGlass",
    base_score=100,
    reason="The emergency account was active",
    recommended_action="Match it to a declared incident, then change the account's secret",
)

PERMISSION_ESCALATION = RowDetector(
    name="permission_escalation",
    layer=RULE_LAYER,
    rule=Rule(
        lambda policy: has_term("action_name", policy.escalation_actions)
        | statement_has_keyword(policy.escalation_keywords)
    ),
    detection_name="Permission escalation",
    risk_category="PermissionChange",
    base_score=85,
    reason="A permission was granted or a role's members were changed",
    recommended_action="Compare it with the approved access requests, and undo it if none fits",
)

SCHEMA_TAMPERING = RowDetector(
    name="schema_tampering",
    layer=RULE_LAYER,
    rule=Rule(
        lambda policy: statement_has_keyword(policy.tampering_keywords)
        | has_term("action_name", policy.schema_actions)
    ),
    detection_name="Schema tampering",
    risk_category="SchemaChange",
    base_score=80,
    reason="A table, user or login was created, altered or dropped",
    recommended_action="Check that the change belongs to a planned release",
)

OUTSIDE_WORKING_HOURS = RowDetector(
    name="outside_working_hours",
    layer=BEHAVIOUR_LAYER,
    rule=Rule(lambda _: col("may_be_off_duty"), lambda _: is_off_duty()),
    details=lambda: {
        "hour_of_day": utc_hour(),
        "start_hour": col("start_hour"),
        "end_hour": col("end_hour"),
    },
    detection_name="After-hours behavioural anomaly",
    risk_category="BehaviorAnomaly",
    base_score=55,
    reason="Active in hour {hour_of_day} UTC, but works from {start_hour} to {end_hour}",
    recommended_action="See whether the user was on call, or a timed job ran under this name",
)

OUT_OF_ROLE_ACCESS = RowDetector(
    name="out_of_role_access",
    layer=BEHAVIOUR_LAYER,
    rule=Rule(
        lambda policy: has_term("object_name", policy.restricted_objects),
        lambda _: is_outside_scope("object_name", "statement"),
    ),
    details=lambda: {"allowed_schemas": array_join("allowed_schemas", ",")},
    detection_name="Out-of-role data access",
    risk_category="SegregationOfDuties",
    base_score=70,
    reason="The object is in none of the user's schemas: {allowed_schemas}",
    recommended_action="Have the object's owner confirm that this user may work with it",
)

ROW_DETECTORS = (
    HIGH_RISK_STATEMENTS,
    UNPRIVILEGED_SENSITIVE_ACCESS,
    BREAK_GLASS_MENTIONS,
    PERMISSION_ESCALATION,
    SCHEMA_TAMPERING,
    OUTSIDE_WORKING_HOURS,
    OUT_OF_ROLE_ACCESS,
    BROAD_RISK_STATEMENTS,
    BREAK_GLASS_ACTIVITY,
)

ANALYST_RULES = {
    "hr_access": Rule(
        lambda policy: has_term("object_name", policy.staff_objects)
        | has_prefix("statement", policy.staff_prefixes)
        | has_term("statement", policy.staff_terms),
        lambda policy: has_role(policy.fraud_roles),
    ),
    "sanctions_access": Rule(
        lambda policy: object_or_statement_has_term(policy.screening_objects),
        lambda policy: has_role(policy.payments_roles),
    ),
}


def detect_sensitive_access_attempts(
    events: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return front-line users' attempts to access sensitive tables, whether or not they ``succeeded``."""
    return (
        with_profile(
            events.filter(object_or_statement_has_term(policy.closed_to_front_line)),
            profiles,
        )
        .filter(has_role(policy.front_line_roles))
        .select(
            "record_id",
            "event_time",
            "user_name",
            "object_name",
            "succeeded",
            "statement",
        )
    )


def detect_admin_after_hours_access(
    events: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return administrators' reads of customer salary, credit or risk data outside business hours."""
    is_after_hours_read = is_after_hours(policy) & reads_customer_data(
        policy, policy.private_fields
    )
    return (
        with_profile(events.filter(is_after_hours_read), profiles)
        .filter(is_administrator(policy))
        .select(*SUBJECT_COLUMNS)
    )


def detect_financial_deletes(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return DELETE statements against financial transaction tables."""
    is_delete = has_keyword("statement", policy.delete_keywords)
    return events.filter(
        is_delete & object_or_statement_has_term(policy.financial_objects)
    ).select(*SUBJECT_COLUMNS)


def detect_analyst_restricted_access(
    events: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return events in which analysts access data restricted for their role.

    This covers HR or salary data for fraud analysts, and sanctions or fraud data for payments
    analysts.
    """
    return match_rules(events, ANALYST_RULES, profiles, policy).select(
        "rule_name", "record_id", "event_time", "user_name", "object_name", "statement"
    )
