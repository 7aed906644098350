"""The seven alert rules, their scheduled evaluation, and the grouping of alerts into cases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    isnull,
    lit,
    session_window,
    sort_array,
    unix_micros,
    when,
    window,
)

from trailwatch.functions.columns import switch
from trailwatch.functions.matching import has_substring
from trailwatch.functions.signals import (
    is_after_hours,
    is_failed_login,
    is_query,
    reads_customer_data,
    statement_has_keyword,
)
from trailwatch.functions.times import (
    MINUTE,
    bucket_start,
    to_interval_string,
    to_micros,
)
from trailwatch.operators import bursts
from trailwatch.operators.grouping import top_n_per_group
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.rules import (
    BREAK_GLASS_MENTIONS,
    PERMISSION_ESCALATION,
    UNPRIVILEGED_SENSITIVE_ACCESS,
    Rule,
    filter_by_profile,
    match_events,
)
from trailwatch.policy import DEFAULT_POLICY, Policy

ALERT_KEY = ("rule_name", "user_name", "window_start")
ALERT_COLUMNS = (
    "rule_name",
    "severity",
    "user_name",
    "window_start",
    "window_end",
    "hits",
)


@dataclass(frozen=True)
class AlertRule:
    """A rule that raises alerts. Severity 0 is the most urgent.

    If ``minimum`` is unset, every matching event is a hit. Otherwise, a hit is a time bucket in
    which one user has at least that many matching events. The rule's profile condition must use
    only profile columns, so that events can be aggregated before the profile join.
    """

    name: str
    severity: int
    rule: Rule
    minimum: int | None = None


@dataclass(frozen=True)
class Schedule:
    """The evaluation interval, the lookback period, and the bucket size for counting rules."""

    every: timedelta = 5 * MINUTE
    lookback: timedelta = 10 * MINUTE
    bucket: timedelta = bursts.BUCKET

    def __post_init__(self) -> None:
        if not timedelta(0) < self.every <= self.lookback or self.bucket <= timedelta(
            0
        ):
            raise ValueError(
                "times must be positive, and the look-back at least the cadence"
            )

    def slot(self) -> Column:
        """Return the start of the slot a match is counted in. Evaluations never split a slot."""
        slot_duration = timedelta(
            microseconds=gcd(to_micros(self.every), to_micros(self.lookback))
        )
        return when(isnull("minimum"), bucket_start(slot_duration)).otherwise(
            bucket_start(self.bucket)
        )

    def evaluations(self, time_col: str) -> Column:
        """Return the sliding evaluation windows that contain the timestamp in ``time_col``."""
        return window(
            time_col, to_interval_string(self.lookback), to_interval_string(self.every)
        )


DEFAULT_SCHEDULE = Schedule()

ROW_RULES = (
    AlertRule(
        "high_risk_statement",
        1,
        Rule(
            lambda policy: statement_has_keyword(policy.alert_keywords)
            | (
                statement_has_keyword(policy.delete_keywords)
                & has_substring("statement", policy.financial_objects)
            )
        ),
    ),
    AlertRule("sensitive_access", 1, UNPRIVILEGED_SENSITIVE_ACCESS.rule),
    AlertRule(
        "privileged_after_hours",
        1,
        Rule(
            lambda policy: is_after_hours(policy)
            & reads_customer_data(
                policy, [*policy.private_fields, *policy.identity_fields]
            ),
            lambda _: col("is_privileged_user"),
        ),
    ),
    AlertRule("break_glass", 0, BREAK_GLASS_MENTIONS.rule),
    AlertRule("permission_escalation", 1, PERMISSION_ESCALATION.rule),
)
COUNTING_RULES = (
    AlertRule("failed_logins", 2, Rule(is_failed_login), bursts.FAILED_LOGIN_MINIMUM),
    AlertRule("volume_spike", 2, Rule(is_query), bursts.QUERY_SPIKE_MINIMUM),
)
ALERT_RULES = ROW_RULES + COUNTING_RULES


def match_alert_rules(
    events: DataFrame,
    profiles: DataFrame | None = None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per event and matching rule, with ``rule_name``, ``severity`` and ``minimum``."""
    return _filter_eligible_users(
        match_alert_event_conditions(events, rules, policy), rules, profiles, policy
    )


def match_alert_event_conditions(
    events: DataFrame,
    rules: Sequence[AlertRule] = ALERT_RULES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Match events like ``match_alert_rules``, but skip the profile filter. Needs no shuffle."""
    return match_events(
        events, {rule.name: rule.rule for rule in rules}, policy
    ).withColumns(
        {
            "severity": switch(
                "rule_name", {rule.name: rule.severity for rule in rules}
            ),
            "minimum": switch(
                "rule_name", {rule.name: rule.minimum for rule in rules}
            ).cast("int"),
        }
    )


def count_matches(
    matches: DataFrame, schedule: Schedule, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count matches as ``events``, grouped by rule, user, ``slot`` and the ``by`` columns."""
    keys = [
        "rule_name",
        "severity",
        "minimum",
        "user_name",
        schedule.slot().alias("slot"),
        *by,
    ]
    return matches.groupBy(*keys).agg(count("*").alias("events"), *extra_aggs)


def explode_evaluation_windows(counts: DataFrame, schedule: Schedule) -> DataFrame:
    """Explode counts to one row per evaluation window, adding ``window_start`` and ``window_end``."""
    return counts.withColumn("window", schedule.evaluations("slot")).select(
        *counts.columns,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )


def fire_alerts(windowed_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one alert per rule, user and evaluation window with at least one hit."""
    hits = when(isnull("minimum"), col("events")).otherwise(1)
    return (
        windowed_counts.filter(_meets_minimum())
        .groupBy("rule_name", "severity", "user_name", "window_start", "window_end")
        .agg(F.sum(hits).alias("hits"), *extra_aggs)
    )


def evaluate_alerts(
    events: DataFrame,
    profiles: DataFrame | None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    schedule: Schedule = DEFAULT_SCHEDULE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay the schedule over all events. Alerts are never suppressed or resolved."""
    counts = count_matches(
        match_alert_event_conditions(events, rules, policy), schedule
    )
    alerts = fire_alerts(explode_evaluation_windows(counts, schedule))
    return _filter_eligible_users(alerts, rules, profiles, policy)


def count_matches_by_source(
    matches: DataFrame,
    profiles: DataFrame | None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    schedule: Schedule = DEFAULT_SCHEDULE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count ``match_alert_event_conditions`` rows per window and source, as additive partials."""
    counts = count_matches(matches, schedule, by=["source_type"])
    return explode_evaluation_windows(
        _filter_eligible_users(counts, rules, profiles, policy), schedule
    )


def fire_cross_source_alerts(partial_counts: DataFrame) -> DataFrame:
    """Build alerts from ``count_matches_by_source`` output, with ``events`` and ``source_types``."""
    total_events = F.sum("events").alias("events")
    grouped_by_slot = partial_counts.groupBy(
        *partial_counts.drop("events", "source_type").columns
    )
    source_types = sort_array(array_distinct(flatten(collect_list("sources"))))
    slot_counts = grouped_by_slot.agg(
        total_events, collect_set("source_type").alias("sources")
    )
    return fire_alerts(slot_counts, total_events, source_types.alias("source_types"))


def find_burst_hits(
    events: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the time buckets in which a counting rule reached its minimum."""
    return (
        count_matches(
            match_alert_event_conditions(events, COUNTING_RULES, policy), schedule
        )
        .filter(_meets_minimum())
        .select(
            "rule_name",
            "severity",
            "user_name",
            col("slot").alias("bucket_start"),
            "events",
        )
    )


def find_hits_missed_by_delay(
    events: DataFrame,
    profiles: DataFrame | None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    schedule: Schedule = DEFAULT_SCHEDULE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find hits a scheduler would miss because their rows arrive after the last evaluation.

    ``events`` must have a ``received_at`` column.
    """
    last_evaluation_time = bucket_start(schedule.every, schedule.slot()) + lit(
        schedule.lookback
    )
    counts = count_matches(
        match_alert_event_conditions(events, rules, policy),
        schedule,
        count_if(col("received_at") <= last_evaluation_time).alias("seen_rows"),
        F.max("received_at").alias("last_received_at"),
    )
    has_too_few_on_time_rows = col("seen_rows") < coalesce("minimum", "events")
    missed_hits = counts.filter(_meets_minimum() & has_too_few_on_time_rows).select(
        "rule_name",
        "severity",
        "user_name",
        col("slot").alias("bucket_start"),
        col("events").alias("total_rows"),
        "seen_rows",
        "last_received_at",
    )
    return _filter_eligible_users(missed_hits, rules, profiles, policy)


def find_bursts_missed_by_bucketing(
    events: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find bursts that reach a counting rule's minimum but span two buckets that each stay below it.

    Bucket counts prune nearly all adjacent pairs. Individual events are joined only for the
    remaining candidate pairs, each of which has fewer than twice the minimum by construction.
    """
    matches = match_alert_event_conditions(events, COUNTING_RULES, policy)
    keys = ["rule_name", "user_name", "boundary"]
    bucket_boundaries = explode(array("slot", col("slot") + lit(schedule.bucket)))
    minimum = col("minimum")
    candidate_boundaries = (
        count_matches(matches, schedule)
        .withColumn("boundary", bucket_boundaries)
        .groupBy(*keys, "minimum")
        .agg(F.sum("events").alias("both"), F.max("events").alias("larger"))
        .filter((col("both") >= minimum) & (col("larger") < minimum))
        .select(*keys)
    )
    boundary_events = matches.withColumn("slot", schedule.slot()).withColumn(
        "boundary", bucket_boundaries
    )
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_micros("event_time"))
        .rangeBetween(0, to_micros(schedule.bucket) - 1)
    )
    rolling_counts = lookup_join(
        boundary_events, candidate_boundaries, keys, "left_semi"
    ).withColumns(
        {
            "events": count("*").over(rolling_window),
            "last_event": F.max("event_time").over(rolling_window),
        }
    )
    peak_windows = top_n_per_group(
        rolling_counts, keys, [desc("events"), "event_time"], 1
    )
    return peak_windows.filter(col("events") >= minimum).select(
        "rule_name",
        "severity",
        "user_name",
        "boundary",
        col("event_time").alias("first_event"),
        "last_event",
        "events",
    )


def alert_cases(alerts: DataFrame, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Sessionize each user's alerts into cases by merging overlapping or adjacent windows."""
    return (
        alerts.groupBy(
            "user_name",
            session_window("window_start", to_interval_string(schedule.lookback)),
        )
        .agg(
            count("*").alias("alerts"),
            F.min("severity").alias("top_severity"),
            sort_array(collect_set("rule_name")).alias("rule_names"),
        )
        .select(
            "user_name",
            col("session_window.start").alias("case_start"),
            col("session_window.end").alias("case_end"),
            "alerts",
            "top_severity",
            "rule_names",
        )
    )


def _filter_eligible_users(
    df: DataFrame,
    rules: Sequence[AlertRule],
    profiles: DataFrame | None,
    policy: Policy,
) -> DataFrame:
    eligible = filter_by_profile(
        df, {rule.name: rule.rule for rule in rules}, profiles, policy
    )
    return eligible.select(*df.columns)


def _meets_minimum() -> Column:
    return isnull("minimum") | (col("events") >= col("minimum"))
