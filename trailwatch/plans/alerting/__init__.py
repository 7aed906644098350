"""Jobs that replay the alert rules over the structured feed, then route and analyse the alerts.

With ``all_feeds``, a job also reads the host log and the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import DAY, time_range_conditions
from trailwatch.operators import alerts
from trailwatch.operators.alerts import (
    ALERT_RULES,
    DEFAULT_SCHEDULE,
    AlertRule,
    Schedule,
)
from trailwatch.operators.grouping import union_all
from trailwatch.operators.outbox import Outbox
from trailwatch.plans.inputs import DEFAULT_AS_OF, DataSource, JobInputs
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import feeds, schemas
from trailwatch.sources.host_log import parse_host_log_events
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.store import VersionedTable
from trailwatch.streaming.alerts import AlertStream


def scheduled_alerts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    every: timedelta = DEFAULT_SCHEDULE.every,
    lookback: timedelta = DEFAULT_SCHEDULE.lookback,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Replay the alert schedule over the whole feed and overwrite the alert table."""
    inputs = JobInputs(spark, data_dir)
    events = inputs.watched(all_feeds)
    schedule = Schedule(every, lookback)
    fired_alerts = alerts.evaluate_alerts(
        events, inputs.profiles, rules, schedule, policy
    )
    table = VersionedTable(spark, resolve_output_folder(spark, out, "alerts"))
    table.replace(fired_alerts)
    return table.read()


def estate_alerts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    rules: Sequence[AlertRule] = ALERT_RULES,
    every: timedelta = DEFAULT_SCHEDULE.every,
    lookback: timedelta = DEFAULT_SCHEDULE.lookback,
    policy: Policy = DEFAULT_POLICY,
    stream: bool = False,
    poll: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Evaluate the alert rules across all feeds and record each alert's source feeds.

    A batch run overwrites the alert table. With ``stream``, the job reads the feeds as streams,
    resumes from its checkpoint and produces the same rows. With ``poll`` as well, it keeps polling
    for new files.
    """
    inputs = JobInputs(spark, data_dir)
    schedule = Schedule(every, lookback)
    output_dir = resolve_output_folder(spark, out, "estate_alerts")
    if stream:
        alert_stream = AlertStream(
            spark, output_dir, inputs.profiles, rules, schedule, policy
        )
        alert_stream.start(inputs.live(True, files_per_batch), poll).awaitTermination()
        return alert_stream.read()
    matches = alerts.match_alert_event_conditions(inputs.events, rules, policy)
    partial_counts = alerts.count_matches_by_source(
        matches, inputs.profiles, rules, schedule, policy
    )
    table = VersionedTable(spark, output_dir)
    table.replace(alerts.fire_cross_source_alerts(partial_counts))
    return table.read()


def alert_outbox(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Write one outbox message per fired alert and recipient, and return the outbox.

    The last day's alerts are delivered first so that the backlog does not delay them.
    """
    output_dir = resolve_output_folder(spark, out, "outbox")
    fired_alerts = scheduled_alerts(
        spark, data_dir, out=f"{output_dir}/alerts", policy=policy, all_feeds=all_feeds
    )
    routes = JobInputs(spark, data_dir).read(schemas.ALERT_ROUTES)
    outbox = Outbox(spark, f"{output_dir}/messages")
    for time_filter in reversed(time_range_conditions([as_of - DAY], "window_start")):
        outbox.deliver(fired_alerts.filter(time_filter), routes)
    return outbox.read()


def alert_cases(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Group each user's overlapping alerts into cases, so that each incident is triaged once."""
    inputs = JobInputs(spark, data_dir)
    fired_alerts = alerts.evaluate_alerts(
        inputs.watched(all_feeds), inputs.profiles, policy=policy
    )
    return alerts.alert_cases(fired_alerts)


def alert_row_hits(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Return the events that match the five single-event alert rules."""
    inputs = JobInputs(spark, data_dir)
    events = inputs.watched(all_feeds)
    return alerts.match_alert_rules(
        events, inputs.profiles, alerts.ROW_RULES, policy
    ).select(
        "rule_name",
        "severity",
        "record_id",
        "event_time",
        "user_name",
        "database_name",
        "object_name",
        "action_name",
        "statement",
    )


def alert_burst_hits(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Return the bursts that trigger the two count-based rules: failed logins and query volume."""
    return alerts.find_burst_hits(
        _load_counting_rule_events(spark, data_dir, policy, all_feeds), policy=policy
    )


def alerts_missed_by_delay(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Find the rule hits that scheduled alerting misses because of late-arriving events.

    The history has no ingestion timestamps, so here ``all_feeds`` adds only the host log.
    """
    inputs = JobInputs(spark, data_dir)
    extra_columns = ["received_at"]
    events = feeds.structured_events(inputs.read(schemas.DB_AUDIT_LOG), extra_columns)
    if all_feeds:
        host_log = inputs.table(schemas.HOST_EVENT_LOG).read_or_empty()
        events = union_all(
            [
                events,
                parse_host_log_events(host_log, inputs.action_codes, extra_columns),
            ]
        )
    return alerts.find_hits_missed_by_delay(events, inputs.profiles, policy=policy)


def alerts_missed_by_bucketing(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Find the bursts that the count-based rules miss because they span a time bucket boundary."""
    return alerts.find_bursts_missed_by_bucketing(
        _load_counting_rule_events(spark, data_dir, policy, all_feeds), policy=policy
    )


def _load_counting_rule_events(
    spark: SparkSession, data_dir: DataSource, policy: Policy, all_feeds: bool
) -> DataFrame:
    actions = [*policy.failed_login_actions, *policy.query_actions]
    return JobInputs(spark, data_dir, actions=actions).watched(all_feeds)
