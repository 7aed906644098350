"""Jobs that run a single detector, or the full catalogue, over the structured feed.

With ``all_feeds``, a job also reads the host log and the audit history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trailwatch.functions.times import DAY, BaselineSplit, as_utc
from trailwatch.operators import (
    baselines,
    bursts,
    catalogue,
    role_tuning,
    rules,
    series,
    verdicts,
    watchlists,
)
from trailwatch.operators.role_tuning import Thresholds
from trailwatch.plans.inputs import DEFAULT_AS_OF, DataSource, JobInputs
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import schemas
from trailwatch.sources.markdown import write_sections
from trailwatch.sources.scratch import materialize, resolve_output_folder
from trailwatch.sources.store import BatchId, VersionedTable


def all_findings(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Run all sixteen detectors and overwrite the ``as_of`` partition of the findings table."""
    findings = _compute_findings(
        JobInputs(spark, data_dir), as_of, policy, all_feeds
    ).drop("source_type")
    return _write_run(findings, resolve_output_folder(spark, out, "findings"), as_of)


def estate_findings(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all sixteen detectors over the union of all feeds, keeping each event's source type.

    Bursts, time series and baselines are computed across feeds. Overwrites the ``as_of`` partition.
    """
    findings = _compute_findings(
        JobInputs(spark, data_dir), as_of, policy, all_feeds=True
    )
    return _write_run(
        findings, resolve_output_folder(spark, out, "estate_findings"), as_of
    )


def event_verdicts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Classify each event as normal, or list the rules and behavioural detectors that flag it."""
    inputs = JobInputs(spark, data_dir)
    events = inputs.watched(all_feeds)
    forbidden_terms = inputs.read(schemas.FORBIDDEN_TERMS)
    return verdicts.build_event_verdicts(
        events, inputs.profiles, forbidden_terms, as_of, policy
    ).select(
        "record_id",
        "event_time",
        "user_name",
        "client_ip",
        "database_name",
        "object_name",
        "action_name",
        "statement",
        "verdict",
        "detectors",
        "top_score",
    )


def role_tuned_findings(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    thresholds: Thresholds | None = None,
    exempt_roles: Sequence[str] = ("application",),
    exempt_accounts: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Run the noisy detectors with per-role volume thresholds, marking service accounts exempt.

    Each role's threshold is just above its 99th percentile, unless overridden in ``thresholds``.
    Writes the ``thresholds`` and ``findings`` tables to ``out``, with findings partitioned by
    status ('open' or 'exempt'). Rerunning overwrites both tables.
    """
    inputs = JobInputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out, "tuned_findings")
    events = inputs.watched(all_feeds)
    activity = materialize(bursts.aggregate_user_activity(events, policy))
    role_thresholds = role_tuning.learn_thresholds(activity, inputs.profiles)
    if thresholds is not None:
        role_thresholds = role_tuning.override_thresholds(role_thresholds, thresholds)
    thresholds_table = VersionedTable(spark, f"{output_dir}/thresholds")
    thresholds_table.replace(role_thresholds)

    findings = role_tuning.build_tuned_findings(
        events,
        activity,
        inputs.profiles,
        thresholds_table.read(),
        as_of,
        exempt_roles,
        exempt_accounts,
    )
    status = when(col("is_exempt"), "exempt").otherwise("open")
    findings_table = VersionedTable(spark, f"{output_dir}/findings", "status")
    findings_table.replace(findings.withColumn("status", status))
    return findings_table.read().drop("status")


def daily_risk_ranking(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 5,
    all_feeds: bool = False,
    findings: str | None = None,
) -> DataFrame:
    """Rank the highest-risk users and objects per day based on their findings.

    ``findings`` is the output path of an ``all_findings`` run with the same ``as_of``. If omitted,
    the findings are computed from the feeds.
    """
    if findings:
        findings_df = _read_run(spark, findings, as_of)
    else:
        findings_df = _compute_findings(
            JobInputs(spark, data_dir), as_of, policy, all_feeds
        )
    return catalogue.rank_daily_risk(findings_df, limit)


def investigation_notes_report(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
    findings: str | None = None,
) -> DataFrame:
    """Write one note per detection and user to the notes log, and render the notes as Markdown.

    The log retains one set of notes per as-of time. No language model is used.
    ``findings`` is the output path of an ``all_findings`` run with the same ``as_of``. If omitted,
    the findings are computed from the feeds.
    """
    if findings:
        findings_df = _read_run(spark, findings, as_of)
    else:
        findings_df = _compute_findings(
            JobInputs(spark, data_dir), as_of, policy, all_feeds
        )
    output_dir = resolve_output_folder(spark, out, "notes")
    notes = _write_run(
        catalogue.build_investigation_notes(findings_df), f"{output_dir}/log", as_of
    )
    write_sections(notes, f"{output_dir}/reports")
    return notes


def high_risk_statements(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect statements that destroy data or change privileges."""
    return _run_detector(spark, data_dir, rules.HIGH_RISK_STATEMENTS, policy, all_feeds)


def broad_risk_statements(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect risky statements using a broader rule that matches every DELETE and ALTER."""
    return _run_detector(
        spark, data_dir, rules.BROAD_RISK_STATEMENTS, policy, all_feeds
    )


def unprivileged_sensitive_access(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect access to sensitive tables by users and applications in standard roles."""
    return _run_detector(
        spark, data_dir, rules.UNPRIVILEGED_SENSITIVE_ACCESS, policy, all_feeds
    )


def break_glass_mentions(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect events from the break-glass account, and other users' statements that reference it."""
    return _run_detector(spark, data_dir, rules.BREAK_GLASS_MENTIONS, policy, all_feeds)


def break_glass_activity(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect actions performed by the break-glass account itself."""
    return _run_detector(spark, data_dir, rules.BREAK_GLASS_ACTIVITY, policy, all_feeds)


def permission_escalation(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect grants, permission changes and role membership changes."""
    return _run_detector(
        spark, data_dir, rules.PERMISSION_ESCALATION, policy, all_feeds
    )


def schema_tampering(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect changes to table schemas, users and logins."""
    return _run_detector(spark, data_dir, rules.SCHEMA_TAMPERING, policy, all_feeds)


def outside_working_hours(
    spark: SparkSession, data_dir: DataSource, *, all_feeds: bool = False
) -> DataFrame:
    """Detect events outside each user's working hours, which may span midnight."""
    return _run_detector(
        spark, data_dir, rules.OUTSIDE_WORKING_HOURS, DEFAULT_POLICY, all_feeds
    )


def out_of_role_access(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect access to sensitive objects outside the schemas allowed by the user's profile."""
    return _run_detector(spark, data_dir, rules.OUT_OF_ROLE_ACCESS, policy, all_feeds)


def cross_domain_access(
    spark: SparkSession, data_dir: DataSource, *, all_feeds: bool = False
) -> DataFrame:
    """Detect access to objects or fields that are forbidden for the user's role."""
    inputs = JobInputs(spark, data_dir)
    forbidden_terms = inputs.read(schemas.FORBIDDEN_TERMS)
    return watchlists.cross_domain_access(
        inputs.watched(all_feeds), inputs.profiles, forbidden_terms
    )


def sensitive_access_attempts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """List front-line users' attempts to access sensitive tables, and whether each was allowed."""
    inputs = JobInputs(spark, data_dir)
    return rules.detect_sensitive_access_attempts(
        inputs.watched(all_feeds), inputs.profiles, policy
    )


def admin_after_hours_access(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect administrators reading private customer data outside business hours."""
    inputs = JobInputs(spark, data_dir)
    return rules.detect_admin_after_hours_access(
        inputs.watched(all_feeds), inputs.profiles, policy
    )


def financial_deletes(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect attempts to delete from financial transaction tables."""
    events = JobInputs(spark, data_dir).watched(all_feeds)
    return rules.detect_financial_deletes(events, policy)


def analyst_off_limits_access(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect fraud analysts accessing employee data and payments analysts accessing screening data."""
    inputs = JobInputs(spark, data_dir)
    return rules.detect_analyst_restricted_access(
        inputs.watched(all_feeds), inputs.profiles, policy
    )


def failed_login_bursts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    minimum: int = bursts.FAILED_LOGIN_MINIMUM,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect brute-force attempts: many failed logins per user and database in five minutes."""
    events = JobInputs(spark, data_dir, actions=policy.failed_login_actions).watched(
        all_feeds
    )
    return bursts.failed_login_bursts(events, policy, minimum=minimum)


def query_volume_spikes(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    minimum: int = bursts.QUERY_SPIKE_MINIMUM,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect bulk extraction: many queries by a user in five minutes, with affected row counts."""
    events = JobInputs(spark, data_dir, actions=policy.query_actions).watched(all_feeds)
    return bursts.query_volume_spikes(events, policy, minimum=minimum)


def object_enumeration(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    minimum: int = bursts.ENUMERATION_MINIMUM,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect reconnaissance: a user accessing many distinct objects in five minutes."""
    events = JobInputs(spark, data_dir).watched(all_feeds)
    return bursts.object_enumeration(events, minimum=minimum)


def vip_field_spikes(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Score reads of monitored customer fields per user, object and ten-minute window."""
    events = JobInputs(spark, data_dir).watched(all_feeds)
    return bursts.vip_field_spikes(events, policy)


def vip_lookup_counts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Count VIP customer lookups per user and ten-minute window."""
    events = JobInputs(spark, data_dir).watched(all_feeds)
    return bursts.count_vip_lookups(events, policy)


def concurrent_clients(
    spark: SparkSession, data_dir: DataSource, *, all_feeds: bool = False
) -> DataFrame:
    """Detect accounts used from multiple IP addresses or applications within five minutes."""
    events = JobInputs(spark, data_dir).watched(all_feeds)
    return bursts.detect_concurrent_clients(events)


def sensitive_object_anomaly(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect customer data access in the last day that is not in the user's prior-week baseline."""
    split = BaselineSplit(as_of)
    events = JobInputs(spark, data_dir, split.start).watched(all_feeds)
    return baselines.sensitive_object_anomaly(events, split, policy)


def admin_unusual_objects(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect administrators accessing business data that they did not access in the prior week."""
    split = BaselineSplit(as_of)
    inputs = JobInputs(spark, data_dir, split.start)
    events = inputs.watched(all_feeds)
    return baselines.admin_unusual_objects(events, inputs.profiles, split, policy)


def first_time_access(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    recent: timedelta = 2 * DAY,
    lookback: timedelta = 90 * DAY,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect first-time access to customer data in the audit history, using a long-term baseline."""
    split = BaselineSplit(as_of, recent, lookback)
    inputs = JobInputs(spark, data_dir, split.start)
    events = inputs.events if all_feeds else inputs.labelled
    return baselines.first_time_access(events, split, policy)


def query_volume_anomaly(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    threshold: float = series.ANOMALY_THRESHOLD,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect 15-minute windows in the last day where a user's query count is anomalously high."""
    events = JobInputs.last(spark, data_dir, DAY, as_of).watched(all_feeds)
    return series.query_volume_anomaly(events, as_of, policy, threshold=threshold)


def _compute_findings(
    inputs: JobInputs, as_of: datetime, policy: Policy, all_feeds: bool
) -> DataFrame:
    events = inputs.watched(all_feeds)
    forbidden_terms = inputs.read(schemas.FORBIDDEN_TERMS)
    return catalogue.all_findings(
        events, inputs.profiles, forbidden_terms, as_of, policy
    )


def _run_detector(
    spark: SparkSession,
    data_dir: DataSource,
    detector: rules.RowDetector,
    policy: Policy,
    all_feeds: bool,
) -> DataFrame:
    inputs = JobInputs(spark, data_dir)
    profiles = inputs.profiles if detector.rule.profile_test else None
    findings = rules.run_row_detectors(
        inputs.watched(all_feeds), [detector], profiles, policy
    )
    return findings.drop("detector")


def _write_run(df: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Overwrite only the ``as_of`` partition with ``df``, and read it back."""
    run_id = _format_run_id(as_of)
    table = VersionedTable(df.sparkSession, path, "as_of")
    batch_id = BatchId(run_id, (table.last_number(run_id) or 0) + 1)
    table.replace(df.withColumn("as_of", lit(run_id)), [run_id], batch_id)
    return _read_run(df.sparkSession, path, as_of)


def _read_run(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    run_id = _format_run_id(as_of)
    table = VersionedTable(spark, path, "as_of")
    if not table.holds(BatchId(run_id)):
        raise FileNotFoundError(f"{path} holds no run as of {run_id}")
    return table.read([run_id]).drop("as_of")


def _format_run_id(as_of: datetime) -> str:
    return f"{as_utc(as_of):%Y%m%dT%H%M%SZ}"
