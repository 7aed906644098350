"""Jobs that normalise the feeds and build the unified audit table.

With ``bucketed_log``, a job reads the events that ``bucketed_unified_audit`` wrote to that path
instead of the feeds, and scores them without shuffling them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from trailwatch.functions.masking import mask_statement_with_counts
from trailwatch.functions.times import HOUR, MINUTE, BaselineSplit, utc_date
from trailwatch.operators import reports, tuning
from trailwatch.operators.enrichment import (
    FLAG_COLUMNS,
    UNIFIED_COLUMNS,
    enrich_bucketed,
)
from trailwatch.operators.live_view import DEFAULT_NAME, LiveView
from trailwatch.operators.profiles import build_policy_rows
from trailwatch.plans.inputs import (
    DEFAULT_AS_OF,
    INITIAL_LOAD_ID,
    DataSource,
    JobInputs,
    resolve_period_start,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import schemas
from trailwatch.sources.bucketed_log import BUCKET_KEY, BucketedLog
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.store import VersionedTable
from trailwatch.sources.validation import get_recent_records, compute_source_coverage

_EVENT_KEY = ("record_id", "source_type", "event_time", "user_name", "object_name")


def source_validation(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Validate each feed against its schema, and report its row count and days covered."""
    inputs = JobInputs(spark, data_dir)
    return compute_source_coverage([inputs.table(schema) for schema in schemas.FEEDS])


def recent_feed_records(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the last hour of raw records from both live feeds, to confirm that auditing works."""
    inputs = JobInputs(spark, data_dir)
    structured = inputs.table(schemas.DB_AUDIT_LOG).read_or_empty()
    host_log = inputs.table(schemas.HOST_EVENT_LOG).read_or_empty()
    return get_recent_records(structured, host_log, as_of, lookback)


def feed_delays(
    spark: SparkSession, data_dir: DataSource, *, allowed: timedelta = 5 * MINUTE
) -> DataFrame:
    """Measure the daily ingestion latency of the live feeds, to help size lookback windows."""
    inputs = JobInputs(spark, data_dir)
    live_schemas = (schemas.DB_AUDIT_LOG, schemas.HOST_EVENT_LOG)
    return tuning.measure_feed_delays(
        {schema.name: inputs.read(schema) for schema in live_schemas}, allowed
    )


def structured_events(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Read the managed databases' audit feed into the common event schema."""
    return JobInputs(spark, data_dir).structured


def host_log_events(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Parse the audit records in the database hosts' event log into the common event schema."""
    return JobInputs(spark, data_dir).host


def audit_events(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Union the events from the structured feed, the host log and the audit history."""
    return JobInputs(spark, data_dir).events


def labelled_history(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    view: str = "labelled_history",
    out: str | None = None,
) -> DataFrame:
    """Register the audit history as a SQL view with normalised column names and analyst labels.

    With ``out``, the view persists across sessions, as in ``unified_audit``.
    """
    return _write_and_register_view(JobInputs(spark, data_dir).labelled, view, out)


def masked_audit_export(
    spark: SparkSession, data_dir: DataSource, *, out: str | None = None
) -> DataFrame:
    """Export events from all feeds, masking the literals and comments in their statements.

    The export excludes the original statement and the raw record. Rerunning overwrites it.
    """
    masked_events = JobInputs(spark, data_dir).events.select(
        "record_id",
        "source_type",
        "event_time",
        "database_name",
        "user_name",
        "client_ip",
        "action_name",
        "object_name",
        inline(array(mask_statement_with_counts())),
    )
    table = VersionedTable(spark, resolve_output_folder(spark, out, "masked_export"))
    table.replace(masked_events)
    return table.read()


def policy_tables(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """List the current policy: roles, hours, privilege, schema scope and sensitive objects."""
    inputs = JobInputs(spark, data_dir)
    return build_policy_rows(inputs.profiles, inputs.read(schemas.SENSITIVE_CATALOG))


def event_signals(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    bucketed_log: str | None = None,
) -> DataFrame:
    """Return each event with the six flags used to compute its score."""
    enriched = _get_enriched_events(spark, data_dir, as_of, policy, bucketed_log)
    return enriched.select(*_EVENT_KEY, *FLAG_COLUMNS)


def event_labels(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    bucketed_log: str | None = None,
) -> DataFrame:
    """Return each event with its risk category and highest-priority detection."""
    enriched = _get_enriched_events(spark, data_dir, as_of, policy, bucketed_log)
    return enriched.select(*_EVENT_KEY, "risk_category", "detection_name")


def unified_audit(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    view: str = "unified_audit",
    out: str | None = None,
    bucketed_log: str | None = None,
) -> DataFrame:
    """Build a SQL view of all events, enriched with flags, labels, scores and explanations.

    With ``out``, the table is written there, partitioned by event date, and the view is persisted
    in the catalog. Otherwise it is a temporary view, computed on demand. Rerunning replaces it.
    """
    unified = _get_enriched_events(spark, data_dir, as_of, policy, bucketed_log).select(
        *UNIFIED_COLUMNS
    )
    return _write_and_register_view(unified, view, out)


def publish_unified_view(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    view: str = DEFAULT_NAME,
    out: str | None = None,
) -> DataFrame:
    """Publish the unified table as a SQL function parameterised by as-of time.

    The function reads the data folder's feed store; if there is none, the feeds are first loaded
    into ``out``. Scored rows are not materialised, and new loads are visible immediately.
    Rerunning replaces the definition. Returns the function's result for ``as_of``.
    """
    inputs = JobInputs(spark, data_dir)
    live_view = LiveView(spark, inputs.with_feed_store(out).feed_store, view)
    live_view.publish(
        inputs.table(schemas.ACCESS_PROFILES),
        inputs.table(schemas.ACTION_CODES),
        policy,
    )
    return live_view.read(as_of)


def bucketed_unified_audit(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    out: str | None = None,
    load: str = INITIAL_LOAD_ID,
    buckets: int | None = None,
) -> DataFrame:
    """Append the feeds' events to a bucketed log, and score the whole log without shuffling it.

    Useful when the profiles and baseline are too large to broadcast and the log is scored
    repeatedly, for each new load, as-of time or policy. Loading is idempotent per ``load`` ID.
    """
    path = resolve_output_folder(spark, out, "bucketed_log")
    BucketedLog(spark, path).load(JobInputs(spark, data_dir).events, load, buckets)
    return _get_enriched_events(spark, data_dir, as_of, policy, path).select(
        *UNIFIED_COLUMNS
    )


def top_suspicious_events(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 25,
) -> DataFrame:
    """Rank the most suspicious events in the last 30 days of the raw feeds, with explanations."""
    inputs = JobInputs(spark, data_dir, resolve_period_start(as_of, start))
    return reports.get_top_anomalies(
        inputs.enriched(inputs.events, as_of, policy), limit
    )


def _get_enriched_events(
    spark: SparkSession,
    data_dir: DataSource,
    as_of: datetime,
    policy: Policy,
    bucketed_log: str | None,
) -> DataFrame:
    inputs = JobInputs(spark, data_dir)
    if not bucketed_log:
        return inputs.enriched(inputs.events, as_of, policy)
    events = BucketedLog(spark, bucketed_log).read()
    return enrich_bucketed(
        events, BUCKET_KEY, inputs.profiles, BaselineSplit(as_of), policy
    )


def _write_and_register_view(
    events: DataFrame, view: str, out: str | None
) -> DataFrame:
    if not out:
        events.createOrReplaceTempView(view)
        return events
    table = VersionedTable(events.sparkSession, out, "event_date")
    table.publish(events.withColumn("event_date", utc_date()), view)
    return table.read().drop("event_date")
