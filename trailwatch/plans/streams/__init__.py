"""Streaming jobs. Each resumes from the checkpoint of an earlier run with the same ``out``.

By default, a job processes all available input and returns its stored output. With ``every``, it
polls for new files until stopped. ``files_per_batch`` limits the micro-batch size, and
``all_feeds`` reads the host log and the history in addition to the structured feed. Late rows are
never dropped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import as_utc
from trailwatch.operators.alerts import ALERT_COLUMNS
from trailwatch.operators.outbox import Outbox
from trailwatch.plans.inputs import DEFAULT_AS_OF, DataSource, JobInputs
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import schemas
from trailwatch.sources.event_log import EventLog
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.streaming.alerts import AlertStream
from trailwatch.streaming.enumeration import EnumerationStream
from trailwatch.streaming.ingest import start_ingest
from trailwatch.streaming.scoring import ScoringStream


def stream_audit_ingest(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the structured feed and the host log into one log, partitioned by event date."""
    tables = schemas.DB_AUDIT_LOG, schemas.HOST_EVENT_LOG
    input_streams = JobInputs(spark, data_dir).streams(tables, files_per_batch)
    log = EventLog(spark, resolve_output_folder(spark, out, "live_log"))
    start_ingest(input_streams, log, every).awaitTermination()
    return log.read()


def stream_alerts(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Evaluate the alert rules on the live feed and update the table of fired alerts."""
    inputs = JobInputs(spark, data_dir)
    folder = resolve_output_folder(spark, out, "live_alerts")
    stream = AlertStream(spark, folder, inputs.profiles, policy=policy)
    stream.start(inputs.live(all_feeds, files_per_batch), every).awaitTermination()
    return stream.read().select(*ALERT_COLUMNS)


def stream_alert_outbox(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Write each alert to the outbox as it fires, with a follow-up whenever later rows add hits.

    Each message has the alert's cumulative ``hits``, and the previous message's ``hits`` as
    ``earlier_hits``.
    """
    inputs = JobInputs(spark, data_dir)
    folder = resolve_output_folder(spark, out, "live_outbox")
    outbox = Outbox(spark, f"{folder}/messages")
    routes = inputs.read(schemas.ALERT_ROUTES)

    def deliver_alerts(changed_alerts: DataFrame) -> None:
        outbox.deliver(changed_alerts, routes, follow_ups=True)

    stream = AlertStream(
        spark,
        f"{folder}/alerts",
        inputs.profiles,
        policy=policy,
        on_change=deliver_alerts,
    )
    stream.start(inputs.live(all_feeds, files_per_batch), every).awaitTermination()
    return outbox.read(follow_ups=True)


def stream_event_scoring(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    all_feeds: bool = False,
) -> DataFrame:
    """Score live events as they arrive and store those that trigger a detection.

    The profiles and baseline are prepared once per as-of time and reused across restarts.
    """
    inputs = JobInputs(spark, data_dir)
    stream = ScoringStream(
        spark, resolve_output_folder(spark, out, "live_scores"), policy
    )
    stream.prepare(
        inputs.profiles, inputs.baseline(as_of, policy), as_utc(as_of).isoformat()
    )
    stream.start(inputs.live(all_feeds, files_per_batch), every).awaitTermination()
    return stream.read()


def stream_object_enumeration(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    all_feeds: bool = False,
) -> DataFrame:
    """Detect users who access many objects in the live feed, including late-arriving rows."""
    stream = EnumerationStream(
        spark, resolve_output_folder(spark, out, "live_enumeration")
    )
    stream.start(
        JobInputs(spark, data_dir).live(all_feeds, files_per_batch), every
    ).awaitTermination()
    return stream.read()
