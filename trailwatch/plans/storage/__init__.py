"""Jobs that load, refresh and apply retention to the stored logs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from trailwatch.functions.times import DAY, WEEK, timestamp_literal, utc_date
from trailwatch.operators.grouping import union_all
from trailwatch.plans.inputs import (
    DEFAULT_AS_OF,
    INITIAL_LOAD_ID,
    DataSource,
    JobInputs,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import feeds, schemas
from trailwatch.sources.event_log import EventLog
from trailwatch.sources.partitioned import DayPartitionedLog
from trailwatch.sources.retention import DEFAULT_RETENTION, ExpiringLog
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.uploads import (
    RECORD_COLUMNS,
    HistoryLog,
    build_load_report,
    parse_uploads,
    explode_upload_records,
)
from trailwatch.streaming.access import AccessBaseline

logger = logging.getLogger(__name__)

_STORED_FEEDS = (
    schemas.DB_AUDIT_LOG,
    schemas.HOST_EVENT_LOG,
    schemas.AUDIT_HISTORY,
    schemas.IDENTITY_ACTIVITY,
    schemas.SECURITY_ALERTS,
)
_DEFAULT_PURGE_TIMES = (DEFAULT_AS_OF, datetime(2025, 6, 20, 12, tzinfo=UTC))


def feed_load(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    load: str = INITIAL_LOAD_ID,
) -> DataFrame:
    """Load a batch of raw feeds into a feed store and report the store's row and day counts.

    The report matches ``source_validation``, but its metrics are collected during the write, so it
    needs no extra scan. Give each batch a unique ``load`` name: a name is loaded once per feed.
    """
    inputs = JobInputs(spark, data_dir)
    path = resolve_output_folder(spark, out or inputs.folder.feed_store, "feeds")
    return inputs.store_feeds(path, schemas.FEEDS, load).coverage()


def history_backfill(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    force: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the backfill uploads into the history log and return the log.

    Invalid uploads are quarantined with a reason. Unless ``force`` is set, the backfill is skipped
    if the log was loaded in the last 80 days. No upload is ever loaded twice.
    """
    log = HistoryLog(spark, resolve_output_folder(spark, out, "history_log"), policy)
    if not log.backfill(
        _read_uploads(JobInputs(spark, data_dir), "backfill"), as_of, force
    ):
        logger.warning(
            "The history log was loaded recently, so the backfill was skipped"
        )
    return log.records.read().select(*RECORD_COLUMNS)


def history_refresh(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    dry_run: bool = False,
    run_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append the refresh uploads to the history log and report the rows added per day.

    The first refresh of a log also imports the history table. Rows are not deduplicated, so pass a
    ``run_id`` to make retries idempotent: each ID is loaded once. A dry run writes nothing.
    """
    inputs = JobInputs(spark, data_dir)
    uploads = _read_uploads(inputs, "refresh")
    log = HistoryLog(spark, resolve_output_folder(spark, out, "history_log"), policy)
    history = inputs.table(schemas.AUDIT_HISTORY).read_or_empty()
    if not dry_run:
        log.records.resume()
    existing_records = log.as_if_adopted(history)
    if dry_run:
        new_records = explode_upload_records(parse_uploads(uploads), policy)
        return build_load_report(
            existing_records, union_all([existing_records, new_records])
        )
    log.adopt(history)
    log.load(uploads, f"refresh-{run_id}" if run_id else None)
    return build_load_report(existing_records, log.records.read())


def retention_purge(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = DEFAULT_RETENTION,
    leftovers: bool = False,
) -> DataFrame:
    """Purge expired events from the stored audit log and count the rows removed and retained.

    ``out`` may be an event log or a history log. If no log exists yet, one is first populated from
    the feeds, which are never modified. Expired files are deleted if this run wrote them; files
    from earlier runs are removed from the log but remain on disk. With ``leftovers``, return those
    orphaned folders for manual cleanup instead of the counts.
    """
    path = resolve_output_folder(spark, out, "audit_log")
    event_log = EventLog(spark, path)
    if event_log.table.is_unused():
        event_log.append(JobInputs(spark, data_dir).events, INITIAL_LOAD_ID)
    log = ExpiringLog.open(spark, path)
    purge_report = log.purge(as_of, retention).drop("oldest_kept")
    return log.leftovers() if leftovers else purge_report


def store_retention(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    logs: Mapping[str, str] | None = None,
    as_of: Sequence[datetime] = _DEFAULT_PURGE_TIMES,
    retention: timedelta = DEFAULT_RETENTION,
    policy: Policy = DEFAULT_POLICY,
    leftovers: bool = False,
) -> DataFrame:
    """Purge the stored logs of all five feeds at each ``as_of`` time, and report on each purge.

    ``logs`` maps feed names to the paths of existing logs, such as a history log. The other logs
    are stored under ``out`` and populated from the input tables and uploads on the first run. File
    deletion and ``leftovers`` work as in ``retention_purge``.
    """
    folder, logs = resolve_output_folder(spark, out, "store"), logs or {}
    if unknown_feeds := logs.keys() - {feed.name for feed in _STORED_FEEDS}:
        raise ValueError(f"there is no feed named {', '.join(sorted(unknown_feeds))}")
    purge_times = [as_of] if isinstance(as_of, datetime) else as_of

    def purge_feed(feed: schemas.TableSchema) -> DataFrame:
        path = logs.get(feed.name, f"{folder}/{feed.name}")
        if feed.name not in logs:
            _write_feed_log(JobInputs(spark, data_dir), feed, path, policy)
        log = ExpiringLog.open(spark, path)
        purge_report = union_all(
            log.purge(purge_time, retention).agg(
                lit(feed.name).alias("feed"),
                timestamp_literal(purge_time).alias("as_of"),
                zeroifnull(F.sum("rows_removed")).alias("rows_removed"),
                zeroifnull(F.sum("rows_kept")).alias("rows_kept"),
                F.min("oldest_kept").alias("oldest_kept"),
            )
            for purge_time in purge_times
        )
        return log.leftovers() if leftovers else purge_report

    with ThreadPoolExecutor(len(_STORED_FEEDS)) as pool:
        return union_all(pool.map(purge_feed, _STORED_FEEDS))


def access_baseline_upsert(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    cutoffs: Sequence[datetime] = (DEFAULT_AS_OF - WEEK, DEFAULT_AS_OF - DAY),
) -> DataFrame:
    """Incrementally upsert the baseline of which users have accessed which objects.

    ``cutoffs`` split the feed by received time into batches numbered from 1. Each run reads only
    unprocessed files, so every row is counted exactly once, regardless of its received time or any
    change to the cutoffs.
    """
    log = JobInputs(spark, data_dir).table(schemas.DB_AUDIT_LOG).stream()
    baseline = AccessBaseline(
        spark, resolve_output_folder(spark, out, "access_baseline")
    )
    baseline.start(
        feeds.structured_events(log, keep=["received_at"]), cutoffs
    ).awaitTermination()
    return baseline.read()


def _read_uploads(inputs: JobInputs, *load_kinds: str) -> DataFrame:
    return inputs.read(schemas.HISTORY_UPLOADS).filter(
        col("load_kind").isin(*load_kinds)
    )


def _write_feed_log(
    inputs: JobInputs, feed: schemas.TableSchema, path: str, policy: Policy
) -> None:
    feed_df = inputs.table(feed).read_or_empty()
    if feed is not schemas.AUDIT_HISTORY:
        dated_df = feed_df.withColumn("event_date", utc_date("time_generated"))
        DayPartitionedLog(feed_df.sparkSession, path, "time_generated").append(
            dated_df, INITIAL_LOAD_ID
        )
        return
    history_log = HistoryLog(feed_df.sparkSession, path, policy)
    history_log.adopt(feed_df)
    if inputs.has(schemas.HISTORY_UPLOADS):
        history_log.load(_read_uploads(inputs, "backfill", "refresh"), INITIAL_LOAD_ID)
