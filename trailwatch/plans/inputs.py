"""Load a data folder's input tables in the schemas that the operators expect."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailwatch.functions.matching import has_substring
from trailwatch.functions.signals import has_action
from trailwatch.functions.times import DAY, BaselineSplit, as_utc, is_at_or_after
from trailwatch.operators.enrichment import enrich, build_sensitive_baseline
from trailwatch.operators.grouping import union_all
from trailwatch.operators.profiles import get_current_profiles
from trailwatch.policy import Policy
from trailwatch.sources import feeds, schemas
from trailwatch.sources.event_log import EventLog
from trailwatch.sources.feed_store import USER_COLUMNS, FeedStore
from trailwatch.sources.host_log import parse_host_log_events
from trailwatch.sources.readers import InputTable
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.uploads import HistoryLog
from trailwatch.sources.validation import validate_schemas

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own as_of.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)
REPORTING_PERIOD = 30 * DAY
INITIAL_LOAD_ID = "initial"


@dataclass(frozen=True)
class DataFolder:
    """A folder of input tables, with optional stored logs to read instead of the raw feeds.

    ``live_log`` replaces the structured feed and the host log with what ``stream_audit_ingest`` has
    ingested so far. ``history_log`` is unioned with the history table until that table has been
    imported into it, and replaces the table afterwards. ``feed_store``, written by ``feed_load``,
    replaces all raw feeds. Jobs read only the logs configured here.
    """

    path: str
    live_log: str | None = None
    history_log: str | None = None
    feed_store: str | None = None


DataSource = str | DataFolder


def resolve_period_start(as_of: datetime, start: datetime | None) -> datetime:
    """Return the start of the reporting period: ``start`` if given, else 30 days before ``as_of``."""
    return start or as_utc(as_of) - REPORTING_PERIOD


class JobInputs:
    """Lazily loads a job's input tables.

    With ``start``, the three audit feeds are filtered to events at or after that time. The filter
    is applied to the stored columns for Parquet predicate pushdown, and to the date partitions of
    stored logs. Similarly, ``actions`` is pushed down to the structured feed's scan, and ``users``
    to all three scans. These two filters are best-effort, so the job must still apply both itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataSource,
        start: datetime | None = None,
        actions: Sequence[str] = (),
        users: Sequence[str] | None = None,
    ) -> None:
        self._spark = spark
        self.folder = (
            data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
        )
        self._start = start
        self._actions = actions
        # An empty user name also represents null, which a filter on the stored column would drop.
        self._users = list(users) if users and "" not in users else []

    @classmethod
    def last(
        cls,
        spark: SparkSession,
        data_dir: DataSource,
        lookback: timedelta,
        as_of: datetime,
    ) -> JobInputs:
        """Create inputs that start ``lookback`` before ``as_of``."""
        return cls(spark, data_dir, as_utc(as_of) - lookback)

    def table(self, schema: schemas.TableSchema) -> InputTable:
        """Return the input table for ``schema``, using the feed store for feeds if configured."""
        store_path = schema in schemas.FEEDS and self.folder.feed_store
        return InputTable(self._spark, store_path or self.folder.path, schema)

    def has(self, schema: schemas.TableSchema) -> bool:
        """Return whether the table exists."""
        return self.table(schema).exists

    def read(self, schema: schemas.TableSchema) -> DataFrame:
        """Read a required table."""
        return self.table(schema).read()

    @cached_property
    def structured(self) -> DataFrame:
        """Events from the structured feed."""
        if self._live_log is not None:
            return self._live_log.filter(col("source_type") == feeds.STRUCTURED_SOURCE)
        return feeds.structured_events(self._raw_feed(schemas.DB_AUDIT_LOG))

    @property
    def structured_if_present(self) -> DataFrame | None:
        """Events from the structured feed, or None if the feed is missing."""
        is_present = self._live_log is not None or self.has(schemas.DB_AUDIT_LOG)
        return self.structured if is_present else None

    @cached_property
    def host(self) -> DataFrame:
        """Events from the host log."""
        if self._live_log is not None:
            host_events = self._live_log.filter(col("source_type") == feeds.HOST_SOURCE)
            return host_events.select(*schemas.EVENT_COLUMNS)
        return parse_host_log_events(
            self._raw_feed(schemas.HOST_EVENT_LOG), self.action_codes
        )

    @cached_property
    def action_codes(self) -> DataFrame:
        """Optional lookup table mapping host log action codes to names; empty if missing."""
        return self.table(schemas.ACTION_CODES).read_or_empty()

    @cached_property
    def history(self) -> DataFrame:
        """The audit history in its stored schema."""
        log = self._history_log
        if log is None:
            history = self.table(schemas.AUDIT_HISTORY).read(self._start)
        elif log.has_adopted() or not self.has(schemas.AUDIT_HISTORY):
            history = log.read(self._start)
        else:
            history = union_all(
                [log.read(self._start), self.read(schemas.AUDIT_HISTORY)]
            )
        history = self._of_users(history, schemas.AUDIT_HISTORY)
        return (
            history.filter(feeds.history_since_predicate(self._start))
            if self._start
            else history
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """The audit history with normalised column names and its stored labels."""
        return feeds.labelled_history(self.history)

    @cached_property
    def events(self) -> DataFrame:
        """The union of events from all available audit feeds."""
        return self.watched(all_feeds=True).select(*schemas.EVENT_COLUMNS)

    def watched(self, all_feeds: bool) -> DataFrame:
        """Return events from the structured feed or from all feeds, with outcomes where known."""
        return feeds.union_events(*self.each_feed()) if all_feeds else self.structured

    def each_feed(self) -> tuple[DataFrame | None, ...]:
        """Return the host log, structured feed and history events, with None for a missing feed."""
        has_host = self._live_log is not None or self.has(schemas.HOST_EVENT_LOG)
        has_history = self._history_log is not None or self.has(schemas.AUDIT_HISTORY)
        # List the host log first so that its tasks, which take longest, are scheduled first.
        return (
            self.host if has_host else None,
            self.structured_if_present,
            feeds.history_events(self.history) if has_history else None,
        )

    def streams(
        self, tables: Sequence[schemas.TableSchema], files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return an event stream per raw feed, skipping missing feeds unless all are missing."""
        parsers = {
            schemas.DB_AUDIT_LOG.name: feeds.structured_events,
            schemas.HOST_EVENT_LOG.name: lambda df: parse_host_log_events(
                df, self.action_codes
            ),
            schemas.AUDIT_HISTORY.name: feeds.history_events,
        }
        feed_schemas = [schema for schema in tables if self.has(schema)] or tables
        return [
            parsers[schema.name](self.table(schema).stream(files_per_batch))
            for schema in feed_schemas
        ]

    def live(self, all_feeds: bool, files_per_batch: int | None = None) -> DataFrame:
        """Return the streaming equivalent of ``watched``, always reading from the raw feeds."""
        extra_schemas = (
            [schemas.HOST_EVENT_LOG, schemas.AUDIT_HISTORY] if all_feeds else []
        )
        return feeds.union_events(
            *self.streams([schemas.DB_AUDIT_LOG, *extra_schemas], files_per_batch)
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Each user's current profile."""
        return get_current_profiles(self.read(schemas.ACCESS_PROFILES))

    def baseline(self, as_of: datetime, policy: Policy) -> DataFrame:
        """Return the sensitive objects each user accessed in any feed in the week before the last day."""
        split = BaselineSplit(as_of)
        baseline_inputs = JobInputs(self._spark, self.folder, split.start)
        return build_sensitive_baseline(baseline_inputs.events, split, policy)

    def enriched(self, events: DataFrame, as_of: datetime, policy: Policy) -> DataFrame:
        """Enrich events with flags, labels and scores based on the profiles and the baseline."""
        return enrich(events, self.profiles, self.baseline(as_of, policy), policy)

    def store_feeds(
        self,
        path: str,
        tables: Sequence[schemas.TableSchema],
        load_id: str = INITIAL_LOAD_ID,
    ) -> FeedStore:
        """Validate the available raw feeds, and append them to a feed store under one load ID."""
        store = FeedStore(self._spark, path)
        raw_feeds = [
            InputTable(self._spark, self.folder.path, schema) for schema in tables
        ]
        validate_schemas(raw_feeds)

        def load_feed(feed: InputTable) -> None:
            if feed.exists:
                store.load(feed.schema, feed.read(), load_id)

        with ThreadPoolExecutor() as pool:
            list(pool.map(load_feed, raw_feeds))
        return store

    def with_feed_store(self, out: str | None) -> DataFolder:
        """Return the data folder with a feed store, building one from the audit feeds if needed."""
        if self.folder.feed_store:
            return self.folder
        store = self.store_feeds(
            resolve_output_folder(self._spark, out, "feeds"), schemas.AUDIT_FEEDS
        )
        return replace(self.folder, feed_store=store.path)

    @cached_property
    def _live_log(self) -> DataFrame | None:
        path = self.folder.live_log
        return (
            EventLog(self._spark, path).read(self._start).drop("event_date")
            if path
            else None
        )

    @cached_property
    def _history_log(self) -> HistoryLog | None:
        path = self.folder.history_log
        return HistoryLog(self._spark, path) if path else None

    def _raw_feed(self, schema: schemas.TableSchema) -> DataFrame:
        feed = self._of_users(self.table(schema).read(self._start), schema)
        if schema is schemas.DB_AUDIT_LOG and self._actions and "" not in self._actions:
            feed = feed.filter(has_action(self._actions))
        return (
            feed.filter(is_at_or_after(self._start, "time_generated"))
            if self._start
            else feed
        )

    def _of_users(self, feed: DataFrame, schema: schemas.TableSchema) -> DataFrame:
        if not self._users:
            return feed
        if schema is schemas.HOST_EVENT_LOG:
            return feed.filter(has_substring("rendered_description", self._users))
        return feed.filter(col(USER_COLUMNS[schema.name]).isin(self._users))
