"""Jobs for threat hunters and investigators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from trailwatch.functions.signals import newest_first
from trailwatch.functions.times import DAY, HOUR, WEEK, BaselineSplit, as_utc
from trailwatch.operators import baselines, bursts, graphs, hunting
from trailwatch.operators.enrichment import (
    make_enricher,
    add_content_flags,
    build_sensitive_baseline,
)
from trailwatch.operators.grouping import explode_matching_tags
from trailwatch.operators.hunting import Search
from trailwatch.operators.joins import lookup_join
from trailwatch.plans.inputs import (
    DEFAULT_AS_OF,
    INITIAL_LOAD_ID,
    DataSource,
    JobInputs,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import feeds
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.store import VersionedTable
from trailwatch.sources.term_index import TermQuery, IndexedLog, contains_any_term

_WATCHED_TERMS = ("TRUNCATE", "WireTransfers", "breakglass")


def hunting_sweep(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the four event-level hunts over all feeds, and write the results partitioned by hunt."""
    inputs = JobInputs(spark, data_dir)
    enriched = inputs.enriched(inputs.events, as_of, policy)
    table = VersionedTable(spark, resolve_output_folder(spark, out, "hunts"), "hunt")
    table.replace(hunting.run_hunts(enriched, BaselineSplit(as_of), policy))
    return table.read()


def search_events(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    searches: Mapping[str, Search] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    indexed_log: str | None = None,
) -> DataFrame:
    """Search the unified table using the given ``searches``, or five common ones by default.

    Only candidate rows are enriched, and no copy of the log is written. With ``indexed_log``
    (written by ``term_index``), term and keyword searches read only the dates that contain a match,
    plus the week needed for the scoring baseline.
    """

    def read_events_since(
        start: datetime | None, term_queries: Sequence[TermQuery]
    ) -> DataFrame:
        if not indexed_log:
            return JobInputs(spark, data_dir, start).events
        events = IndexedLog(spark, indexed_log).read_for(term_queries)
        return (
            events.filter(col("event_date") >= as_utc(start).date())
            if start
            else events
        )

    split = BaselineSplit(as_of)
    baseline = build_sensitive_baseline(
        read_events_since(split.start, [[]]), split, policy
    )
    results = hunting.run_searches(
        read_events_since,
        searches or _build_common_searches(as_of, policy),
        make_enricher(JobInputs(spark, data_dir).profiles, baseline, policy),
    )
    return results.select(
        "search_name",
        "record_id",
        "source_type",
        "event_time",
        "user_name",
        "object_name",
        "action_name",
        "risk_category",
        "detection_name",
        "anomaly_score",
        "statement",
    )


def term_index(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    load: str = INITIAL_LOAD_ID,
    terms: Sequence[str] = _WATCHED_TERMS,
) -> DataFrame:
    """Append the feeds' events to an indexed log, and return event counts per term and date.

    The history and the live feeds are loaded separately, each idempotently per ``load`` ID. Rows
    for ``terms`` also include a distinct user count, computed from a lookup in the log.
    """
    log = _build_indexed_log(
        spark, data_dir, resolve_output_folder(spark, out, "indexed_log"), load
    )
    term_predicates = {
        term.encode().lower().decode(): contains_any_term([term]) for term in terms
    }
    user_counts = (
        explode_matching_tags(log.look_up(*terms), term_predicates, "term")
        .groupBy("term", "event_date")
        .agg(count_distinct("user_name").alias("found_users"))
    )
    return lookup_join(log.index(), user_counts, ["term", "event_date"], salts=1)


def term_lookup(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    terms: Sequence[str] = DEFAULT_POLICY.break_glass_accounts,
    indexed_log: str | None = None,
) -> DataFrame:
    """Return all events containing any of ``terms``, reading only the dates that contain a match.

    ``indexed_log`` is the output path of ``term_index``. If omitted, an indexed log is built first.
    """
    if indexed_log:
        return IndexedLog(spark, indexed_log).look_up(*terms)
    path = resolve_output_folder(spark, None, "indexed_log")
    return _build_indexed_log(spark, data_dir, path, INITIAL_LOAD_ID).look_up(*terms)


def user_trail(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    users: Sequence[str] = DEFAULT_POLICY.break_glass_accounts,
    start: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return events for ``users`` from all feeds, newest first, skipping other users' row groups.

    Reads the data folder's feed store; if there is none, the feeds are first loaded into ``out``.
    """
    data_folder = JobInputs(spark, data_dir).with_feed_store(out)
    events = JobInputs(spark, data_folder, start, users=users).events
    return events.filter(col("user_name").isin(list(users))).orderBy(*newest_first())


def user_footprints(
    spark: SparkSession, data_dir: DataSource, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each user's activity across all feeds.

    Covers event volume, breadth of access, sensitive and after-hours activity, and IP addresses.
    """
    inputs = JobInputs(spark, data_dir)
    return hunting.summarize_user_activity(
        add_content_flags(inputs.events, policy), inputs.profiles
    )


def rare_objects(
    spark: SparkSession, data_dir: DataSource, *, max_users: int = 2
) -> DataFrame:
    """Find objects accessed by at most ``max_users`` distinct users."""
    return hunting.find_rare_objects(JobInputs(spark, data_dir).events, max_users)


def client_ip_fanout(
    spark: SparkSession, data_dir: DataSource, *, minimum: int = 2
) -> DataFrame:
    """Detect accounts used from multiple IP addresses, which may indicate account sharing."""
    return hunting.detect_client_ip_fanout(JobInputs(spark, data_dir).events, minimum)


def statement_bursts(
    spark: SparkSession, data_dir: DataSource, *, minimum: int = 20
) -> DataFrame:
    """Detect one-minute windows in which a user generates many events, across all feeds."""
    return bursts.detect_statement_bursts(JobInputs(spark, data_dir).events, minimum)


def logins_after_failures(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    minimum: int = bursts.FAILED_LOGIN_MINIMUM,
) -> DataFrame:
    """Detect possible brute-force success: a successful login within ten minutes of many failures."""
    inputs = JobInputs(
        spark, data_dir, actions=[*policy.failed_login_actions, *policy.login_actions]
    )
    return bursts.logins_after_failures(inputs.events, policy, minimum=minimum)


def new_client_addresses(
    spark: SparkSession, data_dir: DataSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the client IP addresses seen for a user in the last day but not in the prior week."""
    split = BaselineSplit(as_of)
    return baselines.new_client_addresses(
        JobInputs(spark, data_dir, split.start).events, split
    )


def grant_chain_reach(
    spark: SparkSession, data_dir: DataSource, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace access granted directly or transitively from the break-glass account."""
    return graphs.trace_grant_chains(JobInputs(spark, data_dir).structured, policy)


def shared_address_groups(
    spark: SparkSession, data_dir: DataSource, *, gateway_users: int = 10
) -> DataFrame:
    """Group accounts connected by shared client IP addresses, to find possible account sharing."""
    return graphs.group_accounts_by_shared_address(
        JobInputs(spark, data_dir).structured, gateway_users
    )


def _build_indexed_log(
    spark: SparkSession, data_dir: DataSource, path: str, load: str
) -> IndexedLog:
    log, (*live_feeds, history) = (
        IndexedLog(spark, path),
        JobInputs(spark, data_dir).each_feed(),
    )
    if history is not None:
        log.load(history, f"{load}-history")
    if history is None or any(feed is not None for feed in live_feeds):
        log.load(feeds.union_events(*live_feeds), f"{load}-live")
    return log


def _build_common_searches(as_of: datetime, policy: Policy) -> dict[str, Search]:
    return {
        "last_hour": Search(after=as_of - HOUR, until=as_of),
        "wire_deletes": Search(
            terms=[("statement", ["DELETE"]), ("statement", ["WireTransfers"])]
        ),
        "emergency_week": Search(
            after=as_of - WEEK, until=as_of, users=policy.break_glass_accounts
        ),
        "sanctions_grants": Search(
            keywords=["GRANT", "REVOKE"], terms=[("statement", ["SanctionsScreening"])]
        ),
        "worst_two_days": Search(
            after=as_of - 2 * DAY,
            until=as_of,
            detections=["Permission escalation", "Out-of-role data access"],
            order="score",
            limit=50,
        ),
    }
