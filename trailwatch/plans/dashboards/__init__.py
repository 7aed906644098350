"""Jobs that build the tables for the operations dashboard and the executive workbook.

Jobs that take ``start`` report on events from that time onward. It defaults to 30 days before
``as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import MINUTE
from trailwatch.operators import panels, reports, watchlists
from trailwatch.operators.enrichment import classify_risk, add_content_flags
from trailwatch.operators.reports import Selection
from trailwatch.plans.inputs import (
    DEFAULT_AS_OF,
    DataSource,
    JobInputs,
    resolve_period_start,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import schemas
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.store import VersionedTable

CORE_BANKING_HIGH_RISK_SELECTION = Selection(
    sources=("History", "AzureSQL"),
    categories=(
        "SensitiveDataAccess",
        "PermissionChange",
        "BreakGlass",
        "SegregationOfDuties",
    ),
    databases=("ledger", "cards", "lending"),
    only_anomalies=True,
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the dashboard's ten count panels in a table partitioned by panel."""
    inputs = JobInputs(spark, data_dir)
    classified_events = classify_risk(add_content_flags(inputs.events, policy), policy)
    panel_specs = panels.dashboard_panels()
    counts = panels.apply_panel_limits(
        panels.aggregate_panels(classified_events, panel_specs, inputs.profiles),
        panel_specs,
    ).select(
        "panel",
        "bucket_start",
        "source_type",
        "user_name",
        "object_name",
        "is_privileged_user",
        "day_of_week",
        "hour_of_day",
        "events",
    )
    return _write_panel_counts(counts, resolve_output_folder(spark, out, "dashboard"))


def workbook_refresh(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the workbook's tiles, timeline and user breakdown in a table partitioned by panel."""
    inputs = JobInputs(spark, data_dir, resolve_period_start(as_of, start))
    counts = panels.build_workbook_panels(
        _get_workbook_events(inputs), inputs.profiles, policy
    )
    return _write_panel_counts(counts, resolve_output_folder(spark, out, "workbook"))


def event_timeline(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    bucket: timedelta = 15 * MINUTE,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Count events from all feeds per time bucket, optionally filtered to ``users``."""
    panel = panels.timeline_panel(bucket, Selection(users=users).test())
    return panel.count(JobInputs(spark, data_dir).events)


def user_activity_ranking(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    limit: int = 20,
) -> DataFrame:
    """Rank the most active users, with their distinct object counts and privileged status."""
    inputs = JobInputs(spark, data_dir, resolve_period_start(as_of, start))
    return reports.user_activity_ranking(
        _get_workbook_events(inputs), inputs.profiles, limit
    )


def high_risk_log(
    spark: SparkSession, data_dir: DataSource, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the permission changes, schema changes and financial deletes from all feeds."""
    return reports.build_high_risk_log(JobInputs(spark, data_dir).events, policy)


def review_table(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 500,
) -> DataFrame:
    """Return the latest events with their user, action, time, origin and need for review."""
    inputs = JobInputs(spark, data_dir)
    return reports.review_table(inputs.events, inputs.profiles, policy, limit)


def filter_options(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the users, detections and databases available in the workbook's filters."""
    return reports.get_filter_options(JobInputs(spark, data_dir).history)


def sensitive_access_log(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 100,
) -> DataFrame:
    """Return the history's latest accesses to the customer table or its monitored fields."""
    history = JobInputs(spark, data_dir, resolve_period_start(as_of, start)).labelled
    return reports.build_sensitive_access_log(history, policy, limit)


def top_stored_anomalies(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    limit: int = 25,
) -> DataFrame:
    """Return the anomalies with the highest analyst-assigned scores."""
    history = JobInputs(spark, data_dir, resolve_period_start(as_of, start)).labelled
    return reports.get_top_anomalies(history, limit).drop("source_type")


def investigation_view(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    selection: Selection = CORE_BANKING_HIGH_RISK_SELECTION,
    limit: int = 500,
) -> DataFrame:
    """Filter the labelled history by user, source, category, database and detection."""
    history = JobInputs(
        spark, data_dir, resolve_period_start(as_of, start), users=selection.users
    ).labelled
    return reports.investigation_view(history, selection, limit)


def catalog_exposure(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report each catalogued object's owner, access counts, distinct users and last access time."""
    inputs = JobInputs(spark, data_dir, resolve_period_start(as_of, start))
    catalog = inputs.read(schemas.SENSITIVE_CATALOG)
    return watchlists.summarize_catalog_exposure(
        inputs.events, inputs.profiles, catalog, policy
    )


def _get_workbook_events(inputs: JobInputs) -> DataFrame:
    return panels.union_history_and_live(inputs.labelled, inputs.structured_if_present)


def _write_panel_counts(counts: DataFrame, path: str) -> DataFrame:
    table = VersionedTable(counts.sparkSession, path, "panel")
    table.replace(counts)
    return table.read()
