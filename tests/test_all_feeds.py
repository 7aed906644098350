"""Tests for detections and alerts across the structured feed, host log and audit history."""

from __future__ import annotations

import inspect
import shutil

import pytest

from tests.results import rows, run_named_query, values
from tests.tables import (
    NOON,
    NOW,
    make_event,
    make_host_log_entry,
    make_history_event,
    profile,
)
from trailwatch.functions.times import DAY, MINUTE
from trailwatch.plans import alerting, behaviour, detections, streams
from trailwatch.plans.registry import JOBS
from trailwatch.sources.store import VersionedTable

BREAK_GLASS_ENTRY = make_host_log_entry(
    "server_principal_name:breakglass_admin statement:SELECT 1"
)


@pytest.fixture
def as_one_feed(test_data, estate) -> list[dict]:
    """Load all sample events into the structured feed, using the row index as ``record_id``."""
    sample_dir = test_data / "sf0.01"
    for name in ("access_profiles.parquet", "forbidden_terms.parquet"):
        shutil.copyfile(sample_dir / name, estate.folder / name)
    audit_events = run_named_query("audit_events", sample_dir)
    estate.add(
        db_audit_log=[
            make_event(row["user_name"], time=row["event_time"])
            | row
            | {"record_id": index}
            for index, row in enumerate(audit_events)
        ],
        audit_history=[],
    )
    return audit_events


@pytest.mark.parametrize("stream", [False, True])
def test_burst_threshold_counts_events_across_feeds(spark, estate, out, stream):
    def ingest_and_get_alerts(**tables):
        alerts_df = alerting.estate_alerts(
            spark, estate.add(**tables), out=out, stream=stream
        )
        return values(alerts_df, "window_start", "hits", "events", "source_types")

    live_failures = [make_event(action_name="LOGIN FAILED")] * 3
    history_failure = make_history_event(action_s="LOGIN FAILED", source_type_s=None)
    next_bucket_failure = make_history_event(
        action_s="LOGIN FAILED", time=NOON + 5 * MINUTE
    )
    assert (
        ingest_and_get_alerts(
            db_audit_log=live_failures,
            audit_history=[history_failure, next_bucket_failure],
            access_profiles=[],
        )
        == []
    )
    expected = [(start, 1, 5, ["", "AzureSQL"]) for start in (NOON - 5 * MINUTE, NOON)]
    assert ingest_and_get_alerts(audit_history=[history_failure]) == expected


@pytest.mark.parametrize("job", [alerting.scheduled_alerts, streams.stream_alerts])
def test_break_glass_host_event_alerts_only_with_all_feeds(spark, estate, job):
    data_dir = estate.complete(host_event_log=[BREAK_GLASS_ENTRY])
    assert job(spark, data_dir).isEmpty()
    assert (
        values(job(spark, data_dir, all_feeds=True), "rule_name") == ["break_glass"] * 2
    )


def test_late_host_record_is_reported_as_missed_alert(spark, estate):
    data_dir = estate.complete(
        host_event_log=[BREAK_GLASS_ENTRY | {"received_at": NOW}]
    )
    missed_df = alerting.alerts_missed_by_delay(spark, data_dir, all_feeds=True)
    assert values(missed_df, "rule_name", "seen_rows") == [("break_glass", 0)]


def test_every_detection_and_alert_job_supports_all_feeds():
    modules = (alerting.__name__, detections.__name__)
    jobs = {name: job for name, job in JOBS.items() if job.__module__ in modules}
    jobs_without_flag = {
        name
        for name in jobs
        if "all_feeds" not in inspect.signature(jobs[name]).parameters
    }
    assert jobs_without_flag == {"estate_alerts", "estate_findings"}


def test_access_detections_include_host_log_only_with_all_feeds(spark, estate):
    entry = make_host_log_entry(
        "server_principal_name:ada object_name:SensitiveCustomerData"
    )
    profiles = [profile("ada", "customer_service")]
    data_dir = estate.complete(host_event_log=[entry], access_profiles=profiles)
    for job in (detections.first_time_access, detections.sensitive_access_attempts):
        assert job(spark, data_dir).isEmpty()
        assert values(job(spark, data_dir, all_feeds=True), "user_name") == ["ada"]


def test_risk_ranking_reads_stored_findings_instead_of_feeds(spark, estate, out):
    detections.estate_findings(
        spark, estate.complete(host_event_log=[BREAK_GLASS_ENTRY]), out=out
    )
    ranking_df = detections.daily_risk_ranking(spark, "no such folder", findings=out)
    assert values(ranking_df, "entity", "findings") == [("breakglass_admin", 2)]
    with pytest.raises(FileNotFoundError):
        detections.daily_risk_ranking(spark, estate.path, findings=out, as_of=NOW + DAY)


def test_applies_learned_or_explicit_thresholds_and_separates_exempt_rows(
    spark, estate, out
):
    baseline_events = [
        make_event("svc", time=NOON - 2 * DAY + n * 5 * MINUTE) for n in range(99)
    ]
    spike_events = [
        make_event(user, time=NOON - 3 * DAY)
        for user in ["svc", "Ada"] * 3 + ["guest"] * 50
    ]
    profiles = [profile("svc", "application", hours=(0, 24)), profile("ada")]
    data_dir = estate.add(
        db_audit_log=baseline_events + spike_events, access_profiles=profiles
    )

    def detect_spikes(**options):
        findings_df = detections.role_tuned_findings(
            spark, data_dir, out=out, **options
        )
        return values(findings_df, "user_name", "queries", "threshold", "is_exempt")

    expected_spikes = [("guest", 50, 50, False), ("svc", 3, 2, True)]
    assert (
        detect_spikes(thresholds=behaviour.role_volume_thresholds(spark, data_dir))
        == expected_spikes
    )
    tuned_spikes = detect_spikes(thresholds={"reporting": 3}, exempt_accounts=["ADA"])
    assert tuned_spikes == [("Ada", 3, 3, True), *expected_spikes]
    thresholds_df = VersionedTable(spark, f"{out}/thresholds").read()
    assert values(thresholds_df) == [("application", 2), ("reporting", 3)]
    assert values(
        VersionedTable(spark, f"{out}/findings").read(["open"]), "user_name"
    ) == ["guest"]
