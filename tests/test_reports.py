"""Tests for hunts, searches, dashboard panels and identity context."""

from __future__ import annotations

import json

import pytest

from tests.results import get_single_row, rows, values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    MICROSECOND,
    utc_time,
    make_event,
    make_history_event,
    profile,
)
from trailwatch.functions.times import DAY, WEEK
from trailwatch.operators import hunting, panels
from trailwatch.operators.hunting import Search
from trailwatch.operators.reports import Selection
from trailwatch.plans import context, dashboards, events, hunts
from trailwatch.sources.store import VersionedTable


def test_each_hunt_is_stored_in_its_own_partition(spark, estate, out):
    audit_log = [
        make_event(
            "payer", "SELECT * FROM payments.t", NOON - 2 * DAY, "risk.FraudSignals"
        ),
        make_event("PAYER", time=NOON - 2 * DAY, target="risk.FraudSignals"),
        make_event("ada", "SELECT * FROM FraudSignals"),
    ]
    profiles = [profile("payer", "payments_analyst", "payments")]
    hunts.hunting_sweep(
        spark, estate.add(db_audit_log=audit_log, access_profiles=profiles), out=out
    )
    table = VersionedTable(spark, out)
    users_by_hunt = {
        hunt: values(table.read([hunt]), "user_name") for hunt in table.partitions()
    }
    assert users_by_hunt == {
        "duty_breach": ["payer"],
        "first_sensitive_access": ["ada"],
    }


def test_address_last_seen_before_baseline_window_is_reported_as_new(spark, estate):
    last_seen = {
        "lapsed": NOW - WEEK - MICROSECOND,
        "first": NOW - WEEK,
        "last": NOW - DAY,
    }
    audit_log = [
        make_event(client_ip=ip, time=t)
        for ip in last_seen
        for t in (last_seen[ip], NOON, NOW + MICROSECOND)
    ]
    result_df = hunts.new_client_addresses(spark, estate.add(db_audit_log=audit_log))
    assert values(result_df) == [("ada", "lapsed", NOON, 1)]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (Search(order="time"), [3, 2, 1]),
        (Search(limit=1), [3]),
        (Search(order="score", limit=2), [1, 3]),
        (Search(after=utc_time("10:00"), until=utc_time("11:00")), [2]),
        (Search(users=["ada"], keywords=["DROP", "GRANT"]), [1]),
        (Search(users=[]), []),
        (Search(detections=["Permission escalation"]), [3]),
        (Search(terms=[("statement", ["t", "y"]), ("user_name", ["BOB"])]), [3]),
        (Search(pattern=r"^SELECT \d$"), [2]),
    ],
)
def test_search_applies_exactly_the_specified_filters(spark, estate, search, expected):
    escalation_fields = {
        "detection_name_s": "Permission escalation",
        "anomaly_score_d": 40.0,
    }
    history = [
        make_history_event(
            "ada", "DROP TABLE t", utc_time("10:00"), record_id=1, anomaly_score_d=90.0
        ),
        make_history_event("ada", "SELECT 1", utc_time("11:00"), record_id=2),
        make_history_event(
            "bob", "GRANT x TO y", utc_time("12:00"), record_id=3, **escalation_fields
        ),
    ]
    labelled_df = events.labelled_history(spark, estate.add(audit_history=history))
    assert [
        row["record_id"] for row in rows(hunting.search_events(labelled_df, search))
    ] == expected


def test_shared_scan_matches_per_panel_aggregation(spark, test_data, tmp_path, out):
    data_dir = str(test_data / "sf0.001")
    unified_df = events.unified_audit(spark, data_dir, out=str(tmp_path / "unified"))
    for _ in range(2):
        dashboards.dashboard_refresh(spark, data_dir, out=out)
    for name, panel in panels.dashboard_panels().items():
        expected_df = panel.count(unified_df)
        stored_rows = values(
            VersionedTable(spark, out).read([name]), *expected_df.columns
        )
        assert stored_rows and stored_rows == values(expected_df)


def test_workbook_includes_zero_counts_and_runs_without_live_feed(spark, estate):
    anomaly_fields = {
        "detection_name_s": "Permission escalation",
        "is_privileged_user_b": True,
    }
    data_dir = estate.add(
        audit_history=[
            make_history_event(**anomaly_fields),
            make_history_event(time=NOON - MICROSECOND, **anomaly_fields),
        ],
        access_profiles=[],
    )
    workbook_df = dashboards.workbook_refresh(spark, data_dir, start=NOON)
    counts_by_label = dict(values(workbook_df, "label", "events"))
    assert {label for label, count in counts_by_label.items() if count == 1} == {
        "all_events",
        "anomalies",
        "high_risk_anomalies",
        "privileged_anomalies",
        "Permission escalation",
        "History",
        "Standard",
    }
    assert list(counts_by_label.values()).count(0) == 7


def test_omitted_filter_excludes_no_rows(spark, estate):
    data_dir = estate.add(
        audit_history=[
            make_history_event("ada", source_type_s=None),
            make_history_event("Ada"),
        ]
    )

    def get_selected_users(**filters):
        view_df = dashboards.investigation_view(
            spark, data_dir, selection=Selection(**filters)
        )
        return values(view_df, "user_name")

    assert get_selected_users() == ["Ada", "ada"]
    assert get_selected_users(users=["ada"]) == ["ada"]
    assert get_selected_users(sources=["History"], detections=["None"]) == ["Ada"]
    assert get_selected_users(only_anomalies=True) == []


def test_timeline_filters_by_user_and_buckets_by_day(spark, estate):
    audit_log = [
        make_event(time=utc_time("00:00") - MICROSECOND),
        make_event(time=utc_time("00:00")),
        make_event(),
        make_event("bob"),
    ]
    timeline_df = dashboards.event_timeline(
        spark, estate.add(db_audit_log=audit_log), bucket=DAY, users=["ada"]
    )
    assert values(timeline_df) == [(NOW - 2 * DAY, 1), (NOW - DAY, 2)]


def test_identity_context_is_optional_and_matches_names_exactly(spark, estate):
    data_dir = estate.add(db_audit_log=[make_event("ada", target=CUSTOMER_TABLE)])
    activities = [("ADA", 9), ("ada", None), ("ada", 4)]
    without_identity = get_single_row(context.identity_context(spark, data_dir))
    estate.add(
        identity_activity=[
            {
                "time_generated": NOON,
                "user_principal_name": name,
                "investigation_priority": priority,
            }
            for name, priority in activities
        ]
    )
    with_identity = get_single_row(context.identity_context(spark, data_dir))
    columns = ("investigation_priority", "identity_activities", "activity_types")
    assert [without_identity[name] for name in columns] == [None, None, None]
    assert [with_identity[name] for name in columns] == [4, 2, [""]]
    assert (
        "no priority" in without_identity["context_note"]
        and "4" in with_identity["context_note"]
    )


def test_accounts_are_extracted_only_from_well_formed_entity_lists(spark, estate):
    account = {"type": "account", "name": "ADA"}
    # The last four payloads are intentionally malformed.
    entities = [
        json.dumps(
            [{"type": "ip", "address": "192.0.2.1"}, account, account | {"name": "ada"}]
        ),
        json.dumps(
            [
                account | {"type": "Account"},
                account | {"type": "host"},
                account | {"name": ""},
            ]
        ),
        json.dumps([account])[:-1],
        json.dumps([account, "ada"]),
        json.dumps(account),
        None,
    ]
    alerts = [
        {
            "alert_id": i,
            "time_generated": NOON,
            "alert_name": "Odd sign-in",
            "entities": payload,
        }
        for i, payload in enumerate(entities)
    ]
    audit_log = [make_event(user, target=CUSTOMER_TABLE) for user in ("ada", "Ada", "")]
    data_dir = estate.add(db_audit_log=audit_log, security_alerts=alerts * 2)
    result_df = context.external_alert_correlation(spark, data_dir)
    assert values(result_df, "user_name", "alert_id") == [("Ada", 0), ("ada", 0)]
