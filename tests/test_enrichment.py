"""Tests for the unified table's flags, labels and scores, using hand-computed expected values."""

from __future__ import annotations

import pytest

from tests.results import get_single_row, rows, values
from tests.tables import (
    CUSTOMER_TABLE,
    NOW,
    MICROSECOND,
    InputTables,
    utc_time,
    make_null_event,
    make_event,
    make_history_event,
    profile,
)
from trailwatch import Policy
from trailwatch.functions.times import DAY, WEEK
from trailwatch.plans import events

STAFF = [
    profile("dba", "dba", "ALL", privileged=True),
    profile("teller", "dba", "ALL", privileged=True),
    profile("Teller", "customer_service", "core"),
    profile("analyst", "fraud_analyst", "risk, c++"),
    profile("breakglass_admin", "break_glass", "ALL", privileged=True),
]

# Each case is an event and its expected (category, detection, score) given an empty baseline.
CASES = {
    "late administrator": (
        make_event("DBA", "SELECT SalaryBand", utc_time("22:00"), CUSTOMER_TABLE),
        ("SensitiveDataAccess", "DBA after-hours sensitive access", 95),
    ),
    "delete of wires": (
        make_event("ada", "DELETE FROM w", utc_time("21:00"), "payments.WireTransfers"),
        ("SensitiveDataAccess", "Suspicious DELETE on financial object", 115),
    ),
    "emergency read": (
        make_event(
            "BreakGlass_Admin", time=utc_time("23:00"), target="admin.AccessRequests"
        ),
        ("BreakGlass", "Break-glass account used", 145),
    ),
    "emergency grant": (
        make_event("breakglass_admin", "GRANT SELECT ON t TO ada"),
        ("PermissionChange", "Break-glass account used", 110),
    ),
    "emergency drop": (
        make_event("breakglass_admin", "DROP TABLE t"),
        ("BreakGlass", "Break-glass account used", 110),
    ),
    "front line, whose schema core is not in CreditScore": (
        make_event("teller", "SELECT CreditScore", target=CUSTOMER_TABLE),
        ("SensitiveDataAccess", "Normal user accessing sensitive table", 85),
    ),
    "analyst out of role": (
        make_event("analyst", "SELECT ccc", target="hr.EmployeeAccessProfiles"),
        ("SensitiveDataAccess", "Out-of-role data access", 85),
    ),
    "analyst who names an allowed schema": (
        make_event("analyst", "SELECT 1 -- C++", target="hr.EmployeeAccessProfiles"),
        ("SensitiveDataAccess", "First-time sensitive object access", 55),
    ),
    "sensitive without an object": (
        make_event("ada", "SELECT * FROM FraudSignals"),
        ("SensitiveDataAccess", "None", 30),
    ),
    "role change by action": (
        make_event(action_name="server role member change "),
        ("PermissionChange", "Permission escalation", 0),
    ),
    "DELETE as a term but not a keyword": (
        make_event("ada", "EXEC soft_delete", target="payments.Transactions"),
        ("Normal", "Suspicious DELETE on financial object", 0),
    ),
    "truncate": (
        make_event("ada", "TRUNCATE TABLE t"),
        ("Normal", "High-risk statement", 40),
    ),
    "create": (make_event("ada", "CREATE LOGIN x"), ("SchemaChange", "None", 0)),
    "update": (
        make_event("ada", "UPDATE t SET login = 1"),
        ("DataModification", "None", 0),
    ),
    "login": (make_event(action_name="LOGIN FAILED"), ("Authentication", "None", 0)),
    "all null": (make_null_event(), ("Normal", "None", 0)),
}


@pytest.fixture(scope="module")
def unified(spark, tmp_path_factory):
    input_tables = InputTables(tmp_path_factory.mktemp("cases") / "tables")
    log = [row for row, _ in CASES.values()]
    unified_rows = rows(
        events.unified_audit(
            spark, input_tables.add(db_audit_log=log, access_profiles=STAFF)
        )
    )
    assert len(unified_rows) == len(log)
    return {row["record_id"]: row for row in unified_rows}


@pytest.mark.parametrize("case", CASES)
def test_category_detection_and_score(unified, case):
    event, expected = CASES[case]
    row = unified[event["record_id"]]
    assert (
        row["risk_category"],
        row["detection_name"],
        row["anomaly_score"],
    ) == expected
    assert None not in row.values()


def test_explanation_lists_true_flags_in_order(spark, estate):
    data_dir = estate.add(
        db_audit_log=[
            make_event("op", "DROP TABLE x", utc_time("03:00"), CUSTOMER_TABLE),
            make_event(),
        ],
        access_profiles=[profile("op", allowed="core", privileged=True)],
    )
    assert values(events.unified_audit(spark, data_dir), "behavior_explanation") == [
        "",
        "privileged user; sensitive object; after-hours; out-of-role for user; "
        "first-time access; high-risk statement; ",
    ]


def test_business_hours_run_from_six_to_eighteen_utc(spark, estate):
    opening = utc_time("06:00")
    closing = utc_time("18:00")
    times = [
        utc_time("1969-12-31 23:30"),
        opening - MICROSECOND,
        opening,
        closing - MICROSECOND,
        closing,
    ]
    data_dir = estate.complete(db_audit_log=[make_event(time=time) for time in times])
    actual = values(
        events.event_signals(spark, data_dir), "event_time", "is_after_hours"
    )
    assert actual == list(zip(times, [True, True, False, False, True]))


def test_baseline_window_is_inclusive_and_spans_feeds(spark, estate):
    access_times = {
        "a": NOW - WEEK - MICROSECOND,
        "b": NOW - WEEK,
        "c": NOW - DAY,
        "d": NOW - DAY + MICROSECOND,
    }
    data_dir = estate.complete(
        audit_history=[
            make_history_event(user, time=time, target=CUSTOMER_TABLE)
            for user, time in access_times.items()
        ],
        db_audit_log=[
            make_event(user, target=CUSTOMER_TABLE) for user in [*access_times, "B"]
        ],
    )
    live_df = events.event_signals(spark, data_dir).filter("source_type <> 'History'")
    assert values(live_df.filter("is_new_object_for_user"), "user_name") == [
        "B",
        "a",
        "d",
    ]


def test_custom_policy_changes_category_and_score(spark, estate):
    policy = Policy.from_json(
        '{"high_risk_keywords": ["bulk insert"], "high_risk_weight": 7}'
    )
    data_dir = estate.complete(db_audit_log=[make_event("ada", "BULK\nINSERT t")])
    row = get_single_row(events.unified_audit(spark, data_dir, policy=policy))
    assert (row["risk_category"], row["anomaly_score"]) == ("DataModification", 7)


@pytest.mark.parametrize(
    "document", ['{"no_such_list": []}', '{"sensitive_objects": "Wires"}']
)
def test_invalid_policy_is_rejected(document):
    with pytest.raises(ValueError, match="policy setting"):
        Policy.from_json(document)


def test_rerun_overwrites_stored_table_and_view(spark, estate, out):
    events.unified_audit(spark, estate.complete(), view="trail")
    for expected in (0, 1, 2):
        events.unified_audit(spark, estate.path, out=out, view="trail")
        for session in (spark, spark.newSession()):
            assert (
                session.table("trail").filter("event_date = '2025-03-31'").count()
                == expected
            )
        estate.add(db_audit_log=[make_event()])


def test_ranking_keeps_duplicates_and_looks_back_thirty_days(spark, estate):
    top_event = make_event("breakglass_admin", time=NOW - 30 * DAY)
    expired_event = make_event(
        "breakglass_admin", "DROP TABLE t", NOW - 30 * DAY - MICROSECOND
    )
    tied_events = [
        make_event("first", "DROP TABLE t"),
        make_event("second", "DROP TABLE t"),
    ]
    data_dir = estate.complete(
        db_audit_log=[
            *reversed(tied_events),
            top_event,
            expired_event,
            top_event,
            make_event(),
        ]
    )
    ranked = rows(events.top_suspicious_events(spark, data_dir, limit=3))
    assert [row["user_name"] for row in ranked] == [
        "breakglass_admin",
        "breakglass_admin",
        "first",
    ]
