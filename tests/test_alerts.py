"""Tests for alert scheduling, case grouping, late-arriving data and the outbox."""

from __future__ import annotations

import pytest

from tests.results import values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    MICROSECOND,
    utc_time,
    make_event,
    profile,
)
from trailwatch.functions.times import DAY, MINUTE
from trailwatch.operators.alerts import Schedule
from trailwatch.operators.outbox import Outbox
from trailwatch.plans import alerting
from trailwatch.plans.inputs import JobInputs
from trailwatch.sources import schemas

BREAK_GLASS_USER = "breakglass_admin"
ROUTES = [
    dict(zip(schemas.ALERT_ROUTES.columns, route))
    for route in [
        (5, None, "Watch desk", "watch@bank.example", True),
        (2, "break_glass", "Old watch desk", " Watch@Bank.example ", True),
        (3, "break_glass", "Pager", None, True),
        (4, "break_glass", "Blank", "  ", True),
        (1, None, "Retired", "retired@bank.example", False),
        (6, "high_risk_statement", "Change board", "changes@bank.example", True),
        (7, "", "Nameless rule", "nobody@bank.example", True),
    ]
]


def failures(count, time=NOON, **other):
    return [
        make_event(time=time, action_name="LOGIN FAILED", **other) for _ in range(count)
    ]


def test_alert_rules_apply_their_own_match_conditions(spark, estate):
    data_dir = estate.add(
        db_audit_log=[
            make_event("deny", "DENY SELECT ON t TO x"),
            make_event("archive", "DELETE FROM TransactionsArchive"),
            make_event("dba", "SELECT NationalIdentifier", utc_time("05:59")),
            make_event("dba", "SELECT NationalIdentifier", utc_time("06:00")),
            make_event(BREAK_GLASS_USER, time=utc_time("18:00"), target=CUSTOMER_TABLE),
        ],
        access_profiles=[
            profile(user, "dba", privileged=True) for user in ("dba", BREAK_GLASS_USER)
        ],
    )
    assert values(
        alerting.alert_row_hits(spark, data_dir), "user_name", "rule_name"
    ) == [
        ("archive", "high_risk_statement"),
        (BREAK_GLASS_USER, "break_glass"),
        (BREAK_GLASS_USER, "privileged_after_hours"),
        ("dba", "privileged_after_hours"),
    ]


def test_each_hit_is_counted_in_two_sliding_windows(spark, estate, out):
    audit_log = [
        make_event(BREAK_GLASS_USER, time=utc_time("12:05") - MICROSECOND)
    ] * 2 + [make_event(BREAK_GLASS_USER, time=utc_time("12:05"))]
    audit_log += (
        failures(3)
        + failures(3, database_name="cards")
        + failures(9, utc_time("12:05"))
    )
    audit_log += failures(4, utc_time("12:10"))
    data_dir = estate.complete(db_audit_log=audit_log)
    for _ in range(2):
        alerts_df = alerting.scheduled_alerts(spark, data_dir, out=out)
        assert values(alerts_df, "severity", "window_start", "hits") == [
            (0, utc_time("11:55"), 2),
            (0, utc_time("12:00"), 3),
            (0, utc_time("12:05"), 1),
            (2, utc_time("11:55"), 1),
            (2, utc_time("12:00"), 2),
            (2, utc_time("12:05"), 1),
        ]


def test_custom_schedule_matches_brute_force_window_counts(spark, estate):
    event_times = [NOON + minute * MINUTE for minute in (0, 1, 3, 5, 6, 14, 15, 29)]
    data_dir = estate.complete(
        db_audit_log=[make_event(BREAK_GLASS_USER, time=time) for time in event_times]
    )
    alerts_df = alerting.scheduled_alerts(
        spark, data_dir, every=4 * MINUTE, lookback=6 * MINUTE
    )
    window_starts = [NOON + minute * MINUTE for minute in range(-8, 32, 4)]
    expected_counts = [
        (start, sum(start <= t < start + 6 * MINUTE for t in event_times))
        for start in window_starts
    ]
    assert values(alerts_df, "window_start", "hits") == [
        pair for pair in expected_counts if pair[1]
    ]


def test_schedule_rejects_lookback_shorter_than_interval():
    with pytest.raises(ValueError, match="look-back"):
        Schedule(every=10 * MINUTE, lookback=5 * MINUTE)


def test_adjacent_windows_merge_into_one_case(spark, estate):
    audit_log = [
        make_event(BREAK_GLASS_USER, time=utc_time(time))
        for time in ("12:00", "12:15", "12:50")
    ]
    audit_log += [
        make_event(BREAK_GLASS_USER, "DROP TABLE t", utc_time("12:30")),
        make_event("ada", "DROP TABLE t"),
    ]
    assert values(
        alerting.alert_cases(spark, estate.complete(db_audit_log=audit_log))
    ) == [
        ("ada", utc_time("11:55"), utc_time("12:10"), 2, 1, ["high_risk_statement"]),
        (
            BREAK_GLASS_USER,
            utc_time("11:55"),
            utc_time("12:40"),
            8,
            0,
            ["break_glass", "high_risk_statement"],
        ),
        (BREAK_GLASS_USER, utc_time("12:45"), utc_time("13:00"), 2, 0, ["break_glass"]),
    ]


def test_hit_is_missed_only_if_rows_arrive_after_last_evaluation(spark, estate):
    on_time = {"received_at": utc_time("12:10")}
    late = {"received_at": utc_time("12:10") + MICROSECOND}
    audit_log = [
        make_event("seen", "DROP TABLE t", **on_time),
        make_event("missed", "DROP TABLE t", **late),
    ]
    audit_log += failures(4, user="missed", **on_time) + failures(
        1, user="missed", **late
    )
    audit_log += failures(5, user="enough", **on_time) + failures(
        1, user="enough", **late
    )
    audit_log += failures(4, user="few", **late)
    missed_df = alerting.alerts_missed_by_delay(
        spark, estate.complete(db_audit_log=audit_log)
    )
    assert values(missed_df, "rule_name", "user_name", "total_rows", "seen_rows") == [
        ("failed_logins", "missed", 5, 4),
        ("high_risk_statement", "missed", 1, 0),
    ]


@pytest.fixture
def two_incidents(estate):
    audit_log = [
        make_event(BREAK_GLASS_USER),
        make_event("ada", "DROP TABLE t", NOON - 3 * DAY),
    ]
    return estate.complete(db_audit_log=audit_log, alert_routes=ROUTES)


def test_each_address_gets_each_alert_exactly_once(
    spark, two_incidents, out, stop_at_commit
):
    with stop_at_commit(3):
        alerting.alert_outbox(spark, two_incidents, out=out)
    messages_df = alerting.alert_outbox(spark, two_incidents, out=out)
    assert values(
        messages_df.groupBy("rule_name", "address", "receiver_name").count()
    ) == [
        ("break_glass", "watch@bank.example", "Old watch desk", 2),
        ("high_risk_statement", "changes@bank.example", "Change board", 2),
        ("high_risk_statement", "watch@bank.example", "Watch desk", 2),
    ]


def test_outbox_deduplicates_overlapping_batches(spark, two_incidents, out):
    alerts_df = alerting.scheduled_alerts(spark, two_incidents)
    routes_df = JobInputs(spark, two_incidents).read(schemas.ALERT_ROUTES)
    urgent_df = alerts_df.filter("severity = 0")
    outbox, row_counts = Outbox(spark, out), []
    for batch_df in (
        alerts_df.limit(0),
        urgent_df.union(urgent_df),
        alerts_df,
        alerts_df,
    ):
        outbox.deliver(batch_df, routes_df)
        row_counts.append(outbox.read().count())
    assert row_counts == [0, 2, 6, 6]
