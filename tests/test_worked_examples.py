"""Report tests with hand-computed results: ties at the limit, empty strings, duplicates and window boundaries."""

from __future__ import annotations

from datetime import date

from tests.results import rows, values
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
from trailwatch.functions.times import DAY, MINUTE, WEEK
from trailwatch.plans import (
    alerting,
    behaviour,
    briefings,
    context,
    dashboards,
    detections,
    hunts,
)

ADMIN = profile("dba", "dba", "ALL", privileged=True, hours=(0, 24))
AFTER_HOURS_TIME = utc_time("18:00")


def collect_ordered(df, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in rows(df, *columns)]


def make_last_day_boundary_events(user: str, **overrides) -> list[dict]:
    """Build events 0-3: 1 and 2 fall on the last day's first and last instants, 0 and 3 just outside."""
    times = [NOW - DAY, NOW - DAY + MICROSECOND, NOW, NOW + MICROSECOND]
    return [
        make_event(user, time=time, record_id=n, **overrides)
        for n, time in enumerate(times)
    ]


def test_user_activity_summary_counts_duplicates_and_empty_values(spark, estate):
    after_hours_read = make_event("DBA", time=AFTER_HOURS_TIME, target=CUSTOMER_TABLE)
    audit_log = [
        after_hours_read,
        after_hours_read,
        make_event("DBA", time=AFTER_HOURS_TIME - MICROSECOND),
        make_event(None),
    ]
    data_dir = estate.add(
        db_audit_log=audit_log,
        audit_history=[make_history_event("DBA")],
        access_profiles=[ADMIN],
    )
    assert values(hunts.user_footprints(spark, data_dir)) == [
        ("", False, 1, 1, 0, 0, 1, NOON, NOON),
        ("DBA", True, 4, 2, 2, 2, 2, NOON, AFTER_HOURS_TIME),
    ]


def test_rare_objects_have_at_most_two_distinct_users(spark, estate):
    users_by_object = {
        "two": ["ada", "ada", None],
        "three": ["ada", "Ada", "bob"],
        "": ["ada"],
    }
    audit_log = [
        make_event(user, target=name)
        for name, users in users_by_object.items()
        for user in users
    ]
    result_df = hunts.rare_objects(spark, estate.add(db_audit_log=audit_log))
    assert values(result_df) == [("two", 2, 3, ["", "ada"])]


def test_client_ip_fanout_counts_all_distinct_ips_and_lists_first_20(spark, estate):
    many_ips = [f"192.0.2.{n}" for n in range(100, 121)]
    ips_by_user = {
        "one": ["::1", "::1", "", None],
        "": ["::2", "::1"],
        "many": many_ips,
    }
    audit_log = [
        make_event(user, client_ip=ip)
        for user, addresses in ips_by_user.items()
        for ip in addresses
    ]
    result_df = hunts.client_ip_fanout(spark, estate.add(db_audit_log=audit_log))
    assert values(result_df) == [("", 2, ["::1", "::2"]), ("many", 21, many_ips[:20])]


def test_high_risk_log_respects_category_precedence(spark, estate):
    audit_log = [
        make_event("breakglass_admin", "GRANT x TO y", record_id=1),
        make_event("breakglass_admin", "DROP TABLE t", record_id=2),
        *[make_event(None, "CREATE VIEW v", record_id=3)] * 2,
        make_event("ada", "DELETE x", target="payments.WireTransfers", record_id=4),
        make_event("ada", "DELETE FROM WireTransfers", record_id=5),
        make_event("ada", "DELETE x", target="TransactionsArchive", record_id=6),
    ]
    result_df = dashboards.high_risk_log(spark, estate.add(db_audit_log=audit_log))
    assert values(result_df, "record_id") == [1, 3, 3, 4]


def test_review_table_breaks_ties_at_limit_by_record_id(spark, estate):
    audit_log = [make_event(record_id=n) for n in (3, 2)] + [
        make_event("ada", "UPDATE t", record_id=1)
    ]
    audit_log += [make_event("dba", time=AFTER_HOURS_TIME, record_id=9)] * 2
    data_dir = estate.add(db_audit_log=audit_log, access_profiles=[ADMIN])
    result_df = dashboards.review_table(spark, data_dir, limit=4)
    assert collect_ordered(
        result_df, "record_id", "is_privileged_user", "risk_category", "verdict"
    ) == [
        (9, True, "Normal", "Review"),
        (9, True, "Normal", "Review"),
        (1, False, "DataModification", "Review"),
        (2, False, "Normal", "Normal"),
    ]


def test_user_activity_ranking_breaks_ties_by_name(spark, estate):
    history = [
        make_history_event("dba", time=NOW - 30 * DAY, target="t"),
        make_history_event("dba"),
        *[make_history_event(None)] * 5,
    ]
    history += [
        make_history_event("bob", time=NOW - 30 * DAY - MICROSECOND),
        make_history_event("bob"),
        make_history_event("ada"),
    ]
    data_dir = estate.complete(audit_history=history, access_profiles=[ADMIN])
    result_df = dashboards.user_activity_ranking(spark, data_dir, limit=2)
    assert collect_ordered(result_df) == [
        ("dba", 2, 2, "Privileged"),
        ("ada", 1, 1, "Standard"),
    ]


def test_sensitive_access_log_uses_inclusive_30_day_lookback(spark, estate):
    window_start = NOW - 30 * DAY
    history = [
        make_history_event(time=window_start, target=CUSTOMER_TABLE, record_id=n)
        for n in (3, 2)
    ]
    history += [
        make_history_event(
            time=window_start - MICROSECOND, target=CUSTOMER_TABLE, record_id=1
        ),
        make_history_event("ada", "VIPFlags"),
    ]
    history += [make_history_event(None, "SELECT VIPFlag", record_id=7)] * 2
    data_dir = estate.add(audit_history=history)
    for limit, expected in [(3, [7, 7, 2]), (9, [7, 7, 2, 3])]:
        result_df = dashboards.sensitive_access_log(spark, data_dir, limit=limit)
        assert [row["record_id"] for row in rows(result_df)] == expected


def test_external_alert_feed_returns_named_alerts_from_last_week(spark, estate):
    cases = [
        (NOW - WEEK, "A"),
        (NOW - WEEK + MICROSECOND, "A"),
        (NOW, "B"),
        (NOW + MICROSECOND, "B"),
    ]
    cases += [(NOW, ""), (NOW, None)]
    alerts = [
        dict(alert_id=n, time_generated=time, alert_name=name)
        for n, (time, name) in enumerate(cases)
    ]
    result_df = context.external_alert_feed(
        spark, estate.add(security_alerts=[*alerts, alerts[2]])
    )
    assert values(result_df) == [
        (1, NOW - WEEK + MICROSECOND, "A", "", ""),
        *[(2, NOW, "B", "", "")] * 2,
    ]


def test_identity_priority_ranking_sorts_nulls_last(spark, estate):
    cases = [
        ("zoe", 3, NOW),
        ("zoe", 3, NOW),
        ("zoe", 9, NOW - WEEK),
        (None, 3, NOW - WEEK + MICROSECOND),
    ]
    cases += [("bob", None, NOON), ("ada", None, NOON), ("late", 9, NOW + MICROSECOND)]
    activity = [
        {
            "user_principal_name": user,
            "investigation_priority": priority,
            "time_generated": time,
        }
        for user, priority, time in cases
    ]
    data_dir = estate.add(identity_activity=activity)
    result_df = context.identity_priority_ranking(spark, data_dir, limit=3)
    assert collect_ordered(result_df) == [("", 3, 1), ("zoe", 3, 2), ("ada", None, 1)]


def test_privileged_summary_covers_exactly_the_last_day(spark, estate):
    audit_log = [
        *make_last_day_boundary_events("DBA", target="t"),
        *[make_event("DBA")] * 2,
        make_event("ada"),
    ]
    data_dir = estate.add(db_audit_log=audit_log, access_profiles=[ADMIN])
    result_df = briefings.privileged_summary(spark, data_dir)
    assert values(result_df) == [("DBA", 4, ["", "t"], NOW - DAY + MICROSECOND, NOW)]


def test_sensitive_evidence_requires_sensitive_object_or_field(spark, estate):
    audit_log = [
        *make_last_day_boundary_events("ada", target=CUSTOMER_TABLE),
        make_event("ada", f"FROM {CUSTOMER_TABLE}"),
    ]
    audit_log += [make_event(None, "SELECT SalaryBand", record_id=n) for n in (8, 7, 7)]
    data_dir = estate.add(db_audit_log=audit_log)
    for limit, expected in [(3, [2, 7, 7]), (9, [2, 7, 7, 8, 1])]:
        result_df = briefings.sensitive_evidence(spark, data_dir, limit=limit)
        assert [row["record_id"] for row in rows(result_df)] == expected


def test_user_evidence_is_ranked_per_user(spark, estate):
    audit_log = [
        *make_last_day_boundary_events("ada"),
        *(make_event(None, record_id=n) for n in (9, 8, 7, 7)),
    ]
    result_df = briefings.user_evidence(
        spark, estate.add(db_audit_log=audit_log), limit=3
    )
    ranked = values(result_df, "user_name", "evidence_rank", "record_id")
    assert ranked == [("", 1, 7), ("", 2, 7), ("", 3, 8), ("ada", 1, 2), ("ada", 2, 1)]


def test_daily_risk_is_ranked_by_score_then_finding_count_then_name(spark, estate):
    audit_log = [
        make_event("zoe", "sp_addrolemember"),
        *[make_event("yan", "TRUNCATE x", target="t")] * 2,
    ]
    audit_log += [
        make_event(user, "TRUNCATE x", NOW - MICROSECOND)
        for user in ("bob", "ada", None)
    ]
    audit_log += [make_event("bob", "TRUNCATE x", NOW)]
    result_df = detections.daily_risk_ranking(
        spark, estate.complete(db_audit_log=audit_log), limit=3
    )
    assert values(result_df) == [
        (date(2025, 3, 31), "object", 1, "t", 80, 2),
        (date(2025, 3, 31), "user", 1, "zoe", 85, 1),
        (date(2025, 3, 31), "user", 2, "yan", 80, 2),
        (date(2025, 3, 31), "user", 3, "ada", 80, 1),
        (date(2025, 4, 1), "user", 1, "bob", 80, 1),
    ]


def test_label_drift_compares_stored_and_computed_labels(spark, estate):
    mislabelled_event = make_history_event("ada", "DROP TABLE t", anomaly_score_d=10.9)
    history = [
        mislabelled_event,
        mislabelled_event,
        make_history_event("ada", "DROP TABLE t", AFTER_HOURS_TIME),
        make_history_event("ada", "DROP x", AFTER_HOURS_TIME),
    ]
    history += [
        make_history_event("dba", detection_name_s=None),
        make_history_event(time=None),
    ]
    data_dir = estate.add(audit_history=history, access_profiles=[ADMIN])
    assert values(behaviour.stored_label_drift(spark, data_dir)) == [
        ("", "None", 1, None, 20.0),
        ("None", "High-risk statement", 4, 10.0, 50.0),
    ]


def test_burst_split_across_buckets_is_reported_as_missed_only_within_five_minutes(
    spark, estate
):
    start = NOON - 2 * MINUTE
    attempts = {
        None: [start] * 3 + [start + 5 * MINUTE - MICROSECOND] * 2,
        "too_slow": [start] * 3 + [start + 5 * MINUTE] * 2,
        "alerted": [start] * 5 + [NOON],
        "too_few": [start] * 2 + [NOON] * 2,
    }
    audit_log = [
        make_event(user, time=time, action_name="LOGIN FAILED")
        for user in attempts
        for time in attempts[user]
    ]
    result_df = alerting.alerts_missed_by_bucketing(
        spark, estate.add(db_audit_log=audit_log)
    )
    assert values(result_df) == [
        ("failed_logins", 2, "", NOON, start, start + 5 * MINUTE - MICROSECOND, 5)
    ]
