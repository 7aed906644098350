"""Tests for attack scenarios and the boundary conditions of each detector."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.results import assert_same_rows, get_single_row, rows, values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    SECOND,
    MICROSECOND,
    InputTables,
    utc_time,
    make_event,
    make_history_event,
    profile,
)
from trailwatch.functions.times import DAY, MINUTE
from trailwatch.operators import bursts, watchlists
from trailwatch.plans import dashboards, detections, hunts
from trailwatch.sources.store import VersionedTable

STAFF = [
    profile("clerk", "customer_service", "core"),
    profile("teller", "customer_service", "core"),
    profile("dba", "dba", "ALL", privileged=True),
    profile("admin", "security_admin", "ALL", privileged=True),
    profile("sleuth", "fraud_analyst", "risk"),
    profile("payer", "payments_analyst", "payments"),
    profile("reporter", "reporting", "core, risk"),
]
FORBIDDEN_TERMS = [
    {
        "term_id": term_id,
        "role_name": role,
        "forbidden_term": term,
        "label": f"{role} in {term}",
    }
    for term_id, (role, term) in enumerate(
        [
            ("customer_service", "SensitiveCustomerData"),
            ("customer_service", ""),
            ("customer_service", "core.Led.ers"),
            ("fraud_analyst", "EmployeeAccessProfiles"),
            ("payments_analyst", "SanctionsScreening"),
            ("payments_analyst", "risk.FraudSignals"),
        ]
    )
]

# Synthetic incidents, one per user, with the exact list of detectors each must trigger.
SCENARIOS = {
    "clerk": (
        [
            make_event(
                "clerk", "INSERT INTO core.Ledgers VALUES (1)", target="core.Ledgers"
            )
        ],
        [],
    ),
    "dba": (
        [
            make_event(
                "dba",
                "SELECT SalaryBand WHERE VIPFlag = 1",
                utc_time("22:00"),
                CUSTOMER_TABLE,
            )
        ],
        [
            "admin_unusual_objects",
            "outside_working_hours",
            "sensitive_object_anomaly",
            "vip_field_spikes",
        ],
    ),
    "teller": (
        [make_event("teller", target=CUSTOMER_TABLE, succeeded=False)],
        [
            "cross_domain_access",
            "out_of_role_access",
            "sensitive_object_anomaly",
            "unprivileged_sensitive_access",
        ],
    ),
    "vandal": (
        [
            make_event(
                "vandal", "BEGIN TRAN; DELETE FROM payments.WireTransfers; ROLLBACK"
            )
        ],
        ["broad_risk_statements", "high_risk_statements"],
    ),
    "admin": (
        [make_event("admin", "GRANT SELECT ON risk.SanctionsScreening TO vandal")],
        ["broad_risk_statements", "high_risk_statements", "permission_escalation"],
    ),
    "builder": (
        [make_event("builder", "CREATE LOGIN breakglass_admin_2")],
        ["break_glass_mentions", "schema_tampering"],
    ),
    "tuner": (
        [make_event("tuner", "ALTER INDEX i ON t REBUILD")],
        ["broad_risk_statements"],
    ),
    "breakglass_admin": (
        [make_event("breakglass_admin", target="admin.AccessRequests")],
        ["break_glass_activity", "break_glass_mentions"],
    ),
    "scraper": (
        [
            make_event("scraper", time=NOON + i * SECOND, target=f"core.T{i % 10}")
            for i in range(60)
        ],
        ["object_enumeration", "query_volume_anomaly"],
    ),
    "guesser": (
        [make_event("guesser", "Login failed", action_name="LOGIN FAILED")] * 5,
        ["failed_login_bursts"],
    ),
    "sleuth": (
        [make_event("sleuth", target="hr.EmployeeAccessProfiles")],
        ["cross_domain_access", "out_of_role_access"],
    ),
    "payer": (
        [
            make_event(
                "payer",
                "SELECT * FROM risk.FraudSignals",
                target="risk.SanctionsScreening",
            )
        ],
        ["cross_domain_access", "cross_domain_access", "out_of_role_access"],
    ),
    "reporter": (
        [make_event("reporter", target="risk.CustomerRiskScores")],
        ["unprivileged_sensitive_access"],
    ),
}
INCIDENT_LOG = [row for log, _ in SCENARIOS.values() for row in log]


@pytest.fixture(scope="module")
def incidents(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("incidents") / "tables").add(
        db_audit_log=INCIDENT_LOG,
        access_profiles=STAFF,
        forbidden_terms=FORBIDDEN_TERMS,
    )


@pytest.fixture(scope="module")
def findings(spark, incidents):
    return rows(detections.all_findings(spark, incidents))


@pytest.mark.parametrize("user", SCENARIOS)
def test_each_scenario_triggers_expected_detectors(findings, user):
    triggered = sorted(row["detector"] for row in findings if row["user_name"] == user)
    assert triggered == SCENARIOS[user][1]


def test_every_detector_populates_required_fields(findings):
    layers = {row["detector"]: row["layer"] for row in findings}
    assert sorted(layers.values()) == [1] * 6 + [2] * 10
    statements = {row["record_id"]: row["statement"] for row in INCIDENT_LOG}
    for row in findings:
        assert row["reason"] and row["recommended_action"]
        assert None not in (row | {"record_id": 0}).values()
        assert (
            row["record_id"] is None or row["statement"] == statements[row["record_id"]]
        )


def test_aggregate_findings_serialize_samples_as_json(findings):
    by_detector = {row["detector"]: row for row in findings if row["record_id"] is None}
    assert (
        json.loads(by_detector["failed_login_bursts"]["statement"])
        == ["Login failed"] * 3
    )
    assert len(json.loads(by_detector["object_enumeration"]["object_name"])) == 10
    assert by_detector["object_enumeration"]["statement"] == ""
    assert by_detector["query_volume_anomaly"]["statement"].startswith("60 queries")


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (detections.sensitive_access_attempts, ["teller"]),
        (detections.admin_after_hours_access, ["dba"]),
        (detections.financial_deletes, ["vandal"]),
        (detections.analyst_off_limits_access, ["payer", "sleuth"]),
        (detections.vip_lookup_counts, ["dba"]),
        (detections.query_volume_spikes, ["scraper"]),
    ],
)
def test_targeted_queries_match_only_their_scenario(spark, incidents, job, expected):
    assert values(job(spark, incidents), "user_name") == expected


def test_findings_are_overwritten_per_as_of_time(spark, incidents, out):
    as_of_times = [NOW - DAY, NOW, NOW]
    row_counts = [
        detections.all_findings(spark, incidents, out=out, as_of=t).count()
        for t in as_of_times
    ]
    assert VersionedTable(spark, out).read().count() == row_counts[0] + row_counts[2]


def test_notes_are_written_to_log_and_sorted_report(spark, incidents, out):
    notes = rows(detections.investigation_notes_report(spark, incidents, out=out))
    assert VersionedTable(spark, f"{out}/log").read().count() == len(notes)
    for note in notes:
        heading, *paragraphs = note["markdown"].strip().split("\n\n")
        assert heading == f"## {note['detection_name']} - {note['user_name']}"
        sections = ("finding", "evidence", "recommendation")
        assert paragraphs == [
            f"**{section.title()}:** {note[section]}" for section in sections
        ]
    report = "".join(
        part.read_text() for part in sorted(Path(out).glob("reports/*.md/part-*"))
    )
    assert report == "".join(sorted(note["markdown"] + "\n" for note in notes))


@pytest.mark.parametrize(
    ("job", "minimum", "vary"),
    [
        (detections.failed_login_bursts, 5, lambda i: {"action_name": "LOGIN FAILED"}),
        (detections.query_volume_spikes, 50, lambda i: {}),
        (detections.object_enumeration, 8, lambda i: {"target": f"t{i}"}),
        (detections.concurrent_clients, 2, lambda i: {"application_name": f"app{i}"}),
        (hunts.statement_bursts, 20, lambda i: {"action_name": None}),
    ],
)
def test_burst_must_reach_threshold_within_one_time_bucket(
    spark, estate, job, minimum, vary
):
    log = [make_event(None if i else "", **vary(i)) for i in range(minimum)]
    log += [make_event("short", **vary(i)) for i in range(minimum - 1)]
    log += [
        make_event("split", time=NOON if i else NOON - MICROSECOND, **vary(i))
        for i in range(minimum)
    ]
    log += [make_event("cased" if i else "CASED", **vary(i)) for i in range(minimum)]
    assert values(job(spark, estate.add(db_audit_log=log)), "user_name") == [""]


def test_logins_after_failures_match_naive_sliding_window_count(spark, estate):
    rng = random.Random(6)
    offsets = [0 * MICROSECOND, MICROSECOND, SECOND / 2, SECOND - MICROSECOND]
    timestamps = [
        NOON + step * 150 * SECOND + offset for step in range(80) for offset in offsets
    ]
    failures = rng.choices(timestamps, k=90)
    logins = rng.choices(timestamps, k=200)
    log = [make_event(time=time, action_name="LOGIN FAILED") for time in failures]
    log += [make_event(time=time, action_name="LOGIN SUCCEEDED") for time in logins]
    failure_counts = {
        t: sum(t - 10 * MINUTE <= failure <= t for failure in failures) for t in logins
    }
    expected = sorted(
        ("ada", t, logins.count(t), n) for t, n in failure_counts.items() if n >= 5
    )
    assert 0 < len(expected) < len(failure_counts)
    assert (
        values(hunts.logins_after_failures(spark, estate.add(db_audit_log=log)))
        == expected
    )


def test_detects_attack_within_one_second(spark, estate):
    log = [
        make_event(time=NOON + n * MICROSECOND, action_name="LOGIN FAILED")
        for n in range(1, 21)
    ]
    log += [
        make_event(time=NOON + n * MICROSECOND, action_name="LOGIN SUCCEEDED")
        for n in (0, 21)
    ]
    result_df = hunts.logins_after_failures(spark, estate.add(db_audit_log=log))
    assert values(result_df) == [("ada", NOON + 21 * MICROSECOND, 1, 20)]


def test_object_enumeration_counts_all_objects_but_truncates_list(spark, estate):
    log = [make_event(target=f"t{i:04}") for i in range(9000)]
    finding = get_single_row(
        detections.object_enumeration(spark, estate.add(db_audit_log=log * 2))
    )
    assert (finding["distinct_objects"], finding["anomaly_score"]) == (9000, 9050)
    assert finding["objects"] == [f"t{i:04}" for i in range(15)]
    assert "9000" in finding["reason"]


def test_large_burst_score_does_not_overflow(spark):
    score = bursts.VIP_FIELD_SPIKES.score(lit(2**40)).alias("score")
    assert values(spark.range(1).select(score), "score") == [2**31 - 1]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_working_hours_can_span_midnight(spark, estate, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    shifts = {"day": (8, 17), "almost": (0, 23), "always": (0, 24), "night": (22, 6)}
    shifts["never"] = (8, 8)
    hours = (5, 6, 8, 16, 17, 22, 23)
    data_dir = estate.add(
        db_audit_log=[
            make_event(u, time=utc_time(f"{h:02}:30"))
            for u in [*shifts, "nobody"]
            for h in hours
        ],
        access_profiles=[profile(user, hours=shift) for user, shift in shifts.items()],
    )
    actual = values(
        detections.outside_working_hours(spark, data_dir), "user_name", "hour_of_day"
    )
    off_hours = {
        "almost": [23],
        "day": [5, 6, 17, 22, 23],
        "never": hours,
        "night": [6, 8, 16, 17],
    }
    assert actual == [(user, hour) for user in off_hours for hour in off_hours[user]]


def test_customer_table_named_only_in_sql_text_is_never_baselined(spark, estate):
    access_patterns = [
        ("by_object", "SELECT 1", CUSTOMER_TABLE),
        ("by_text", f"SELECT * FROM {CUSTOMER_TABLE}", "v"),
    ]
    log = [
        make_event(u, text, time, name)
        for u, text, name in access_patterns
        for time in (NOON - DAY, NOON)
    ]
    result_df = detections.sensitive_object_anomaly(spark, estate.add(db_audit_log=log))
    assert values(result_df, "user_name", "event_time") == [("by_text", NOON)]


def test_first_time_access_respects_lookback_windows(spark, estate):
    times = [NOW - 40 * DAY, NOON - DAY, NOON, NOW + MICROSECOND]
    data_dir = estate.add(
        audit_history=[
            make_history_event(time=time, target=CUSTOMER_TABLE) for time in times
        ]
    )

    def get_flagged_times(**options):
        return values(
            detections.first_time_access(spark, data_dir, **options), "event_time"
        )

    assert get_flagged_times() == []
    assert get_flagged_times(lookback=30 * DAY) == [NOON - DAY, NOON]
    assert get_flagged_times(lookback=30 * DAY, recent=DAY) == []
    assert get_flagged_times(as_of=NOW - 40 * DAY + MINUTE) == [NOW - 40 * DAY]


def test_catalog_exposure_counts_are_independent_of_catalog_size(
    spark, estate, monkeypatch
):
    names = ["Keys", "KEYS", "vault.Keys", "##", "", "Unused"]
    data_dir = estate.add(
        db_audit_log=[
            make_event(
                "Root", "SELECT keys, ## FROM Keys", utc_time("23:00"), "vault.Keys"
            ),
            make_event("root", "SELECT * FROM vault_Keys"),
            make_event(None, target="Keys"),
            make_event("ada", "SELECT Monkeys, a##"),
        ],
        access_profiles=[profile("root", privileged=True)],
        sensitive_catalog=[
            {"catalog_id": i, "object_name": name} for i, name in enumerate(names)
        ],
    )
    exposure_df = dashboards.catalog_exposure(spark, data_dir)
    columns = (
        "catalog_id",
        "accesses",
        "privileged_accesses",
        "after_hours_accesses",
        "users",
    )
    assert values(exposure_df, *columns) == [
        (0, 3, 2, 1, 1),
        (1, 3, 2, 1, 1),
        (2, 1, 1, 1, 1),
        (3, 1, 1, 1, 1),
        (4, 0, 0, 0, 0),
        (5, 0, 0, 0, 0),
    ]
    # With a single slot, every event passes the prefilter.
    monkeypatch.setattr(watchlists, "_WORD_SLOTS", 1)
    assert_same_rows(
        rows(dashboards.catalog_exposure(spark, data_dir)), rows(exposure_df)
    )
