"""Tests for the single-pass detection scan and the event verdicts derived from its findings."""

from __future__ import annotations

import re
from inspect import signature

from tests.awkward import EdgeCaseDataGenerator
from tests.results import plan_of, values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    MICROSECOND,
    make_event,
    make_host_log_entry,
    make_history_event,
    profile,
)
from trailwatch.functions.times import MINUTE
from trailwatch.operators import sweep
from trailwatch.plans import detections
from trailwatch.plans.inputs import JobInputs
from trailwatch.plans.registry import JOBS
from trailwatch.policy import Policy


def test_each_statement_is_searched_once(spark, test_data, monkeypatch):
    materialized_dfs = []
    original_materialize = sweep.materialize
    monkeypatch.setattr(
        sweep,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    inputs = JobInputs(spark, str(test_data / "sf0.001"))
    forbidden_terms_df = spark.read.parquet(
        str(test_data / "sf0.001" / "forbidden_terms.parquet")
    )
    scan = sweep.DetectionScan(
        inputs.structured, inputs.profiles, forbidden_terms_df, NOW
    )

    (search_plan,) = [
        plan for plan in map(plan_of, materialized_dfs) if "statement:string" in plan
    ]
    (statement_attr,) = re.findall(r"(statement#\d+) AS text#", search_plan)
    search_call_pattern = r"(?i:rlike|regexp_\w+|split|lower)\((?:concat\w*\([^()]*)*"
    assert len(re.findall(search_call_pattern + statement_attr, search_plan)) == 1
    for findings_df in (scan.event_findings(), scan.bucket_findings()):
        assert not re.search(search_call_pattern + "text#", plan_of(findings_df))


def test_combined_scan_matches_standalone_detectors_with_custom_policy(spark, estate):
    policy = Policy(
        break_glass_accounts=("sleuth", "breakglass_admin_x"),
        customer_objects=("core", "WireTransfers"),
        financial_objects=("chr.x",),
        closed_to_standard_roles=("hr.", "failed"),
        unusual_for_admins=("Transactions", "risk"),
        vip_markers=("select",),
        private_fields=("grant_x",),
        delete_keywords=("is_delete",),
        broad_keywords=("role", "ALTER role"),
        tampering_keywords=("x" * 400,),
    )
    data_dir = estate.add(**EdgeCaseDataGenerator(2).tables())
    combined_df = detections.all_findings(spark, data_dir, policy=policy)
    columns = "event_time", "user_name", "statement", "anomaly_score", "reason"
    non_text_detectors = {
        "failed_login_bursts",
        "object_enumeration",
        "query_volume_anomaly",
    }
    for name in {detector.name for detector in sweep.DETECTORS} - non_text_detectors:
        options = (
            {"policy": policy} if "policy" in signature(JOBS[name]).parameters else {}
        )
        standalone_rows = values(JOBS[name](spark, data_dir, **options), *columns)
        assert (
            values(combined_df.filter(combined_df.detector == name), *columns)
            == standalone_rows
        ), name


def test_bucket_finding_flags_only_contributing_events(spark, estate):
    def make_failed_login(record_id, time=NOON, **overrides):
        return make_event(
            time=time, record_id=record_id, action_name="LOGIN FAILED", **overrides
        )

    audit_log = [
        *[make_failed_login(1)] * 4,
        make_failed_login(2, NOON + 5 * MINUTE - MICROSECOND),
        make_failed_login(3, NOON + 5 * MINUTE),
        make_failed_login(4, database_name="cards"),
        *(make_event("bob", target=f"core.T{n}", record_id=10 + n) for n in range(7)),
        make_event("bob", "TRUNCATE TABLE t", target="core.T7", record_id=17),
        make_event("bob", record_id=18),
        make_event(
            "cyd", "SELECT VIPFlag", NOON.replace(day=1), CUSTOMER_TABLE, record_id=20
        ),
        make_event(
            "cyd", "SELECT Name", NOON.replace(day=1), CUSTOMER_TABLE, record_id=21
        ),
        *[make_event("dee", time=NOON + 14 * MINUTE, record_id=30)] * 21,
        make_event("dee", record_id=31, action_name="RPC COMPLETED"),
    ]
    verdicts_df = detections.event_verdicts(
        spark, estate.complete(db_audit_log=audit_log)
    )
    actual = values(verdicts_df, "record_id", "verdict", "detectors", "top_score")
    assert len(actual) == len(audit_log)
    verdicts = {record_id: tuple(verdict) for record_id, *verdict in actual}
    assert verdicts[1] == verdicts[2] == ("rule", ["failed_login_bursts"], 60)
    assert verdicts[10] == ("behaviour", ["object_enumeration"], 58)
    assert verdicts[17] == ("both", ["high_risk_statements", "object_enumeration"], 80)
    assert verdicts[20] == ("behaviour", ["vip_field_spikes"], 61)
    assert verdicts[30][:2] == ("behaviour", ["query_volume_anomaly"])
    assert [verdicts[n] for n in (3, 4, 18, 21, 31)] == [("normal", [], None)] * 5


def test_same_record_id_in_different_feeds_gets_separate_verdicts(
    spark, estate, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = estate.complete(
        db_audit_log=[make_event(record_id=1)],
        host_event_log=[
            make_host_log_entry(
                "server_principal_name:ada statement:TRUNCATE t", record_id=1
            )
        ],
        audit_history=[
            make_history_event(
                time=NOON.replace(hour=3), record_id=1, source_type_s="AzureSQL"
            )
        ],
        access_profiles=[profile("ada")],
    )
    verdicts_df = detections.event_verdicts(spark, data_dir, all_feeds=True)
    assert values(verdicts_df, "verdict") == ["behaviour", "normal", "rule"]
