"""Tests for evidence bundles and the LLM jobs. All models are test stubs."""

from __future__ import annotations

import json
import time
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest

from tests.results import get_single_row, rows, run_named_query, values
from tests.tables import CUSTOMER_TABLE, NOON, SECOND, make_event, make_history_event
from trailwatch import models
from trailwatch.operators.explanations import SYSTEM_PROMPT, flag_drift
from trailwatch.operators.grading import CITED_FIELDS
from trailwatch.plans import briefings
from trailwatch.sources.store import VersionedTable

REQUEST = models.Request("system", "task\n[]", 900, "anomaly", "ada", 1)


def make_recording_model(calls_dir: Path, answer: str | None):
    """Return a stub model that writes each prompt to a file and raises if `answer` is None."""
    calls_dir.mkdir()

    def model(request):
        (calls_dir / uuid4().hex).write_text(request.user_prompt, encoding="utf-8")
        if answer is None:
            raise TimeoutError
        return answer

    return model


def test_bundles_contain_candidates_in_rank_order(spark, test_data):
    candidates = sorted(
        run_named_query("evidence_candidates", test_data / "sf0.01"),
        key=lambda row: (row["anomaly_score"], row["event_time"], -row["record_id"]),
        reverse=True,
    )
    for bundle in rows(briefings.evidence_bundles(spark, str(test_data / "sf0.01"))):
        items = json.loads(bundle["bundle"])
        parsed_items = [
            i | {"event_time": datetime.fromisoformat(i["event_time"])} for i in items
        ]
        user_candidates = [
            row for row in candidates if row["user_name"] == bundle["user_name"]
        ]
        assert parsed_items and parsed_items == user_candidates[: bundle["kept_rows"]]
        assert len(bundle["bundle"]) <= 24_000


def test_bundle_truncation_drops_whole_trailing_objects(spark, estate):
    statement = 'DROP TABLE "😀"\n' + "é" * 500
    data_dir = estate.complete(
        db_audit_log=[make_event("ada", statement) for _ in range(3)]
    )

    def build_bundle(max_chars):
        return get_single_row(
            briefings.evidence_bundles(spark, data_dir, max_chars=max_chars)
        )

    full_json = build_bundle(24_000)["bundle"]
    assert [item["statement"] for item in json.loads(full_json)] == [
        statement[:400]
    ] * 3
    assert build_bundle(len(full_json))["bundle"] == full_json
    assert (
        json.loads(build_bundle(len(full_json) - 1)["bundle"])
        == json.loads(full_json)[:2]
    )
    empty_row = build_bundle(10)
    assert (empty_row["bundle"], empty_row["kept_rows"], empty_row["total_rows"]) == (
        "[]",
        0,
        3,
    )


def test_many_small_events_fill_bundle_to_size_limit(spark, estate):
    small_event = make_event("", "DROP", record_id=1, database_name="", client_ip="")
    bundle = get_single_row(
        briefings.evidence_bundles(
            spark, estate.complete(db_audit_log=[small_event] * 5000)
        )
    )
    chars_per_object = (len(bundle["bundle"]) - 1) // bundle["kept_rows"]
    assert bundle["total_rows"] == 5000
    assert 24_000 - chars_per_object < len(bundle["bundle"]) <= 24_000


def test_statement_is_matched_before_truncation(spark, estate):
    data_dir = estate.complete(
        db_audit_log=[make_event("ada", "-" * 1000 + " GRANT x TO y")]
    )
    row = get_single_row(briefings.scored_evidence(spark, data_dir))
    assert (row["detection_name"], row["statement"]) == (
        "Permission escalation",
        "-" * 400,
    )


def test_prompts_include_user_bundle_and_errors_are_isolated_per_row(spark, estate):
    log = [make_event(f"u{n}", "DROP TABLE t") for n in (1, 3, 7, 21) for _ in range(n)]
    data_dir = estate.complete(db_audit_log=log)
    bundles = dict(
        values(briefings.evidence_bundles(spark, data_dir), "user_name", "bundle")
    )
    answers = rows(briefings.explain_batch(spark, data_dir))
    assert len({row["user_prompt"] for row in answers}) == 16
    for row in answers:
        assert row["system_prompt"] == SYSTEM_PROMPT
        assert row["user_prompt"].endswith("\n" + bundles[row["user_name"]])
        assert (
            bool(row["error_text"])
            == (row["user_name"] in ("u7", "u21"))
            == (not row["answer"])
        )


def test_reading_stored_answers_does_not_call_model_again(spark, estate, tmp_path):
    data_dir = estate.complete(db_audit_log=[make_event("ada", "DROP TABLE t")])
    answers_df = briefings.explain_batch(
        spark, data_dir, model=make_recording_model(tmp_path / "calls", "fine")
    )
    assert values(answers_df, "answer") == values(answers_df, "answer") == ["fine"] * 4
    assert len(list((tmp_path / "calls").iterdir())) == 4


def test_non_string_answer_is_an_error():
    attempts, answer, error_text = models.ask(lambda request: None, REQUEST)
    assert (attempts, answer) == (2, None) and "not text" in error_text


def test_explanations_cover_anomalies_cases_and_daily_summary(spark, estate):
    log = [make_event("ada", "DROP TABLE t"), make_event("ada", "GRANT x TO y")]
    log += [make_event(None, target=CUSTOMER_TABLE)]
    explanations_df = briefings.model_explanations(
        spark, estate.complete(db_audit_log=log)
    )
    assert values(
        explanations_df.filter("is_grounded AND explanation <> ''"), "kind", "subject"
    ) == [
        ("anomaly", " / Sensitive object access"),
        ("anomaly", "ada / High-risk statement"),
        ("anomaly", "ada / Permission escalation"),
        ("case_summary", ""),
        ("case_summary", "ada"),
        ("daily_summary", "All users"),
        ("narrative", "All users"),
    ]


@pytest.mark.parametrize(
    ("answer", "invented"),
    [("See [record 1] and [record 99].", ["99"]), ("All is well.", [])],
)
def test_ungrounded_explanation_is_suppressed(
    spark, estate, tmp_path, answer, invented
):
    # The password is a dummy test value.
    log = [
        make_event(
            "ada", "DROP USER x; CREATE LOGIN x WITH PASSWORD = 'hunter2'", record_id=1
        )
    ]
    model = make_recording_model(tmp_path / "calls", answer)
    explanations_df = briefings.model_explanations(
        spark, estate.complete(db_audit_log=log), model=model
    )
    assert (
        values(explanations_df, "explanation", "invented_records")
        == [(None, invented)] * 4
    )
    assert not any(
        "hunter2" in call.read_text() for call in (tmp_path / "calls").iterdir()
    )


def test_hanging_model_times_out(spark, estate):
    data_dir = estate.complete(db_audit_log=[make_event("ada", "DROP TABLE t")])
    answers_df = briefings.explain_batch(
        spark, data_dir, model=lambda _: time.sleep(3600), time_limit=SECOND / 20
    )
    timeout_row = (2, None, "TimeoutError('no answer within 0.05 s')")
    assert values(answers_df, "attempts", "answer", "error_text") == [timeout_row] * 4


def test_restart_skips_calls_with_stored_answers(
    spark, estate, tmp_path, monkeypatch, stop_at_commit
):
    monkeypatch.setattr("trailwatch.operators.answers.CALLS_PER_TASK", 8)
    log = [
        make_event(f"u{n}", "DROP TABLE t -- private", record_id=n) for n in range(4)
    ]
    data_dir = estate.complete(db_audit_log=log)
    calls_dir = tmp_path / "calls"
    out = tmp_path / "out"
    options = {
        "model": make_recording_model(calls_dir, "fine"),
        "out": str(out),
        "concurrency": 1,
        "mask": True,
    }
    with stop_at_commit(2):
        briefings.explain_batch(spark, data_dir, **options)
    stored_count = VersionedTable(spark, f"{out}/replies").read().count()
    assert (
        values(briefings.explain_batch(spark, data_dir, **options), "answer")
        == ["fine"] * 16
    )
    prompts = [call.read_text() for call in calls_dir.iterdir()]
    assert 0 < stored_count < 16 and len(prompts) == 16 + (16 - stored_count)
    assert not any("private" in prompt for prompt in prompts)


def test_gradual_drift_is_measured_against_fixed_baseline(spark):
    grades = [("Any", trial, 1.04 - 0.04 * trial) for trial in range(1, 7)]
    trials_df = spark.createDataFrame(
        grades, "known_detection string, trial int, agreement double"
    )
    assert values(flag_drift(trials_df).filter("has_drifted"), "trial") == [3, 4, 5, 6]
    assert values(
        flag_drift(trials_df, baseline_trial=4).filter("has_drifted"), "trial"
    ) == [6]


def test_reply_is_graded_by_cited_fields(spark, estate):
    anomaly = make_history_event(
        "ada", "DROP  TABLE\nt", NOON + SECOND / 2, record_id=1, detection_name_s="Drop"
    )
    full_reply = (
        "It is odd.\n UserName= ada\r\nEventTime=2025-03-31T12:00:00Z\nDatabaseName=ledger\n"
        "Statement=TABLE\tt\nRiskCategory=Normal\nDetectionName=Drop\nClientIp= \nUserName =bob"
    )
    reply_texts = [
        full_reply,
        f"ClientIp=::1\nUserName=Ada\n{full_reply}",
        full_reply[25:],
        " \n",
        None,
    ]
    replies = [
        {"reply_id": n, "replied_at": NOON, "record_id": 1 + n // 5, "reply": text}
        for n, text in enumerate([*reply_texts, full_reply])
    ]
    history = [anomaly, anomaly, make_history_event(record_id=2)]
    grades_df = briefings.explanation_grades(
        spark, estate.add(audit_history=history, model_replies=replies * 2)
    )
    required_fields = [
        field for field in CITED_FIELDS if field not in ("ObjectName", "ClientIp")
    ]
    assert values(
        grades_df, "reply_id", "citations", "wrong_fields", "missing_fields", "grade"
    ) == [
        (0, 6, [], [], "grounded"),
        (1, 8, ["UserName", "ClientIp"], [], "invented"),
        (2, 5, [], ["UserName"], "incomplete"),
        (3, 0, [], required_fields, "failed"),
        (4, 0, [], required_fields, "failed"),
    ]


def test_drift_check_detects_model_regression(spark, estate, tmp_path, out):
    escalation = make_history_event(
        "ada", "GRANT x TO y", detection_name_s="Permission escalation"
    )
    other_events = [make_history_event(), make_history_event(detection_name_s=None)]
    data_dir = estate.add(audit_history=[escalation, escalation, *other_events])
    columns = (
        "cases",
        "with_invented_records",
        "agreement",
        "baseline_agreement",
        "has_drifted",
    )

    baseline_df = briefings.explanation_drift_check(spark, data_dir, out=out)
    hallucinating_model = make_recording_model(
        tmp_path / "calls", "Permission escalation [record 7]"
    )
    drifted_df = briefings.explanation_drift_check(
        spark, data_dir, out=out, model=hallucinating_model
    )

    assert values(baseline_df, *columns) == [(1, 0, 1.0, 1.0, False)]
    assert values(drifted_df, *columns) == [(1, 1, 0.0, 1.0, True)]
    (call,) = (tmp_path / "calls").iterdir()
    (prompt_event,) = json.loads(call.read_text().splitlines()[-1])
    assert prompt_event["events_in_5_minutes"] == 4
    assert not {"detection_name", "risk_category", "anomaly_score"} & set(prompt_event)


def test_summary_prompt_includes_only_top_ranked_rows(spark, estate, tmp_path, out):
    log = [
        make_event("ada", "DELETE FROM t", NOON + i * SECOND, record_id=i)
        for i in (1, 2, 2, 3)
    ]
    model = make_recording_model(tmp_path / "calls", "Two deletes.")
    data_dir = estate.complete(db_audit_log=log)
    evidence_df = briefings.risk_summary_run(
        spark, data_dir, model=model, out=out, limit=2
    )
    in_report_flags = values(evidence_df, "record_id", "in_report")
    assert in_report_flags == [(1, False), (2, False), (2, True), (3, True)]
    (call,) = (tmp_path / "calls").iterdir()
    assert [
        item["record_id"] for item in json.loads(call.read_text().splitlines()[-1])
    ] == [3, 2]
    (report,) = Path(out).glob("*.md")
    assert report.read_text().startswith("# ") and report.read_text().endswith(
        "Two deletes.\n"
    )


def test_no_report_is_written_without_evidence_or_a_working_model(
    spark, estate, tmp_path, out
):
    failing_model = make_recording_model(tmp_path / "calls", None)
    benign_data_dir = estate.complete(db_audit_log=[make_event()])
    briefings.risk_summary_run(spark, benign_data_dir, model=failing_model, out=out)
    assert not list((tmp_path / "calls").iterdir())

    data_dir = estate.add(db_audit_log=[make_event("ada", "DELETE FROM t")])
    for model in (None, failing_model):
        assert (
            briefings.risk_summary_run(spark, data_dir, model=model, out=out).count()
            == 1
        )
    assert len(list((tmp_path / "calls").iterdir())) == 2
    assert not Path(out).exists()
