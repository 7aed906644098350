"""Tests for upload ingestion, retention, and the user-object access baseline."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.results import assert_same_rows, get_single_row, rows, rows_on_disk, values
from tests.tables import (
    NOON,
    NOW,
    MICROSECOND,
    utc_time,
    make_event,
    make_history_event,
    make_upload,
)
from trailwatch.functions.times import DAY, HOUR, WEEK
from trailwatch.plans import events, storage
from trailwatch.sources.event_log import EventLog
from trailwatch.sources.uploads import HistoryLog
from trailwatch.streaming.access import AccessBaseline

RECORD = {"event_time": "2025-03-30T20:00:00Z", "object_name": "pay.OldWireTransfers"}
BODY = json.dumps([RECORD, {}], indent=2)

# Deliberately malformed upload bodies, each paired with the prefix of its expected reject reason.
INVALID_BODIES = [
    (None, "the body is empty"),
    (" \n", "the body is empty"),
    ('{"user_name": "a"}', "the body is not a JSON array"),
    ("null", "the body is not a JSON array"),
    ('[{"user_name": "a"}, {"user_', "the array is cut off"),
    ('[{"user_name": "a"},]', "the array is cut off"),
    ('[{"anomaly_score": NaN}]', "the array is cut off"),
    ("[{'user_name': 'a'}]", "the body holds something besides"),
    ("[{}, 1]", "the body holds something besides"),
    ("[{}, null]", "the body holds something besides"),
    ("[[{}]]", "the body holds something besides"),
    ("[{}] and more", "the body holds something besides"),
    ("[{}]]", "the body holds something besides"),
    ("[{}],[{}]", "the body holds something besides"),
    ('[{"user_name":"a"}],[]] junk', "the body holds something besides"),
    ('[{}],[{"event_time": ""}]] junk', "the body holds something besides"),
]


def test_malformed_upload_is_rejected_entirely(spark, estate, out):
    invalid_uploads = [make_upload(body) for body, _ in INVALID_BODIES]
    data_dir = estate.add(
        history_uploads=[*invalid_uploads, make_upload("[]"), make_upload(BODY)]
    )
    assert values(storage.history_backfill(spark, data_dir, out=out), "record_no") == [
        0,
        1,
    ]
    rejects = values(
        HistoryLog(spark, out).rejects.read(), "upload_id", "body", "reason"
    )
    assert [body for _, body, _ in rejects] == [body for body, _ in INVALID_BODIES]
    for (_, body, reason), (_, expected_prefix) in zip(rejects, INVALID_BODIES):
        assert reason.startswith(expected_prefix), body


def test_backfill_nulls_mistyped_values_and_ignores_uploaded_derived_fields(
    spark, estate
):
    record = RECORD | {
        "user_name": 7,
        "statement": {"text": "x"},
        "application_name": ["x"],
        "client_ip": "",
        "is_privileged_user": "true",
        "anomaly_score": "12",
        "schema_name": "forged",
        "source_type": "forged",
        "is_after_hours": False,
        "exporter": {"version": 2},
    }
    data_dir = estate.add(
        history_uploads=[make_upload(json.dumps([record]), upload_id=1)]
    )
    row = get_single_row(storage.history_backfill(spark, data_dir))
    assert {name: value for name, value in row.items() if value is not None} == {
        "upload_id": 1,
        "record_no": 0,
        "time_generated": NOW,
        "event_time_t": utc_time("2025-03-30 20:00"),
        "source_type_s": "History",
        "client_ip_s": "",
        "application_name_s": "SqlClient",
        "object_name_s": "pay.OldWireTransfers",
        "schema_name_s": "pay",
        "is_sensitive_object_b": True,
        "is_after_hours_b": True,
    }


def test_event_time_requires_valid_timestamp_with_time_zone(spark, estate):
    expected_times = {
        "2025-01-01T05:59:59.9999999+05:30": utc_time("2025-01-01 00:29:59.999999"),
        "2025-01-01T23:00:00-05:00": utc_time("2025-01-02 04:00"),
        "2025-03-01T10:00Z": utc_time("2025-03-01 10:00"),
        "2025-03-01T10:00-01:30": utc_time("2025-03-01 11:30"),
        "2025-01-01T10:00:00": None,
        "2025-02-30T10:00:00Z": None,
        "2025-01-01": None,
        "now": None,
    }
    body = json.dumps([{"event_time": text} for text in expected_times])
    history_df = storage.history_backfill(
        spark, estate.add(history_uploads=[make_upload(body)])
    )
    assert values(history_df, "record_no", "event_time_t") == list(
        enumerate(expected_times.values())
    )


def test_repeat_backfill_is_skipped_within_80_days_unless_forced(spark, estate, out):
    def backfill_and_count(**options):
        data_dir = estate.add(history_uploads=[make_upload(BODY)])
        return storage.history_backfill(spark, data_dir, out=out, **options).count()

    assert backfill_and_count() == 2
    assert backfill_and_count(as_of=NOW + 80 * DAY - MICROSECOND) == 2
    assert backfill_and_count(force=True) == 6
    assert backfill_and_count(as_of=NOW + 80 * DAY) == 8


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_interrupted_backfill_can_be_retried(
    spark, estate, out, stop_at_commit, commit
):
    data_dir = estate.add(history_uploads=[make_upload(BODY), make_upload(None)])
    with stop_at_commit(commit):
        storage.history_backfill(spark, data_dir, out=out)
    assert storage.history_backfill(spark, data_dir, out=out).count() == 2
    assert HistoryLog(spark, out).rejects.read().count() == 1


@pytest.fixture
def refreshable(estate):
    uploads = [
        make_upload(BODY, "refresh"),
        make_upload(BODY, "refresh"),
        make_upload(BODY, "backfill"),
    ]
    return estate.add(
        history_uploads=uploads,
        audit_history=[make_history_event(), make_history_event(time=None)],
    )


@pytest.mark.parametrize("dry_run", [False, True])
def test_refresh_reports_daily_row_counts(spark, refreshable, out, dry_run):
    assert values(
        storage.history_refresh(spark, refreshable, out=out, dry_run=dry_run)
    ) == [
        (None, 1, 2, 3, 0, 0),
        (date(2025, 3, 30), 0, 2, 2, 2, 2),
        (date(2025, 3, 31), 1, 0, 1, 0, 0),
    ]
    assert Path(out).exists() is not dry_run


def test_refresh_appends_once_per_run_id(spark, refreshable, out):
    row_counts = []
    for run_id in ("monday", "monday", "tuesday"):
        report_df = storage.history_refresh(spark, refreshable, out=out, run_id=run_id)
        row_counts.append(HistoryLog(spark, out).records.read().count())
        assert sum(values(report_df, "rows_after")) == row_counts[-1]
    assert row_counts == [6, 6, 10]


def test_refresh_report_does_not_double_count_partially_imported_history(
    spark, refreshable, out, stop_at
):
    with stop_at("rename", 2):
        storage.history_refresh(spark, refreshable, out=out)
    report_df = storage.history_refresh(spark, refreshable, out=out)
    assert (
        sum(values(report_df, "rows_before")),
        sum(values(report_df, "rows_after")),
    ) == (2, 6)


def test_refresh_after_backfill_includes_history_table(spark, refreshable, out):
    storage.history_backfill(spark, refreshable, out=out)
    report_df = storage.history_refresh(spark, refreshable, out=out)
    assert (
        sum(values(report_df, "rows_before")),
        sum(values(report_df, "rows_after")),
    ) == (4, 8)


@pytest.mark.parametrize("as_of", [NOW, NOW + 7 * HOUR])
def test_purge_removes_only_expired_rows(spark, estate, out, as_of):
    cutoff = as_of - 90 * DAY
    times = [cutoff - WEEK, cutoff - MICROSECOND, cutoff, cutoff + DAY, as_of + DAY]
    data_dir = estate.add(
        audit_history=[make_history_event(time=time) for time in times]
    )

    first_report_df = storage.retention_purge(spark, data_dir, out=out, as_of=as_of)
    second_report_df = storage.retention_purge(spark, data_dir, out=out, as_of=as_of)

    assert (
        sum(values(first_report_df, "rows_kept")),
        sum(values(first_report_df, "rows_removed")),
    ) == (3, 2)
    assert (
        sum(values(second_report_df, "rows_kept")),
        sum(values(second_report_df, "rows_removed")),
    ) == (3, 0)
    source_rows = rows(events.audit_events(spark, data_dir))
    assert len(source_rows) == 5
    retained_rows = [row for row in source_rows if row["event_time"] >= cutoff]
    assert_same_rows(
        rows(EventLog(spark, out).read().drop("event_date")), retained_rows
    )
    assert_same_rows(rows_on_disk(out), retained_rows)


def test_purge_logs_expired_files_from_previous_run(
    spark, estate, out, new_run, caplog
):
    data_dir = estate.add(
        audit_history=[make_history_event(time=NOW - 91 * DAY), make_history_event()]
    )
    EventLog(spark, out).append(events.audit_events(spark, data_dir))
    new_run()
    storage.retention_purge(spark, data_dir, out=out)
    log = EventLog(spark, out)
    (leftover_dir,) = values(log.table.leftovers(), "folder")
    assert values(log.read(), "event_time") == [NOON]
    assert [row["event_time"] for row in rows_on_disk(leftover_dir)] == [NOW - 91 * DAY]
    assert leftover_dir in caplog.text


@pytest.fixture
def history_log(spark, estate, out) -> str:
    """Build a history log with two expired rows (one with a null event time) and an expired reject."""
    expired_time = NOW - 91 * DAY
    history = [
        make_history_event(time=expired_time),
        make_history_event(),
        make_history_event(time=None, time_generated=expired_time),
    ]
    uploads = [
        make_upload(BODY, "refresh"),
        make_upload("[", "refresh", received_at=expired_time),
    ]
    estate.add(audit_history=history, history_uploads=uploads)
    storage.history_refresh(spark, estate.path, out=out)
    return out


def test_purge_in_separate_process_lists_leftover_files(
    spark, estate, history_log, tmp_path
):
    job_args = [
        "-m",
        "trailwatch",
        "retention_purge",
        estate.path,
        "--out",
        history_log,
        "--leftovers",
    ]
    command = [sys.executable, *job_args, "--export", str(tmp_path / "leftovers")]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    leftovers = rows_on_disk(tmp_path / "leftovers")
    # The leftover files hold the two expired rows and the expired reject.
    assert (
        sum(row["rows_on_disk"] for row in leftovers) == 3
        and len(rows_on_disk(history_log)) == 6
    )

    leftover_files = [
        file for row in leftovers for file in Path(row["folder"]).rglob("*.parquet")
    ]
    retained_files = set(Path(history_log).rglob("*.parquet")) - set(leftover_files)
    assert sum(pq.read_metadata(file).num_rows for file in retained_files) == 3
    active_files = HistoryLog(spark, history_log).read().inputFiles()
    assert {Path(urlparse(file).path) for file in active_files} <= retained_files


def test_purge_supports_history_log(spark, estate, history_log):
    report_df = storage.retention_purge(spark, estate.path, out=history_log)
    assert (
        sum(values(report_df, "rows_kept")),
        sum(values(report_df, "rows_removed")),
    ) == (3, 2)
    assert len(rows_on_disk(history_log)) == 3
    assert storage.retention_purge(
        spark, estate.path, out=history_log, leftovers=True
    ).isEmpty()


def test_store_retention_purges_expired_rows_across_tables(
    spark, estate, history_log, tmp_path
):
    second_cutoff = utc_time("2025-03-22 12:00")
    store_dir = str(tmp_path / "store")
    estate.add(
        db_audit_log=[
            make_event(time=second_cutoff - MICROSECOND),
            make_event(time=second_cutoff),
        ]
        * 2
    )
    input_snapshot = {file: file.read_bytes() for file in estate.folder.glob("*/*")}

    def run_retention() -> list[tuple]:
        logs = {"audit_history": history_log}
        report = values(
            storage.store_retention(spark, estate.path, out=store_dir, logs=logs)
        )
        assert len(report) == 10 and {row[2:] for row in report[4:]} == {(0, 0, None)}
        return [row[2:] for row in report[:4]]

    uploaded_event_time = utc_time("2025-03-30 20:00")
    assert run_retention() == [
        (2, 3, uploaded_event_time),
        (0, 3, uploaded_event_time),
        (0, 4, second_cutoff - MICROSECOND),
        (2, 2, second_cutoff),
    ]
    assert [row["time_generated"] for row in rows_on_disk(store_dir)] == [
        second_cutoff
    ] * 2
    assert [removed for removed, _, _ in run_retention()] == [0] * 4


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_purge_can_be_retried(spark, estate, out, stop_at_commit, commit):
    data_dir = estate.add(
        audit_history=[make_history_event(time=NOW - 91 * DAY), make_history_event()]
    )
    with stop_at_commit(commit):
        storage.retention_purge(spark, data_dir, out=out)
    report_df = storage.retention_purge(spark, data_dir, out=out)
    assert values(report_df, "rows_kept", "rows_removed") == [(0, 1), (1, 0)]
    assert values(EventLog(spark, out).read(), "event_time") == [NOON]
    assert [row["event_time"] for row in rows_on_disk(out)] == [NOON]


def test_read_from_start_time_prunes_earlier_partitions(spark, estate, out):
    data_dir = estate.add(
        audit_history=[
            make_history_event(time=NOON + offset)
            for offset in (-DAY, -MICROSECOND, 0 * MICROSECOND)
        ]
    )
    log = EventLog(spark, out)
    log.append(events.audit_events(spark, data_dir))
    assert values(log.read(NOON), "event_time") == [NOON]
    assert all("2025-03-31" in file for file in log.read(NOON).inputFiles())


@pytest.fixture
def three_deliveries(estate):
    return estate.add(
        db_audit_log=[
            make_event(
                target="t",
                time=utc_time("2025-03-20 10:00"),
                received_at=NOW - WEEK - MICROSECOND,
            ),
            make_event(
                target="t", time=utc_time("2025-03-10 10:00"), received_at=NOW - DAY
            ),
            make_event(None, target="t", received_at=NOW - WEEK),
            make_event(target=""),
        ]
    )


def test_baseline_upsert_is_idempotent_after_interruption(
    spark, three_deliveries, out, stop_at_commit
):
    with stop_at_commit(3):
        storage.access_baseline_upsert(spark, three_deliveries, out=out)
    for _ in range(2):
        assert values(
            storage.access_baseline_upsert(spark, three_deliveries, out=out)
        ) == [
            ("", "t", 1, NOON, NOON, 2, 2),
            (
                "ada",
                "t",
                2,
                utc_time("2025-03-10 10:00"),
                utc_time("2025-03-20 10:00"),
                1,
                3,
            ),
        ]


def test_baseline_merge_handles_out_of_order_batches(spark, estate, out):
    batch_df = events.structured_events(
        spark, estate.add(db_audit_log=[make_event(target="t")])
    )
    baseline = AccessBaseline(spark, out)
    for batch_number in (5, 2, 5):
        baseline.merge(batch_df, batch_number, f"delivery {batch_number}")
    merged = values(baseline.read(), "accesses", "first_delivery", "last_delivery")
    assert merged == [(2, 2, 5)]


def test_baseline_upsert_rewrites_only_affected_buckets(spark, estate, out):
    def upsert_and_list_files(*targets: str) -> set[str]:
        estate.add(db_audit_log=[make_event(target=target) for target in targets])
        baseline_df = storage.access_baseline_upsert(
            spark, estate.path, out=out, cutoffs=()
        )
        return set(baseline_df.inputFiles())

    before = upsert_and_list_files(*(f"t{i}" for i in range(40)))
    after = upsert_and_list_files("t7")
    assert len(before) > 10 and len(before - after) == len(after - before) == 1
    assert values(spark.read.parquet(out), "accesses") == [1] * 39 + [2]


def test_baseline_upsert_does_not_double_count_with_new_files_or_cutoffs(
    spark, estate, three_deliveries, out, stop_at_commit
):
    def upsert_and_get_counts(*cutoffs) -> list[int]:
        baseline_df = storage.access_baseline_upsert(
            spark, estate.path, out=out, cutoffs=cutoffs
        )
        return values(baseline_df, "accesses")

    with stop_at_commit(4):
        upsert_and_get_counts(NOW - WEEK, NOW - DAY)
    assert upsert_and_get_counts(NOW - 2 * WEEK) == [1, 2]
    estate.add(
        db_audit_log=[
            make_event(target="t", received_at=NOW + n * WEEK) for n in (-9, 1)
        ]
    )
    assert (
        upsert_and_get_counts(NOW - WEEK, NOW - DAY)
        == upsert_and_get_counts(NOW - WEEK, NOW - DAY, NOW)
        == [1, 4]
    )
