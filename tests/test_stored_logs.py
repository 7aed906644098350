"""Tests for jobs configured to read the stored logs instead of the raw feeds."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from tests.results import assert_matches_sql, values
from tests.tables import NOON, NOW, make_event, make_history_event, make_upload
from trailwatch.functions.times import DAY
from trailwatch.plans import briefings, events, storage, streams
from trailwatch.plans.inputs import DataFolder, JobInputs
from trailwatch.plans.registry import JOBS
from trailwatch.sources.uploads import HistoryLog


def make_data_folder_with_logs(data_dir) -> DataFolder:
    return DataFolder(str(data_dir), f"{data_dir}/live_log", f"{data_dir}/history_log")


@pytest.fixture(scope="module")
def logs_only(spark, test_data, tmp_path_factory):
    """Build a data folder with the smallest sample dataset's stored logs but not its raw feeds."""
    raw_dir = test_data / "sf0.001"
    data_dir = tmp_path_factory.mktemp("logs")
    streams.stream_audit_ingest(
        spark, str(raw_dir), out=make_data_folder_with_logs(data_dir).live_log
    )
    HistoryLog(spark, make_data_folder_with_logs(data_dir).history_log).adopt(
        JobInputs(spark, str(raw_dir)).history
    )
    shutil.copyfile(
        raw_dir / "access_profiles.parquet", data_dir / "access_profiles.parquet"
    )
    return make_data_folder_with_logs(data_dir)


@pytest.mark.parametrize(
    "name",
    ["structured_events", "unified_audit", "workbook_refresh", "risk_summary_run"],
)
def test_stored_log_results_match_raw_feed_results(spark, test_data, logs_only, name):
    assert_matches_sql(JOBS[name](spark, logs_only), name, test_data / "sf0.001")


def test_last_day_job_prunes_earlier_partitions(spark, estate):
    data_folder = make_data_folder_with_logs(
        estate.complete(
            db_audit_log=[make_event("early", time=NOON - DAY), make_event("late")]
        )
    )
    streams.stream_audit_ingest(spark, data_folder.path, out=data_folder.live_log)
    (earlier_file,) = Path(data_folder.live_log).glob("event_date=2025-03-30/*.parquet")
    # Corrupt the file so that the job fails if it reads this partition.
    earlier_file.write_text("not Parquet")
    assert values(briefings.user_evidence(spark, data_folder), "user_name") == ["late"]


def test_jobs_include_uploaded_rows_and_exclude_purged_rows(spark, estate):
    data_dir = estate.add(
        db_audit_log=[make_event("expired", time=NOW - 91 * DAY), make_event("live")],
        audit_history=[make_history_event("adopted")],
        history_uploads=[
            make_upload(json.dumps([{"user_name": "uploaded"}]), "refresh")
        ],
    )
    streams.stream_audit_ingest(
        spark, data_dir, out=make_data_folder_with_logs(data_dir).live_log
    )
    storage.retention_purge(
        spark, data_dir, out=make_data_folder_with_logs(data_dir).live_log
    )
    storage.history_refresh(
        spark, data_dir, out=make_data_folder_with_logs(data_dir).history_log
    )
    events_df = events.audit_events(spark, make_data_folder_with_logs(data_dir)).filter(
        "record_id IS NOT NULL"
    )
    actual = values(events_df, "user_name", "event_time")
    assert actual == [("adopted", NOON), ("live", NOON), ("uploaded", NOW)]


def test_backfill_does_not_shadow_history_table(spark, estate):
    body = json.dumps([{"user_name": "uploaded", "event_time": "2025-03-01T10:00:00Z"}])
    data_dir = estate.add(
        audit_history=[make_history_event("earlier")],
        history_uploads=[make_upload(body)],
    )
    storage.history_backfill(
        spark, data_dir, out=make_data_folder_with_logs(data_dir).history_log
    )
    assert values(events.labelled_history(spark, data_dir), "user_name") == ["earlier"]
    combined_df = events.labelled_history(spark, make_data_folder_with_logs(data_dir))
    assert values(combined_df, "user_name") == ["earlier", "uploaded"]


def test_stale_log_in_data_folder_does_not_shadow_raw_feeds(spark, estate):
    data_dir = estate.add(db_audit_log=[make_event("collected")])
    streams.stream_audit_ingest(
        spark, data_dir, out=make_data_folder_with_logs(data_dir).live_log
    )
    estate.add(db_audit_log=[make_event("newer")])
    assert values(events.audit_events(spark, data_dir), "user_name") == [
        "collected",
        "newer",
    ]


def test_persisted_history_view_is_visible_to_other_sessions(spark, estate, out):
    events.labelled_history(
        spark, estate.add(audit_history=[make_history_event()]), view="lasting", out=out
    )
    assert values(spark.newSession().table("lasting"), "user_name") == ["ada"]
