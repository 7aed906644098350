"""Tests that streaming results match batch results regardless of batching, ordering or restarts."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.results import values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    TABLES,
    utc_time,
    make_event,
    make_host_log_entry,
)
from trailwatch.functions.times import DAY, MINUTE
from trailwatch.plans import storage, streams
from trailwatch.plans.inputs import JobInputs
from trailwatch.streaming.alerts import AlertStream

LIVE_FEEDS = ("db_audit_log", "host_event_log")


def remove_last_batch(out: str, log_name: str) -> None:
    """Delete the last micro-batch from a checkpoint log to simulate a crash before it was logged."""
    entry = max(Path(out).rglob(f"{log_name}/[0-9]"))
    entry.unlink()
    entry.with_name(f".{entry.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def shuffled(test_data, tmp_path_factory):
    """Copy the smallest sample dataset, randomly splitting each live feed into three files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for source in (test_data / "sf0.001").iterdir():
        if source.stem in LIVE_FEEDS:
            table = pq.read_table(source)
            shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
            (data_dir / source.name).mkdir()
            for part in range(3):
                pq.write_table(
                    table.take(shuffled_indices[part::3]),
                    data_dir / source.name / f"{part}.parquet",
                )
        elif source.stem in TABLES:
            shutil.copyfile(source, data_dir / source.name)
    return str(data_dir)


def test_single_hit_is_written_immediately_and_updated_by_late_event(
    spark, estate, out
):
    inputs = JobInputs(
        spark, estate.complete(db_audit_log=[make_event("breakglass_admin", time=NOW)])
    )
    stream = AlertStream(spark, out, inputs.profiles)
    query = stream.start(inputs.live(all_feeds=False), every=MINUTE / 600)
    try:
        query.processAllAvailable()
        assert values(stream.read(), "window_start", "hits") == [
            (utc_time("23:55"), 1),
            (NOW, 1),
        ]
        estate.add(db_audit_log=[make_event(time=NOW + 400 * DAY)])
        query.processAllAvailable()
        estate.add(
            db_audit_log=[make_event("breakglass_admin", time=utc_time("23:59"))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    actual = values(stream.read(), "window_start", "hits")
    assert actual == [(utc_time("23:50"), 1), (utc_time("23:55"), 2), (NOW, 1)]


def test_late_event_triggers_failed_login_burst_alert(spark, estate, out):
    failed_login = make_event(action_name="LOGIN FAILED")
    estate.complete(
        db_audit_log=[failed_login] * 4 + [make_event(time=NOON + 30 * DAY)]
    )
    assert streams.stream_alerts(spark, estate.path, out=out).isEmpty()
    estate.add(db_audit_log=[failed_login])
    assert values(streams.stream_alerts(spark, estate.path, out=out), "hits") == [1, 1]


def test_object_enumeration_deduplicates_objects_across_batches(spark, estate, out):
    counts = []
    for object_ids in (range(5), range(3, 7), range(6, 8), range(10)):
        estate.add(db_audit_log=[make_event(target=f"t{i}") for i in object_ids])
        result_df = streams.stream_object_enumeration(spark, estate.path, out=out)
        counts.append(values(result_df, "distinct_objects"))
    assert counts == [[], [], [8], [10]]


def test_scoring_baseline_stays_fixed_across_restarts(spark, estate, out):
    estate.complete()
    assert streams.stream_event_scoring(spark, estate.path, out=out).isEmpty()
    estate.add(
        db_audit_log=[
            make_event(time=NOON - 3 * DAY, target=CUSTOMER_TABLE),
            make_event(),
        ]
    )
    scored_df = streams.stream_event_scoring(spark, estate.path, out=out)
    assert values(scored_df, "detection_name") == ["First-time sensitive object access"]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_audit_ingest,
        streams.stream_alerts,
        streams.stream_event_scoring,
        streams.stream_object_enumeration,
    ],
)
def test_stream_starts_with_empty_source_directory(spark, estate, job):
    for feed in LIVE_FEEDS:
        (estate.folder / f"{feed}.parquet").mkdir()
    assert job(spark, estate.add(access_profiles=[])).isEmpty()


def test_outbox_receives_each_hit_exactly_once_including_late_events(
    spark, estate, out, stop_at_commit
):
    def run_outbox(*new_events):
        estate.add(db_audit_log=list(new_events))
        outbox_df = streams.stream_alert_outbox(spark, estate.path, out=out)
        return values(outbox_df, "window_start", "earlier_hits", "hits")

    def expected_messages(event_time, earlier_hits, hits):
        return [
            (start, earlier_hits, hits)
            for start in (event_time - 5 * MINUTE, event_time)
        ]

    route = {"route_id": 1, "email_address": "desk@bank.example", "enabled": True}
    estate.add(alert_routes=[route], access_profiles=[])
    hit = make_event("breakglass_admin")
    late_hit = make_event("breakglass_admin", time=NOON - 3 * DAY)
    assert run_outbox(make_event(time=NOON + 30 * DAY)) == []
    assert run_outbox(hit) == expected_messages(NOON, 0, 1)
    # The third commit writes the outbox messages, after the alerts have been committed.
    with stop_at_commit(3):
        run_outbox(late_hit, hit, hit)
    run_outbox()
    remove_last_batch(out, "commits")
    assert run_outbox() == sorted(
        expected_messages(NOON - 3 * DAY, 0, 1)
        + expected_messages(NOON, 0, 1)
        + expected_messages(NOON, 1, 3)
    )


def test_stream_resumes_after_expired_partitions_are_deleted(spark, estate, out):
    estate.add(
        db_audit_log=[make_event("expired", time=NOW - 91 * DAY), make_event("kept")]
    )
    streams.stream_audit_ingest(spark, estate.path, out=out)
    (leftover_dir,) = values(
        storage.retention_purge(spark, estate.path, out=out, leftovers=True), "folder"
    )
    assert Path(leftover_dir).parent == Path(out)
    shutil.rmtree(leftover_dir)
    log_df = streams.stream_audit_ingest(
        spark, estate.add(db_audit_log=[make_event("new")]), out=out
    )
    assert values(log_df, "user_name") == ["kept", "new"]
    assert storage.retention_purge(
        spark, estate.path, out=out, leftovers=True
    ).isEmpty()
