"""Tests for the feed store: idempotent loads, write-time metrics and data skipping on lookups."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import udf

from tests.results import (
    assert_matches_sql,
    get_single_row,
    rows,
    sum_scan_metric,
    values,
)
from tests.tables import (
    NOON,
    NOW,
    MICROSECOND,
    InputTables,
    make_event,
    make_host_log_entry,
    make_history_event,
)
from trailwatch.functions.times import DAY
from trailwatch.operators.reports import Selection
from trailwatch.plans import dashboards, events, hunts, storage
from trailwatch.plans.inputs import DataFolder, JobInputs
from trailwatch.plans.registry import JOBS
from trailwatch.sources import schemas
from trailwatch.sources.feed_store import FeedStore
from trailwatch.sources.validation import SchemaMismatch


@pytest.fixture(scope="module")
def stored_sample(spark, test_data, tmp_path_factory) -> DataFolder:
    data = DataFolder(
        str(test_data / "sf0.001"), feed_store=str(tmp_path_factory.mktemp("feeds"))
    )
    storage.feed_load(spark, data)
    return data


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory) -> DataFolder:
    """Build an unsorted history of 400 users and store it with many row groups per day."""
    rng = random.Random(1)
    base_dir = tmp_path_factory.mktemp("crowd")
    history = [
        make_history_event(
            f"user{2 * (n % 400):03}", f"SELECT {rng.random()}", NOON - n % 3 * DAY
        )
        for n in range(30_000)
    ]
    path = InputTables(base_dir / "tables").add(audit_history=history)
    store = FeedStore(spark, base_dir / "feeds", row_group_bytes=32 << 10)
    store.load(schemas.AUDIT_HISTORY, JobInputs(spark, path).history, "all")
    return DataFolder(path, feed_store=store.path)


@pytest.mark.parametrize(
    "name",
    [
        "source_validation",
        "top_suspicious_events",
        "identity_context",
        "stream_audit_ingest",
    ],
)
def test_job_results_match_for_stored_and_raw_feeds(spark, stored_sample, name):
    assert_matches_sql(JOBS[name](spark, stored_sample), name, stored_sample.path)


def test_aggregated_load_receipts_match_full_scan(spark, tmp_path, out):
    batches = {
        "monday": {
            "db_audit_log": [make_event()] * 2,
            "audit_history": [make_history_event(time=None)],
        },
        "2025-04-01": {
            "db_audit_log": [make_event(time=NOW - MICROSECOND), make_event(time=NOW)]
        },
        "quiet": {"db_audit_log": [], "host_event_log": []},
    }
    for name, tables in batches.items():
        batch_dir = InputTables(tmp_path / name).add(**tables)
        storage.feed_load(spark, batch_dir, out=out, load=name)
    report_df = storage.feed_load(
        spark, str(tmp_path / "monday"), out=out, load="monday"
    )
    assert not report_df.inputFiles()
    assert values(report_df) == values(events.source_validation(spark, out))
    assert ("db_audit_log", True, 4, 2, NOON, NOW) in values(report_df)
    receipts_df = FeedStore(spark, out).receipts([schemas.DB_AUDIT_LOG])
    assert values(receipts_df, "load", "row_count") == [
        ("2025-04-01", 2),
        ("monday", 2),
        ("quiet", 0),
    ]


def test_load_reads_each_row_once(spark, estate, out):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: rows_read.add(1) or value, "timestamp")
    log_df = JobInputs(spark, estate.add(db_audit_log=[make_event()] * 50)).read(
        schemas.DB_AUDIT_LOG
    )
    store = FeedStore(spark, out)
    store.load(
        schemas.DB_AUDIT_LOG,
        log_df.withColumn("time_generated", counting_udf("received_at")),
        "a",
    )
    assert max(values(store.coverage(), "row_count")) == rows_read.value == 50


def test_interrupted_load_is_not_visible_and_can_be_resumed(
    spark, estate, out, stop_at_commit
):
    data_dir = estate.add(db_audit_log=[make_event()] * 3)
    storage.feed_load(spark, data_dir, out=out, load="first")
    with stop_at_commit(1):
        storage.feed_load(spark, data_dir, out=out, load="second")
    assert spark.read.parquet(f"{out}/db_audit_log.parquet").count() == 3
    assert (
        max(
            values(
                storage.feed_load(spark, data_dir, out=out, load="second"), "row_count"
            )
        )
        == 6
    )
    assert spark.read.parquet(f"{out}/db_audit_log.parquet").count() == 6


def test_invalid_schema_or_load_name_writes_nothing(spark, estate, out):
    estate.add(audit_history=[make_history_event()])
    with pytest.raises(ValueError, match="named with letters"):
        storage.feed_load(spark, estate.path, out=out, load="../elsewhere")
    with pytest.raises(SchemaMismatch):
        storage.feed_load(
            spark, estate.add(("statement",), db_audit_log=[make_event()]), out=out
        )
    assert not Path(out).exists()


def test_row_groups_have_bloom_filters_and_narrow_user_ranges(crowd):
    column_chunks = duckdb.sql(
        f"""SELECT path_in_schema, bloom_filter_length, stats_min_value, stats_max_value
        FROM parquet_metadata('{crowd.feed_store}/audit_history.parquet/*/*/*.parquet')
        WHERE path_in_schema IN ('user_name_s', 'record_id')"""
    ).fetchall()
    assert len(column_chunks) > 60 and all(
        0 < length < 8192 for _, length, _, _ in column_chunks
    )
    user_spans = [
        int(max_value[4:]) - int(min_value[4:])
        for name, _, min_value, max_value in column_chunks
        if "user" in name
    ]
    assert max(user_spans) < 800 / 8


def test_user_lookup_prunes_partitions_and_row_groups(spark, crowd):
    def query_user(data, user):
        selection = Selection(users=[user])
        return dashboards.investigation_view(
            spark, data, selection=selection, start=NOON - DAY
        )

    raw_df = query_user(crowd.path, "user400")
    stored_df = query_user(crowd, "user400")
    assert rows(stored_df) == rows(raw_df) and len(rows(raw_df)) == 50
    assert sum_scan_metric(raw_df, "numOutputRows") == 30_000
    assert sum_scan_metric(stored_df, "numOutputRows") < 3000
    assert sum_scan_metric(stored_df, "numPartitions") == 2
    # This name is within a row group's min/max range, so only the Bloom filter can exclude it.
    assert sum_scan_metric(query_user(crowd, "user401"), "numOutputRows") == 0


def test_user_trail_returns_only_selected_users_across_feeds(spark, estate, out):
    data_dir = estate.add(
        db_audit_log=[
            make_event("a.da"),
            make_event("A.da"),
            make_event("bob", "GRANT x TO a.da"),
            make_event(None),
        ],
        host_event_log=[
            make_host_log_entry(f"server_principal_name:{name}")
            for name in ("a.da", "a.dam")
        ],
        audit_history=[
            make_history_event("a.da", time=NOON - DAY),
            make_history_event(None),
        ],
    )
    trail = rows(
        hunts.user_trail(spark, data_dir, users=["a.da"], out=out), "source_type"
    )
    assert [row["source_type"] for row in trail] == [
        "AzureSQL",
        "SqlServerVM",
        "History",
    ]
    stored_data = DataFolder(data_dir, feed_store=out)
    assert hunts.user_trail(spark, stored_data, users=["", "bob"]).count() == 3
    assert hunts.user_trail(spark, stored_data, users=[]).isEmpty()
    empty_user_df = dashboards.investigation_view(
        spark, stored_data, selection=Selection(users=[""])
    )
    assert get_single_row(empty_user_df, "user_name") == {"user_name": ""}
