"""Tests for versioned tables, saved reports and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.results import values
from trailwatch.sources import scratch
from trailwatch.sources.files import Folder
from trailwatch.sources.markdown import save_report
from trailwatch.sources.store import BatchId, VersionedTable


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "part string, n int"
    ).coalesce(1)


@pytest.fixture
def table(spark, out):
    return VersionedTable(spark, out, "part")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame())
    assert table.read().dtypes == [("part", "string"), ("n", "int")]
    assert table.read().isEmpty()


def test_reads_and_replaces_only_selected_partitions(table, frame):
    table.append(frame(("a=b/c", 1), ("007", 2), (None, 3)))
    table.append(frame(("007", 4)))
    assert values(table.read(["007", None])) == [(None, 3), ("007", 2), ("007", 4)]
    table.replace(frame(("a=b/c", 5)), ["a=b/c", None])
    assert values(table.read()) == [("007", 2), ("007", 4), ("a=b/c", 5)]


def test_reads_have_snapshot_isolation(table, frame):
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") + 1))
    assert (values(snapshot_df, "n"), values(table.read(), "n")) == ([1], [2])


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id in (
        BatchId("x", 0),
        BatchId("x", 1),
        BatchId("x", 0),
        BatchId("x", 1),
        BatchId("y", 0),
    ):
        table.append(frame((batch_id.writer, batch_id.number)), batch_id)
    assert values(table.read()) == [("x", 0), ("x", 1), ("y", 0)]


def test_interrupted_write_leaves_table_unchanged(table, frame, stop_at_commit):
    table.append(frame(("a", 1)))
    with stop_at_commit(1):
        table.append(frame(("a", 2)), BatchId("x"))
    assert values(table.read(), "n") == [1]
    assert len(table.released_folders()) == 1
    table.append(frame(("a", 2)), BatchId("x"))
    assert values(table.read(), "n") == [1, 2]


def test_rejects_mismatched_schema_or_partition_column(spark, out, table, frame):
    table.append(frame(("a", 1)))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(frame(("a", 1)).withColumn("n", lit("text")))
    with pytest.raises(ValueError, match="not divided by"):
        VersionedTable(spark, out, "n")
    assert VersionedTable(spark, out).partitions() == ["a"]


def test_create_text_does_not_overwrite_existing_file(spark, out):
    folder = Folder(spark, out)
    folder.create_text("note", "först")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "först"


def test_saved_reports_are_numbered_sequentially(spark, out):
    paths = [Path(save_report(spark, out, text)) for text in ("one", "two")]
    reports = [(path.name, path.read_text()) for path in paths]
    assert reports == [("report-000001.md", "one"), ("report-000002.md", "two")]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
