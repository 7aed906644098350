"""Tests for partitioned logs and partition overwrites.

Covers what a plain Parquet reader sees after interrupted writes and across runs.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.results import rows_on_disk, values
from tests.tables import NOON, MICROSECOND
from trailwatch.functions.times import DAY
from trailwatch.sources.event_log import add_event_date
from trailwatch.sources.partitioned import DayPartitionedLog, PartitionOverwriteTable


@pytest.fixture
def frame(spark):
    return lambda *rows: add_event_date(
        spark.createDataFrame(list(rows), "event_time timestamp, n int")
    )


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_append_is_idempotent_for_any_load_name(spark, out, frame):
    log = DayPartitionedLog(spark, out)
    load_names = ["a", "a.b", "_x/y=1 *", "%2E"]
    for name in load_names * 2:
        log.append(frame((NOON, load_names.index(name))), name)
    assert (
        values(log.read(), "n") == values(spark.read.parquet(out), "n") == [0, 1, 2, 3]
    )
    assert [values(log.read_load(name), "n") for name in load_names] == [
        [0],
        [1],
        [2],
        [3],
    ]


def test_empty_log_preserves_and_enforces_schema(spark, out, frame):
    log = DayPartitionedLog(spark, out)
    with pytest.raises(FileNotFoundError):
        log.read()
    log.append(frame())
    assert log.read().dtypes == frame().dtypes and log.read().isEmpty()
    with pytest.raises(ValueError, match="has the columns"):
        log.append(frame().drop("n"))
    with pytest.raises(ValueError, match="is taken"):
        DayPartitionedLog(spark, f"{out}-other").append(
            frame().withColumnRenamed("n", "Load")
        )


def test_append_interrupted_between_renames_completes_on_retry(
    spark, out, frame, stop_at, new_run
):
    df = frame((NOON, 1), (NOON + DAY, 2), (None, 3))
    with stop_at("rename", 2):
        DayPartitionedLog(spark, out).append(df, "first")
    new_run()
    DayPartitionedLog(spark, out).append(df, "first")
    assert sorted(row["n"] for row in rows_on_disk(out)) == [1, 2, 3]
    assert values(DayPartitionedLog(spark, out).read([None, NOON.date()]), "n") == [
        1,
        3,
    ]


@pytest.mark.parametrize(("method", "n"), [("delete", 1), ("delete", 3), ("rename", 1)])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(
    spark, out, frame, stop_at, new_run, method, n
):
    log = DayPartitionedLog(spark, out)
    log.append(
        frame((NOON - DAY, 0), (NOON - MICROSECOND, 0), (NOON, 1), (NOON + DAY, 2))
    )
    log.append(frame((NOON - MICROSECOND, 0), (NOON, 3)))
    with stop_at(method, n):
        log.expire(NOON)
    new_run()
    log.expire(NOON)
    assert values(log.read(), "n") == [1, 2, 3]
    assert values(spark.read.parquet(out).filter("n > 0"), "n") == [1, 2, 3]


def test_previous_run_directory_is_listed_as_leftover_once_fully_expired(
    spark, out, frame, new_run
):
    log = DayPartitionedLog(spark, out)
    log.append(frame((NOON - DAY, 0), (NOON - MICROSECOND, 1), (NOON, 2)))
    original_files = list_parquet_files(out)
    new_run()
    for cutoff, retained, leftover_counts in [
        (NOON, [2], [1]),
        (NOON + MICROSECOND, [], [1, 2]),
        (NOON, [], [1, 2]),
    ]:
        log.expire(cutoff)
        assert values(log.read(), "n") == retained
        assert values(log.leftovers(), "rows_on_disk") == leftover_counts
    assert list_parquet_files(out) == original_files


def test_replace_overwrites_only_affected_partitions(spark, out, frame):
    table = PartitionOverwriteTable(spark, out)
    table.replace(frame((NOON, 1), (NOON + DAY, 2)), "first")
    untouched_files = table.read([(NOON + DAY).date()]).inputFiles()
    for n, load_name in [(3, "second"), (4, "third"), (5, "second")]:
        table.replace(frame((NOON, n)), load_name)
    assert values(table.read(), "n") == values(spark.read.parquet(out), "n") == [2, 4]
    assert (
        set(untouched_files) < set(table.read().inputFiles())
        and len(list_parquet_files(out)) == 2
    )


def test_replace_deletes_only_files_written_by_current_run(spark, out, frame, new_run):
    table = PartitionOverwriteTable(spark, out)
    table.replace(frame((NOON, 0)), "earlier")
    (unmanaged_file := Path(out, f"event_date={NOON.date()}", "notes.txt")).write_text(
        "someone else's"
    )
    new_run()
    for n in (1, 2, 3):
        table.replace(frame((NOON, n)), str(n))
    (superseded_path,) = table.superseded()
    assert values(table.read(), "n") == [3] and [
        row["n"] for row in rows_on_disk(superseded_path)
    ] == [0]
    assert unmanaged_file.exists() and len(list_parquet_files(out)) == 2
