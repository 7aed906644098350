"""Tests that term index lookups match a full scan and read only the required date partitions."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from tests.results import assert_matches_sql, sum_scan_metric, values
from tests.tables import NOON, InputTables, make_event, make_history_event
from trailwatch.functions.times import DAY
from trailwatch.operators.hunting import Search
from trailwatch.plans import hunts
from trailwatch.plans.inputs import JobInputs
from trailwatch.sources import term_index
from trailwatch.sources.term_index import IndexedLog, contains_any_term


def get_scanned_dates(df) -> set[str]:
    return {re.search("event_date=([^/]*)", file)[1] for file in df.inputFiles()}


@pytest.fixture(scope="module")
def jumble(spark, tmp_path_factory) -> IndexedLog:
    """Index two loads of random statements, a few per day, with near matches and unusual separators."""
    fragments = [
        "break",
        "glass",
        "Admin",
        "glass_ADMIN",
        "hr",
        "7",
        "é",
        "\u212a",
        "İ",
    ]
    fragments += ["_", "_", ".", " ", "--", "\n"]
    rng = random.Random(4)
    base_dir = tmp_path_factory.mktemp("jumble")
    log = IndexedLog(spark, base_dir / "log")
    for load_id in ("007", "second"):
        texts = (
            "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)
        )
        audit_log = [
            make_event("ada", next(texts), NOON - n % 25 * DAY, next(texts))
            for n in range(300)
        ]
        audit_log += [*audit_log[:9], make_event(statement="hr.7 undated", time=None)]
        log.load(
            JobInputs(
                spark, InputTables(base_dir / load_id).add(db_audit_log=audit_log)
            ).events,
            load_id,
        )
    return log


@pytest.mark.parametrize(
    "term",
    [
        "BREAK",
        "glass_admin",
        "hr.",
        ".hr",
        "hr.7",
        "7",
        "é",
        "--",
        "\u212ahr",
        "undated",
    ],
)
def test_lookup_matches_full_scan(jumble, term):
    assert (
        values(jumble.look_up(term))
        == values(jumble.read().filter(contains_any_term([term])))
        != []
    )


@pytest.mark.parametrize("terms", [[], [""], ["k"], ["i"], ["glas"], ["hr.unknown"]])
def test_lookup_of_unmatched_term_reads_no_files(jumble, terms):
    result_df = jumble.look_up(*terms)
    assert result_df.isEmpty() and not result_df.inputFiles()


def test_index_counts_term_once_per_event_and_accumulates_across_loads(
    spark, estate, out
):
    event = make_event("ada", "truncate Truncate_1 é2", target="TRUNCATE.t")
    data_dir = estate.add(
        db_audit_log=[event, event],
        audit_history=[make_history_event(None, "TRUNCATE")],
    )
    day = NOON.date()
    expected = [("1", day, 2, None), ("2", day, 2, None), ("t", day, 2, None)]
    for _ in range(2):
        index_df = hunts.term_index(spark, data_dir, out=out)
        assert values(index_df) == [*expected, ("truncate", day, 3, 2)]
    updated_index_df = hunts.term_index(
        spark, data_dir, out=out, load="again", terms=[]
    )
    assert values(updated_index_df)[-1] == ("truncate", day, 6, None)
    assert spark.read.parquet(f"{out}/events").count() == 6


def test_lookup_scans_only_partitions_containing_all_tokens(spark, estate, out):
    statements = {
        1: "EXEC breakglass_admin",
        2: "breakglass",
        3: "admin",
        4: "admin breakglass",
    }
    audit_log = [
        make_event("ada", statements.get(day), NOON.replace(day=day))
        for day in range(1, 9)
    ]
    data_dir = estate.complete(db_audit_log=audit_log)
    hunts.term_index(spark, data_dir, out=out)
    result_df = hunts.term_lookup(spark, data_dir, indexed_log=out)
    assert values(result_df, "event_date") == [date(2025, 3, 1)]
    assert get_scanned_dates(result_df) == {"2025-03-01", "2025-03-04"}

    searches = {
        "both": Search(terms=[("statement", ["admin"])], keywords=["exec", "drop"]),
        "newest": Search(
            terms=[("statement", ["breakglass"]), ("user_name", ["ada"])], limit=1
        ),
    }
    result_df = hunts.search_events(spark, data_dir, searches=searches, indexed_log=out)
    assert values(result_df, "statement") == [statements[1], statements[4]]
    assert sum_scan_metric(result_df, "numPartitions") == 1 + 3


def test_indexed_search_matches_raw_feed_search(spark, test_data, out):
    data_dir = str(test_data / "sf0.001")
    log = IndexedLog(spark, out)
    log.load(JobInputs(spark, data_dir).events, "all-at-once")
    result_df = hunts.search_events(spark, data_dir, indexed_log=out)
    assert_matches_sql(result_df, "search_events", data_dir)
    assert values(log.index()) == values(
        hunts.term_index(spark, data_dir).drop("found_users")
    )


def test_load_interrupted_before_indexing_is_searchable_and_resumable(
    spark, estate, out, monkeypatch
):
    events_df = JobInputs(
        spark, estate.add(db_audit_log=[make_event(statement="rare")])
    ).events
    log = IndexedLog(spark, out)
    indexed_dfs = []
    original_count_terms = term_index.count_terms
    log.load(events_df, "first")
    monkeypatch.setattr(term_index, "count_terms", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        log.load(events_df, "second")
    assert log.look_up("rare").count() == 2

    monkeypatch.setattr(
        term_index,
        "count_terms",
        lambda df: indexed_dfs.append(df) or original_count_terms(df),
    )
    log.load(events_df, "second")
    assert [
        re.findall(r"load=(\w+)", file) for file in indexed_dfs[0].inputFiles()
    ] == [["second"]]
    assert values(log.index(), "events") == [log.look_up("rare").count()] == [2]


def test_lookup_in_missing_log_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        IndexedLog(spark, out).look_up("anything")
