"""Tests for masking SQL literals and comments. All secrets in the statements are fake."""

from __future__ import annotations

import time

from pyspark.sql.functions import concat, lit, repeat

from tests.results import rows_on_disk, values
from tests.tables import make_event, make_host_log_entry, make_history_event
from trailwatch.functions.masking import mask_statement
from trailwatch.plans import events

# Each case is (statement, masked statement, masked value count, removed comment count).
CASES = [
    (None, "", 0, 0),
    (
        "TOP 50 a1 FROM t_2 WHERE n = N'o''clock'",
        "TOP ? a1 FROM t_2 WHERE n = N'?'",
        2,
        0,
    ),
    ("x = '' + 'cut''", "x = '?' + '?'", 2, 0),
    ("-- don't\r\na = 'one' /* it's\n*/ b", " \r\na = '?'   b", 1, 2),
    ("'-- /*' - 1 / 2 /*/ open", "'?' - ? / ?  ", 3, 1),
    ('[it\'s 1] "a--b" [open 7 "8', '[it\'s 1] "a--b" [open ? "?', 2, 0),
    ("0x1F 1.5e-3 .5 12_a3 é4 5é6 😀7 ٣", "? ?-? .? ?_a3 é4 ?é6 😀? ٣", 7, 0),
    ("[a] [b 'c]' 1] [d -- e\n['f'", "[a] [b 'c]'?'f'?'", 2, 0),
    ("[a][b 'c' -- d\n[2", "[a][b '?'  \n[?", 2, 1),
    ("a-b " * 20_000 + "'" + "''x" * 20_000, "a-b " * 20_000 + "'?'", 1, 0),
]


def test_masks_literals_and_comments_left_to_right(spark, estate):
    audit_log = [
        make_event("ada", case[0], record_id=n) for n, case in enumerate(CASES)
    ]
    export_df = events.masked_audit_export(spark, estate.add(db_audit_log=audit_log))
    actual = values(
        export_df, "record_id", "masked_statement", "masked_values", "removed_comments"
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(CASES)]


def test_unclosed_brackets_take_linear_time(spark):
    statement = concat(lit("[a]"), repeat(lit("["), 400_000), lit(" 'secret'"))
    start_time = time.monotonic()
    assert values(spark.range(1).select(mask_statement(statement))) == [
        ("[a]" + "[" * 400_000 + " '?'",)
    ]
    # Scanning for a closing bracket from every opening bracket would take half an hour.
    assert time.monotonic() - start_time < 30


def test_export_masks_all_feeds_and_overwrites_previous_output(spark, estate, out):
    secret = "SET PASSWORD = 'hunter2'"
    data_dir = estate.add(
        db_audit_log=[make_event("ada", secret)],
        host_event_log=[make_host_log_entry(f"statement:{secret}")],
        audit_history=[make_history_event("ada", secret)],
    )
    for _ in range(2):
        export_df = events.masked_audit_export(spark, data_dir, out=out)
        assert values(export_df, "masked_statement") == ["SET PASSWORD = '?'"] * 3
    assert "hunter2" not in str(rows_on_disk(out))


def test_masking_is_idempotent(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    export_df = events.masked_audit_export(spark, data_dir)
    unchanged_df = export_df.filter(
        mask_statement("masked_statement") == export_df["masked_statement"]
    )
    assert unchanged_df.count() == events.audit_events(spark, data_dir).count()
