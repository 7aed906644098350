"""Tests for the source readers, the three audit feeds and the staff directory."""

from __future__ import annotations

import csv
import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.results import (
    assert_same_rows,
    jobs_run,
    get_single_row,
    plan_of,
    rows,
    values,
)
from tests.tables import (
    NOON,
    NOW,
    MICROSECOND,
    utc_time,
    make_null_event,
    make_event,
    make_host_log_entry,
    make_history_event,
    profile,
)
from trailwatch.plans import context, dashboards, events
from trailwatch.plans.inputs import JobInputs
from trailwatch.sources import feeds
from trailwatch.sources.validation import SchemaMismatch

# Synthetic audit record in the host event log format.
HOST_RECORD = """\
Audit event: action_id:BCM
session_server_principal_name:pool_user
server_principal_name:CORP\\dba.one@bank.example
client_ip:192.0.2.9
application_name:Report Runner 4.2
database_name:treasury-eu
schema_name:vault
object_name:vault.SensitiveCustomerData
statement:SELECT SalaryBand
FROM vault.SensitiveCustomerData
additional_information:"""


def write_text_table(
    directory, name, records, file_format, line_terminator="\n"
) -> str:
    directory.mkdir(exist_ok=True)
    with (directory / f"{name}.{file_format}").open(
        "w", encoding="utf-8", newline=""
    ) as file:
        if file_format == "json":
            rows_without_nulls = (
                {k: v for k, v in row.items() if v is not None} for row in records
            )
            file.writelines(
                json.dumps(row, default=str) + "\n" for row in rows_without_nulls
            )
        else:
            writer = csv.DictWriter(
                file, sorted(records[0]), lineterminator=line_terminator
            )
            writer.writeheader()
            writer.writerows(records)
    return str(directory)


def parse(spark, estate, text, **overrides):
    codes = [{"action_code": "BCM", "action_name": "BATCH COMPLETED"}]
    data_dir = estate.add(
        host_event_log=[make_host_log_entry(text, **overrides)], action_codes=codes
    )
    return events.host_log_events(spark, data_dir)


@pytest.mark.parametrize("layout", [("json",), ("csv", "\n"), ("csv", "\r\n")])
def test_text_formats_yield_same_events_as_parquet(spark, estate, tmp_path, layout):
    records = [
        make_event(
            " Zoé ", 'a "b",\\c\r\n\td\n😀\r ', NOON + MICROSECOND, affected_rows=2**40
        ),
        make_event("", "#" + "x" * 40_000, succeeded=False),
        make_null_event(),
    ]
    text_dir = write_text_table(tmp_path / "text", "db_audit_log", records, *layout)
    assert_same_rows(
        rows(events.structured_events(spark, text_dir)),
        rows(events.structured_events(spark, estate.add(db_audit_log=records))),
    )


@pytest.mark.parametrize("longer", ["\n", "\r\n"])
def test_csv_files_with_mixed_line_endings_fail_to_read(spark, tmp_path, longer):
    for file_index, line_terminator in enumerate(["\n", "\r\n"]):
        records = [make_event()] * (5 if line_terminator == longer else 1)
        write_text_table(
            tmp_path / "db_audit_log.csv", file_index, records, "csv", line_terminator
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        values(events.structured_events(spark, str(tmp_path)), "action_name")


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_reads_text_export_with_legacy_schema(spark, tmp_path, file_format):
    legacy_record = make_event(logical_server_name_s="old-db")
    del legacy_record["server_name"]
    data_dir = write_text_table(tmp_path, "db_audit_log", [legacy_record], file_format)
    actual = get_single_row(
        events.structured_events(spark, data_dir), "server_name", "affected_rows"
    )
    assert actual == {"server_name": "old-db", "affected_rows": None}


def test_missing_columns_in_history_export_are_filled(spark, tmp_path):
    minimal_records = [{"record_id": 1, "time_generated": NOON, "user_name_s": "ada"}]
    data_dir = write_text_table(tmp_path, "audit_history", minimal_records, "csv")
    assert values(dashboards.filter_options(spark, data_dir)) == [("user", "ada")]
    assert values(events.audit_events(spark, data_dir), "source_type") == ["History"]
    assert dashboards.top_stored_anomalies(spark, data_dir).isEmpty()


def test_legacy_server_column_is_used_only_when_file_lacks_new_column(spark, estate):
    estate.add(
        db_audit_log=[
            make_event("new", server_name=None, logical_server_name_s="unused")
        ]
    )
    estate.add(
        db_audit_log=[make_event("old", logical_server_name_s="old-db")],
        without=("server_name", "affected_rows"),
    )
    actual = values(
        events.structured_events(spark, estate.path), "user_name", "server_name"
    )
    assert actual == [("new", ""), ("old", "old-db")]


def test_mixed_schema_json_matches_parquet_in_batch_and_streaming(
    spark, estate, tmp_path, out
):
    new_records = [
        make_event("new"),
        make_event("unset", server_name=None),
        make_event("blank", server_name=""),
    ]
    new_records = [row | {"logical_server_name_s": "unused"} for row in new_records]
    legacy_records = [
        make_event("old", '{"server_name": 1}', logical_server_name_s="old-db"),
        make_null_event(),
    ]
    del legacy_records[0]["server_name"]
    estate.add(db_audit_log=new_records * 2)
    estate.add(db_audit_log=legacy_records * 2, without=("server_name",))
    expected = rows(events.structured_events(spark, estate.path))
    assert {row["server_name"] for row in expected} == {"db-1", "", "old-db"}

    json_dir = tmp_path / "db_audit_log.json"
    json_dir.mkdir()
    for name, records in {
        "new": new_records,
        "old": legacy_records,
        "both": legacy_records + new_records,
    }.items():
        lines = (json.dumps(row, default=str) + "\n" for row in records)
        (json_dir / f"{name}.json").write_text("".join(lines))
    assert_same_rows(rows(events.structured_events(spark, str(tmp_path))), expected)

    stream_writer = JobInputs(spark, str(tmp_path)).live(all_feeds=False).writeStream
    stream_writer = stream_writer.option(
        "checkpointLocation", f"{out}/progress"
    ).trigger(availableNow=True)
    stream_writer.start(f"{out}/rows").awaitTermination()
    assert_same_rows(rows(spark.read.parquet(f"{out}/rows")), expected)


def test_json_source_type_defaults_to_history_only_when_key_is_missing(spark, tmp_path):
    sources = [
        {},
        {"source_type_s": None},
        {"source_type_s": "Zoé"},
        {"source_type_s": 7},
    ]
    lines = (json.dumps({"record_id": n} | source) for n, source in enumerate(sources))
    (tmp_path / "audit_history.json").write_text("\n".join(lines))
    actual = values(
        events.audit_events(spark, str(tmp_path)), "record_id", "source_type"
    )
    assert actual == list(enumerate(["History", "", "Zoé", "7"]))


def test_json_is_scanned_once_with_column_pruning(spark, tmp_path):
    data_dir = write_text_table(tmp_path, "db_audit_log", [make_event()], "json")
    with jobs_run(spark) as jobs:
        servers_df = events.structured_events(spark, data_dir).select("server_name")
    assert jobs == []
    expected_read_schema = (
        "ReadSchema: struct<server_name:variant,logical_server_name_s:string>"
    )
    assert re.findall("ReadSchema: .*", plan_of(servers_df)) == [expected_read_schema]


def test_malformed_json_line_fails_the_read(spark, tmp_path):
    (tmp_path / "db_audit_log.json").write_text('{"record_id": 1}\n{"record_id": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        events.structured_events(spark, str(tmp_path)).collect()


def test_parses_host_record(spark, estate):
    assert get_single_row(parse(spark, estate, HOST_RECORD).drop("record_id")) == {
        "source_type": "SqlServerVM",
        "event_time": NOON,
        "server_name": "host-1",
        "database_name": "treasury-eu",
        "user_name": "CORP\\dba.one@bank.example",
        "client_ip": "192.0.2.9",
        "application_name": "Report Runner 4.2",
        "action_name": "BATCH COMPLETED",
        "object_name": "vault.SensitiveCustomerData",
        "schema_name": "vault",
        "statement": "SELECT SalaryBand\nFROM vault.SensitiveCustomerData",
        "raw_record": HOST_RECORD,
    }


# Synthetic records with truncated, reordered or spoofed fields.
@pytest.mark.parametrize(
    ("text", "column", "expected"),
    [
        ("statement:x client_ip:6.6.6.6", "client_ip", ""),
        (
            "statement:x client_ip:6.6 additional_information: client_ip:1.2",
            "client_ip",
            "1.2",
        ),
        (
            "statement:a additional_information: statement:b schema_name:s",
            "schema_name",
            "s",
        ),
        ("statement: a \r\n additional_information:", "statement", " a"),
        ("statement:\nadditional_information:", "statement", ""),
        (
            "statement:a_additional_information \n",
            "statement",
            "a_additional_information \n",
        ),
        ("sub_statement:a statement:b", "statement", "b"),
        ("action_id:X Statement:a", "statement", ""),
        ("action_id:SL  ", "action_name", "SL"),
        ("action_id:bcm", "action_name", "bcm"),
        ("action_id: action_id:BCM", "action_name", ""),
        ("action_id:X client_ip:2001:db8::1", "client_ip", "2001"),
        ("server_principal_name:zoé.x", "user_name", "zo"),
        (
            "action_id:X application_name: My App \n new_key:1",
            "application_name",
            "My App",
        ),
        ("action_id:X application_name:App (portable)", "application_name", "App"),
        ("action_id:X application_name:App:2", "application_name", "App"),
        (
            "action_id:X application_name: a:1 application_name:Late",
            "application_name",
            "",
        ),
        (
            "application_name:App statement:x additional_information",
            "application_name",
            "App",
        ),
    ],
)
def test_parses_host_record_edge_cases(spark, estate, text, column, expected):
    assert values(parse(spark, estate, text), column) == [expected]


@pytest.mark.parametrize(
    ("known", "expected"), [(0, "C1"), (5, "Action 1"), (500, "Action 1")]
)
def test_action_codes_resolve_to_names_for_any_lookup_table_size(
    spark, estate, known, expected
):
    codes = [
        {"action_code": f"C{i}", "action_name": f"Action {i}"} for i in range(known)
    ]
    host_log = [make_host_log_entry("action_id:C1"), make_host_log_entry("action_id:Z")]
    events_df = events.host_log_events(
        spark, estate.add(host_event_log=host_log, action_codes=codes)
    )
    assert values(events_df, "action_name") == [expected, "Z"]


def test_long_statement_in_host_record_is_not_truncated(spark, estate):
    statement = "a " * 300_000 + " " * 300_000 + "z"
    text = f"statement:{statement} additional_information: schema_name:s"
    assert values(parse(spark, estate, text), "statement", "schema_name") == [
        (statement, "s")
    ]


@pytest.mark.parametrize(
    ("source", "text", "kept"),
    [
        ("mssql$two", "ACTION_ID", 1),
        (None, "Audit: statement", 1),
        ("Backup", "auditing statement:x", 0),
        ("NotMSSQL", "statement:x", 0),
        ("MSSQLSERVER", "Audit of statements", 0),
        ("MSSQLSERVER", None, 0),
    ],
)
def test_host_log_is_filtered_to_audit_records(spark, estate, source, text, kept):
    assert parse(spark, estate, text, source=source).count() == kept


def test_null_event_time_is_kept_in_audit_events_but_not_labelled_history(
    spark, estate
):
    data_dir = estate.add(
        audit_history=[make_history_event(time=None), make_history_event(time=NOON)]
    )
    assert values(events.audit_events(spark, data_dir), "event_time") == [NOON, NOW]
    assert values(events.labelled_history(spark, data_dir), "event_time") == [NOON]


def test_stored_scores_are_truncated_to_int_or_null_if_out_of_range(spark, estate):
    scores = [72.9, -3.9, 2147483647.9, 2147483648.0, float("inf"), float("nan"), None]
    data_dir = estate.add(
        audit_history=[make_history_event(anomaly_score_d=score) for score in scores]
    )
    actual = values(events.labelled_history(spark, data_dir), "anomaly_score")
    assert actual == [None, None, None, None, -3, 72, 2147483647]


def test_missing_source_type_column_differs_from_null_value(spark, estate):
    estate.add(audit_history=[make_history_event("null", source_type_s=None)])
    estate.add(
        audit_history=[make_history_event("absent")],
        without=("source_type_s", "statement_s"),
    )
    actual = values(
        events.audit_events(spark, estate.path), "user_name", "source_type", "statement"
    )
    assert actual == [("absent", "History", ""), ("null", "", "SELECT 1")]


def test_missing_columns_in_history_dataframe_are_filled(spark):
    minimal_df = spark.createDataFrame(
        [(1, NOW)], "record_id bigint, time_generated timestamp"
    )
    actual = get_single_row(
        feeds.history_events(minimal_df), "source_type", "event_time", "user_name"
    )
    assert actual == {"source_type": "History", "event_time": NOW, "user_name": ""}


def test_republishing_history_replaces_view(spark, estate):
    for expected in (1, 2):
        events.labelled_history(
            spark, estate.add(audit_history=[make_history_event()]), view="past_events"
        )
        assert spark.table("past_events").count() == expected


def test_directory_without_feeds_raises(spark, estate):
    with pytest.raises(FileNotFoundError, match="db_audit_log"):
        events.structured_events(spark, estate.path)
    with pytest.raises(ValueError, match="none of the audit feeds"):
        events.audit_events(spark, estate.path)


@pytest.mark.parametrize(
    "job", [context.external_alert_feed, context.identity_priority_ranking]
)
def test_missing_optional_table_yields_empty_result_with_same_schema(
    spark, estate, job
):
    result_df = job(spark, estate.path)
    assert result_df.isEmpty()
    assert result_df.dtypes == job(spark, estate.complete()).dtypes


def test_policy_uses_latest_profile_per_user(spark, estate):
    profiles = [
        profile("zoé", "dba", "hr", privileged=True),
        profile("ZOÉ", "reporting", " Risk,,core ,risk", hours=(22, 6)),
        profile("root", "dba", "core, All", privileged=True),
    ]
    entry = {
        "object_name": "Wires",
        "schema_name": "Pay",
        "sensitivity_level": "secret",
    }
    catalog = [
        entry | {"catalog_id": 1},
        entry | {"catalog_id": 2, "object_name": "WIRES"},
    ]
    data_dir = estate.add(access_profiles=profiles, sensitive_catalog=catalog)
    assert values(events.policy_tables(spark, data_dir)) == [
        ("hours", "root", "8-17"),
        ("hours", "zoé", "22-6"),
        ("privileged", "root", "true"),
        ("role", "root", "dba"),
        ("role", "zoé", "reporting"),
        ("scope", "zoé", "core"),
        ("scope", "zoé", "risk"),
        ("sensitive", "pay.wires", "secret"),
    ]


def test_validation_reports_populated_empty_and_missing_feeds(spark, estate):
    earliest_time = utc_time("2025-03-01 23:59:59")
    estate.add(
        audit_history=[
            make_history_event(time=earliest_time),
            make_history_event(time=None),
        ],
        db_audit_log=[],
    )
    (estate.folder / "security_alerts.parquet").mkdir()
    assert values(events.source_validation(spark, estate.path)) == [
        ("audit_history", True, 2, 2, earliest_time, NOW),
        ("db_audit_log", True, 0, 0, None, None),
        ("host_event_log", False, 0, 0, None, None),
        ("identity_activity", False, 0, 0, None, None),
        ("security_alerts", True, 0, 0, None, None),
        ("security_incidents", False, 0, 0, None, None),
    ]


def test_validation_lists_all_schema_mismatches(spark, estate):
    pq.write_table(
        pa.table({"alert_id": ["a"]}), estate.folder / "security_alerts.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="alert_id is string, not bigint.*lacks.*entities"
    ):
        events.source_validation(spark, estate.path)


def test_narrower_types_pass_validation_and_can_be_read(spark, estate):
    string_columns = dict.fromkeys(["alert_name", "alert_severity", "entities"], ["x"])
    narrow_columns = {
        "alert_id": pa.array([1], pa.int16()),
        "time_generated": [NOON.replace(tzinfo=None)],
    }
    pq.write_table(
        pa.table(narrow_columns | string_columns),
        estate.folder / "security_alerts.parquet",
    )
    assert events.source_validation(spark, estate.path).count() == 6
    alerts_df = context.external_alert_feed(spark, estate.path)
    assert values(alerts_df, "alert_id", "alert_time") == [(1, NOON)]
