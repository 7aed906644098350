"""Tests for the command-line interface."""

from __future__ import annotations

import re

import pytest

from tests.results import values
from tests.tables import CUSTOMER_TABLE, NOW, make_event, make_history_event
from trailwatch import cli, models
from trailwatch.functions.times import DAY


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_options_are_parsed_and_omitted_options_use_job_defaults():
    line = "explain_batch tables --as-of 2025-04-01T02:00+02:00 --model trailwatch.models:ask"
    args = cli.build_parser().parse_args(line.split())
    assert (args.as_of, args.model) == (NOW, models.ask)
    assert "policy" not in args


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job tables",
        "first_time_access tables --lookback week",
        "first_time_access tables --policy no-such-file.json",
        "explain_batch tables --model no_such_module:model",
    ],
)
def test_invalid_command_is_rejected(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())


def test_exports_result_with_custom_policy(spark, estate, tmp_path, out, run):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text('{"break_glass_accounts": ["Root"]}')
    data_dir = estate.add(
        db_audit_log=[make_event("root"), make_event("breakglass_admin")]
    )
    run("break_glass_activity", data_dir, "--policy", str(policy_path), "--export", out)
    assert values(spark.read.parquet(out), "user_name") == ["root"]


def test_prints_result_to_stdout(estate, run, capsys):
    data_dir = estate.add(
        audit_history=[
            make_history_event("grace", time=NOW - 3 * DAY, target=CUSTOMER_TABLE)
        ]
    )
    run("first_time_access", data_dir, "--recent", "4d")
    run("investigation_view", data_dir, "--selection", '{"users": ["grace"]}')
    assert capsys.readouterr().out.count("grace") == 2


def test_accepts_json_search_and_sorts_result(estate, run, capsys):
    data_dir = estate.complete(
        db_audit_log=[make_event(f"u{n}", time=NOW - n * DAY) for n in (3, 2, 1)]
    )
    search_json = '{"old": {"until": "2025-03-30"}}'
    run("search_events", data_dir, "--searches", search_json, "--sort", "event_time")
    assert re.findall(r"u\d", capsys.readouterr().out) == ["u2", "u3"]
