"""Tests that the published SQL function matches the unified table and always reads current data."""

from __future__ import annotations

import csv
import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.awkward import EdgeCaseDataGenerator
from tests.results import assert_matches_sql, plan_of, sum_scan_metric, values
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    MICROSECOND,
    InputTables,
    make_event,
    make_history_event,
    profile,
)
from trailwatch.functions.times import DAY, WEEK
from trailwatch.operators.live_view import LiveView
from trailwatch.plans import events, storage
from trailwatch.plans.inputs import DataFolder
from trailwatch.policy import Policy

LIVE_VIEW_CALL = "unified_audit_at(TIMESTAMP '2025-04-01 00:00:00Z')"
EDGE_CASE_POLICY = Policy(
    break_glass_accounts=("ZOÉ", "o'brien\\${x}"),
    front_line_roles=(),
    sensitive_objects=("hr.", "core", "it's", "chr.x"),
    delete_keywords=("grant",),
    high_risk_keywords=("ALTER role", "failed"),
    schema_actions=(),
    closing_hour=24,
    new_object_weight=-3,
)


def test_view_matches_unified_table_and_prunes_partitions(spark, test_data):
    data_dir = test_data / "sf0.01"
    view_df = events.publish_unified_view(spark, str(data_dir))
    assert_matches_sql(view_df.drop("event_date"), "unified_audit", data_dir)
    assert "NestedLoop" not in plan_of(view_df)
    one_day_df = spark.sql(
        f"SELECT anomaly_score FROM {LIVE_VIEW_CALL} WHERE event_date = '2025-03-10'"
    )
    assert sum_scan_metric(one_day_df, "numPartitions") == 3 * (1 + 7)


@pytest.mark.parametrize(
    "options", [{}, {"policy": EDGE_CASE_POLICY, "as_of": NOW + 6 * DAY + MICROSECOND}]
)
def test_view_matches_batch_job_on_edge_case_rows(spark, estate, options):
    data_dir = estate.add(**EdgeCaseDataGenerator(3).tables())
    view_df = events.publish_unified_view(spark, data_dir, **options).drop("event_date")
    unified_df = events.unified_audit(spark, data_dir, **options)
    assert view_df.dtypes == unified_df.dtypes
    assert values(view_df) == values(unified_df)


def test_another_session_sees_new_loads_feeds_and_profiles(
    spark, estate, tmp_path, out
):
    data_dir = estate.add(
        db_audit_log=[make_event(target=CUSTOMER_TABLE)],
        access_profiles=[profile("ada")],
    )
    events.publish_unified_view(spark, data_dir, out=out)
    other_session = spark.newSession()

    def get_explanations(view_call: str = LIVE_VIEW_CALL) -> list[str]:
        return values(
            other_session.sql(f"SELECT * FROM {view_call}"), "behavior_explanation"
        )

    assert get_explanations() == ["sensitive object; first-time access; "]
    late_data_dir = InputTables(tmp_path / "late").add(
        audit_history=[make_history_event(time=NOON - DAY, target=CUSTOMER_TABLE)]
    )
    storage.feed_load(spark, late_data_dir, out=out)
    assert get_explanations() == ["sensitive object; "] * 2
    estate.add(access_profiles=[profile("Ada", privileged=True)])
    assert get_explanations() == ["privileged user; sensitive object; "] * 2
    past_explanations = get_explanations(
        "unified_audit_at(as_of => TIMESTAMP '2020-01-01')"
    )
    assert (
        past_explanations
        == ["privileged user; sensitive object; first-time access; "] * 2
    )


def test_republishing_replaces_view_definition(spark, estate, out):
    data_dir = estate.complete(
        db_audit_log=[make_event(target=CUSTOMER_TABLE, time=NOW - WEEK)]
    )
    other_session_view = LiveView(spark.newSession(), out, "weighted")
    with pytest.raises(FileNotFoundError):
        other_session_view.attach()
    for data, weight in [(data_dir, 1), (DataFolder(data_dir, feed_store=out), 2)]:
        policy = Policy(sensitive_weight=weight, after_hours_weight=0)
        view_df = events.publish_unified_view(
            spark, data, out=out, view="weighted", policy=policy
        )
        other_session_view.attach()
        assert values(view_df, "anomaly_score") == [weight]
        assert values(other_session_view.read(NOW), "anomaly_score") == [weight]
        LiveView(spark, out, "weighted").attach()


def test_sql_script_runs_in_separate_application_without_trailwatch(
    spark, estate, tmp_path, out
):
    data_dir = estate.complete(db_audit_log=[make_event(statement="DROP TABLE t")])
    events.publish_unified_view(spark, data_dir, out=out)
    (script,) = Path(out, "views", "unified_audit_at").glob("*.sql")
    program = f"""
from pyspark.sql import SparkSession
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = builder.config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sql(open({str(script)!r}, encoding="utf-8").read())
print(spark.sql("SELECT detection_name FROM {LIVE_VIEW_CALL}").first()[0])
"""
    command = [sys.executable, "-c", program]
    stdout = subprocess.check_output(command, cwd=tmp_path, text=True, timeout=300)
    assert stdout.splitlines()[-1] == "High-risk statement"


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_reads_access_profiles_from_json_or_csv(spark, estate, file_format):
    profile_row = profile("ada", allowed='core, "risk"', privileged=True)
    with (estate.folder / f"access_profiles.{file_format}").open(
        "w", newline=""
    ) as file:
        if file_format == "json":
            file.write(json.dumps(profile_row) + "\n\n")
        else:
            csv.writer(file).writerows([profile_row, profile_row.values()])
    view_df = events.publish_unified_view(
        spark, estate.add(db_audit_log=[make_event(target=CUSTOMER_TABLE)])
    )
    assert values(view_df, "is_privileged_user", "is_outside_expected_role") == [
        (True, True)
    ]
