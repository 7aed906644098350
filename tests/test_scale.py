"""Tests for query plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.results import assert_matches_sql, plan_of, rows_on_disk, values
from tests.tables import make_event, profile
from trailwatch.operators import alerts, enrichment, panels
from trailwatch.operators.grouping import top_n_per_group
from trailwatch.operators.hunting import Search
from trailwatch.operators.joins import MAX_BROADCAST_SETTING, lookup_join
from trailwatch.plans.inputs import JobInputs
from trailwatch.plans.registry import JOBS
from trailwatch.streaming.alerts import AlertStream

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
JOIN_STRATEGIES = {
    "small files": ({}, "BroadcastHashJoin"),
    "measured small": ({BROADCAST_THRESHOLD_KEY: "1"}, "BroadcastHashJoin"),
    "measured large": (
        {BROADCAST_THRESHOLD_KEY: "1", MAX_BROADCAST_SETTING: "10"},
        "SortMergeJoin",
    ),
    "broadcasts off": ({BROADCAST_THRESHOLD_KEY: "-1"}, "SortMergeJoin"),
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_lookup_join_broadcasts_only_small_tables_and_matches_plain_join(
    spark, configure, strategy, how
):
    settings, expected_operator = JOIN_STRATEGIES[strategy]
    configure(settings)
    log_df = spark.range(200, numPartitions=5).selectExpr(
        "nullif(id % 7, 6) AS key", "id"
    )
    lookup_df = spark.range(8).selectExpr("nullif(id % 5, 4) AS key", "id AS value")
    joined_df = lookup_join(log_df, lookup_df, ["key"], how)
    assert expected_operator in plan_of(joined_df)
    assert values(joined_df) == values(log_df.join(lookup_df, "key", how))


def test_identical_rows_with_skewed_key_are_spread_across_partitions(spark, configure):
    configure({BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.adaptive.enabled": "false"})
    log_df = spark.range(3200, numPartitions=32).selectExpr("id DIV 3200 AS key")
    joined_df = lookup_join(log_df, spark.range(10).toDF("key"), ["key"], "inner")
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        <= 3200 / 4
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_is_exact_for_any_limit(spark, limit):
    df = spark.range(9000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], ["id"], limit)
    assert values(top_df, "id", "rank") == [(n, n // 2 + 1) for n in range(2 * limit)]


@pytest.fixture
def plan(spark, test_data):
    return lambda job_name: plan_of(JOBS[job_name](spark, str(test_data / "sf0.001")))


def test_time_filters_are_pushed_down_and_columns_are_pruned(plan):
    plan_text = plan("query_volume_anomaly")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time_generated.*LessThan\(time_g",
        plan_text,
    )
    expected_schema = (
        "time_generated:timestamp,server_principal_name:string,action_name:string"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in plan_text


def test_time_filter_is_pushed_down_to_every_feed(plan):
    scans = re.findall(r"PushedFilters: .*", plan("new_client_addresses"))
    assert len(scans) == 3 and all("GreaterThanOrEqual" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["alert_row_hits", "alert_cases", "alerts_missed_by_delay"]
)
def test_all_alert_rules_share_one_scan(plan, name):
    assert plan(name).count("db_audit_log.parquet") == 1


@pytest.mark.parametrize("name", ["user_evidence", "evidence_bundles"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_suspicious_events",
        "review_table",
        "search_events",
        "user_activity_ranking",
        "investigation_view",
        "top_stored_anomalies",
        "scored_evidence",
        "risk_summary_run",
    ],
)
def test_ranking_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def count_shuffles_with_column(plan_text: str, column: str) -> int:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return sum(f"{column}#" in columns for columns in exchange_inputs)


@pytest.fixture
def scratch_rows(spark):
    """Return a function that reads rows written to the checkpoint directory during the test."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("work-*"))
    return lambda: [
        row
        for new_dir in set(checkpoint_dir.glob("work-*")) - existing_dirs
        for row in rows_on_disk(new_dir)
    ]


@pytest.mark.parametrize(
    "name", ["failed_login_bursts", "query_volume_spikes", "alert_burst_hits"]
)
def test_action_filter_is_pushed_down_to_single_scan(plan, name):
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan(name))
    assert re.search(r"(EqualTo|In)\(action_name,", pushed_filters)


def test_full_events_are_shuffled_once_when_broadcast_is_disabled(plan, configure):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    assert count_shuffles_with_column(plan("unified_audit"), "statement") == 1


def test_baseline_exceeding_per_profile_limit_is_not_truncated(
    spark, test_data, configure, monkeypatch
):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    monkeypatch.setattr(enrichment, "PAIRS_PER_PROFILE", 1)
    data_dir = test_data / "sf0.01"
    assert_matches_sql(
        JOBS["event_signals"](spark, str(data_dir)), "event_signals", data_dir
    )


def test_dashboards_and_streaming_alerts_shuffle_only_aggregates(
    spark, test_data, configure, out
):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    inputs = JobInputs(spark, str(test_data / "sf0.001"))
    classified_df = enrichment.classify_risk(
        enrichment.add_content_flags(inputs.events)
    )
    dashboard_df = panels.aggregate_panels(
        classified_df, panels.dashboard_panels(), inputs.profiles
    )
    alert_counts_df = AlertStream(spark, out, inputs.profiles).condense(
        alerts.match_alert_event_conditions(inputs.events)
    )
    for plan_text in map(plan_of, (dashboard_df, alert_counts_df)):
        assert count_shuffles_with_column(plan_text, "user_name") > 0
        assert (
            count_shuffles_with_column(plan_text, "statement")
            == count_shuffles_with_column(plan_text, "event_time")
            == 0
        )


def test_long_term_list_does_not_grow_plan_or_scratch_data(spark, estate, scratch_rows):
    def get_plan_with_terms(term_ids: range) -> str:
        terms = [
            dict(term_id=n, role_name="clerk", forbidden_term=f"hr.T{n}x")
            for n in term_ids
        ]
        result_df = JOBS["cross_domain_access"](
            spark, estate.add(forbidden_terms=terms)
        )
        assert values(result_df, "term_id") == [7]
        return plan_of(result_df).partition("\n\n")[0]

    audit_log = [
        make_event(target="hr.T7x"),
        *(make_event(target=f"hr.Open{n}") for n in range(100)),
    ]
    estate.complete(db_audit_log=audit_log, access_profiles=[profile("ada", "clerk")])
    assert get_plan_with_terms(range(10)) == get_plan_with_terms(range(10, 1000))
    JOBS["all_findings"](spark, estate.path)
    assert 1 <= sum("statement" in row for row in scratch_rows()) <= 3


@pytest.mark.parametrize("search", [Search(limit=10), Search(order="score", limit=10)])
def test_search_does_not_materialize_audit_log(spark, test_data, scratch_rows, search):
    data_dir = str(test_data / "sf0.001")
    result_df = JOBS["search_events"](spark, data_dir, searches={"few": search})
    assert "rangepartitioning" not in plan_of(result_df)
    expected_df = search.rank(JOBS["unified_audit"](spark, data_dir))
    assert values(result_df, *result_df.columns[1:]) == values(
        expected_df, *result_df.columns[1:]
    )
    assert not any("statement" in row for row in scratch_rows())
