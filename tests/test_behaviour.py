"""Check that trained models and approximate aggregates meet their stated accuracy."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.results import (
    assert_same_rows,
    get_single_row,
    rows,
    run_named_query,
    values,
)
from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    SECOND,
    MICROSECOND,
    InputTables,
    make_event,
    make_history_event,
    profile,
)
from trailwatch.functions.times import DAY, HOUR
from trailwatch.plans import behaviour, events
from trailwatch.sources.store import VersionedTable

SPLIT_TIME = NOW - 14 * DAY


def generate_labelled_history(held_out_label="Permission escalation", **overrides):
    """Generate history where, before the train/test split, all and only grants are anomalies."""
    history = []
    for i in range(240):
        time = SPLIT_TIME + (i - 200) * HOUR
        is_grant = i % 4 == 0
        label = (
            ("Permission escalation" if time < SPLIT_TIME else held_out_label)
            if is_grant
            else "None"
        )
        statement = "GRANT x TO y" if is_grant else "SELECT 1"
        history.append(
            make_history_event(
                "ada", statement, time, detection_name_s=label, record_id=i, **overrides
            )
        )
    return history


def test_anomaly_score_meets_min_auc_on_held_out_events(spark, test_data):
    scored_pdf = pd.DataFrame(
        rows(behaviour.learned_anomaly_score(spark, str(test_data / "sf0.1")))
    )
    history = run_named_query("labelled_history", test_data / "sf0.1")
    assert sorted(scored_pdf.record_id) == sorted(
        {row["record_id"] for row in history if row["event_time"] >= SPLIT_TIME}
    )
    assert scored_pdf.probability.between(0, 1).all()
    anomaly_scores = scored_pdf.probability[scored_pdf.is_anomaly.eq(True)].values
    normal_scores = scored_pdf.probability[scored_pdf.is_anomaly.eq(False)].values
    assert min(len(anomaly_scores), len(normal_scores)) >= 200
    assert (
        np.sign(anomaly_scores[:, None] - normal_scores[None, :]).mean() + 1
    ) / 2 >= 0.8


def test_signal_weights_are_non_negative_with_short_history(spark, test_data, out):
    behaviour.learned_anomaly_score(spark, str(test_data / "sf0.01"), out=out)
    weights = values(
        VersionedTable(spark, out).read().where("signal <> 'intercept'"), "weight"
    )
    assert min(weights) >= 0 and max(weights) > 0


def test_anomaly_score_has_no_label_leakage(spark, estate, tmp_path):
    baseline_dir = estate.complete(audit_history=generate_labelled_history())
    leaky_columns = {
        "risk_category_s": "BreakGlass",
        "anomaly_score_d": 99,
        "behavior_explanation_s": "x",
    }
    relabelled_dir = InputTables(tmp_path / "other").complete(
        audit_history=generate_labelled_history("", **leaky_columns) * 2
    )
    baseline_df, relabelled_df = (
        behaviour.learned_anomaly_score(spark, data_dir)
        for data_dir in (baseline_dir, relabelled_dir)
    )
    assert_same_rows(
        rows(baseline_df.drop("is_anomaly")), rows(relabelled_df.drop("is_anomaly"))
    )
    assert all(
        (row["probability"] > 0.5) == row["is_anomaly"] for row in rows(baseline_df)
    )
    assert set(values(relabelled_df, "is_anomaly")) == {None, False}


def test_saved_model_scores_new_events_without_retraining(spark, estate, tmp_path, out):
    behaviour.learned_anomaly_score(
        spark, estate.complete(audit_history=generate_labelled_history()), out=out
    )
    new_data_dir = InputTables(tmp_path / "later").complete(
        audit_history=[make_history_event("bob", "GRANT a TO b")]
    )
    scored_df = behaviour.learned_anomaly_score(
        spark, new_data_dir, out=out, train=False
    )
    assert get_single_row(scored_df)["probability"] > 0.9
    assert get_single_row(behaviour.learned_anomaly_score(spark, new_data_dir))[
        "probability"
    ] == pytest.approx(0.5)


def test_peer_groups_have_lower_inertia_than_grouping_by_largest_share(
    spark, test_data
):
    data_dir = test_data / "sf0.01"
    users_pdf = pd.DataFrame(rows(behaviour.learned_peer_groups(spark, str(data_dir))))
    shares_pdf = users_pdf.filter(like="share_")

    def compute_squared_distances(groups):
        return ((shares_pdf - shares_pdf.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    squared_distances = compute_squared_distances(users_pdf.peer_group)
    assert users_pdf.peer_group.between(0, 7).all()
    assert (
        squared_distances.sum()
        < compute_squared_distances(shares_pdf.idxmax(axis=1)).sum()
    )
    assert users_pdf.distance.tolist() == pytest.approx(
        np.sqrt(squared_distances).tolist(), abs=1e-9
    )

    counts_by_user = defaultdict(Counter)
    for row in run_named_query("structured_events", data_dir):
        if row["user_name"] and row["schema_name"]:
            share_col = f"share_{row['schema_name'].lower()}"
            counts_by_user[row["user_name"].lower()][
                share_col if share_col in shares_pdf else "share_other"
            ] += 1
    expected = [
        {"user_name": user, "events": counts.total()}
        | {name: counts[name] / counts.total() for name in shares_pdf}
        for user, counts in counts_by_user.items()
        if counts.total() >= 20
    ]
    assert_same_rows(
        users_pdf[["user_name", "events", *shares_pdf]].to_dict("records"), expected
    )


def test_users_with_equal_shares_get_same_peer_group(spark, estate):
    audit_log = [
        make_event("a", target="CORE.t"),
        make_event("A", target="mart.t"),
    ] * 10
    audit_log += [make_event("b", target="core.t"), make_event("b", target="x.t")] * 30
    audit_log += [make_event("c", target="hr.t")] * 20 + [
        make_event("few", target="hr.t")
    ] * 19
    data_dir = estate.add(
        db_audit_log=audit_log, access_profiles=[profile("C", "hr_officer")]
    )
    peer_groups_df = behaviour.learned_peer_groups(spark, data_dir)
    a, b, c = values(peer_groups_df, "user_name", "role_name", "peer_group", "distance")
    assert a[1:] == b[1:] and c[1] == "hr_officer" and c[2] != a[2]


def test_audience_estimates_are_exact_for_small_audiences(spark, test_data):
    audience_df = behaviour.approx_object_audience(spark, str(test_data / "sf0.01"))
    renamed_df = audience_df.toDF(
        *(name.removeprefix("approx_") for name in audience_df.columns)
    )
    assert_same_rows(
        rows(renamed_df), run_named_query("exact_object_audience", test_data / "sf0.01")
    )


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, estate
):
    def get_estimates():
        audience_df = behaviour.approx_object_audience(spark, estate.path)
        return values(audience_df, "week_start", "approx_users", "approx_client_ips")

    audit_log = [
        make_event(f"u{i}", time=NOON - (i % 2) * DAY, target="t", client_ip=None)
        for i in range(60_000)
    ]
    estate.add(db_audit_log=audit_log)
    initial_estimates = get_estimates()
    assert [user_count for _, user_count, _ in initial_estimates] == pytest.approx(
        [60_000, 30_000, 30_000], rel=0.05
    )
    assert [ip_count for _, _, ip_count in initial_estimates] == [0, 0, 0]
    estate.add(db_audit_log=random.Random(5).sample(audit_log, 25_000))
    assert get_estimates() == initial_estimates


def test_role_quantiles_are_within_rank_error(spark, test_data):
    counts_pdf = pd.DataFrame(
        run_named_query("role_bucket_counts", test_data / "sf0.1")
    )
    for role in rows(behaviour.role_volume_thresholds(spark, str(test_data / "sf0.1"))):
        role_counts = counts_pdf.queries[counts_pdf.role_name == role["role_name"]]
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert role[name] in role_counts.values
            assert (
                (role_counts < role[name]).mean() - 0.001
                <= quantile
                <= (role_counts <= role[name]).mean() + 0.001
            )


def test_feed_delays_are_measured_in_seconds(spark, estate):
    audit_log = [make_event(received_at=NOON + 4 * i * SECOND) for i in range(-1, 99)]
    delay_stats = get_single_row(
        events.feed_delays(spark, estate.complete(db_audit_log=audit_log))
    )
    assert list(delay_stats.values())[2:] == [100, 1, 23, 392, 192, 372, 388]


def test_inactive_users_count_as_peers_and_single_user_role_has_no_peers(spark, estate):
    data_dir = estate.add(
        db_audit_log=[
            make_event("a"),
            make_event("A"),
            make_event("b"),
            make_event("c"),
            make_event("stranger"),
        ],
        access_profiles=[
            *map(profile, ["a", "b", "c", "idle"]),
            profile("solo", "dba"),
        ],
    )
    comparison_df = behaviour.peer_comparison(spark, data_dir).where(
        "metric = 'events'"
    )
    assert values(
        comparison_df, "user_name", "user_value", "peers", "peer_mean", "share_below"
    ) == [
        ("a", 2, 3, 2 / 3, 1.0),
        ("b", 1, 3, 1.0, 1 / 3),
        ("c", 1, 3, 1.0, 1 / 3),
        ("idle", 0, 3, 4 / 3, 0.0),
        ("solo", 0, 0, None, None),
    ]


def test_backtest_lookback_start_is_inclusive(spark, estate):
    prior_access_times = {
        "known": NOW - 7 * DAY,
        "lapsed": NOW - 7 * DAY - MICROSECOND,
        "old": NOW - 90 * DAY - MICROSECOND,
    }
    audit_log = [
        make_event(u, time=t, target=CUSTOMER_TABLE)
        for u in prior_access_times
        for t in (prior_access_times[u], NOON, NOW)
    ]
    backtest_df = behaviour.first_access_backtest(
        spark, estate.add(db_audit_log=audit_log)
    )
    assert backtest_df.count() == 90
    last_day_df = backtest_df.where("as_of_date = '2025-04-01'").drop("as_of_date")
    assert values(last_day_df) == [(7, 6, 4, 2), (30, 6, 2, 1), (90, 6, 2, 1)]
