"""Tests for time series decomposition, using a NumPy reference and known patterns."""

from __future__ import annotations

import numpy as np
import pytest

from tests.results import rows, values
from tests.tables import (
    NOON,
    NOW,
    MICROSECOND,
    utc_time,
    make_event,
    make_history_event,
)
from trailwatch.functions.times import DAY, TimeGrid
from trailwatch.operators.series import decompose_anomalies
from trailwatch.plans import behaviour, detections

WEEKLY_COUNTS = [30, 32, 31, 29, 30, 8, 7]


def decompose(spark, series: list[list[int]], **options) -> list[list[dict]]:
    series_df = spark.createDataFrame(
        list(enumerate(series)), "key int, counts array<bigint>"
    )
    points_df = decompose_anomalies(
        series_df, TimeGrid(NOW, DAY, len(series[0])), **options
    )
    sorted_points = rows(points_df.orderBy("event_time"))
    return [
        [point for point in sorted_points if point["key"] == key]
        for key in range(len(series))
    ]


def reference_decomposition(
    counts: list[int], trend: str
) -> tuple[int, np.ndarray, np.ndarray]:
    y = np.array(counts, float)
    x = np.arange(len(counts))

    def fit_linear_trend(observations):
        return np.polyval(np.polyfit(x, observations, 1), x)

    detrended = y - fit_linear_trend(y)
    period = 0
    if detrended @ detrended >= 1e-9:
        acf = np.round(
            np.correlate(detrended, detrended, "full")[len(detrended) - 1 :]
            / (detrended @ detrended),
            9,
        )
        peaks = [
            lag
            for lag in range(2, len(detrended) // 2 + 1)
            if acf[lag - 1] < acf[lag] >= max(acf[lag + 1], 0.6)
        ]
        period = max(peaks, key=lambda lag: acf[lag], default=0)
    seasonal = np.array(
        [np.median(detrended[i % period :: period]) if period else 0 for i in x]
    )
    baseline = seasonal + (
        fit_linear_trend(y - seasonal) if trend == "line" else np.mean(y - seasonal)
    )
    residuals = y - baseline
    low, high = np.percentile(residuals, [10, 90])
    return (
        period,
        baseline,
        (residuals - np.clip(residuals, low, high)) / max(0.5263 * (high - low), 1),
    )


@pytest.mark.parametrize("trend", ["mean", "line"])
@pytest.mark.parametrize("points", [4, 31, 96])
def test_random_series_match_numpy_reference(spark, trend, points):
    rng = np.random.default_rng(points)
    seasonal_patterns = (
        np.resize(rng.integers(0, 40, rng.integers(1, 15)), points) for _ in range(40)
    )
    series = [
        rng.poisson(pattern + np.arange(points) * rng.random()).tolist()
        for pattern in seasonal_patterns
    ]
    for counts, actual in zip(series, decompose(spark, series, trend=trend)):
        period, baseline, score = reference_decomposition(counts, trend)
        assert {point["period"] for point in actual} == {period}
        assert [point["baseline"] for point in actual] == pytest.approx(
            baseline, abs=1e-6
        )
        assert [point["score"] for point in actual] == pytest.approx(score, abs=1e-6)


def test_flags_only_deviations_from_trend_and_seasonality(spark):
    busy_sunday, dip = WEEKLY_COUNTS * 12, [50] * 84
    busy_sunday[48], dip[10] = 30, 0
    series = [[5] * 84, list(range(84)), WEEKLY_COUNTS * 12, busy_sunday, dip]
    actual = [
        (
            points[0]["period"],
            {i: p["anomaly"] for i, p in enumerate(points) if p["anomaly"]},
        )
        for points in decompose(spark, series, trend="line")
    ]
    assert actual == [(0, {}), (0, {}), (7, {}), (7, {48: 1}), (0, {10: -1})]


def test_single_spike_has_finite_score(spark):
    (points,) = decompose(spark, [[60 * (i == 80) for i in range(96)]], trend="line")
    assert [round(point["score"], 2) for point in points if point["anomaly"]] == [54.21]


@pytest.mark.parametrize("counts", [[3], [3, 9], [3, 6, 9]])
def test_baseline_equals_counts_for_very_short_series(spark, counts):
    (points,) = decompose(spark, [counts], trend="line")
    assert [(point["baseline"], point["anomaly"]) for point in points] == [
        (n, 0) for n in counts
    ]


def test_explicit_period_overrides_auto_detection(spark):
    (points,) = decompose(spark, [WEEKLY_COUNTS * 4], period=0)
    assert {point["baseline"] for point in points} == {round(sum(WEEKLY_COUNTS) / 7, 6)}


def test_time_grid_ends_with_current_bucket():
    assert TimeGrid.ending(NOW, DAY, 2 * DAY).start == NOW - 2 * DAY
    assert TimeGrid.ending(NOW + MICROSECOND, DAY, 2 * DAY).start == NOW - DAY


def test_missing_days_are_zero_filled_and_grid_is_half_open(spark, estate):
    times = [NOW - 30 * DAY - MICROSECOND, NOW - 30 * DAY, NOW - MICROSECOND, NOW]
    data_dir = estate.add(
        audit_history=[make_history_event(time=time) for time in times]
    )
    daily_counts = values(
        behaviour.daily_volume_baseline(spark, data_dir), "event_date", "queries"
    )
    assert [queries for _, queries in daily_counts] == [1, *[0] * 28, 1]


def test_daily_baseline_is_empty_without_queries(spark, estate):
    data_dir = estate.add(
        audit_history=[make_history_event(action_s="batch completed")]
    )
    assert behaviour.daily_volume_baseline(spark, data_dir).isEmpty()


def test_volume_anomaly_requires_more_than_twenty_queries(spark, estate):
    audit_log = [make_event("twenty")] * 20 + [
        make_event("more", time=utc_time("12:14:59"))
    ] * 21
    anomalies_df = detections.query_volume_anomaly(
        spark, estate.add(db_audit_log=audit_log)
    )
    assert values(anomalies_df, "user_name", "event_time", "queries") == [
        ("more", NOON, 21)
    ]
