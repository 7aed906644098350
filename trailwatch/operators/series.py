"""Seasonality, trend and anomaly detection for time series of query counts.

Events are first aggregated per key and time slot, so even a heavily skewed key becomes one short
array. Each array is then split into seasonal, trend and residual components (classical additive
decomposition), and the residuals are scored against Tukey-style percentile fences.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from trailwatch.functions import vectors
from trailwatch.functions.columns import render_template
from trailwatch.functions.signals import is_query
from trailwatch.functions.times import DAY, MINUTE, TimeGrid, utc_date
from trailwatch.functions.vectors import bind_once
from trailwatch.operators.findings import BEHAVIOUR_LAYER, Detector
from trailwatch.policy import DEFAULT_POLICY, Policy

ANOMALY_THRESHOLD = 1.5
VOLUME_STEP = 15 * MINUTE

_MAX_PERIOD = 400
_MIN_AUTOCORRELATION = 0.6
_MIN_VARIATION = 1e-9
_FENCE_QUANTILES = (0.1, 0.9)
# Scales the distance between the fences to the interquartile range of a normal distribution.
_FENCE_TO_IQR_SCALE = 0.5263
_TREND_FUNCTIONS = {"mean": vectors.mean_line, "line": vectors.least_squares_line}

QUERY_VOLUME_ANOMALY = Detector(
    name="query_volume_anomaly",
    layer=BEHAVIOUR_LAYER,
    detection_name="Query volume anomaly",
    risk_category="BehaviorAnomaly",
    base_score=50,
    reason="The user ran far more queries than their own trend and rhythm predict",
    recommended_action="Read the statements of this period, and look for a bulk export",
)


def build_count_series(
    events: DataFrame,
    group_by: Sequence[str],
    grid: TimeGrid,
    count_column: str | None = None,
) -> DataFrame:
    """Build a zero-filled ``counts`` array, one element per slot, for each key with events on the grid.

    For pre-aggregated input, ``count_column`` names the column to sum instead of counting rows.
    """
    count = (F.sum(count_column) if count_column else F.count("*")).alias("count")
    slot_counts = (
        events.filter(grid.covers())
        .groupBy(*group_by, grid.slot().alias("slot"))
        .agg(count)
    )
    if group_by:
        # Series are small but CPU-intensive, so their partitions must not be coalesced by size.
        slot_counts = slot_counts.repartition(
            events.sparkSession.sparkContext.defaultParallelism, *group_by
        )
    counts = bind_once(
        map_from_entries(collect_list(struct("slot", "count"))),
        lambda count_by_slot: transform(
            vectors.index_range(grid.points),
            lambda slot: coalesce(count_by_slot[slot], lit(0)),
        ),
    )
    return (
        slot_counts.groupBy(*group_by)
        .agg(F.sum("count").alias("total"), counts.alias("counts"))
        .filter(col("total") > 0)
    )


def detect_period(series: DataFrame, num_points: int) -> DataFrame:
    """Add ``period``, the lag of the detrended series' highest autocorrelation peak, or 0 if none.

    ``strength`` is the autocorrelation at that lag. Only local peaks of at least 0.6 qualify.
    """
    peak = bind_once(
        _detrend(num_points),
        lambda values: _strongest_autocorrelation_peak(values, num_points),
    )
    return series.withColumn("peak", peak).select(
        *series.columns,
        zeroifnull(-col("peak.minus_lag")).alias("period"),
        col("peak.strength").alias("strength"),
    )


def decompose_anomalies(
    series: DataFrame,
    grid: TimeGrid,
    threshold: float = ANOMALY_THRESHOLD,
    period: int | None = None,
    trend: Literal["mean", "line"] = "mean",
) -> DataFrame:
    """Decompose each series and score its residuals, returning one row per key and slot.

    The output includes ``event_time``, ``count``, ``baseline``, ``score`` and ``anomaly``.
    ``period`` is detected per key unless given; 0 disables seasonality. ``anomaly`` is 1 if the
    score is above ``threshold``, -1 if it is below ``-threshold``, and 0 otherwise.
    """
    num_points = grid.points
    if period is None:
        series = detect_period(series, num_points).drop("strength")
    else:
        series = series.withColumn("period", lit(min(period, num_points)))
    key_columns = [name for name in series.columns if name not in ("counts", "total")]
    counts = col("counts")
    fit_trend = _TREND_FUNCTIONS[trend]

    baselines = bind_once(
        _seasonal_component(num_points),
        lambda seasonal: vectors.add(
            seasonal, fit_trend(vectors.subtract(counts, seasonal), num_points)
        ),
    )
    residuals = vectors.subtract(counts, col("baselines"))
    exploded_points = posexplode(arrays_zip("counts", "baselines")).alias(
        "slot", "point"
    )
    slots = (
        series.withColumn("baselines", baselines)
        .withColumn(
            "fences", array(*(vectors.quantile(residuals, q) for q in _FENCE_QUANTILES))
        )
        .select(*key_columns, "fences", exploded_points)
    )

    lower_fence = col("fences")[0]
    upper_fence = col("fences")[1]
    residual = col("point.counts") - col("point.baselines")
    excess = residual - greatest(lower_fence, least(residual, upper_fence))
    # Clamp the spread to at least one event so that scores stay finite for mostly idle users.
    spread = greatest((upper_fence - lower_fence) * _FENCE_TO_IQR_SCALE, lit(1.0))
    score = col("score")
    return slots.select(
        *key_columns,
        grid.slot_start("slot").alias("event_time"),
        col("point.counts").alias("count"),
        F.round("point.baselines", 6).alias("baseline"),
        F.round(excess / spread, 6).alias("score"),
    ).withColumn(
        "anomaly", (score > threshold).cast("int") - (score < -threshold).cast("int")
    )


def detect_user_volume_periods(
    events: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    lookback: timedelta = 90 * DAY,
) -> DataFrame:
    """Detect the seasonal period, in days, of each user's daily query count."""
    grid = TimeGrid.ending(as_of, DAY, lookback)
    series = build_count_series(events.filter(is_query(policy)), ["user_name"], grid)
    return detect_period(series, grid.points).select(
        "user_name", col("total").alias("total_queries"), "period", "strength"
    )


def compute_daily_baseline(
    events: DataFrame,
    group_by: Sequence[str],
    as_of: datetime,
    lookback: timedelta,
    policy: Policy = DEFAULT_POLICY,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compare daily query counts with their baseline, per key or globally if ``group_by`` is empty."""
    grid = TimeGrid.ending(as_of, DAY, lookback)
    series = build_count_series(events.filter(is_query(policy)), group_by, grid)
    return decompose_anomalies(series, grid, threshold).select(
        *group_by,
        utc_date().alias("event_date"),
        col("count").alias("queries"),
        "period",
        "baseline",
        "score",
        "anomaly",
    )


def query_volume_anomaly(
    events: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    step: timedelta = VOLUME_STEP,
    lookback: timedelta = DAY,
    count_threshold: int = 20,
    threshold: float = ANOMALY_THRESHOLD,
    counted_in: str | None = None,
) -> DataFrame:
    """Return slots where a user's query count exceeds ``count_threshold`` and is far above baseline.

    If ``counted_in`` is set, the input rows are pre-aggregated buckets and that column holds their
    query counts.
    """
    grid = TimeGrid.ending(as_of, step, lookback)
    queries = events if counted_in else events.filter(is_query(policy))
    series = build_count_series(queries, ["user_name"], grid, counted_in)
    high_volume_series = series.filter(array_max("counts") > count_threshold)
    summary = render_template(
        "{count} queries where {usual} were expected", usual=F.round("baseline", 1)
    )
    return (
        decompose_anomalies(high_volume_series, grid, threshold, trend="line")
        .filter((col("count") > count_threshold) & (col("anomaly") == 1))
        .select(
            "event_time",
            "user_name",
            col("count").alias("queries"),
            "baseline",
            "score",
            summary.alias("statement"),
        )
        .transform(QUERY_VOLUME_ANOMALY.report, bonus=10 * col("score"))
    )


def _detrend(num_points: int) -> Column:
    return vectors.subtract(
        col("counts"), vectors.least_squares_line(col("counts"), num_points)
    )


def _strongest_autocorrelation_peak(values: Column, num_points: int) -> Column:
    """Return the strongest peak as a ``(strength, minus_lag)`` struct, or null if there is none.

    The lag is negated so that ``array_max`` breaks ties in favour of the shortest lag.
    """
    max_lag = min(num_points // 2, _MAX_PERIOD)
    if max_lag < 2:
        return lit(None).cast("struct<strength: double, minus_lag: int>")

    def compute_autocorrelations(sum_of_squares: Column) -> Column:
        autocorrelations = transform(
            vectors.index_range(max_lag + 2),
            lambda lag: F.round(
                vectors.lagged_product(values, num_points, lag) / sum_of_squares, 9
            ),
        )
        return when(sum_of_squares >= _MIN_VARIATION, autocorrelations)

    def find_strongest_peak(autocorrelations: Column) -> Column:
        def get_peak_at_lag(lag: Column) -> Column:
            strength = autocorrelations[lag]
            is_peak = (
                (strength >= _MIN_AUTOCORRELATION)
                & (strength > autocorrelations[lag - 1])
                & (strength >= autocorrelations[lag + 1])
            )
            return when(
                is_peak, struct(strength.alias("strength"), (-lag).alias("minus_lag"))
            )

        return array_max(transform(sequence(lit(2), lit(max_lag)), get_peak_at_lag))

    return bind_once(
        bind_once(
            vectors.lagged_product(values, num_points, 0), compute_autocorrelations
        ),
        find_strongest_peak,
    )


def _seasonal_component(num_points: int) -> Column:
    """Return, for each slot, the median of the detrended values at the same phase of the period."""
    period = col("period")

    def compute_phase_medians(values: Column) -> Column:
        return transform(
            vectors.index_range(period),
            lambda phase: vectors.quantile(
                F.filter(values, lambda _, i: i % period == phase), 0.5
            ),
        )

    seasonal = bind_once(
        bind_once(_detrend(num_points), compute_phase_medians),
        lambda phase_medians: transform(
            vectors.index_range(num_points), lambda i: phase_medians[i % period]
        ),
    )
    return when(period > 0, seasonal).otherwise(array_repeat(lit(0.0), num_points))
