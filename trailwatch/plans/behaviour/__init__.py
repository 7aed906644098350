"""Jobs that build behavioural baselines and evaluate the rules and thresholds against them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import (
    DAY,
    HOUR,
    WEEK,
    as_utc,
    is_at_or_after,
    is_within_lookback,
)
from trailwatch.operators import baselines, learning, peers, series, tuning
from trailwatch.operators.enrichment import add_content_flags
from trailwatch.plans.inputs import (
    DEFAULT_AS_OF,
    REPORTING_PERIOD,
    DataSource,
    JobInputs,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import resolve_output_folder
from trailwatch.sources.store import VersionedTable


def user_volume_periods(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = 90 * DAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect seasonality, such as a weekly cycle, in each user's daily query count."""
    history = JobInputs.last(spark, data_dir, span, as_of).labelled
    return series.detect_user_volume_periods(history, as_of, policy, span)


def user_daily_baseline(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = 90 * DAY,
    policy: Policy = DEFAULT_POLICY,
    threshold: float = series.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each user's baseline daily query count and flag anomalous days."""
    history = JobInputs.last(spark, data_dir, span, as_of).labelled
    daily_baseline = series.compute_daily_baseline(
        history, ["user_name"], as_of, span, policy, threshold
    )
    return daily_baseline.drop("period")


def daily_volume_baseline(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = REPORTING_PERIOD,
    policy: Policy = DEFAULT_POLICY,
    threshold: float = series.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute the baseline daily query count across all databases and flag anomalous days."""
    history = JobInputs.last(spark, data_dir, span, as_of).labelled
    return series.compute_daily_baseline(history, [], as_of, span, policy, threshold)


def peer_comparison(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each user's activity over the last week with that of peers in the same role."""
    inputs = JobInputs.last(spark, data_dir, WEEK, as_of)
    recent_events = add_content_flags(
        inputs.events.filter(is_within_lookback(WEEK, as_of)), policy
    )
    return peers.compare_with_peers(recent_events, inputs.profiles)


def learned_peer_groups(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    groups: int = 8,
    max_passes: int = peers.MAX_ITERATIONS,
    min_gain: float = peers.MIN_IMPROVEMENT,
) -> DataFrame:
    """Cluster users by the schemas they access, to identify outliers within each role.

    Clustering stops after ``max_passes`` iterations, or when an iteration's relative improvement
    is below ``min_gain``.
    """
    inputs = JobInputs(spark, data_dir)
    return peers.cluster_peer_groups(
        inputs.structured,
        inputs.profiles,
        groups=groups,
        max_passes=max_passes,
        min_gain=min_gain,
    )


def learned_anomaly_score(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    scored: timedelta = 2 * WEEK,
    train: bool = True,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train an anomaly model on earlier analyst-labelled events and score the latest events.

    The weights are saved to ``out``. If ``train`` is false, the saved weights are reused.
    """
    split_time = as_utc(as_of) - scored
    # Features use the whole hour around an event, so a scoring-only run must read that hour too.
    inputs = JobInputs(spark, data_dir, None if train else split_time - HOUR)
    features = learning.build_event_features(inputs.labelled, inputs.profiles, policy)
    weights_table = VersionedTable(
        spark, resolve_output_folder(spark, out, "anomaly_model")
    )
    if train:
        weights_table.replace(
            learning.train_weights(features.filter(~is_at_or_after(split_time)))
        )
    return learning.score_with_weights(
        features.filter(is_at_or_after(split_time)), weights_table.read()
    )


def stored_label_drift(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure agreement between the history's stored labels and the current rules."""
    inputs = JobInputs(spark, data_dir)
    baseline = inputs.baseline(as_of, policy)
    return tuning.measure_label_drift(
        inputs.labelled, inputs.profiles, baseline, policy
    )


def first_access_backtest(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest first-access detection over 30 days to measure the benefit of a longer baseline."""
    return baselines.backtest_first_access(
        JobInputs(spark, data_dir).events, as_of, policy
    )


def role_volume_thresholds(
    spark: SparkSession, data_dir: DataSource, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each role's typical five-minute query volume, for tuning the volume alert."""
    inputs = JobInputs(spark, data_dir)
    return tuning.estimate_role_volume_thresholds(
        inputs.structured, inputs.profiles, policy
    )


def approx_object_audience(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate the distinct users and addresses that access each object, by week and overall."""
    return tuning.estimate_object_audience(JobInputs(spark, data_dir).events)
