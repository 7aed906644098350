"""Tune the noisy after-hours and volume detections with per-role thresholds and exemptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from trailwatch.operators import bursts, rules, sweep
from trailwatch.operators.grouping import union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.profiles import has_role, with_profile

Thresholds = Mapping[str, int] | DataFrame

_SUBJECT_COLUMNS = ("detector", "record_id", "event_time", "user_name")


def learn_thresholds(
    activity: DataFrame, profiles: DataFrame, percentile: int = 99
) -> DataFrame:
    """Compute each role's threshold: the exact percentile of five-minute query counts, plus one.

    ``activity`` comes from ``bursts.aggregate_user_activity``. The percentile is computed from a
    histogram to avoid sorting all of a role's buckets in a single task.
    """
    role_window = Window.partitionBy("role_name")
    scaled_cumulative_count = 100 * F.sum("count").over(role_window.orderBy("queries"))
    return (
        with_profile(activity.filter(col("queries") > 0), profiles)
        .filter(isnotnull("role_name"))
        .groupBy("role_name", "queries")
        .count()
        .withColumn(
            "is_enough",
            scaled_cumulative_count >= percentile * F.sum("count").over(role_window),
        )
        .filter("is_enough")
        .groupBy("role_name")
        .agg((F.min("queries") + 1).alias("threshold"))
    )


def override_thresholds(
    learned_thresholds: DataFrame, overrides: Thresholds
) -> DataFrame:
    """Merge per-role overrides into the learned thresholds, with overrides taking precedence.

    A DataFrame of overrides needs ``role_name`` and either ``threshold`` or ``p99``, as in the
    output of ``estimate_role_volume_thresholds``.
    """
    if not isinstance(overrides, DataFrame):
        overrides = learned_thresholds.sparkSession.createDataFrame(
            list(overrides.items()), learned_thresholds.schema
        )
    threshold = col("threshold") if "threshold" in overrides.columns else col("p99") + 1
    role_overrides = overrides.groupBy("role_name").agg(
        F.min(threshold).cast("long").alias("threshold")
    )
    return role_overrides.unionByName(
        learned_thresholds.join(role_overrides, "role_name", "left_anti")
    )


def build_tuned_findings(
    events: DataFrame,
    activity: DataFrame,
    profiles: DataFrame,
    thresholds: DataFrame,
    as_of: datetime,
    exempt_roles: Sequence[str] = (),
    exempt_accounts: Sequence[str] = (),
) -> DataFrame:
    """Return findings for off-duty events, enumerations, volume anomalies and volume spikes.

    Spikes use the role's threshold, falling back to the fixed default if the role has none. Exempt
    rows are flagged with ``is_exempt`` rather than dropped.
    """
    spike_candidates = activity.filter(col("queries") > 0).withColumn(
        "detector", lit("volume_spike")
    )
    activity_findings = sweep.build_activity_findings(activity, as_of)
    off_duty_candidates = events.withColumn(
        "detector", lit(rules.OUTSIDE_WORKING_HOURS.name)
    )
    candidates = union_all(
        [
            off_duty_candidates.select(*_SUBJECT_COLUMNS),
            activity_findings.select("detector", "event_time", "user_name"),
            spike_candidates.select("detector", "event_time", "user_name", "queries"),
        ]
    )
    enriched_candidates = with_profile(candidates, profiles).filter(
        isnull("record_id") | rules.is_off_duty()
    )
    threshold = coalesce("threshold", lit(bursts.QUERY_SPIKE_MINIMUM))
    is_exempt_account = col("user_key").isin([name.lower() for name in exempt_accounts])
    return (
        lookup_join(enriched_candidates, thresholds, ["role_name"])
        .filter(isnull("queries") | (col("queries") >= threshold))
        .select(
            *_SUBJECT_COLUMNS,
            "role_name",
            "queries",
            when(isnotnull("queries"), threshold).alias("threshold"),
            (has_role(exempt_roles) | is_exempt_account)
            .eqNullSafe(True)
            .alias("is_exempt"),
        )
    )
