"""Metrics for tuning thresholds, watchlists and labels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
)

from trailwatch.functions.times import SECOND, to_micros, utc_date, utc_week_start
from trailwatch.operators.bursts import QUERY_SPIKE_MINIMUM, query_volume_spikes
from trailwatch.operators.enrichment import enrich
from trailwatch.operators.grouping import union_all
from trailwatch.operators.profiles import with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000
# Sketches with 2 ** 13 entries are exact up to that cardinality, with about 1% error above it.
_SKETCH_BITS = 13


def estimate_role_volume_thresholds(
    events: DataFrame,
    profiles: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    threshold: int = QUERY_SPIKE_MINIMUM,
) -> DataFrame:
    """Return, per role, quantiles of users' five-minute query counts and how many buckets alert."""
    query_count = col("query_count")
    return (
        with_profile(query_volume_spikes(events, policy, minimum=1), profiles)
        .filter(isnotnull("role_name"))
        .groupBy("role_name")
        .agg(
            count("*").alias("buckets"),
            count_if(query_count >= threshold).alias("alerting_buckets"),
            F.max(query_count).alias("max_count"),
            *(
                value.alias(name)
                for name, value in _approx_quantiles(query_count).items()
            ),
        )
    )


def estimate_object_audience(events: DataFrame) -> DataFrame:
    """Estimate distinct users and client IPs per object, weekly and overall (null ``week_start``).

    The overall counts merge the weekly theta sketches, so events are scanned once. A theta sketch
    depends only on the set of values, not on their order or on duplicates.
    """
    sketch_columns = {"approx_users": "user_name", "approx_client_ips": "client_ip"}
    weekly_sketches = (
        events.filter(col("object_name") != "")
        .groupBy("object_name", utc_week_start().alias("week"))
        .agg(
            count("*").alias("accesses"),
            *(
                theta_sketch_agg(nullif(source_column, lit("")), _SKETCH_BITS).alias(
                    name
                )
                for name, source_column in sketch_columns.items()
            ),
        )
    )
    return (
        weekly_sketches.withColumn("week_start", explode(array("week", lit(None))))
        .groupBy("object_name", "week_start")
        .agg(
            F.sum("accesses").alias("accesses"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def measure_feed_delays(
    feeds: Mapping[str, DataFrame], allowed_lateness: timedelta
) -> DataFrame:
    """Return ingestion delay statistics and late row counts per raw feed and day.

    ``early_rows`` counts rows received before their event time, which indicates clock skew.
    """
    delay_micros = unix_micros("received_at") - unix_micros("time_generated")
    delay = col("delay")
    return (
        union_all(feed.withColumn("feed", lit(name)) for name, feed in feeds.items())
        .withColumn("delay", delay_micros / to_micros(SECOND))
        .groupBy("feed", utc_date("time_generated").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(delay < 0).alias("early_rows"),
            count_if(delay > allowed_lateness.total_seconds()).alias("late_rows"),
            F.max(delay).alias("max_seconds"),
            *(
                value.alias(f"{name}_seconds")
                for name, value in _approx_quantiles(delay).items()
            ),
        )
    )


def measure_label_drift(
    labelled_events: DataFrame,
    profiles: DataFrame,
    baseline: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare stored historical detections with those the current rules compute for the same rows."""
    stored_events = labelled_events.withColumnsRenamed(
        {"detection_name": "stored_detection", "anomaly_score": "stored_score"}
    )
    return (
        enrich(stored_events, profiles, baseline, policy)
        .groupBy("stored_detection", col("detection_name").alias("computed_detection"))
        .agg(
            count("*").alias("events"),
            avg("stored_score").alias("mean_stored_score"),
            avg("anomaly_score").alias("mean_computed_score"),
        )
    )


def _approx_quantiles(values: Column) -> dict[str, Column]:
    estimates = percentile_approx(values, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return {name: estimates[i] for i, name in enumerate(_QUANTILES)}
