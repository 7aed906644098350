"""Join findings back to events to label each event with a verdict and the detectors that fired."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from trailwatch.functions.columns import first_match, switch
from trailwatch.functions.signals import is_query
from trailwatch.functions.times import DAY, TimeGrid, bucket_start
from trailwatch.operators import bursts, series
from trailwatch.operators.catalogue import detector_layer
from trailwatch.operators.findings import BEHAVIOUR_LAYER, RULE_LAYER
from trailwatch.operators.grouping import explode_matching_tags, union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.sweep import DetectionScan
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

# Record IDs are scoped to their feed, so events are identified by a composite key.
_EVENT_KEY = (
    "record_id",
    "source_type",
    "event_time",
    "user_name",
    "database_name",
    "object_name",
)
# Bucket size and grouping columns (in addition to the user) for each time-bucket detector.
_BUCKET_GROUPINGS = {
    bursts.FAILED_LOGIN_BURSTS: (bursts.BUCKET, ["database_name"]),
    bursts.VIP_FIELD_SPIKES: (bursts.FIELD_BUCKET, ["database_name", "object_name"]),
    bursts.OBJECT_ENUMERATION: (bursts.BUCKET, []),
    series.QUERY_VOLUME_ANOMALY: (series.VOLUME_STEP, []),
}


def build_event_verdicts(
    events: DataFrame,
    profiles: DataFrame,
    forbidden_terms: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return every event with a ``verdict`` and the ``detectors`` and ``top_score`` of its findings.

    An event-level finding applies to the event and its duplicates. A time-bucket finding applies to
    the events counted in that bucket. ``verdict`` is 'normal' if there are no findings, and
    otherwise 'rule', 'behaviour' or 'both', depending on the detectors' layers.

    Verdicts are computed on key columns only. Full event rows are joined once, at the end, and only
    against the flagged keys.
    """
    scan = DetectionScan(events, profiles, forbidden_terms, as_of, policy)
    finding_dfs = scan.event_findings(), _join_bucket_findings(
        events, scan, as_of, policy
    )
    findings = union_all(
        df.select(*_EVENT_KEY, "detector", "anomaly_score") for df in finding_dfs
    )
    layer = detector_layer()
    verdict_cases = [
        (F.max(layer) == RULE_LAYER, "rule"),
        (F.min(layer) == BEHAVIOUR_LAYER, "behaviour"),
    ]
    flagged_events = findings.groupBy(*_EVENT_KEY).agg(
        first_match(verdict_cases, "both").alias("verdict"),
        sort_array(collect_set("detector")).alias("detectors"),
        F.max("anomaly_score").alias("top_score"),
    )
    return lookup_join(events, materialize(flagged_events), _EVENT_KEY).withColumns(
        {
            "verdict": coalesce("verdict", lit("normal")),
            "detectors": coalesce("detectors", array()),
        }
    )


def _join_bucket_findings(
    events: DataFrame, scan: DetectionScan, as_of: datetime, policy: Policy
) -> DataFrame:
    """Return one row per event and bucket finding it contributed to, with that finding's score."""
    last_day_grid = TimeGrid.ending(as_of, series.VOLUME_STEP, DAY)
    activity_predicates = {
        bursts.OBJECT_ENUMERATION.name: col("object_name") != "",
        series.QUERY_VOLUME_ANOMALY.name: is_query(policy) & last_day_grid.covers(),
    }
    scan_candidates = scan.candidates(
        [bursts.FAILED_LOGIN_BURSTS, bursts.VIP_FIELD_SPIKES]
    )
    activity_candidates = explode_matching_tags(events, activity_predicates, "detector")
    candidates = union_all(
        df.select(*_EVENT_KEY, "detector")
        for df in (scan_candidates, activity_candidates)
    )
    findings = materialize(
        scan.bucket_findings().select("detector", _finding_group_key(), "anomaly_score")
    )
    return lookup_join(
        candidates.select("*", _finding_group_key()),
        findings,
        ["detector", "group"],
        "inner",
    )


def _finding_group_key() -> Column:
    """Build the join key that links a bucket finding to its events."""
    keys_by_detector = {
        detector.name: struct(
            bucket_start(bucket_size).alias("start"),
            array("user_name", *columns).alias("names"),
        )
        for detector, (bucket_size, columns) in _BUCKET_GROUPINGS.items()
    }
    return switch("detector", keys_by_detector).alias("group")
