"""Score streaming events against precomputed profiles and a baseline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailwatch.functions.signals import is_anomaly
from trailwatch.operators.enrichment import make_enricher
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.event_log import EventLog, add_event_date
from trailwatch.sources.store import BatchId, VersionedTable
from trailwatch.streaming import sinks

DETECTION_COLUMNS = (
    "record_id",
    "event_time",
    "user_name",
    "database_name",
    "object_name",
    "risk_category",
    "detection_name",
    "anomaly_score",
    "behavior_explanation",
)


class ScoringStream:
    """Writes events that trigger a detection. Scoring is stateless, so late data is not an issue."""

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._policy = policy
        self._profiles = VersionedTable(spark, f"{path}/profiles")
        self._baseline = VersionedTable(spark, f"{path}/baseline")
        self._detections = EventLog(spark, f"{path}/detections")

    def prepare(
        self, profiles_df: DataFrame, baseline_df: DataFrame, snapshot_id: str
    ) -> None:
        """Save the profiles and baseline used for scoring. Each snapshot is written only once."""
        self._profiles.replace(profiles_df, batch=BatchId(snapshot_id))
        self._baseline.replace(baseline_df, batch=BatchId(snapshot_id))

    def start(
        self, events_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Score the stream against the most recently prepared snapshot."""
        enrich = make_enricher(
            self._profiles.read(), self._baseline.read(), self._policy
        )
        log = self._detections.table

        def detect_anomalies(df: DataFrame) -> DataFrame:
            return add_event_date(
                enrich(df).filter(is_anomaly()).select(*DETECTION_COLUMNS)
            )

        # Use foreachBatch: the lookups can only sample for skewed user keys within a micro-batch.
        def write_batch(batch_df: DataFrame, batch_name: str) -> None:
            log.append(detect_anomalies(batch_df), batch_name)

        log.create(detect_anomalies(events_df).schema)
        return sinks.start_foreach_batch(events_df, write_batch, log.path, every)

    def read(self) -> DataFrame:
        """Read the detections written so far."""
        return self._detections.read().select(*DETECTION_COLUMNS)
