"""Detect object enumeration (a user accessing many distinct objects) in an event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from trailwatch.operators.bursts import (
    ENUMERATION_MINIMUM,
    OBJECT_ENUMERATION,
    bucket_object_accesses,
)
from trailwatch.streaming.sinks import RunningAggregate

_FINDING_KEY = ("event_time", "user_name")


class EnumerationStream(RunningAggregate):
    """Maintains one finding per user and 5-minute window with ``minimum`` or more distinct objects."""

    def __init__(
        self, spark: SparkSession, path: str, minimum: int = ENUMERATION_MINIMUM
    ) -> None:
        super().__init__(spark, path, _FINDING_KEY, "event_time")
        self._minimum = minimum

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return super().start(bucket_object_accesses(stream_df), every)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def finish(self, partials_df: DataFrame) -> DataFrame:
        object_count = col("distinct_objects")
        return (
            partials_df.groupBy(*_FINDING_KEY)
            .agg(count_distinct("object_name").alias("distinct_objects"))
            .filter(object_count >= self._minimum)
            .withColumn("anomaly_score", OBJECT_ENUMERATION.score(object_count))
        )
