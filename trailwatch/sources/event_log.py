"""The stored log of normalised events, partitioned by event date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import is_at_or_after, utc_date
from trailwatch.sources.loads import DAY_COLUMN
from trailwatch.sources.partitioned import DayPartitionedLog


class EventLog:
    """A log appended to by either batch loads or a single stream. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DayPartitionedLog(spark, path)

    def append(self, events: DataFrame, load_id: str | None = None) -> None:
        """Append each event to its event date partition, however late it arrives."""
        self.table.append(add_event_date(events), load_id)

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read all events, or only those at or after ``start``."""
        if start is None:
            return self.table.read()
        return self.table.read_from(start).filter(is_at_or_after(start))


def add_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC event date column that logs are partitioned by."""
    return events.withColumn(DAY_COLUMN, utc_date())
