"""Incrementally update the user-object access baseline as new feed files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from trailwatch.functions.times import epoch_micros
from trailwatch.operators.baselines import USER_OBJECT_KEY, merge_access_history
from trailwatch.sources.partitioned import PartitionOverwriteTable
from trailwatch.streaming import sinks

# The bucket count is part of the storage layout and must not change for an existing table.
_NUM_BUCKETS = 32
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


class AccessBaseline:
    """Upserts events from new files into the baseline table, one delivery at a time.

    The table is hash-partitioned into buckets by user and object, and a merge reads and rewrites
    only the affected buckets. Each merge's load ID records the ``received_at`` high-water mark
    within its micro-batch. A restart resumes from that mark, even if the cutoffs have changed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionOverwriteTable(spark, path, "bucket")

    def start(
        self, events_df: DataFrame, cutoffs: Sequence[datetime]
    ) -> StreamingQuery:
        """Process all available events, split into deliveries at the ``received_at`` cutoffs."""
        self._open(events_df)
        upper_bounds = [*sorted(map(epoch_micros, cutoffs)), _LATEST]
        projected_df = events_df.select(*USER_OBJECT_KEY, "event_time", "received_at")
        return sinks.start_foreach_batch(
            projected_df, partial(self._absorb, upper_bounds), self.table.path
        )

    def merge(self, events_df: DataFrame, delivery: int, load_id: str) -> None:
        """Upsert one delivery unless ``load_id`` is committed. Past deliveries are not reread."""
        self._open(events_df)
        if not self.table.has(load_id):
            buckets = self.table.partitions_in(
                _add_bucket_column(events_df.filter("object_name <> ''"))
            )
            existing_df = self.table.read(buckets).drop("bucket")
            self.table.replace(
                _add_bucket_column(
                    merge_access_history(existing_df, events_df, delivery)
                ),
                load_id,
            )

    def read(self) -> DataFrame:
        """Read the baseline, with one row per user and object."""
        return self.table.read().drop("bucket")

    def _open(self, events_df: DataFrame) -> None:
        self.table.create(
            _add_bucket_column(merge_access_history(None, events_df, 0)).schema
        )
        self.table.resume()

    def _absorb(
        self, upper_bounds: list[int], events_df: DataFrame, batch_name: str
    ) -> None:
        prefix = f"{batch_name}-until-"
        last_load_id = self.table.last_load(prefix)
        start = _EARLIEST + (
            int(last_load_id.removeprefix(prefix)) if last_load_id else 0
        )
        received_micros = unix_micros("received_at")
        for delivery, end in enumerate(upper_bounds, start=1):
            if end > start:
                delivery_df = events_df.filter(
                    (received_micros >= start) & (received_micros < end)
                )
                self.merge(delivery_df, delivery, f"{prefix}{end - _EARLIEST:020d}")
                start = end


def _add_bucket_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", pmod(xxhash64(*USER_OBJECT_KEY), lit(_NUM_BUCKETS)).cast("int")
    )
