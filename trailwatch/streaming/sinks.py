"""Streaming sinks that write plain Parquet with exactly-once semantics across restarts.

Each query checkpoints to ``_progress`` under its output path. If ``every`` is set, the query uses a
processing-time trigger and runs until stopped. Otherwise it processes all available input and
terminates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailwatch.functions.times import to_interval_string, utc_date
from trailwatch.sources.partitioned import DayPartitionedLog, PartitionOverwriteTable


def start_append_stream(
    log: DayPartitionedLog, stream_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Write the stream to the log through Spark's Parquet sink, without a shuffle."""
    if log.last_load(""):
        raise ValueError(f"the log in {log.path} is written by batch loads")
    log.create(stream_df.schema)
    return _build_stream_writer(stream_df, log.path, every).start(
        log.path, "parquet", partitionBy=log.column
    )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with a batch name that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"batch-{batch_id:012d}")

    return (
        _build_stream_writer(stream_df, path, every).foreachBatch(process_batch).start()
    )


def _build_stream_writer(
    stream_df: DataFrame, path: str, every: timedelta | None
) -> DataStreamWriter:
    trigger = (
        {"processingTime": to_interval_string(every)}
        if every
        else {"availableNow": True}
    )
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{path}/_progress"
    )


class RunningAggregate(ABC):
    """Maintains an exact streaming aggregate, regardless of how late rows arrive.

    A watermark would drop late rows, and without one Spark's state would grow unbounded. Instead,
    each micro-batch appends partial aggregates to ``partials``, by day and batch. The affected days
    are then re-aggregated and overwrite their partitions in ``results``. No other partitions are
    read or written.

    ``keys`` uniquely identify a result row, and ``time`` is the key column that determines its day
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str,
        on_change: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self._path = path
        self._keys = list(keys)
        self._time = time
        self._on_change = on_change
        self._partials = DayPartitionedLog(spark, f"{path}/partials", time, "day")
        self.results = PartitionOverwriteTable(spark, f"{path}/results", "day")

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into at most one result per key.

        Must be monotonic: additional rows may update a result but never retract it.
        """

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the streaming query."""
        self.results.create(self._dated(self.finish(self.condense(stream_df))).schema)
        return start_foreach_batch(stream_df, self._absorb, self._path, every)

    def read(self) -> DataFrame:
        """Read the current results, valid until a micro-batch overwrites one of their partitions."""
        return self.results.read().drop("day")

    def _absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._partials.append(self._dated(self.condense(batch_df)), batch_name)
        if affected_days := self._partials.days_of(batch_name):
            self.results.replace(
                self._dated(self.finish(self._partials.read(affected_days))), batch_name
            )
            if self._on_change:
                affected_keys_df = (
                    self._partials.read_load(batch_name).select(*self._keys).distinct()
                )
                self._on_change(
                    self.results.read(affected_days).join(
                        affected_keys_df, self._keys, "left_semi"
                    )
                )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_date(self._time))
