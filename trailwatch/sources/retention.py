"""Enforce retention by purging expired rows from stored logs.

Expired rows become invisible to all jobs at once. Their files are deleted if this run wrote them.
trailwatch never deletes data written by an earlier run. It reports those directories in a warning
and in ``ExpiringLog.leftovers`` so that the storage owner can remove them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, when

from trailwatch.functions.times import DAY, as_utc, is_at_or_after, utc_date
from trailwatch.operators.grouping import union_all
from trailwatch.sources.loads import DAY_COLUMN
from trailwatch.sources.partitioned import DayPartitionedLog
from trailwatch.sources.scratch import materialize
from trailwatch.sources.uploads import HistoryLog

logger = logging.getLogger(__name__)

DEFAULT_RETENTION = 90 * DAY
_MAX_FOLDERS_IN_WARNING = 20


@dataclass(frozen=True)
class ExpiringLog:
    """A day-partitioned log subject to retention, with a SQL expression for each row's source.

    ``rejects`` holds the quarantined uploads of a history log, which expire by time of receipt.
    """

    table: DayPartitionedLog
    source_type: str = "''"
    rejects: DayPartitionedLog | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ExpiringLog:
        """Open the history log, event log or stored feed at ``path``. Raise for anything else."""
        history = HistoryLog(spark, path)
        if history.records.exists():
            return cls(history.records, "coalesce(source_type_s, '')", history.rejects)
        columns = DayPartitionedLog(spark, path).schema().names
        time_columns = [
            name for name in ("event_time", "time_generated") if name in columns
        ]
        if DAY_COLUMN not in columns or not time_columns:
            raise ValueError(f"the table in {path} is not a log")
        source_type = "source_type" if "source_type" in columns else "''"
        return cls(DayPartitionedLog(spark, path, time_columns[0]), source_type)

    def purge(
        self, as_of: datetime, retention: timedelta = DEFAULT_RETENTION
    ) -> DataFrame:
        """Remove the rows older than ``as_of - retention``, and return a summary.

        The summary has ``rows_kept``, ``rows_removed`` and ``oldest_kept`` per ``source_type`` and
        ``event_date``. An interrupted purge is completed by the next one.
        """
        cutoff = as_utc(as_of) - retention
        row_time = expr(self.table.row_time)
        is_retained = is_at_or_after(cutoff, row_time)
        self.table.resume()
        summary_df = materialize(
            self.table.read()
            .groupBy(
                expr(self.source_type).alias("source_type"),
                utc_date(row_time).alias("event_date"),
            )
            .agg(
                count_if(is_retained).alias("rows_kept"),
                count_if(~is_retained).alias("rows_removed"),
                F.min(when(is_retained, row_time)).alias("oldest_kept"),
            )
        )
        for table in self._tables():
            table.expire(cutoff)
        if any(table.holds_other_runs() for table in self._tables()):
            self._warn_of_leftovers()
        return summary_df

    def leftovers(self) -> DataFrame:
        """List each expired or orphaned ``folder`` still on disk, with its ``rows_on_disk``.

        These directories contain no live rows, so the storage owner can safely delete them.
        """
        return union_all(table.leftovers() for table in self._tables())

    def _tables(self) -> list[DayPartitionedLog]:
        return [
            table for table in (self.table, self.rejects) if table and table.exists()
        ]

    def _warn_of_leftovers(self) -> None:
        if (
            leftover_rows := self.leftovers()
            .orderBy("folder")
            .take(_MAX_FOLDERS_IN_WARNING)
        ):
            logger.warning(
                "Expired rows of %s are still on disk. This run did not write them, so they are "
                "left for you to delete. The first of their folders are: %s",
                self.table.path,
                ", ".join(row.folder for row in leftover_rows),
            )
