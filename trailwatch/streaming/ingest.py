"""Ingest the streaming feeds into a single event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailwatch.operators.grouping import union_all
from trailwatch.sources.event_log import EventLog, add_event_date
from trailwatch.streaming import sinks


def start_ingest(
    feed_dfs: Sequence[DataFrame],
    log: EventLog,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append streams of normalised events to the log. Columns missing from a feed are null."""
    return sinks.start_append_stream(
        log.table, add_event_date(union_all(feed_dfs)), trigger_interval
    )
