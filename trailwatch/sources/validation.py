"""Check that the feeds exist, match their declared schemas, and contain data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from trailwatch.functions.columns import text_or_empty
from trailwatch.functions.signals import newest_first
from trailwatch.functions.times import utc_date, is_within_lookback
from trailwatch.operators.grouping import union_all
from trailwatch.sources.feeds import HISTORY_TIME_EXPR
from trailwatch.sources.host_log import DATABASE_ENGINE_PATTERN
from trailwatch.sources.readers import InputTable
from trailwatch.sources.schemas import (
    AUDIT_HISTORY,
    DB_AUDIT_LOG,
    HOST_EVENT_LOG,
    TableSchema,
)


class SchemaMismatch(ValueError):
    """Raised when a feed's files do not have the declared columns or types."""


def compute_source_coverage(feeds: Sequence[InputTable]) -> DataFrame:
    """Return each feed's row count, distinct day count and time range, flagging missing feeds.

    Raises ``SchemaMismatch``, listing every problem, if a feed does not match its schema.
    """
    validate_schemas(feeds)
    return union_all(map(_compute_feed_coverage, feeds))


def validate_schemas(feeds: Sequence[InputTable]) -> None:
    """Raise ``SchemaMismatch`` if any existing feed does not match its schema."""
    if errors := [error for feed in feeds for error in feed.schema_problems()]:
        raise SchemaMismatch("; ".join(errors))


def get_event_time_column(feed: TableSchema) -> Column:
    """Return the event time expression for a raw feed."""
    return expr(HISTORY_TIME_EXPR if feed is AUDIT_HISTORY else "time_generated")


def get_recent_records(
    audit_log_df: DataFrame,
    host_log_df: DataFrame,
    as_of: datetime,
    lookback: timedelta,
) -> DataFrame:
    """Return recent raw rows from the audit log and database engine rows from the host log.

    Rows are sorted newest first. Columns specific to one feed are null for the other.
    """

    def select_recent(df: DataFrame, feed: TableSchema, *columns: Column) -> DataFrame:
        return df.filter(is_within_lookback(lookback, as_of, "time_generated")).select(
            lit(feed.name).alias("feed"),
            "record_id",
            col("time_generated").alias("event_time"),
            *columns,
        )

    def text_column(name: str) -> Column:
        return text_or_empty(name).alias(name)

    audit_columns = (
        "database_name",
        "database_principal_name",
        "action_name",
        "object_name",
        "statement",
    )
    host_columns = (
        text_column("computer"),
        col("event_code"),
        text_column("rendered_description"),
    )
    engine_events_df = host_log_df.filter(col("source").rlike(DATABASE_ENGINE_PATTERN))
    recent_dfs = [
        select_recent(audit_log_df, DB_AUDIT_LOG, *map(text_column, audit_columns)),
        select_recent(engine_events_df, HOST_EVENT_LOG, *host_columns),
    ]
    return union_all(recent_dfs).orderBy(*newest_first(), "feed")


def _compute_feed_coverage(feed: InputTable) -> DataFrame:
    event_time = get_event_time_column(feed.schema)
    return feed.read_or_empty().agg(
        lit(feed.schema.name).alias("feed"),
        lit(feed.exists).alias("is_present"),
        count("*").alias("row_count"),
        count_distinct(utc_date(event_time)).alias("distinct_days"),
        F.min(event_time).alias("first_seen"),
        F.max(event_time).alias("last_seen"),
    )
