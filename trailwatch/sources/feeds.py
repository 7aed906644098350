"""Normalisation of the structured feed and the history to the common event schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from trailwatch.functions.times import is_at_or_after
from trailwatch.sources.schemas import (
    AUDIT_HISTORY,
    DB_AUDIT_LOG,
    EVENT_COLUMNS,
    TableSchema,
)

# The source_type values of the two live feeds.
STRUCTURED_SOURCE = "AzureSQL"
HOST_SOURCE = "SqlServerVM"

# The event time of a history row, falling back to its ingestion time.
HISTORY_TIME_EXPR = "coalesce(event_time_t, time_generated)"

_OUTCOME_SCHEMA = TableSchema(
    "outcomes",
    {"succeeded": "boolean", "affected_rows": "bigint"},
    optional=("succeeded", "affected_rows"),
)


def structured_events(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map each structured feed row to an event, including ``succeeded`` and ``affected_rows``.

    ``keep`` lists additional columns to pass through.
    """
    return DB_AUDIT_LOG.complete(log).selectExpr(
        "record_id",
        f"'{STRUCTURED_SOURCE}' AS source_type",
        "time_generated AS event_time",
        *_coalesce_string_exprs(
            server_name="server_name",
            database_name="database_name",
            user_name="server_principal_name",
            client_ip="client_ip",
            application_name="application_name",
            action_name="action_name",
            object_name="object_name",
            schema_name="schema_name",
            statement="statement",
            raw_record="statement",
        ),
        "succeeded",
        "affected_rows",
        *keep,
    )


def history_since_predicate(start: datetime) -> Column:
    """Return ``HISTORY_TIME_EXPR >= start`` in a form that supports predicate pushdown."""
    event_time_is_null = isnull("event_time_t")
    return is_at_or_after(start, "event_time_t") | (
        event_time_is_null & is_at_or_after(start, "time_generated")
    )


def history_events(history: DataFrame) -> DataFrame:
    """Map each history row to an event, dropping the stored labels."""
    return AUDIT_HISTORY.complete(history).selectExpr(
        *_history_event_exprs(HISTORY_TIME_EXPR),
        *_coalesce_string_exprs(raw_record="statement_s"),
    )


def labelled_history(history: DataFrame) -> DataFrame:
    """Return history rows that have an event time, with normalised column names and stored labels."""
    return (
        AUDIT_HISTORY.complete(history)
        .filter("event_time_t IS NOT NULL")
        .selectExpr(
            *_history_event_exprs("event_time_t"),
            *_coalesce_string_exprs(
                risk_category="risk_category_s", detection_name="detection_name_s"
            ),
            "is_privileged_user_b AS is_privileged_user",
            "is_sensitive_object_b AS is_sensitive_object",
            "is_after_hours_b AS is_after_hours",
            "try_cast(anomaly_score_d AS int) AS anomaly_score",
            *_coalesce_string_exprs(behavior_explanation="behavior_explanation_s"),
        )
    )


def union_events(*feeds: DataFrame | None) -> DataFrame:
    """Union the events of all feeds that are not ``None``, keeping duplicates.

    ``succeeded`` and ``affected_rows`` are null where a feed does not record them.
    """
    available_feeds = [
        _OUTCOME_SCHEMA.complete(feed) for feed in feeds if feed is not None
    ]
    if not available_feeds:
        raise ValueError("none of the audit feeds is present")
    columns = (*EVENT_COLUMNS, *_OUTCOME_SCHEMA.columns)
    return reduce(
        DataFrame.unionByName, (feed.selectExpr(*columns) for feed in available_feeds)
    )


def _coalesce_string_exprs(**source_columns: str) -> list[str]:
    return [
        f"coalesce({source}, '') AS {alias}" for alias, source in source_columns.items()
    ]


def _history_event_exprs(event_time_expr: str) -> list[str]:
    return [
        "record_id",
        *_coalesce_string_exprs(source_type="source_type_s"),
        f"{event_time_expr} AS event_time",
        *_coalesce_string_exprs(
            server_name="server_name_s",
            database_name="database_name_s",
            user_name="user_name_s",
            client_ip="client_ip_s",
            application_name="application_name_s",
            action_name="action_s",
            object_name="object_name_s",
            schema_name="schema_name_s",
            statement="statement_s",
        ),
    ]
