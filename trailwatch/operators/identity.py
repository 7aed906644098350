"""Correlation of risky database users with identity service activity and external alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    lower,
)

from trailwatch.functions.columns import render_template, text_or_empty
from trailwatch.functions.documents import json_text, parse_json_objects
from trailwatch.functions.matching import has_keyword, has_term
from trailwatch.functions.signals import is_break_glass
from trailwatch.functions.times import DAY, WEEK, is_within_lookback
from trailwatch.operators.grouping import count_and_list_distinct
from trailwatch.operators.joins import lookup_join
from trailwatch.policy import DEFAULT_POLICY, Policy

_MAX_LISTED_VALUES = 10


def filter_risky_events(
    events: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the last day's break-glass activity, customer-table accesses, deletes and grants."""
    return events.filter(is_within_lookback(DAY, as_of)).filter(
        is_break_glass(policy)
        | has_term("object_name", policy.customer_objects)
        | has_keyword("statement", [*policy.delete_keywords, *policy.grant_keywords])
    )


def find_risky_principals(
    events: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate risky events per user: event count, latest time and a capped list of objects."""
    return count_and_list_distinct(
        filter_risky_events(events, as_of, policy),
        ["user_name"],
        "object_name",
        count_as="distinct_objects",
        list_as="objects",
        limit=_MAX_LISTED_VALUES,
        totals={"sql_events": (F.sum, lit(1)), "last_seen": (F.max, "event_time")},
    ).select("user_name", "sql_events", "last_seen", "objects")


def identity_context(
    principals: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Left-join risky principals to their last week of identity activity, by exact user name."""
    context = count_and_list_distinct(
        _last_week_activity(activity, as_of),
        ["user_name"],
        "activity_type",
        count_as="distinct_types",
        list_as="activity_types",
        limit=_MAX_LISTED_VALUES,
        totals={
            "investigation_priority": (F.max, "investigation_priority"),
            "identity_activities": (F.sum, lit(1)),
        },
    ).select(
        "user_name", "investigation_priority", "identity_activities", "activity_types"
    )
    note = coalesce(
        render_template(
            "The identity service gives this user priority {investigation_priority}"
        ),
        lit("The identity service has no priority for this user"),
    )
    return principals.join(context, "user_name", "left").withColumn(
        "context_note", note
    )


def rank_by_investigation_priority(
    activity: DataFrame, as_of: datetime, limit: int = 50
) -> DataFrame:
    """Return the users with the highest investigation priority in the last week."""
    return (
        _last_week_activity(activity, as_of)
        .groupBy("user_name")
        .agg(
            F.max("investigation_priority").alias("investigation_priority"),
            count("*").alias("activities"),
        )
        .orderBy(desc_nulls_last("investigation_priority"), "user_name")
        .limit(limit)
    )


def get_recent_external_alerts(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last week's alerts from other security tools, excluding those with no name."""
    return alerts.filter(
        is_within_lookback(WEEK, as_of, "time_generated") & (col("alert_name") != "")
    ).select(
        "alert_id",
        col("time_generated").alias("alert_time"),
        "alert_name",
        text_or_empty("alert_severity").alias("alert_severity"),
        text_or_empty("entities").alias("entities"),
    )


def correlate_external_alerts(principals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per risky user and alert that references their account, ignoring case."""
    alert_cols = ["alert_time", "alert_name", "alert_severity"]
    account_alerts = (
        alerts.select("*", inline(parse_json_objects("entities", ["type", "name"])))
        .filter(json_text(col("type")) == "account")
        .select(
            lower(json_text(col("name"))).alias("user_key"), "alert_id", *alert_cols
        )
        .filter(col("user_key") != "")
        .distinct()
    )
    users = principals.select(
        lower("user_name").alias("user_key"), "user_name", "sql_events", "last_seen"
    )
    return lookup_join(account_alerts, users, ["user_key"], "inner").select(
        "user_name", "alert_id", "sql_events", "last_seen", *alert_cols
    )


def _last_week_activity(activity: DataFrame, as_of: datetime) -> DataFrame:
    return activity.filter(is_within_lookback(WEEK, as_of, "time_generated")).select(
        text_or_empty("user_principal_name").alias("user_name"),
        text_or_empty("activity_type").alias("activity_type"),
        "investigation_priority",
    )
