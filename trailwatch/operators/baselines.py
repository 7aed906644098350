"""Detections that compare a user's recent events with that user's historical baseline.

User names, object names and IP addresses are compared exactly, without normalization.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    isnull,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import object_or_statement_has_term
from trailwatch.functions.times import DAY, BaselineSplit, as_utc, steps_since, utc_date
from trailwatch.operators.findings import BEHAVIOUR_LAYER, SUBJECT_COLUMNS, Detector
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.profiles import with_profile
from trailwatch.operators.rules import is_administrator
from trailwatch.policy import DEFAULT_POLICY, Policy

USER_OBJECT_KEY = ("user_name", "object_name")

SENSITIVE_OBJECT_ANOMALY = Detector(
    name="sensitive_object_anomaly",
    layer=BEHAVIOUR_LAYER,
    detection_name="Sensitive object access anomaly",
    risk_category="SensitiveDataAccess",
    base_score=70,
    reason="The user's baseline holds no access to this customer data",
    recommended_action="Ask what has changed in the user's work, and whether peers do the same",
)
ADMIN_UNUSUAL_OBJECTS = Detector(
    name="admin_unusual_objects",
    layer=BEHAVIOUR_LAYER,
    detection_name="Privileged unusual object access",
    risk_category="SensitiveDataAccess",
    base_score=75,
    reason="An administrator touched business data that is not in their baseline",
    recommended_action="Find the maintenance ticket that called for this object",
)


def first_time_access(
    events: DataFrame, split: BaselineSplit, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return recent events on customer tables the user did not access in the baseline period."""
    customer_events = events.filter(has_term("object_name", policy.customer_objects))
    return _filter_not_in_baseline(customer_events, customer_events, split).select(
        "record_id", "event_time", "user_name", "object_name", "statement"
    )


def sensitive_object_anomaly(
    events: DataFrame, split: BaselineSplit, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report ``first_time_access`` as findings, also matching tables named only in SQL."""
    return (
        _filter_not_in_baseline(
            events.filter(object_or_statement_has_term(policy.customer_objects)),
            events.filter(has_term("object_name", policy.customer_objects)),
            split,
        )
        .select(*SUBJECT_COLUMNS)
        .transform(SENSITIVE_OBJECT_ANOMALY.report)
    )


def admin_unusual_objects(
    events: DataFrame,
    profiles: DataFrame,
    split: BaselineSplit,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report administrators' recent events on business-sensitive objects outside their baseline."""
    sensitive_events = events.filter(has_term("object_name", policy.unusual_for_admins))
    return (
        with_profile(
            _filter_not_in_baseline(sensitive_events, sensitive_events, split), profiles
        )
        .filter(is_administrator(policy))
        .select(*SUBJECT_COLUMNS)
        .transform(ADMIN_UNUSUAL_OBJECTS.report)
    )


def new_client_addresses(events: DataFrame, split: BaselineSplit) -> DataFrame:
    """Return the (user, client IP) pairs seen in the recent period but not in the baseline.

    The baseline immediately precedes the recent period, so a pair is new if and only if its
    earliest event across both periods is recent. This needs one aggregation and no join.
    """
    return (
        events.filter(
            (col("client_ip") != "") & (split.is_baseline() | split.is_recent())
        )
        .groupBy("user_name", "client_ip")
        .agg(F.min("event_time").alias("event_time"), count("*").alias("events"))
        .filter(split.is_recent())
        .withColumnRenamed("event_time", "first_seen")
    )


def backtest_first_access(
    events: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    days: int = 30,
    lookback_days: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Count the sensitive accesses that would be flagged as first-time, per day and lookback.

    Instead of replaying each day, this computes the gap since the previous access for each
    (user, object) pair and active day. That gap gives the result for every lookback in one pass.
    """
    end = as_utc(as_of)
    # Days are counted back from as_of, which ends day 0. Each day is the interval (start, end].
    day_offset = (
        steps_since(end, DAY, timestamp_micros(unix_micros("event_time") - 1)) + 1
    )
    backtest_split = BaselineSplit(
        end, recent=0 * DAY, lookback=(days - 1 + max(lookback_days)) * DAY
    )
    previous_access_time = lag("last_seen").over(
        Window.partitionBy(*USER_OBJECT_KEY).orderBy("day")
    )
    daily_activity = (
        events.filter(backtest_split.is_baseline() & (col("object_name") != ""))
        .filter(object_or_statement_has_term(policy.sensitive_objects))
        .groupBy(*USER_OBJECT_KEY, day_offset.alias("day"))
        .agg(count("*").alias("events"), F.max("event_time").alias("last_seen"))
        .withColumn(
            "gap_days", col("day") - steps_since(end, DAY, previous_access_time)
        )
        .filter(col("day") > -days)
    )
    date_spine = events.sparkSession.range(1 - days, 1, numPartitions=1).select(
        col("id").cast("int").alias("day"), lit(0).alias("events")
    )
    is_flagged = isnull("gap_days") | (col("gap_days") > col("lookback_days"))
    return (
        daily_activity.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("lookback_days", explode(lit(sorted(set(lookback_days)))))
        .groupBy(
            date_add(utc_date(lit(end)), "day").alias("as_of_date"), "lookback_days"
        )
        .agg(
            F.sum("events").alias("recent_rows"),
            F.sum(when(is_flagged, col("events")).otherwise(0)).alias("flagged_rows"),
            count_distinct(when(is_flagged, col("user_name"))).alias("flagged_users"),
        )
    )


def merge_access_history(
    history: DataFrame | None, events: DataFrame, delivery_id: int
) -> DataFrame:
    """Merge a delivery into the (user, object) access history. Deliveries may arrive in any order."""
    accesses = events.filter(col("object_name") != "").select(
        *USER_OBJECT_KEY,
        lit(1).cast("long").alias("accesses"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        lit(delivery_id).alias("first_delivery"),
        lit(delivery_id).alias("last_delivery"),
    )
    if history is not None:
        accesses = accesses.unionByName(history)
    return accesses.groupBy(*USER_OBJECT_KEY).agg(
        F.sum("accesses").alias("accesses"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


def _filter_not_in_baseline(
    candidates: DataFrame, reference_events: DataFrame, split: BaselineSplit
) -> DataFrame:
    baseline_keys = (
        reference_events.filter(split.is_baseline()).select(*USER_OBJECT_KEY).distinct()
    )
    return lookup_join(
        candidates.filter(split.is_recent()),
        baseline_keys,
        USER_OBJECT_KEY,
        "left_anti",
    )
