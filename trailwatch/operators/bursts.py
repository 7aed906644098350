"""Detections that count a user's events in half-open, epoch-aligned time buckets.

Users are grouped by exact name, without normalization. A burst that spans two buckets can stay
below the threshold in both and go undetected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    least,
    lit,
    nullif,
    struct,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import has_action, is_failed_login, is_query
from trailwatch.functions.times import MINUTE, SECOND, bucket_start
from trailwatch.operators.findings import BEHAVIOUR_LAYER, RULE_LAYER, Detector
from trailwatch.operators.grouping import AggregateSpec, count_and_list_distinct
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

BUCKET = 5 * MINUTE
FIELD_BUCKET = 10 * MINUTE
FAILED_LOGIN_MINIMUM = 5
QUERY_SPIKE_MINIMUM = 50
ENUMERATION_MINIMUM = 8

FAILED_LOGIN_BURSTS = Detector(
    name="failed_login_bursts",
    layer=RULE_LAYER,
    detection_name="Failed login burst",
    risk_category="Authentication",
    base_score=60,
    reason="{failed_logins} logins failed in quick succession",
    recommended_action="Trace the client, and lock the account if passwords are being guessed",
)
OBJECT_ENUMERATION = Detector(
    name="object_enumeration",
    layer=BEHAVIOUR_LAYER,
    detection_name="High velocity object enumeration",
    risk_category="BehaviorAnomaly",
    base_score=50,
    reason="The user went through {distinct_objects} different objects in quick succession",
    recommended_action="See whether large reads followed this tour of the database",
)
VIP_FIELD_SPIKES = Detector(
    name="vip_field_spikes",
    layer=BEHAVIOUR_LAYER,
    detection_name="VIP record access spike",
    risk_category="SensitiveDataAccess",
    base_score=60,
    reason="Reads of customers' VIP, salary, credit or risk fields: {hits}",
    recommended_action="Match the reads to customer cases that the user was handling",
)


def failed_login_bursts(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    bucket_size: timedelta = BUCKET,
    minimum: int = FAILED_LOGIN_MINIMUM,
    max_samples: int = 3,
) -> DataFrame:
    """Detect buckets with at least ``minimum`` failed logins for the same user and database."""
    keys = ["event_time", "user_name", "database_name"]
    message_counts = (
        events.filter(is_failed_login(policy))
        .withColumn("event_time", bucket_start(bucket_size))
        .groupBy(*keys, "statement")
        .count()
        .withColumn("message", struct("statement", "count"))
    )
    repeated_statements = transform(
        "messages",
        lambda message: array_repeat(
            message["statement"], least(message["count"], lit(max_samples)).cast("int")
        ),
    )
    samples = F.slice(flatten(repeated_statements), 1, max_samples).alias(
        "sample_statements"
    )
    return (
        count_and_list_distinct(
            message_counts,
            keys,
            "message",
            count_as="different",
            list_as="messages",
            limit=max_samples,
            totals={"failed_logins": (F.sum, "count")},
        )
        .filter(col("failed_logins") >= minimum)
        .select(*keys, "failed_logins", samples)
        .transform(FAILED_LOGIN_BURSTS.report)
    )


def logins_after_failures(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    span: timedelta = 10 * MINUTE,
    minimum: int = FAILED_LOGIN_MINIMUM,
) -> DataFrame:
    """Detect successful logins preceded by at least ``minimum`` failures within ``span``.

    Both bounds are inclusive, because a low-resolution clock can give every event of a fast attack
    the same timestamp. The rolling count is computed at the start of each second, then adjusted
    for changes within that second. This limits each window partition to two spans of per-second
    counts, or the distinct timestamps of one second, for a single user.
    """
    if span % SECOND:
        raise ValueError("the span must be a whole number of seconds")
    failed = is_failed_login(policy)
    succeeded = has_action(policy.login_actions)
    event_time = col("event_time")
    kind = col("kind")
    second_keys = ["user_name", "second"]
    times_by_kind = when(succeeded, create_map(lit("logins"), event_time)).otherwise(
        create_map(lit("failures"), event_time, lit("expiring"), event_time + lit(span))
    )
    timestamp_counts = materialize(
        events.filter(failed | succeeded)
        .select("user_name", explode(times_by_kind).alias("kind", "event_time"))
        .groupBy("user_name", "event_time")
        .agg(
            *(
                count_if(kind == name).alias(name)
                for name in ("logins", "failures", "expiring")
            )
        )
        .withColumn("second", bucket_start(SECOND))
    )

    block_start = bucket_start(span, "second")
    lookback_window = (
        Window.partitionBy("user_name", "block")
        .orderBy(unix_seconds("second"))
        .rangeBetween(-(span // SECOND), -1)
    )
    counts_at_second_start = (
        timestamp_counts.groupBy(*second_keys)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("block", explode(array(block_start, block_start + lit(span))))
        .withColumn("at_start", zeroifnull(F.sum("failures").over(lookback_window)))
        .filter(col("block") == block_start)
        .select(*second_keys, "at_start")
    )
    running_window = Window.partitionBy(*second_keys).orderBy("event_time")
    subsecond_delta = F.sum(col("failures") - col("expiring")).over(
        running_window
    ) + col("expiring")
    return (
        timestamp_counts.join(counts_at_second_start, second_keys)
        .withColumn("failures_before", col("at_start") + subsecond_delta)
        .filter((col("logins") > 0) & (col("failures_before") >= minimum))
        .select("user_name", "event_time", "logins", "failures_before")
    )


def query_volume_spikes(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    bucket_size: timedelta = BUCKET,
    minimum: int = QUERY_SPIKE_MINIMUM,
) -> DataFrame:
    """Detect buckets with at least ``minimum`` queries by one user, and sum the affected rows."""
    affected_rows = (
        col("affected_rows") if "affected_rows" in events.columns else lit(0)
    )
    return (
        events.filter(is_query(policy))
        .groupBy(*_user_bucket_keys(bucket_size))
        .agg(
            count("*").alias("query_count"),
            F.sum(zeroifnull(affected_rows)).alias("total_rows"),
        )
        .filter(col("query_count") >= minimum)
    )


def bucket_object_accesses(
    events: DataFrame, bucket_size: timedelta = BUCKET
) -> DataFrame:
    """Return the bucket start (as ``event_time``), user and object of each object access."""
    accesses = events.filter(col("object_name") != "")
    return accesses.select(
        bucket_start(bucket_size).alias("event_time"), "user_name", "object_name"
    )


def object_enumeration(
    events: DataFrame,
    bucket_size: timedelta = BUCKET,
    minimum: int = ENUMERATION_MINIMUM,
) -> DataFrame:
    """Detect buckets where a user accessed at least ``minimum`` distinct objects; list up to 15."""
    return build_enumeration_findings(
        _aggregate_objects_per_bucket(bucket_object_accesses(events, bucket_size)),
        minimum,
    )


def aggregate_user_activity(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate ``queries`` and distinct objects per user and bucket in one column-pruned scan.

    The result can be passed to ``build_enumeration_findings``.
    """
    activity = events.select(
        bucket_start(BUCKET).alias("event_time"),
        "user_name",
        nullif("object_name", lit("")).alias("object_name"),
        is_query(policy).cast("int").alias("queries"),
    )
    enumerated_objects = when(
        col("distinct_objects") >= ENUMERATION_MINIMUM, col("objects")
    )
    return _aggregate_objects_per_bucket(
        activity, queries=(F.sum, "queries")
    ).withColumn("objects", enumerated_objects)


def build_enumeration_findings(
    buckets: DataFrame, minimum: int = ENUMERATION_MINIMUM
) -> DataFrame:
    """Build a finding for each bucket whose ``distinct_objects`` is at least ``minimum``."""
    object_count = col("distinct_objects")
    return OBJECT_ENUMERATION.report(
        buckets.filter(object_count >= minimum), bonus=object_count
    )


def vip_field_spikes(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    bucket_size: timedelta = FIELD_BUCKET,
    minimum: int = 1,
) -> DataFrame:
    """Report reads of monitored customer fields per user, object and bucket, with one sample."""
    return count_field_reads(
        events.filter(reads_watched_fields(policy)), bucket_size, minimum
    )


def reads_watched_fields(policy: Policy) -> Column:
    """Return whether the event reads a VIP marker or a private field of the customer table."""
    return _reads_fields(policy, [*policy.vip_markers, *policy.private_fields])


def count_field_reads(
    reads: DataFrame, bucket_size: timedelta = FIELD_BUCKET, minimum: int = 1
) -> DataFrame:
    """Build VIP field spike findings from events already filtered by ``reads_watched_fields``."""
    return (
        reads.withColumn("event_time", bucket_start(bucket_size))
        .groupBy("event_time", "user_name", "database_name", "object_name")
        .agg(count("*").alias("hits"), F.min("statement").alias("statement"))
        .filter(col("hits") >= minimum)
        .transform(VIP_FIELD_SPIKES.report, bonus=col("hits"))
    )


def count_vip_lookups(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    bucket_size: timedelta = FIELD_BUCKET,
    minimum: int = 1,
) -> DataFrame:
    """Count VIP customer lookups per user and bucket."""
    lookups = events.filter(_reads_fields(policy, policy.vip_markers))
    return _count_with_minimum(
        lookups, _user_bucket_keys(bucket_size), "vip_accesses", minimum
    )


def detect_concurrent_clients(
    events: DataFrame, bucket_size: timedelta = BUCKET, minimum: int = 2
) -> DataFrame:
    """Detect buckets where a user had multiple clients (IP|application); list up to 10."""
    clients = events.filter(
        (col("client_ip") != "") | (col("application_name") != "")
    ).select(
        *_user_bucket_keys(bucket_size),
        concat_ws("|", "client_ip", "application_name").alias("client"),
    )
    return count_and_list_distinct(
        clients,
        ["user_name", "bucket_start"],
        "client",
        count_as="distinct_clients",
        list_as="client_list",
        limit=10,
    ).filter(col("distinct_clients") >= minimum)


def detect_statement_bursts(events: DataFrame, minimum: int = 20) -> DataFrame:
    """Detect one-minute buckets with at least ``minimum`` events of any kind by one user."""
    return _count_with_minimum(
        events, _user_bucket_keys(MINUTE), "statements_per_min", minimum
    )


def _aggregate_objects_per_bucket(
    accesses: DataFrame, **aggregates: AggregateSpec
) -> DataFrame:
    return count_and_list_distinct(
        accesses,
        ["event_time", "user_name"],
        "object_name",
        count_as="distinct_objects",
        list_as="objects",
        limit=15,
        totals=aggregates,
    )


def _user_bucket_keys(bucket_size: timedelta) -> list[Column]:
    return [col("user_name"), bucket_start(bucket_size).alias("bucket_start")]


def _reads_fields(policy: Policy, fields: Sequence[str]) -> Column:
    return has_term("object_name", policy.customer_objects) & has_term(
        "statement", fields
    )


def _count_with_minimum(
    events: DataFrame, keys: Sequence[Column | str], count_col: str, minimum: int
) -> DataFrame:
    return (
        events.groupBy(*keys)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) >= minimum)
    )
