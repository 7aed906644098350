"""Jobs that add identity service data and external security alerts. Both tables are optional."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.times import DAY
from trailwatch.operators import identity
from trailwatch.plans.inputs import DEFAULT_AS_OF, DataSource, JobInputs
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import schemas


def identity_context(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the last day's risky database users, enriched with identity service data."""
    inputs = JobInputs.last(spark, data_dir, DAY, as_of)
    principals = identity.find_risky_principals(inputs.structured, as_of, policy)
    activity = inputs.table(schemas.IDENTITY_ACTIVITY).read_or_empty()
    return identity.identity_context(principals, activity, as_of)


def identity_priority_ranking(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 50,
) -> DataFrame:
    """Rank users by the identity service's investigation priority over the last week."""
    activity = (
        JobInputs(spark, data_dir).table(schemas.IDENTITY_ACTIVITY).read_or_empty()
    )
    return identity.rank_by_investigation_priority(activity, as_of, limit)


def external_alert_feed(
    spark: SparkSession, data_dir: DataSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last week's named alerts from external security tools."""
    alerts = JobInputs(spark, data_dir).table(schemas.SECURITY_ALERTS).read_or_empty()
    return identity.get_recent_external_alerts(alerts, as_of)


def external_alert_correlation(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Correlate the last day's risky database users with the external alerts that mention them."""
    events = JobInputs.last(spark, data_dir, DAY, as_of).structured
    principals = identity.find_risky_principals(events, as_of, policy)
    external_alerts = external_alert_feed(spark, data_dir, as_of=as_of)
    return identity.correlate_external_alerts(principals, external_alerts)
