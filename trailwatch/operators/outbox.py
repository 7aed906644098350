"""Route fired alerts to their recipients through an outbox table that a mailer can poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, lower, min_by, trim
from pyspark.sql.types import StructType

from trailwatch.functions.times import utc_date
from trailwatch.operators.alerts import ALERT_COLUMNS, ALERT_KEY
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.partitioned import DayPartitionedLog
from trailwatch.sources.scratch import cached

MESSAGE_KEY = (*ALERT_KEY, "address")
MESSAGE_COLUMNS = (*ALERT_COLUMNS, "address", "route_id", "receiver_name")

_OUTBOX_SCHEMA = """
    rule_name string, severity int, user_name string, window_start timestamp, window_end timestamp,
    hits bigint, address string, route_id bigint, receiver_name string, earlier_hits bigint,
    alert_date date
"""


def route_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one message per alert and address, using the matching route with the lowest id."""
    # A route with a null rule name matches every rule, so each alert is joined on both its own rule
    # name and null. Wrapping the join key in an array makes the comparison null-safe.
    enabled_routes = (
        routes.filter("enabled")
        .select(
            array("rule_name").alias("answers_to"),
            lower(trim("email_address")).alias("address"),
            "route_id",
            "receiver_name",
        )
        .filter(col("address") != "")
    )
    join_key = explode(array(array("rule_name"), array(lit(None))))
    return (
        lookup_join(
            alerts.withColumn("answers_to", join_key),
            enabled_routes,
            ["answers_to"],
            "inner",
        )
        .groupBy(*MESSAGE_KEY, "severity", "window_end")
        .agg(
            F.max("hits").alias("hits"),
            F.min("route_id").alias("route_id"),
            min_by("receiver_name", "route_id").alias("receiver_name"),
        )
        .select(*MESSAGE_COLUMNS)
    )


class Outbox:
    """A table of outgoing messages, partitioned by alert date. Writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DayPartitionedLog(spark, path, "window_start", "alert_date")
        self.table.create(StructType.fromDDL(_OUTBOX_SCHEMA))

    def deliver(
        self, alerts: DataFrame, routes: DataFrame, follow_ups: bool = False
    ) -> None:
        """Append messages not yet in the outbox, reading only the partitions of these alerts.

        With ``follow_ups``, also append a message when an alert's hit count has increased since
        its last message.
        """
        alert_date = utc_date("window_start")
        messages = route_alerts(alerts, routes).withColumn("alert_date", alert_date)
        self.table.resume()
        with cached(messages):
            existing_messages = self.table.read(self.table.partitions_in(messages))
            reported_hits = existing_messages.groupBy(*MESSAGE_KEY).agg(
                F.max("hits").alias("earlier_hits")
            )
            earlier_hits = col("earlier_hits")
            should_send = (
                earlier_hits < col("hits") if follow_ups else earlier_hits == 0
            )
            candidates = messages.join(reported_hits, list(MESSAGE_KEY), "left").fillna(
                0, "earlier_hits"
            )
            self.table.append(candidates.filter(should_send))

    def read(self, follow_ups: bool = False) -> DataFrame:
        """Return all messages. ``follow_ups`` adds ``earlier_hits``, the count last reported."""
        return self.table.read().select(
            *MESSAGE_COLUMNS, *["earlier_hits"] * follow_ups
        )
