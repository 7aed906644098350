"""Evaluate alert rules on a stream, maintaining an alerts table and sending change notifications."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailwatch.operators import alerts
from trailwatch.operators.alerts import (
    ALERT_RULES,
    DEFAULT_SCHEDULE,
    AlertRule,
    Schedule,
)
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.streaming.sinks import RunningAggregate


class AlertStream(RunningAggregate):
    """Incrementally maintains an alerts table that matches a batch replay of all events.

    An alert is inserted in the micro-batch where it first fires and is updated by later rows.
    Events are aggregated before the profile lookup. ``on_change`` receives the new and updated
    alerts of each micro-batch at least once: a replayed micro-batch delivers them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profiles_df: DataFrame | None,
        rules: Sequence[AlertRule] = ALERT_RULES,
        schedule: Schedule = DEFAULT_SCHEDULE,
        policy: Policy = DEFAULT_POLICY,
        on_change: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().__init__(spark, path, alerts.ALERT_KEY, "window_start", on_change)
        self._profiles = profiles_df
        self._rules = rules
        self._schedule = schedule
        self._policy = policy

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        matches_df = alerts.match_alert_event_conditions(
            stream_df, self._rules, self._policy
        )
        required_columns = (
            "rule_name",
            "severity",
            "minimum",
            "user_name",
            "event_time",
            "source_type",
        )
        return super().start(matches_df.select(*required_columns), every)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return alerts.count_matches_by_source(
            batch_df, self._profiles, self._rules, self._schedule, self._policy
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        return alerts.fire_cross_source_alerts(partials_df)
