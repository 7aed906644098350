"""Event lists and rankings for dashboards and workbooks.

``labelled_events`` is the labelled history or the unified table. Every sort has a tie-breaker, so
results are deterministic across refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from trailwatch.functions.columns import first_match
from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import (
    is_anomaly,
    newest_first,
    reads_customer_data,
    statement_has_keyword,
    worst_first,
)
from trailwatch.operators.enrichment import (
    CHANGE_CATEGORIES,
    classify_risk,
    add_content_flags,
    priority_category_rules,
)
from trailwatch.operators.findings import SUBJECT_COLUMNS
from trailwatch.operators.profiles import user_class, with_profile
from trailwatch.operators.rules import Rule, match_rules
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

_HIGH_RISK_RULE = Rule(
    lambda policy: first_match(priority_category_rules(policy)).isin(*CHANGE_CATEGORIES)
    | (
        statement_has_keyword(policy.delete_keywords)
        & has_term("object_name", policy.financial_objects)
    )
)


def build_high_risk_log(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all permission changes, schema changes and deletes on financial tables."""
    return match_rules(events, {"high_risk": _HIGH_RISK_RULE}, policy=policy).select(
        "record_id",
        "event_time",
        "source_type",
        "user_name",
        "database_name",
        "object_name",
        "action_name",
        "statement",
    )


def review_table(
    events: DataFrame,
    profiles: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 500,
) -> DataFrame:
    """Return the latest events with a ``verdict``, flagging and classifying only those rows."""
    # Materialize so the flags are not pushed below the limit, turning the top-k into a full sort.
    latest_events = materialize(
        events.drop("raw_record").orderBy(*newest_first()).limit(limit)
    )
    is_routine = (col("risk_category") == "Normal") & ~col("is_after_hours")
    return (
        with_profile(
            classify_risk(add_content_flags(latest_events, policy), policy), profiles
        )
        .select(
            "record_id",
            "event_time",
            "user_name",
            "is_privileged_user",
            "client_ip",
            "source_type",
            "database_name",
            "object_name",
            "action_name",
            "risk_category",
            when(is_routine, "Normal").otherwise("Review").alias("verdict"),
            "statement",
        )
        .orderBy(*newest_first())
        .limit(limit)
    )


def get_filter_options(history: DataFrame) -> DataFrame:
    """Return the history's distinct users, detections and databases for the workbook filters."""
    detection = col("detection_name")
    return (
        history.withColumnRenamed("detection_name_s", "detection_name")
        .select(
            col("user_name_s").alias("user"),
            when(is_anomaly(), detection).alias("detection"),
            col("database_name_s").alias("database"),
        )
        .unpivot([], None, "filter_name", "option_value")
        .filter(col("option_value") != "")
        .distinct()
    )


def user_activity_ranking(
    events: DataFrame, profiles: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top named users by event count, with distinct object count and user class."""
    by_user = events.filter(col("user_name") != "").groupBy("user_name")
    totals = by_user.agg(
        count("*").alias("events"),
        count_distinct("object_name").alias("distinct_objects"),
    )
    return (
        with_profile(totals, profiles)
        .select(*totals.columns, user_class().alias("user_class"))
        .orderBy(desc("events"), "user_name")
        .limit(limit)
    )


def build_sensitive_access_log(
    events: DataFrame, policy: Policy = DEFAULT_POLICY, limit: int = 100
) -> DataFrame:
    """Return the latest events that reference customer objects, private fields or VIP markers."""
    terms = [*policy.customer_objects, *policy.private_fields, *policy.vip_markers]
    sensitive_events = events.filter(reads_customer_data(policy, terms))
    return (
        sensitive_events.select(*SUBJECT_COLUMNS).orderBy(*newest_first()).limit(limit)
    )


def get_top_anomalies(labelled_events: DataFrame, limit: int = 25) -> DataFrame:
    """Return the highest-scoring anomalies with their explanations."""
    return (
        labelled_events.filter(is_anomaly())
        .select(
            "record_id",
            "source_type",
            "event_time",
            "user_name",
            "object_name",
            "detection_name",
            "risk_category",
            "anomaly_score",
            "behavior_explanation",
        )
        .orderBy(*worst_first())
        .limit(limit)
    )


@dataclass(frozen=True, kw_only=True)
class Selection:
    """The workbook's filters. Values are compared exactly; an omitted filter matches all rows."""

    users: Sequence[str] | None = None
    sources: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    databases: Sequence[str] | None = None
    detections: Sequence[str] | None = None
    only_anomalies: bool = False

    def test(self) -> Column:
        """Combine all filters into a single predicate with AND."""
        values_by_column = {
            "user_name": self.users,
            "source_type": self.sources,
            "risk_category": self.categories,
            "database_name": self.databases,
            "detection_name": self.detections,
        }
        condition = is_anomaly() if self.only_anomalies else lit(True)
        for name, values in values_by_column.items():
            if values is not None:
                condition &= col(name).isin(list(values))
        return condition


def investigation_view(
    labelled_events: DataFrame, selection: Selection, limit: int = 500
) -> DataFrame:
    """Return the highest-scoring events that match ``selection``."""
    return (
        labelled_events.filter(selection.test())
        .select(
            "record_id",
            "event_time",
            "source_type",
            "user_name",
            "database_name",
            "object_name",
            "action_name",
            "detection_name",
            "risk_category",
            "anomaly_score",
            "behavior_explanation",
            "statement",
        )
        .orderBy(*worst_first())
        .limit(limit)
    )
