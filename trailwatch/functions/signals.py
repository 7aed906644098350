"""Event-level predicates and sort orders shared by several detections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, concat_ws, desc, desc_nulls_last, lower

from trailwatch.functions.columns import ColumnOrName
from trailwatch.functions.matching import has_keyword, has_term, extract_keywords
from trailwatch.functions.times import utc_hour
from trailwatch.policy import Policy

NO_DETECTION = "None"


def statement_keywords(policy: Policy) -> Column:
    """Extract the policy's keywords from the statement.

    ``statement_has_keyword`` expects the result in the ``keywords`` column.
    """
    return extract_keywords("statement", policy.vocabulary)


def statement_has_keyword(keywords: Sequence[str]) -> Column:
    """Check whether the statement contains any keyword. All must be in the policy's vocabulary."""
    return (col("keywords") != "") & has_keyword("keywords", keywords)


def object_or_statement_has_term(terms: Sequence[str]) -> Column:
    """Check whether the object name or the statement contains any of the terms."""
    return has_term(concat_ws("\n", "object_name", "statement"), terms)


def action_or_statement_has_term(terms: Sequence[str]) -> Column:
    """Check whether the action name or the statement contains any of the terms."""
    return has_term(concat_ws("\n", "action_name", "statement"), terms)


def reads_customer_data(policy: Policy, terms: Sequence[str]) -> Column:
    """Check whether the object is a customer table or the statement contains any of the terms."""
    return has_term("object_name", policy.customer_objects) | has_term(
        "statement", terms
    )


def is_break_glass(policy: Policy) -> Column:
    """Check whether the user is a break-glass (emergency access) account."""
    return lower("user_name").isin(
        [name.lower() for name in policy.break_glass_accounts]
    )


def is_after_hours(policy: Policy, time_col: ColumnOrName = "event_time") -> Column:
    """Check whether the timestamp is outside business hours."""
    return ~utc_hour(time_col).between(policy.opening_hour, policy.closing_hour - 1)


def has_action(action_names: Sequence[str]) -> Column:
    """Check whether the action name exactly matches one of the given names."""
    return col("action_name").isin(*action_names)


def is_query(policy: Policy) -> Column:
    """Check whether the event is a completed query."""
    return has_action(policy.query_actions)


def is_failed_login(policy: Policy) -> Column:
    """Check whether the event is a failed login."""
    return has_action(policy.failed_login_actions)


def is_suspicious_delete(policy: Policy) -> Column:
    """Check for DELETE on a financial object, using term rather than stricter keyword matching."""
    is_financial = has_term("object_name", policy.financial_objects)
    return is_financial & has_term("statement", policy.delete_keywords)


def is_anomaly() -> Column:
    """Check whether a labelled event was flagged by a detection."""
    return ~col("detection_name").isin("", NO_DETECTION)


def newest_first() -> list[Column]:
    """Return the sort order for events: newest first, with ties broken by record ID."""
    return [desc("event_time"), asc("record_id")]


def worst_first() -> list[Column]:
    """Return the sort order for anomalies: highest score first (nulls last), then newest."""
    return [desc_nulls_last("anomaly_score"), *newest_first()]
