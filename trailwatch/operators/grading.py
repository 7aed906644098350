"""Validation of the citations in recorded model replies against the source events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    exists,
    isnotnull,
    lit,
    ltrim,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)

from trailwatch.functions.columns import ColumnOrName, first_match, text_or_empty
from trailwatch.functions.signals import is_anomaly
from trailwatch.functions.times import utc_date, format_utc_timestamp
from trailwatch.operators.joins import lookup_join

# Maps each field that a reply must cite to its event column, in reporting order.
CITED_FIELDS = {
    "UserName": "user_name",
    "EventTime": "event_time",
    "DatabaseName": "database_name",
    "ObjectName": "object_name",
    "Statement": "statement",
    "ClientIp": "client_ip",
    "RiskCategory": "risk_category",
    "DetectionName": "detection_name",
}


def grade_replies(replies: DataFrame, labelled_events: DataFrame) -> DataFrame:
    """Grade each reply about a labelled anomaly and list its wrong and missing fields.

    A citation is a ``Field=value`` line. After whitespace normalization, the value must equal the
    event's value, or be a substring of it for the statement. The grade is 'failed' if the reply is
    blank, 'invented' if a citation is wrong, 'incomplete' if it omits a non-empty field, and
    'grounded' otherwise.
    """
    anomalies = (
        labelled_events.filter(is_anomaly())
        .withColumn("event_time", format_utc_timestamp())
        .select(
            "record_id",
            "detection_name",
            *(
                _normalize_whitespace(name).alias(f"true_{field}")
                for field, name in CITED_FIELDS.items()
            ),
        )
        .distinct()
    )
    lines = array_remove(
        transform(split(text_or_empty("reply"), "\n"), _normalize_whitespace), ""
    )
    citations = (
        replies.filter(isnotnull("record_id"))
        .withColumn("lines", lines)
        .select(
            "reply_id",
            utc_date("replied_at").alias("run_date"),
            "record_id",
            (size("lines") == 0).alias("is_blank"),
            *(_cited_values(field).alias(field) for field in CITED_FIELDS),
        )
        .distinct()
    )
    grade_rules = [
        (col("is_blank"), "failed"),
        (size("wrong_fields") > 0, "invented"),
        (size("missing_fields") > 0, "incomplete"),
    ]
    return (
        lookup_join(citations, anomalies, ["record_id"], "inner")
        .withColumns(
            {"wrong_fields": _fields(_is_wrong), "missing_fields": _fields(_is_missing)}
        )
        .select(
            "reply_id",
            "run_date",
            "record_id",
            "detection_name",
            sum(size(field) for field in CITED_FIELDS).alias("citations"),
            "wrong_fields",
            "missing_fields",
            first_match(grade_rules, "grounded").alias("grade"),
        )
    )


def _normalize_whitespace(text: ColumnOrName) -> Column:
    return trim(regexp_replace(text, r"\s+", " "))


def _cited_values(field: str) -> Column:
    prefix = f"{field}="
    citation_lines = F.filter(
        "lines", lambda line: line.startswith(prefix) & (line != prefix)
    )
    return transform(
        citation_lines, lambda line: ltrim(substr(line, lit(len(prefix) + 1)))
    )


def _is_wrong(field: str) -> Column:
    expected = col(f"true_{field}")
    if field == "Statement":
        return exists(field, lambda value: ~expected.contains(value))
    return exists(field, lambda value: expected != value)


def _is_missing(field: str) -> Column:
    return (size(field) == 0) & (col(f"true_{field}") != "")


def _fields(predicate) -> Column:
    return array_compact(
        array(*(when(predicate(field), field) for field in CITED_FIELDS))
    )
