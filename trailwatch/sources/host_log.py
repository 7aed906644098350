"""Parse audit records from the free text of a host event log.

A record is a sequence of whitespace-separated ``key:value`` fields. A key only matches after
whitespace or at the start, so ``session_server_principal_name`` is not ``server_principal_name``.
The statement is stripped before the other keys are parsed, so its text cannot spoof them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_extract,
    regexp_replace,
)

from trailwatch.functions.columns import text_or_empty
from trailwatch.functions.matching import has_term
from trailwatch.operators.joins import lookup_join, collect_if_small
from trailwatch.sources.feeds import HOST_SOURCE
from trailwatch.sources.schemas import EVENT_COLUMNS

# An audit record must match the source program or a keyword, and also contain an audit field name.
DATABASE_ENGINE_PATTERN = "(?i)^MSSQL"
AUDIT_KEYWORDS = ("audit",)
AUDIT_FIELDS = ("server_principal_name", "action_id", "statement")

# Maps each output column to its key in the text and the regex for its value. The application name
# may span several words, and ends before the next key.
_FIELD_SPECS = {
    "database_name": ("database_name", r"([\w-]*)"),
    "user_name": ("server_principal_name", r"([\w@.\\-]*)"),
    "client_ip": ("client_ip", r"([\d.]*)"),
    "application_name": (
        "application_name",
        r"(?!\s++\w++:)\s*+((?:(?!\s++\w++:)\s*+[\w.-]++)*+)",
    ),
    "action_code": ("action_id", r"(\w*)"),
    "object_name": ("object_name", r"([\w.-]*)"),
    "schema_name": ("schema_name", r"(\w*)"),
}
# The statement ends at the whitespace before additional_information, or at the end of the text.
_STATEMENT_VALUE_PATTERN = r"((?:\S++|\s++(?!additional_information))*+)"
# A leading literal lets the regex engine skip ahead instead of testing every position.
_KEY_PATTERN_TEMPLATE = r"{0}:(?<!\S{0}:)"

# The value is optional so that the first occurrence of a key matches, even when it is empty.
FIELD_PATTERNS = {
    name: f"{_KEY_PATTERN_TEMPLATE.format(key)}(?:{value})?"
    for name, (key, value) in _FIELD_SPECS.items()
}
STATEMENT_FIELD_PATTERN = (
    _KEY_PATTERN_TEMPLATE.format("statement") + _STATEMENT_VALUE_PATTERN
)
# The (pattern, replacement) pair that clears the value of the first statement field.
STRIP_STATEMENT_REPLACEMENT = (STATEMENT_FIELD_PATTERN + "(?s)(.*)", "statement:$2")


def parse_host_log_events(
    log_df: DataFrame, action_codes_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one event per audit record. The action name falls back to the code if unmapped.

    ``extra_columns`` are passed through to the output.
    """
    description = text_or_empty("rendered_description")
    is_audit_record = (
        col("source").rlike(DATABASE_ENGINE_PATTERN)
        | has_term(description, AUDIT_KEYWORDS)
    ) & has_term(description, AUDIT_FIELDS)

    records_df = log_df.filter(is_audit_record).select(
        "record_id",
        lit(HOST_SOURCE).alias("source_type"),
        col("time_generated").alias("event_time"),
        text_or_empty("computer").alias("server_name"),
        description.alias("raw_record"),
        regexp_extract(description, STATEMENT_FIELD_PATTERN, 1).alias("statement"),
        regexp_replace(description, *STRIP_STATEMENT_REPLACEMENT).alias("other_fields"),
        *extra_columns,
    )
    parsed_df = records_df.withColumns(
        {
            name: regexp_extract("other_fields", pattern, 1)
            for name, pattern in FIELD_PATTERNS.items()
        }
    )
    return (
        _add_action_names(
            parsed_df, action_codes_df.select("action_code", "action_name")
        )
        .withColumn("action_name", coalesce("action_name", "action_code"))
        .select(*EVENT_COLUMNS, *extra_columns)
    )


def _add_action_names(records_df: DataFrame, action_codes_df: DataFrame) -> DataFrame:
    if (lookup_rows := collect_if_small(action_codes_df)) is None:
        return lookup_join(records_df, action_codes_df, ["action_code"])
    name_by_code = create_map(*map(lit, chain.from_iterable(lookup_rows))).cast(
        "map<string, string>"
    )
    return records_df.withColumn("action_name", name_by_code[col("action_code")])
