"""The declared schemas of the input tables, and the columns of the common event schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

EVENT_COLUMNS = (
    "record_id",
    "source_type",
    "event_time",
    "server_name",
    "database_name",
    "user_name",
    "client_ip",
    "application_name",
    "action_name",
    "object_name",
    "schema_name",
    "statement",
    "raw_record",
)
_EVENT_TYPES = {"record_id": "bigint", "event_time": "timestamp"}
EVENT_SCHEMA = ", ".join(
    f"{name} {_EVENT_TYPES.get(name, 'string')}" for name in EVENT_COLUMNS
)


@dataclass(frozen=True)
class TableSchema:
    """The name and column types of an input table.

    Files may omit the ``optional`` columns. A missing column defaults to its fallback SQL
    expression in ``stand_ins``, or to null if it has none.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    def ddl(self, column_names: Iterable[str] | None = None) -> str:
        """Return the DDL for all columns or the given ones. Undeclared columns are strings."""
        column_names = self.columns if column_names is None else column_names
        return ", ".join(
            f"`{name}` {self.columns.get(name, 'string')}" for name in column_names
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Add each missing optional column, filled with its fallback expression or null."""
        missing_columns = sorted(set(self.optional) - set(df.columns))
        if not missing_columns:
            return df
        null_columns = {
            name: lit(None).cast(self.columns[name]) for name in missing_columns
        }
        fallback_columns = {
            name: expr(sql)
            for name, sql in self.stand_ins.items()
            if name in missing_columns
        }
        return df.withColumns(null_columns).withColumns(fallback_columns)


DB_AUDIT_LOG = TableSchema(
    "db_audit_log",
    {
        "record_id": "bigint",
        "time_generated": "timestamp",
        "received_at": "timestamp",
        "server_name": "string",
        "logical_server_name_s": "string",
        "database_name": "string",
        "server_principal_name": "string",
        "database_principal_name": "string",
        "client_ip": "string",
        "application_name": "string",
        "action_name": "string",
        "schema_name": "string",
        "object_name": "string",
        "statement": "string",
        "succeeded": "boolean",
        "affected_rows": "bigint",
    },
    optional=("server_name", "logical_server_name_s", "affected_rows"),
    stand_ins={"server_name": "logical_server_name_s"},
)

HOST_EVENT_LOG = TableSchema(
    "host_event_log",
    {
        "record_id": "bigint",
        "time_generated": "timestamp",
        "received_at": "timestamp",
        "source": "string",
        "computer": "string",
        "event_code": "int",
        "rendered_description": "string",
    },
)

HISTORY_FIELDS = {
    "event_time_t": "timestamp",
    "source_type_s": "string",
    "server_name_s": "string",
    "database_name_s": "string",
    "user_name_s": "string",
    "client_ip_s": "string",
    "application_name_s": "string",
    "action_s": "string",
    "object_name_s": "string",
    "schema_name_s": "string",
    "statement_s": "string",
    "risk_category_s": "string",
    "detection_name_s": "string",
    "is_privileged_user_b": "boolean",
    "is_sensitive_object_b": "boolean",
    "is_after_hours_b": "boolean",
    "anomaly_score_d": "double",
    "behavior_explanation_s": "string",
}

AUDIT_HISTORY = TableSchema(
    "audit_history",
    {"record_id": "bigint", "time_generated": "timestamp", **HISTORY_FIELDS},
    optional=tuple(HISTORY_FIELDS),
    stand_ins={"source_type_s": "'History'"},
)

HISTORY_UPLOADS = TableSchema(
    "history_uploads",
    {
        "upload_id": "bigint",
        "received_at": "timestamp",
        "load_kind": "string",
        "body": "string",
    },
)

ACCESS_PROFILES = TableSchema(
    "access_profiles",
    {
        "profile_id": "bigint",
        "user_name": "string",
        "role_name": "string",
        "normal_working_hours_start": "smallint",
        "normal_working_hours_end": "smallint",
        "expected_schemas": "string",
        "is_privileged": "boolean",
    },
)

IDENTITY_ACTIVITY = TableSchema(
    "identity_activity",
    {
        "record_id": "bigint",
        "time_generated": "timestamp",
        "user_principal_name": "string",
        "activity_type": "string",
        "investigation_priority": "int",
    },
)

SECURITY_ALERTS = TableSchema(
    "security_alerts",
    {
        "alert_id": "bigint",
        "time_generated": "timestamp",
        "alert_name": "string",
        "alert_severity": "string",
        "entities": "string",
    },
)

MODEL_REPLIES = TableSchema(
    "model_replies",
    {
        "reply_id": "bigint",
        "replied_at": "timestamp",
        "model_name": "string",
        "record_id": "bigint",
        "reply": "string",
    },
)

SECURITY_INCIDENTS = TableSchema("security_incidents", {"time_generated": "timestamp"})

AUDIT_FEEDS = (DB_AUDIT_LOG, HOST_EVENT_LOG, AUDIT_HISTORY)
FEEDS = (*AUDIT_FEEDS, IDENTITY_ACTIVITY, SECURITY_ALERTS, SECURITY_INCIDENTS)

SENSITIVE_CATALOG = TableSchema(
    "sensitive_catalog",
    {
        "catalog_id": "bigint",
        "object_name": "string",
        "schema_name": "string",
        "sensitivity_level": "string",
        "business_owner": "string",
    },
)

FORBIDDEN_TERMS = TableSchema(
    "forbidden_terms",
    {
        "term_id": "bigint",
        "role_name": "string",
        "forbidden_term": "string",
        "label": "string",
    },
)

ACTION_CODES = TableSchema(
    "action_codes", {"action_code": "string", "action_name": "string"}
)

ALERT_ROUTES = TableSchema(
    "alert_routes",
    {
        "route_id": "bigint",
        "rule_name": "string",
        "receiver_name": "string",
        "email_address": "string",
        "enabled": "boolean",
    },
)
