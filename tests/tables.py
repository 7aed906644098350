"""Builders for small input tables. All names, addresses and statements are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trailwatch.plans.inputs import DEFAULT_AS_OF
from trailwatch.sources import schemas
from trailwatch.sources.schemas import TableSchema

NOW = DEFAULT_AS_OF
NOON = NOW - timedelta(hours=12)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
CUSTOMER_TABLE = "vault.SensitiveCustomerData"

TABLES = {
    obj.name: obj for obj in vars(schemas).values() if isinstance(obj, TableSchema)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_ids = count(1000)


class InputTables:
    """A directory of input tables. Each ``add`` call appends a batch as one new file per table."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.path = str(folder)
        folder.mkdir(parents=True)

    def add(self, without: tuple[str, ...] = (), **tables: list[dict]) -> str:
        """Append rows to the named tables, omitting ``without`` columns. Return the directory."""
        for name, rows in tables.items():
            columns = TABLES[name].columns
            schema = pa.schema(
                (c, _ARROW_TYPES[columns[c]]) for c in columns if c not in without
            )
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
            (table_dir / "_incoming").rename(table_dir / f"{next(_ids)}.parquet")
        return self.path

    def complete(self, **tables: list[dict]) -> str:
        """Like ``add``, but also write an empty file for every other table."""
        return self.add(**{name: [] for name in TABLES} | tables)


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. A time without a date defaults to the day before ``NOW``."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-31 {text}"
    ).replace(tzinfo=UTC)


def make_event(user="ada", statement="SELECT 1", time=NOON, target="", **other) -> dict:
    """Build a structured feed row."""
    return {
        "record_id": next(_ids),
        "time_generated": time,
        "received_at": time,
        "server_name": "db-1",
        "database_name": "ledger",
        "server_principal_name": user,
        "client_ip": "192.0.2.1",
        "application_name": "desk",
        "action_name": "BATCH COMPLETED",
        "schema_name": target and target.partition(".")[0],
        "object_name": target,
        "statement": statement,
        "succeeded": True,
    } | other


def make_null_event(time=NOON) -> dict:
    """Build a structured feed row with every nullable column left null."""
    return {"record_id": next(_ids), "time_generated": time, "received_at": time}


def make_host_log_entry(text, time=NOON, **other) -> dict:
    """Build a host log row."""
    return {
        "record_id": next(_ids),
        "time_generated": time,
        "received_at": time,
        "source": "MSSQLSERVER",
        "computer": "host-1",
        "rendered_description": text,
    } | other


def make_history_event(
    user="ada", statement="SELECT 1", time=NOON, target="", **other
) -> dict:
    """Build an audit history row."""
    return {
        "record_id": next(_ids),
        "time_generated": NOW,
        "event_time_t": time,
        "source_type_s": "History",
        "database_name_s": "ledger",
        "user_name_s": user,
        "action_s": "BATCH COMPLETED",
        "object_name_s": target,
        "statement_s": statement,
        "risk_category_s": "Normal",
        "detection_name_s": "None",
    } | other


def profile(
    user, role="reporting", allowed=None, privileged=False, hours=(8, 17), **other
) -> dict:
    """Build an access profile row."""
    return {
        "profile_id": next(_ids),
        "user_name": user,
        "role_name": role,
        "expected_schemas": allowed,
        "is_privileged": privileged,
        "normal_working_hours_start": hours[0],
        "normal_working_hours_end": hours[1],
    } | other


def make_upload(body, kind="backfill", **other) -> dict:
    """Build a row for an uploaded batch of audit history."""
    return {
        "upload_id": next(_ids),
        "received_at": NOW,
        "load_kind": kind,
        "body": body,
    } | other
