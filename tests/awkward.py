"""Synthetic edge-case data: nulls, duplicates, near matches and boundary timestamps."""

from __future__ import annotations

import json
import random

from tests.tables import (
    CUSTOMER_TABLE,
    NOON,
    NOW,
    TABLES,
    MICROSECOND,
    make_event,
    profile,
)
from trailwatch.functions.times import DAY, HOUR, MINUTE

USERS = ["ada", "Ada", "ZOÉ", "zoé", "dba", "sleuth", "payer", "😀", " ada", "", None]
USERS += ["breakglass_admin", "BreakGlass_Admin", "breakglass_admin2"]
OBJECTS = [
    CUSTOMER_TABLE,
    "sensitivecustomerdata",
    "risk.FraudSignals",
    "payments.WireTransfers",
    "",
]
OBJECTS += [
    "PaymentInstructions",
    "Transactions_old",
    "TransactionsArchive",
    "core.T",
    None,
]
OBJECTS += ["hr.EmployeeAccessProfiles", "risk.SanctionsScreening", "éAccessRequests"]
ACTIONS = ["BATCH COMPLETED"] * 6 + [
    "batch completed",
    "LOGIN FAILED",
    "LOGIN FAILED ",
    None,
]
ACTIONS += [
    "ADD MEMBER",
    "PERMISSION  CHANGE",
    "schema object change",
    "X ROLE MEMBER CHANGE",
]
WORDS = [
    "SELECT",
    "delete",
    "is_delete",
    "DROP",
    "TABLE",
    "ALTER",
    "role",
    "ADD\tMEMBER",
    "DENY",
]
WORDS += [
    "CREATE",
    "USER",
    "LOGIN",
    "failed",
    "UPDATE",
    "REVOKE",
    "sp_addrolemember",
    "grant_x",
]
WORDS += [
    "hr.",
    "chr.x",
    "core",
    "Risk",
    "SalaryBand",
    "VIPFlag",
    "NationalIdentifier",
    "x" * 400,
]
WORDS += [
    "WireTransfers",
    "SanctionsScreening",
    "SensitiveCustomerData",
    "breakglass_admin_x",
]
DETECTIONS = [
    "None",
    "None",
    "none",
    "",
    None,
    "Permission escalation",
    "Query volume anomaly",
]
STAFF = [
    profile("ADA", "dba", "ALL", privileged=True),
    profile("ada", "customer_service", " Core,,core"),
    profile("Zoé", "reporting", "core, risk", hours=(22, 6)),
    profile("dba", "dba", "all, hr", privileged=True, hours=(0, 24)),
    profile("sleuth", "fraud_analyst", "risk", hours=(0, 23)),
    profile("payer", "payments_analyst", "pay.ments"),
    profile("", "application", "core", privileged=True),
    profile("breakglass_admin", "break_glass", " , ", privileged=True),
    profile("idle"),
]


class EdgeCaseDataGenerator:
    """Generates all input tables deterministically from a single seed."""

    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)
        self._pick = self._chance.choice

    def tables(self) -> dict[str, list[dict]]:
        events = [self._event(i) for i in range(1500)]
        for i, burst_action in enumerate(["BATCH COMPLETED", "LOGIN FAILED"] * 6):
            events += [
                self._event(2000 + i) | {"action_name": burst_action}
            ] * self._pick([4, 30, 60])
        for i, time in enumerate([NOON - MICROSECOND, NOON]):
            events += [make_event(None, None, time, record_id=2100 + i)] * 25
        for i, action in enumerate(["LOGIN FAILED", "LOGIN SUCCEEDED"]):
            events += [
                make_event(
                    time=NOON + i * MINUTE, record_id=2200 + i, action_name=action
                )
            ] * 5
        terms = ["vault.", "SalaryBand", "salaryband", "", "a+b", "hr", "Transactions"]
        roles = ["customer_service", "fraud_analyst", "fraud_analyst", "reporting"] * 2
        return {
            "db_audit_log": self._with_repeats(events),
            "host_event_log": self._with_repeats(
                [self._entry(i) for i in range(3000, 3300)]
            ),
            "audit_history": self._with_repeats(
                [self._past(i) for i in range(4000, 4600)]
            ),
            "identity_activity": self._with_repeats(
                [self._activity(i) for i in range(100)]
            ),
            "security_alerts": self._with_repeats([self._alert(i) for i in range(100)]),
            "history_uploads": [self._upload(i) for i in range(30)],
            "access_profiles": STAFF,
            "action_codes": [_make_row("action_codes", "PC", "PERMISSION CHANGE")],
            "alert_routes": [
                _make_row("alert_routes", 1, None, "Desk", " Desk@bank.example", True)
            ],
            "forbidden_terms": [
                _make_row("forbidden_terms", i, roles[i], term, "no")
                for i, term in enumerate(terms)
            ],
            "sensitive_catalog": [
                _make_row("sensitive_catalog", i, term, "S", "secret", "Desk")
                for i, term in enumerate(terms)
            ],
            "model_replies": self._with_repeats([self._reply(i) for i in range(300)]),
        }

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self._chance.sample(rows, len(rows) // 5)

    def _time(self):
        day = NOW - self._pick([0, 1, 1, 1, 2, 7, 8, 30, 90]) * DAY
        time_offset = (
            self._pick([0, 0, 6, 18, 23]) * HOUR + self._pick([0, 0, 5, 15]) * MINUTE
        )
        return day + time_offset + self._pick([-1, 0, 1]) * MICROSECOND

    def _statement(self) -> str | None:
        words = self._chance.choices(WORDS, k=self._chance.randint(0, 4))
        grant = f"GRANT x TO [{self._pick(USERS)}];"
        return self._pick(
            [None, grant, *(sep.join(words) for sep in (" ", " ", "\r\n ", "."))]
        )

    def _cut_now_and_then(self, text: str) -> str | None:
        return self._pick(
            [*[text] * 6, text[: self._chance.randrange(len(text))], None]
        )

    def _event(self, record_id: int) -> dict:
        time = self._time()
        suffix = self._chance.randrange(60)
        return {
            "record_id": record_id,
            "time_generated": time,
            "received_at": time + self._pick([-1, 0, 5, 10, 2000]) * MINUTE,
            "database_name": self._pick(["ledger", "cards", None]),
            "server_principal_name": self._pick(USERS),
            "client_ip": self._pick(
                [None, "", "::1", f"192.0.2.{self._chance.randrange(250)}"]
            ),
            "application_name": self._pick(["Query Desk", None]),
            "action_name": self._pick(ACTIONS),
            "schema_name": self._pick(["core", "RISK", "mart", "", None]),
            "object_name": self._pick(
                [*OBJECTS, f"rare{suffix}", f"FraudSignals_{suffix}"]
            ),
            "statement": self._statement(),
            "succeeded": self._pick([True, True, False, None]),
            "affected_rows": self._pick([None, 2**40]),
        }

    def _entry(self, record_id: int) -> dict:
        event = self._event(record_id) | {"action_id": self._pick(["PC", "SL", None])}
        fields = [f"{key}:{value or ''}" for key, value in event.items()]
        fields += ["additional_information:", "session_server_principal_name:pool"]
        text = self._pick([" ", "\r\n"]).join(self._chance.sample(fields, len(fields)))
        return event | {
            "source": self._pick(["MSSQL$A", "Backup", None]),
            "rendered_description": self._cut_now_and_then(
                self._pick(["Audit: ", ""]) + text
            ),
        }

    def _past(self, record_id: int) -> dict:
        event = self._event(record_id)
        return {f"{key}_s": value for key, value in event.items()} | {
            "record_id": record_id,
            "time_generated": self._time(),
            "event_time_t": self._pick([None, *[self._time()] * 5]),
            "source_type_s": self._pick(["History", "AzureSQL", None]),
            "user_name_s": event["server_principal_name"],
            "action_s": event["action_name"],
            "risk_category_s": self._pick(["Normal", "PermissionChange", None]),
            "detection_name_s": self._pick(DETECTIONS),
            "is_privileged_user_b": self._pick([True, False, None]),
            "anomaly_score_d": self._pick([80.9, 80.0, -0.5, 1e12, float("nan"), None]),
        }

    def _activity(self, record_id: int) -> dict:
        activity_type = self._pick(["SignIn", None])
        priority = self._pick([0, 10, None, None])
        return _make_row(
            "identity_activity",
            record_id,
            self._time(),
            self._pick(USERS),
            activity_type,
            priority,
        )

    def _alert(self, alert_id: int) -> dict:
        entities = [
            {"type": self._pick(["account", "host"]), "name": self._pick(USERS)}
        ] * 2
        entities_json = self._cut_now_and_then(json.dumps(entities))
        name = self._pick(["Odd sign-in", "Odd sign-in", "", None])
        return _make_row(
            "security_alerts", alert_id, self._time(), name, None, entities_json
        )

    def _reply(self, reply_id: int) -> dict:
        lines = [
            f"UserName={self._pick(USERS)}",
            f" Statement= {self._pick(WORDS)}\t",
            "ClientIp=",
        ]
        lines += [
            f"EventTime={self._time():%Y-%m-%dT%H:%M:%SZ}",
            "username=ada",
            "Statement=a=b",
        ]
        lines += [
            "DatabaseName=ledger\r",
            "DatabaseName =cards",
            "RiskCategory=Normal",
            " \x0b",
        ]
        text = self._cut_now_and_then(
            "\n".join(self._chance.choices(lines, k=self._pick([1, 4])))
        )
        record_id = self._pick([None, 1, *[self._chance.randrange(4000, 4600)] * 8])
        return _make_row(
            "model_replies", reply_id, self._time(), "stand-in", record_id, text
        )

    def _upload(self, upload_id: int) -> dict:
        record = {
            "event_time": self._pick([self._time().isoformat(), "yesterday", 5, None]),
            "object_name": self._pick([*OBJECTS, 5]),
            "is_privileged_user": self._pick([True, "true", 1]),
            "anomaly_score": self._pick([5, 0.1, "5", True]),
        }
        body = self._cut_now_and_then(
            json.dumps(self._pick([[record] * 2] * 4 + [[record, 1]]))
        )
        return _make_row(
            "history_uploads", upload_id, NOW, self._pick(["backfill", "refresh"]), body
        )


def _make_row(table_name: str, *values) -> dict:
    return dict(zip(TABLES[table_name].columns, values, strict=True))
