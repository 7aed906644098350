"""Detection settings: monitored accounts, roles, objects, keywords and score weights.

Several lists look alike but differ on purpose, because each detection has its own scope. Per-user
policy (role, working hours, privilege, allowed schemas) is loaded as data from the staff
directory; see ``trailwatch.operators.profiles``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

Keywords = tuple[str, ...]


@dataclass(frozen=True)
class Policy:
    """Global detection settings. Override any of them by keyword argument or from JSON."""

    # Break-glass accounts and role groups.
    break_glass_accounts: Keywords = ("breakglass_admin",)
    front_line_roles: Keywords = ("customer_service",)
    standard_roles: Keywords = ("customer_service", "reporting", "application")
    segregated_roles: Keywords = ("payments_analyst", "fraud_analyst", "reporting")
    fraud_roles: Keywords = ("fraud_analyst",)
    payments_roles: Keywords = ("payments_analyst",)

    # Business hours in UTC; the closing hour is exclusive.
    opening_hour: int = 6
    closing_hour: int = 18

    # Monitored tables, matched as terms.
    customer_objects: Keywords = ("SensitiveCustomerData",)
    financial_objects: Keywords = (
        "Transactions",
        "PaymentInstructions",
        "WireTransfers",
    )
    sensitive_objects: Keywords = (
        "SensitiveCustomerData",
        "FraudSignals",
        "WireTransfers",
        "SanctionsScreening",
        "CustomerRiskScores",
        "PaymentInstructions",
        "AccessRequests",
        "EmployeeAccessProfiles",
    )
    restricted_objects: Keywords = (
        "SensitiveCustomerData",
        "FraudSignals",
        "WireTransfers",
        "SanctionsScreening",
        "CustomerRiskScores",
        "EmployeeAccessProfiles",
        "AccessRequests",
    )

    # Tables, fields and schema prefixes that particular roles are not expected to access.
    closed_to_standard_roles: Keywords = (
        "SensitiveCustomerData",
        "FraudSignals",
        "WireTransfers",
        "CustomerRiskScores",
        "SanctionsScreening",
    )
    closed_to_front_line: Keywords = (
        "SensitiveCustomerData",
        "FraudSignals",
        "WireTransfers",
        "CustomerRiskScores",
    )
    unusual_for_admins: Keywords = (
        "SensitiveCustomerData",
        "WireTransfers",
        "SanctionsScreening",
        "FraudSignals",
    )
    staff_objects: Keywords = ("EmployeeAccessProfiles", "SensitiveCustomerData")
    staff_terms: Keywords = ("SalaryBand", "EmployeeAccessProfiles")
    staff_prefixes: Keywords = ("hr.",)
    screening_objects: Keywords = ("SanctionsScreening", "FraudSignals")

    # Monitored fields of the customer table, matched as terms.
    vip_markers: Keywords = ("VIPFlag",)
    private_fields: Keywords = ("SalaryBand", "CreditScore", "InternalRiskComment")
    identity_fields: Keywords = ("NationalIdentifier",)

    # Audit actions. The first three lists require an exact match; the others are matched as terms.
    query_actions: Keywords = ("BATCH COMPLETED",)
    failed_login_actions: Keywords = ("DATABASE AUTHENTICATION FAILED", "LOGIN FAILED")
    login_actions: Keywords = ("DATABASE AUTHENTICATION SUCCEEDED", "LOGIN SUCCEEDED")
    permission_actions: Keywords = ("PERMISSION CHANGE", "ROLE MEMBER CHANGE")
    escalation_actions: Keywords = (
        "ADD MEMBER",
        "DATABASE ROLE MEMBER CHANGE",
        "SERVER ROLE MEMBER CHANGE",
        "PERMISSION CHANGE",
    )
    schema_actions: Keywords = ("SCHEMA OBJECT CHANGE",)

    # SQL keywords used to derive the flags and categories of the unified table.
    high_risk_keywords: Keywords = (
        "DELETE",
        "DROP",
        "TRUNCATE",
        "GRANT",
        "REVOKE",
        "DENY",
        "ALTER TABLE",
        "ALTER ROLE",
        "ALTER AUTHORIZATION",
        "ADD MEMBER",
        "CREATE USER",
    )
    permission_keywords: Keywords = (
        "GRANT",
        "REVOKE",
        "ALTER ROLE",
        "ADD MEMBER",
        "sp_addrolemember",
    )
    schema_keywords: Keywords = ("DROP", "CREATE", "ALTER TABLE", "ALTER AUTHORIZATION")
    modification_keywords: Keywords = ("DELETE", "UPDATE", "INSERT")
    delete_keywords: Keywords = ("DELETE",)

    # SQL keywords used by individual detections and alerts.
    destructive_keywords: Keywords = (
        "DROP",
        "TRUNCATE",
        "GRANT",
        "REVOKE",
        "DENY",
        "ALTER TABLE",
        "ALTER ROLE",
        "ALTER AUTHORIZATION",
        "ADD MEMBER",
        "CREATE USER",
    )
    broad_keywords: Keywords = (
        "DELETE",
        "ALTER",
        "DROP",
        "GRANT",
        "REVOKE",
        "DENY",
        "CREATE USER",
    )
    escalation_keywords: Keywords = (
        "GRANT",
        "ALTER ROLE",
        "ADD MEMBER",
        "sp_addrolemember",
    )
    tampering_keywords: Keywords = (
        "ALTER TABLE",
        "DROP TABLE",
        "CREATE USER",
        "DROP USER",
        "CREATE LOGIN",
        "DROP LOGIN",
        "ALTER AUTHORIZATION",
    )
    alert_keywords: Keywords = (
        "DROP",
        "TRUNCATE",
        "GRANT",
        "REVOKE",
        "ALTER TABLE",
        "ALTER ROLE",
        "ALTER AUTHORIZATION",
        "ADD MEMBER",
    )

    # SQL keywords used to collect evidence for analysts.
    grant_keywords: Keywords = ("GRANT", "ALTER ROLE", "ADD MEMBER")
    revoke_keywords: Keywords = ("REVOKE",)
    evidence_keywords: Keywords = (
        "DELETE",
        "DROP",
        "GRANT",
        "REVOKE",
        "ALTER ROLE",
        "ADD MEMBER",
        "ALTER TABLE",
    )

    # Weight of each signal in an event's anomaly score.
    privileged_weight: int = 20
    sensitive_weight: int = 30
    after_hours_weight: int = 20
    high_risk_weight: int = 40
    outside_role_weight: int = 30
    new_object_weight: int = 25
    break_glass_weight: int = 50

    @property
    def vocabulary(self) -> Keywords:
        """The distinct keywords across all ``*_keywords`` lists."""
        keyword_lists = (
            getattr(self, f.name) for f in fields(self) if f.name.endswith("_keywords")
        )
        return tuple(
            dict.fromkeys(keyword for keywords in keyword_lists for keyword in keywords)
        )

    @property
    def terms(self) -> Keywords:
        """The distinct terms across all lists except ``*_keywords`` and ``*_actions``."""
        excluded_suffixes = ("_keywords", "_actions")
        values = (
            getattr(self, f.name)
            for f in fields(self)
            if not f.name.endswith(excluded_suffixes)
        )
        term_lists = (value for value in values if not isinstance(value, int))
        return tuple(dict.fromkeys(term for terms in term_lists for term in terms))

    @classmethod
    def from_json(cls, document: str) -> Policy:
        """Build a policy from a JSON object whose settings override the defaults."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(document).items()
        }
        defaults = {f.name: f.default for f in fields(cls)}
        for name, value in overrides.items():
            if name not in defaults:
                raise ValueError(f"unknown policy setting {name!r}")
            if type(value) is not type(defaults[name]):
                raise ValueError(
                    f"policy setting {name!r} must look like {defaults[name]!r}"
                )
        return cls(**overrides)


DEFAULT_POLICY = Policy()
