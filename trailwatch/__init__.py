"""Detections, alerts and reports for database audit logs, built on Apache Spark."""

from trailwatch.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
