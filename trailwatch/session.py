"""SparkSession factory with defaults tuned for the jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU case mappings take seconds to load on every executor; the JVM's built-in ones suffice.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend or override the default config."""
    config = _SPARK_CONFIG | dict(settings or {})
    return SparkSession.builder.appName("trailwatch").config(map=config).getOrCreate()
