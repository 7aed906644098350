"""Combine all sixteen detections into one findings table and build summaries from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from trailwatch.functions.columns import render_template
from trailwatch.functions.times import utc_date
from trailwatch.operators import bursts
from trailwatch.operators.findings import (
    BEHAVIOUR_LAYER,
    RULE_LAYER,
    SUBJECT_COLUMNS,
    VERDICT_COLUMNS,
)
from trailwatch.operators.grouping import top_n_per_group, union_all
from trailwatch.operators.sweep import DETECTORS, DetectionScan
from trailwatch.policy import DEFAULT_POLICY, Policy

FINDING_COLUMNS = (
    "detector",
    "layer",
    "record_id",
    "source_type",
    *SUBJECT_COLUMNS[1:],
    *VERDICT_COLUMNS,
)

_NOTE_EVIDENCE_TEMPLATE = (
    "UserName={user_name}; ObjectName={object_name}; RiskCategory={risk_category}"
)
_NOTE_SECTION_TEMPLATE = """\
## {detection_name} - {user_name}

**Finding:** {finding}

**Evidence:** {evidence}

**Recommendation:** {recommendation}
"""


def all_findings(
    events: DataFrame,
    profiles: DataFrame,
    forbidden: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run every detector and return the findings with ``FINDING_COLUMNS``.

    One event can produce multiple findings. Bucket-level findings have no ``record_id`` or
    ``source_type`` and store their samples as a JSON array. Each statement is scanned only once;
    see ``trailwatch.operators.sweep``.
    """
    scan = DetectionScan(events, profiles, forbidden, as_of, policy)
    findings = union_all([scan.event_findings(), scan.bucket_findings()])
    findings_with_layer = findings.withColumn("layer", detector_layer()).select(
        *FINDING_COLUMNS
    )
    return findings_with_layer.fillna("", SUBJECT_COLUMNS)


def detector_layer() -> Column:
    """Map the ``detector`` column to that detector's layer."""
    rule_detector_names = [
        detector.name for detector in DETECTORS if detector.layer == RULE_LAYER
    ]
    return when(col("detector").isin(rule_detector_names), RULE_LAYER).otherwise(
        BEHAVIOUR_LAYER
    )


def rank_daily_risk(findings: DataFrame, limit: int = 5) -> DataFrame:
    """Return each day's top users and objects, ranked by maximum score, then finding count."""
    entities = create_map(lit("user"), "user_name", lit("object"), "object_name")
    daily_totals = (
        _clear_object_lists(findings)
        .select(
            utc_date().alias("event_date"),
            explode(entities).alias("entity_type", "entity"),
            "anomaly_score",
        )
        .filter(col("entity") != "")
        .groupBy("event_date", "entity_type", "entity")
        .agg(F.max("anomaly_score").alias("top_score"), count("*").alias("findings"))
    )
    order_by = [desc("top_score"), desc("findings"), "entity"]
    return top_n_per_group(
        daily_totals, ["event_date", "entity_type"], order_by, limit, "risk_rank"
    ).select(
        "event_date", "entity_type", "risk_rank", "entity", "top_score", "findings"
    )


def build_investigation_notes(findings: DataFrame) -> DataFrame:
    """Build one note per detection and user from the top-scoring finding (latest on ties)."""
    sort_key = struct(
        (-col("anomaly_score")).alias("by_score"),
        (-unix_micros("event_time")).alias("by_time"),
        "record_id",
        "object_name",
        "event_time",
        "anomaly_score",
        "risk_category",
        "reason",
        "recommended_action",
    )
    return (
        _clear_object_lists(findings)
        .groupBy("detection_name", "user_name")
        .agg(count("*").alias("findings"), F.min(sort_key).alias("top"))
        .select("detection_name", "user_name", "findings", "top.*")
        .select(
            "detection_name",
            "user_name",
            "findings",
            "event_time",
            "anomaly_score",
            render_template(_NOTE_EVIDENCE_TEMPLATE).alias("evidence"),
            render_template("{reason} (score {anomaly_score}).").alias("finding"),
            render_template("{recommended_action}.").alias("recommendation"),
        )
        .withColumn("markdown", render_template(_NOTE_SECTION_TEMPLATE))
    )


def _clear_object_lists(findings: DataFrame) -> DataFrame:
    """Set ``object_name`` to an empty string where it holds a list of objects."""
    is_object_list = col("detector") == bursts.OBJECT_ENUMERATION.name
    return findings.withColumn(
        "object_name", when(is_object_list, "").otherwise(col("object_name"))
    )
