"""Event count panels for the operations dashboard and the executive workbook.

Panels are declarative, so a whole page can be refreshed from a single scan of the events.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, isnotnull, lit, struct, when

from trailwatch.functions.columns import ColumnOrName, column, switch
from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import (
    is_anomaly,
    is_break_glass,
    action_or_statement_has_term,
)
from trailwatch.functions.times import (
    MINUTE,
    bucket_start,
    utc_date,
    utc_day_of_week,
    utc_hour,
)
from trailwatch.operators.grouping import explode_matching_tags, union_all
from trailwatch.operators.profiles import user_class, with_profile
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

# The detections that count as high-risk, and those that have a tile in the workbook.
SEVERE_DETECTIONS = (
    "DBA after-hours sensitive access",
    "Break-glass account used",
    "Suspicious DELETE on financial object",
    "Permission escalation",
)
TILED_DETECTIONS = (
    *SEVERE_DETECTIONS,
    "Query volume anomaly",
    "Out-of-role data access",
)


@dataclass(frozen=True)
class Panel:
    """A count of events filtered by ``where``, grouped by ``by`` and optionally limited to ``top``.

    For panels grouped by user, ``privilege='only'`` filters to privileged users and
    ``privilege='shown'`` adds the ``is_privileged_user`` column.
    """

    by: Mapping[str, ColumnOrName]
    where: Column | bool = True
    top: int | None = None
    privilege: Literal["only", "shown"] | None = None

    def count(self, events: DataFrame) -> DataFrame:
        """Aggregate profile-enriched events into this panel's grouping columns and ``events``."""
        keys = [column(value).alias(name) for name, value in self.by.items()]
        if self.privilege == "shown":
            keys.append(col("is_privileged_user"))
        elif self.privilege == "only":
            events = events.filter("is_privileged_user")
        counts = (
            events.filter(lit(self.where))
            .groupBy(*keys)
            .agg(F.count("*").alias("events"))
        )
        return self.cut(counts)

    def cut(self, counts: DataFrame) -> DataFrame:
        """Return the ``top`` groups by event count, or all groups if no limit is set."""
        return (
            counts.orderBy(desc("events"), *self.by).limit(self.top)
            if self.top
            else counts
        )


def timeline_panel(bucket: timedelta, where: Column | bool = True) -> Panel:
    """Return a panel that counts events per time bucket. Empty buckets produce no row."""
    return Panel({"bucket_start": bucket_start(bucket)}, where)


def dashboard_panels() -> dict[str, Panel]:
    """Return the dashboard's panels, which require the content flags and ``risk_category``."""
    by_user = {"user_name": "user_name"}
    by_object = {"object_name": "object_name"}
    timeline = timeline_panel(15 * MINUTE)
    is_failed_login = (
        col("risk_category") == "Authentication"
    ) & action_or_statement_has_term(["FAILED"])
    return {
        "timeline": timeline,
        "sources": Panel({"source_type": "source_type"}),
        "top_users": Panel(by_user, col("user_name") != "", top=20),
        "top_privileged": Panel(by_user, top=10, privilege="only"),
        "top_objects": Panel(by_object, col("object_name") != "", top=20),
        "sensitive_access": Panel(by_user | by_object, col("is_sensitive_object")),
        "failed_logins": Panel(
            by_user | {"bucket_start": bucket_start(5 * MINUTE)}, is_failed_login
        ),
        "after_hours": Panel(by_user, col("is_after_hours"), privilege="shown"),
        "heatmap": Panel({"day_of_week": utc_day_of_week(), "hour_of_day": utc_hour()}),
        "privileged_timeline": Panel(by_user | timeline.by, privilege="only"),
    }


def aggregate_panels(
    events: DataFrame, panels: Mapping[str, Panel], profiles: DataFrame
) -> DataFrame:
    """Compute the counts of all panels in one DataFrame. Columns unused by a panel are null.

    Events are aggregated first, so only the counts are shuffled and joined to the profiles.
    """
    keys = list(dict.fromkeys(key for panel in panels.values() for key in panel.by))

    def grouping_column(key: str) -> Column:
        exprs_by_panel = {
            name: column(panel.by[key])
            for name, panel in panels.items()
            if key in panel.by
        }
        return switch("panel", exprs_by_panel).alias(key)

    counts = (
        explode_matching_tags(
            events, {name: lit(panel.where) for name, panel in panels.items()}, "panel"
        )
        .groupBy("panel", *map(grouping_column, keys))
        .agg(F.count("*").alias("events"))
    )
    privilege_mode = switch(
        "panel", {name: panel.privilege for name, panel in panels.items()}
    )
    is_privileged = col("is_privileged_user")
    privilege_column = when(privilege_mode == "shown", is_privileged).alias(
        "is_privileged_user"
    )
    return (
        with_profile(counts, profiles)
        .filter(is_privileged | ~privilege_mode.eqNullSafe("only"))
        .select(*counts.columns, privilege_column)
    )


def apply_panel_limits(counts: DataFrame, panels: Mapping[str, Panel]) -> DataFrame:
    """Apply top-N limits to ``aggregate_panels`` output. Only panels with ``top`` are sorted."""
    counts, panel = materialize(counts), col("panel")
    limited_panels = [name for name in panels if panels[name].top]
    top_counts = (
        panels[name].cut(counts.filter(panel == name)) for name in limited_panels
    )
    return union_all([counts.filter(~panel.isin(limited_panels)), *top_counts])


def union_history_and_live(history: DataFrame, live: DataFrame | None) -> DataFrame:
    """Union the labelled history with the live events, adding an ``is_history`` flag.

    Live events have no stored labels, so they count as events but never as anomalies.
    """
    labelled = history.withColumn("is_history", lit(True))
    if live is None:
        return labelled
    unlabelled = live.withColumns({"is_history": lit(False), "detection_name": lit("")})
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def build_workbook_panels(
    events: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the 'overview', 'detections', 'timeline' and 'classes' panels.

    ``events`` is the output of ``union_history_and_live``. The first two panels are rows of tiles
    and include zero counts. 'classes' is pre-aggregated by user, so the profile lookup runs per
    user rather than per event.
    """
    detection = col("detection_name")
    overview_conditions = {
        "all_events": lit(True),
        "anomalies": is_anomaly(),
        "high_risk_anomalies": detection.isin(*SEVERE_DETECTIONS),
        "privileged_anomalies": is_anomaly() & col("is_privileged_user"),
        "sensitive_accesses": has_term("object_name", policy.customer_objects),
        "break_glass_uses": is_break_glass(policy),
    }
    cells = array(
        *(
            when(condition, _panel_cell("overview", label))
            for label, condition in overview_conditions.items()
        ),
        when(detection.isin(*TILED_DETECTIONS), _panel_cell("detections", detection)),
        when(
            col("is_history"), _panel_cell("timeline", col("source_type"), utc_date())
        ),
        when(col("user_name") != "", _panel_cell("classes", col("user_name"))),
    )
    tiles = array(
        *(_panel_cell("overview", label) for label in overview_conditions),
        *(_panel_cell("detections", label) for label in TILED_DETECTIONS),
    )
    zero_counts = events.sparkSession.range(0, 1, numPartitions=1).select(
        inline(tiles), lit(0).alias("events")
    )
    counts = (
        events.select(inline(cells), lit(1).alias("events"))
        .filter(isnotnull("panel"))
        .unionByName(zero_counts)
        .groupBy("panel", "label", "event_date")
        .agg(F.sum("events").alias("events"))
    )
    label = switch("panel", {"classes": user_class()}, otherwise=col("label"))
    return (
        with_profile(counts.withColumn("user_name", col("label")), profiles)
        .groupBy("panel", label.alias("label"), "event_date")
        .agg(F.sum("events").alias("events"))
    )


def _panel_cell(
    panel: str, label: Column | str, event_date: Column | None = None
) -> Column:
    return struct(
        lit(panel).alias("panel"),
        lit(label).alias("label"),
        lit(event_date).cast("date").alias("event_date"),
    )
