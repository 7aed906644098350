"""Finding fields shared by all detectors: name, category, score, reason and recommended action."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit, named_struct

from trailwatch.functions.columns import render_template

RULE_LAYER = 1
BEHAVIOUR_LAYER = 2

SUBJECT_COLUMNS = (
    "record_id",
    "event_time",
    "user_name",
    "database_name",
    "object_name",
    "statement",
)
VERDICT_COLUMNS = (
    "detection_name",
    "risk_category",
    "anomaly_score",
    "reason",
    "recommended_action",
)
_MAX_SCORE = 2**31 - 1


@dataclass(frozen=True, kw_only=True)
class Detector:
    """Catalogue metadata for a detector. ``reason`` may contain ``{column}`` placeholders."""

    name: str
    layer: int
    detection_name: str
    risk_category: str
    base_score: int
    reason: str
    recommended_action: str

    def score(self, bonus: Column | None = None) -> Column:
        """Return the base score plus ``bonus`` as an int, capped so large bursts can't overflow."""
        if bonus is None:
            return lit(self.base_score)
        return least(bonus + self.base_score, lit(_MAX_SCORE)).cast("int")

    def verdict(self, bonus: Column | None = None) -> Column:
        """Return the ``VERDICT_COLUMNS`` as a single struct column."""
        values = (
            lit(self.detection_name),
            lit(self.risk_category),
            self.score(bonus),
            render_template(self.reason),
            lit(self.recommended_action),
        )
        return named_struct(
            *chain.from_iterable(zip(map(lit, VERDICT_COLUMNS), values))
        )

    def report(self, df: DataFrame, bonus: Column | None = None) -> DataFrame:
        """Convert rows to findings by adding the ``VERDICT_COLUMNS``."""
        with_verdict = df.withColumn("verdict", self.verdict(bonus))
        return with_verdict.select("*", "verdict.*").drop("verdict")
