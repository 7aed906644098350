"""Run all sixteen detectors with a single text search of each statement.

Each statement is matched against all terms and keywords at once: the policy's, the forbidden terms
and the profiles' allowed schemas. Downstream predicates read only the resulting short match summary,
or *gist* (see ``trailwatch.functions.lexicon``). Candidate events are materialized with the names
of the predicates they matched, so no predicate is evaluated twice either.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    split,
    substring,
    to_json,
    when,
)

from trailwatch.functions.lexicon import Lexicon
from trailwatch.functions.matching import has_term
from trailwatch.functions.signals import is_failed_login, object_or_statement_has_term
from trailwatch.functions.times import BaselineSplit
from trailwatch.operators import baselines, bursts, rules, series, watchlists
from trailwatch.operators.findings import SUBJECT_COLUMNS, Detector
from trailwatch.operators.grouping import filter_without_pushdown, union_all
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.rules import RowDetector, Rule
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

# Limits on the lookup table terms compiled into the search pattern. If either is exceeded,
# predicates fall back to reading the full statement.
MAX_TABLE_TERMS = 10_000
_MAX_TERM_LENGTH = 256

_SENSITIVE_OBJECT_DETECTOR = RowDetector(
    **vars(baselines.SENSITIVE_OBJECT_ANOMALY),
    rule=Rule(lambda policy: object_or_statement_has_term(policy.customer_objects)),
)
_ADMIN_UNUSUAL_OBJECT_DETECTOR = RowDetector(
    **vars(baselines.ADMIN_UNUSUAL_OBJECTS),
    rule=Rule(
        lambda policy: has_term("object_name", policy.unusual_for_admins),
        rules.is_administrator,
    ),
)
_BASELINE_DETECTORS = (_SENSITIVE_OBJECT_DETECTOR, _ADMIN_UNUSUAL_OBJECT_DETECTOR)

DETECTORS = (
    *rules.ROW_DETECTORS,
    *_BASELINE_DETECTORS,
    watchlists.CROSS_DOMAIN_ACCESS,
    bursts.FAILED_LOGIN_BURSTS,
    bursts.VIP_FIELD_SPIKES,
    bursts.OBJECT_ENUMERATION,
    series.QUERY_VOLUME_ANOMALY,
)


class DetectionScan:
    """Eagerly scans the events on construction and derives findings from two materialized tables.

    ``suspects`` holds the events that matched any predicate, with the detector names in ``passed``,
    the full statement in ``text`` and its gist in ``statement``. The two detectors that aggregate
    over all events do not read statements, and run concurrently with the text search.
    """

    def __init__(
        self,
        events: DataFrame,
        profiles: DataFrame,
        forbidden_terms: DataFrame,
        as_of: datetime,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self._profiles = profiles
        self._forbidden = forbidden_terms
        self._policy = policy
        self._horizon = BaselineSplit(as_of)

        def materialize_activity_findings() -> DataFrame:
            activity = materialize(bursts.aggregate_user_activity(events, policy))
            return materialize(build_activity_findings(activity, as_of))

        with ThreadPoolExecutor(1) as pool:
            activity_future = pool.submit(materialize_activity_findings)
            self.suspects = materialize(self._search(events))
            self._by_activity = activity_future.result()

    def candidates(
        self, detectors: Iterable[Detector], output_column: str = "detector"
    ) -> DataFrame:
        """Return one row per candidate event and given detector whose event predicate it matched."""
        hits = self.suspects.withColumn(output_column, explode("passed")).drop("passed")
        return hits.filter(
            col(output_column).isin([detector.name for detector in detectors])
        )

    def event_findings(self) -> DataFrame:
        """Return the event-level findings, identified by ``detector``."""
        detectors = (*rules.ROW_DETECTORS, *_BASELINE_DETECTORS)
        extra_columns = ["source_type", "text"]
        hits = union_all(
            [self.candidates(rules.ROW_DETECTORS, "rule_name"), self._unprecedented()]
        )
        rule_findings = rules.hits_to_findings(
            hits, detectors, self._profiles, self._policy, extra_columns
        )
        watchlist_candidates = self.candidates([watchlists.CROSS_DOMAIN_ACCESS])
        watchlist_findings = watchlists.detect_forbidden_access(
            watchlist_candidates,
            self._profiles,
            self._forbidden,
            [*extra_columns, "detector"],
        )
        return _restore_full_statement(union_all([rule_findings, watchlist_findings]))

    def bucket_findings(self) -> DataFrame:
        """Return the time-bucket findings, identified by ``detector``. Samples are JSON arrays."""
        failed_logins, field_reads = (
            _restore_full_statement(self.candidates([detector]))
            for detector in (bursts.FAILED_LOGIN_BURSTS, bursts.VIP_FIELD_SPIKES)
        )
        login_bursts = bursts.failed_login_bursts(failed_logins, self._policy)
        login_bursts = login_bursts.withColumn(
            "statement", to_json("sample_statements")
        )
        return union_all(
            [
                _with_detector_name(login_bursts, bursts.FAILED_LOGIN_BURSTS),
                _with_detector_name(
                    bursts.count_field_reads(field_reads), bursts.VIP_FIELD_SPIKES
                ),
                self._by_activity,
            ]
        )

    def _search(self, events: DataFrame) -> DataFrame:
        policy = self._policy
        baseline_split = self._horizon
        gist, may_be_forbidden = self._matchers()
        in_time_range = baseline_split.is_recent() | baseline_split.is_baseline()
        predicates = {
            **{
                detector: detector.rule.event_test(policy)
                for detector in rules.ROW_DETECTORS
            },
            **{
                detector: in_time_range & detector.rule.event_test(policy)
                for detector in _BASELINE_DETECTORS
            },
            watchlists.CROSS_DOMAIN_ACCESS: may_be_forbidden,
            bursts.FAILED_LOGIN_BURSTS: is_failed_login(policy),
            bursts.VIP_FIELD_SPIKES: bursts.reads_watched_fields(policy),
        }
        matched_detectors = concat_ws(
            " ",
            *(
                when(predicate, detector.name)
                for detector, predicate in predicates.items()
            ),
        )
        tagged_events = (
            rules.flag_off_duty_candidates(events, self._profiles, events)
            .withColumns({"text": col("statement"), "statement": gist})
            .withColumn("keywords", col("statement"))
            .withColumn("passed", matched_detectors)
        )
        return filter_without_pushdown(tagged_events, col("passed") != "").select(
            *SUBJECT_COLUMNS,
            *("source_type", "action_name", "text"),
            split("passed", " ").alias("passed"),
        )

    def _matchers(self) -> tuple[Column, Column]:
        """Return the statement's gist and a forbidden-term prefilter with no false negatives."""
        forbidden_terms = self._forbidden.selectExpr(
            "forbidden_term AS term", "true AS is_barred"
        )
        allowed_schemas = self._profiles.selectExpr("explode(allowed_schemas)", "false")
        term = substring("term", 1, _MAX_TERM_LENGTH + 1)
        terms = (
            forbidden_terms.union(allowed_schemas)
            .filter(term != "")
            .select(term, "is_barred")
            .distinct()
        )
        term_rows = terms.take(MAX_TABLE_TERMS + 1)
        if len(term_rows) > MAX_TABLE_TERMS or any(
            len(row[0]) > _MAX_TERM_LENGTH for row in term_rows
        ):
            return col("statement"), watchlists.watchlist_prefilter(
                self._forbidden, "forbidden_term"
            )
        full_lexicon = Lexicon(
            [*self._policy.terms, *dict(term_rows)], self._policy.vocabulary
        )
        forbidden_lexicon = Lexicon(
            term for term, is_forbidden in term_rows if is_forbidden
        )
        search_text = concat_ws(" ", "object_name", "statement")
        return full_lexicon.gist("statement"), forbidden_lexicon.may_be_in(search_text)

    def _unprecedented(self) -> DataFrame:
        """Return recent hits on objects that are absent from the user's baseline.

        A baseline event that mentions customer data only in its statement does not count as prior
        access.
        """
        hits = self.candidates(_BASELINE_DETECTORS, "rule_name")
        join_keys = ["rule_name", *baselines.USER_OBJECT_KEY]
        is_admin_rule = col("rule_name") == _ADMIN_UNUSUAL_OBJECT_DETECTOR.name
        is_baseline_eligible = is_admin_rule | has_term(
            "object_name", self._policy.customer_objects
        )
        baseline_keys = (
            hits.filter(self._horizon.is_baseline() & is_baseline_eligible)
            .select(*join_keys)
            .distinct()
        )
        return lookup_join(
            hits.filter(self._horizon.is_recent()),
            baseline_keys,
            join_keys,
            "left_anti",
        )


def build_activity_findings(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return object enumeration and query volume findings, identified by ``detector``.

    ``activity`` is the output of ``bursts.aggregate_user_activity``.
    """
    volume_findings = series.query_volume_anomaly(activity, as_of, counted_in="queries")
    enumeration_findings = bursts.build_enumeration_findings(activity).withColumn(
        "object_name", to_json("objects")
    )
    return union_all(
        [
            _with_detector_name(enumeration_findings, bursts.OBJECT_ENUMERATION),
            _with_detector_name(volume_findings, series.QUERY_VOLUME_ANOMALY),
        ]
    )


def _with_detector_name(findings: DataFrame, detector: Detector) -> DataFrame:
    return findings.withColumn("detector", lit(detector.name))


def _restore_full_statement(df: DataFrame) -> DataFrame:
    return df.drop("statement").withColumnRenamed("text", "statement")
