"""The unified audit table as a persistent SQL table function, evaluated at query time.

    SELECT * FROM unified_audit_at(TIMESTAMP '2025-04-01 00:00:00Z') WHERE anomaly_score >= 100

The function references the feed directories rather than specific files or rows. Spark lists them
on every query, so new loads and profile changes are visible immediately. The timestamp argument
only sets the baseline for ``is_new_object_for_user``; it does not filter rows. Spark inlines the
function, so predicate pushdown and column pruning apply, and the extra ``event_date`` column
enables partition pruning.

The definition is rendered from ``unified_view.sql`` with the policy's patterns and weights. The
result is plain Spark SQL, so consumers need neither Python nor this library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from trailwatch.functions.columns import quote_identifier, sql_text
from trailwatch.functions.lexicon import Lexicon
from trailwatch.functions.matching import keyword_regex, term_pattern_sql, term_regex
from trailwatch.functions.signals import NO_DETECTION
from trailwatch.functions.times import DAY, HOUR, BaselineSplit, epoch_micros, to_micros
from trailwatch.operators import enrichment
from trailwatch.operators.profiles import ALL_SCHEMAS
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources import feeds, host_log, schemas
from trailwatch.sources.feed_store import FeedStore
from trailwatch.sources.files import Folder
from trailwatch.sources.readers import InputTable

DEFAULT_NAME = "unified_audit_at"

_TERM_LISTS = (
    "sensitive_objects",
    "financial_objects",
    "permission_actions",
    "schema_actions",
)
_KEYWORD_LISTS = (
    "high_risk_keywords",
    "permission_keywords",
    "schema_keywords",
    "modification_keywords",
)


class LiveView:
    """A named SQL table function over a feed store, which also holds its versioned definitions."""

    def __init__(
        self, spark: SparkSession, feed_store: str, name: str = DEFAULT_NAME
    ) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain SQL name")
        self.name = name
        self._spark = spark
        self._store = FeedStore(spark, feed_store)
        self._editions = Folder(spark, f"{feed_store}/views/{name}")

    def publish(
        self,
        profiles: InputTable,
        action_codes: InputTable,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        """Create or replace the function in the catalog, and save it as a versioned SQL script.

        The catalog function is visible to all sessions of this application, and to later
        applications if there is a metastore. The script needs no metastore. A missing feed reads as
        empty until its first load.
        """
        tables = {
            feed.name: f"parquet.{quote_identifier(self._store.declare(feed))}"
            for feed in schemas.AUDIT_FEEDS
        }
        tables["access_profiles"] = profiles.as_sql()
        tables["action_codes"] = action_codes.as_sql(or_empty=True)
        template = Template(
            files(__package__).joinpath("unified_view.sql").read_text("utf-8")
        )
        definition = self.name + template.substitute(
            tables | _feed_template_params() | _policy_template_params(policy)
        )

        self._spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {self.name}")
        self._spark.sql(f"CREATE OR REPLACE FUNCTION {definition}")
        latest_version = int(
            (self._editions.last_name("*.sql") or "0").removesuffix(".sql")
        )
        script = f"CREATE OR REPLACE TEMPORARY FUNCTION {definition};\n"
        self._editions.create_text(f"{latest_version + 1:06d}.sql", script)

    def script(self) -> str:
        """Return the latest published DDL, which creates a session-scoped temporary function."""
        latest_file = self._editions.last_name("*.sql")
        if latest_file is None:
            raise FileNotFoundError(
                f"nothing has been published in {self._editions.path}"
            )
        return self._editions.read_text(latest_file)

    def attach(self) -> None:
        """Register the latest published definition in this session, from any application."""
        self._spark.sql(self.script())

    def read(self, as_of: datetime) -> DataFrame:
        """Query the function in this session with ``as_of`` as its timestamp argument."""
        as_of_sql = f"timestamp_micros({epoch_micros(as_of)})"
        return self._spark.sql(f"SELECT * FROM {self.name}({as_of_sql})")


def _feed_template_params() -> dict[str, str]:
    field_exprs = (
        f"regexp_extract(other_fields, {sql_text(pattern)}, 1) AS {name}"
        for name, pattern in host_log.FIELD_PATTERNS.items()
    )
    return {
        "structured_source": sql_text(feeds.STRUCTURED_SOURCE),
        "host_source": sql_text(feeds.HOST_SOURCE),
        "history_time": feeds.HISTORY_TIME_EXPR,
        "database_engine": sql_text(host_log.DATABASE_ENGINE_PATTERN),
        "audit_words": sql_text(term_regex(host_log.AUDIT_KEYWORDS)),
        "audit_fields": sql_text(term_regex(host_log.AUDIT_FIELDS)),
        "statement_field": sql_text(host_log.STATEMENT_FIELD_PATTERN),
        "statement_and_rest": ", ".join(
            map(sql_text, host_log.STRIP_STATEMENT_REPLACEMENT)
        ),
        "host_fields": ",\n           ".join(field_exprs),
    }


def _policy_template_params(policy: Policy) -> dict[str, str | int]:
    term_lists = {name: getattr(policy, name) for name in _TERM_LISTS}
    term_lists |= {
        "login_terms": enrichment.LOGIN_TERMS,
        "delete_terms": policy.delete_keywords,
    }
    statement_terms = (
        *policy.sensitive_objects,
        *enrichment.LOGIN_TERMS,
        *policy.delete_keywords,
    )
    score_exprs = (
        f"int({flag}) * {weight:d}"
        for flag, weight in enrichment.weights(policy).items()
    )
    explanation_exprs = (
        f"if({flag}, '{text}; ', '')"
        for flag, text in enrichment.FLAG_DESCRIPTIONS.items()
    )
    return {
        **{name: sql_text(term_regex(terms)) for name, terms in term_lists.items()},
        **{
            name: sql_text(keyword_regex(getattr(policy, name)))
            for name in _KEYWORD_LISTS
        },
        "gist": Lexicon(statement_terms, policy.vocabulary).gist_sql("statement"),
        "scope_pattern": term_pattern_sql("listed"),
        "all_schemas": sql_text(ALL_SCHEMAS),
        "break_glass_accounts": _sql_string_array(
            name.lower() for name in policy.break_glass_accounts
        ),
        "front_line_roles": _sql_string_array(policy.front_line_roles),
        "opening_hour": policy.opening_hour,
        "closing_hour": policy.closing_hour,
        "hour": to_micros(HOUR),
        "day": to_micros(DAY),
        "recent": to_micros(BaselineSplit.recent),
        "lookback": to_micros(BaselineSplit.lookback),
        "no_detection": sql_text(NO_DETECTION),
        "score": " + ".join(score_exprs),
        "explanation": " || ".join(explanation_exprs),
    }


def _sql_string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)"
