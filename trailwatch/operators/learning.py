"""Supervised anomaly scoring, trained on analyst labels instead of tuned by hand.

The model is a logistic regression over binary features. It is stored as a table of weights, so it
is easy to audit and can score events with a plain column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    zeroifnull,
)

from trailwatch.functions.columns import first_match
from trailwatch.functions.signals import (
    NO_DETECTION,
    is_failed_login,
    statement_has_keyword,
    object_or_statement_has_term,
)
from trailwatch.functions.times import HOUR, bucket_start
from trailwatch.operators.enrichment import add_content_flags, flag_outside_role
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.profiles import with_profile
from trailwatch.operators.rules import OUTSIDE_WORKING_HOURS
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

INTERCEPT = "intercept"

_EVENT_COLUMNS = ("record_id", "event_time", "user_name", "is_anomaly")
_ACTIVITY_THRESHOLDS = (2, 4, 8, 16, 32)


def build_event_features(
    events: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per record, with its features and ``is_anomaly`` (null if unlabelled).

    To avoid label leakage, no feature depends on a stored label, flag or score.
    """
    label = col("detection_name") if "detection_name" in events.columns else lit("")
    is_anomaly = first_match([(label == NO_DETECTION, False), (label != "", True)])
    feature_cols = (
        expr.eqNullSafe(True).alias(name)
        for name, expr in _feature_expressions(policy).items()
    )
    flagged_events = add_content_flags(
        events.withColumn("is_anomaly", is_anomaly), policy
    )
    records = materialize(
        flag_outside_role(with_profile(flagged_events, profiles))
        .select(*_EVENT_COLUMNS, bucket_start(HOUR).alias("hour"), *feature_cols)
        .distinct()
    )
    join_keys = ["user_name", "hour"]
    hourly_counts = (
        records.groupBy(*join_keys)
        .count()
        .filter(col("count") >= min(_ACTIVITY_THRESHOLDS))
    )
    rate_features = {
        f"{n}_events_in_hour": zeroifnull("count") >= n for n in _ACTIVITY_THRESHOLDS
    }
    return (
        lookup_join(records, hourly_counts, join_keys)
        .withColumns(rate_features)
        .drop("hour", "count")
    )


def train_weights(features: DataFrame) -> DataFrame:
    """Fit the model to the labelled rows of ``build_event_features``; return ``(signal, weight)``.

    Rows with identical features and label are first aggregated into one weighted row, so the
    training set stays small however long the history is. Coefficients are constrained to be
    non-negative; otherwise the model could learn that an incident type missing from a short
    history indicates lower risk.
    """
    feature_names = _feature_names(features)
    single_row_df = features.sparkSession.range(0, 1, numPartitions=1)
    # One all-false example per class acts as a weak prior and allows fitting without any labels.
    prior = single_row_df.select(
        explode(lit([False, True])).alias("is_anomaly"),
        *(lit(False).alias(name) for name in feature_names),
    )
    training_df = materialize(
        features.filter(isnotnull("is_anomaly"))
        .select(*prior.columns)
        .unionByName(prior)
        .groupBy(col("is_anomaly").cast("double").alias("label"), *feature_names)
        .count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1e-3,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(feature_names), [0.0] * len(feature_names)
        ),
    )
    model = estimator.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    weights = map_from_arrays(
        lit([INTERCEPT, *feature_names]),
        lit([model.intercept, *map(float, model.coefficients)]),
    )
    return single_row_df.select(explode(weights).alias("signal", "weight"))


def score_with_weights(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the anomaly ``probability`` for each row of ``build_event_features``."""
    weight_by_name = dict(weights.select("signal", "weight").collect())
    log_odds = sum(
        col(name).cast("int") * weight_by_name[name]
        for name in _feature_names(features)
    )
    probability = 1 / (1 + exp(-log_odds - weight_by_name[INTERCEPT]))
    return features.select(*_EVENT_COLUMNS, probability.alias("probability"))


def _feature_expressions(policy: Policy) -> dict[str, Column]:
    is_privileged = col("is_privileged_user")
    is_sensitive = col("is_sensitive_object")
    is_after_hours = col("is_after_hours")
    return {
        "privileged": is_privileged,
        "sensitive": is_sensitive,
        "after_hours": is_after_hours,
        "privileged_sensitive_after_hours": is_privileged
        & is_sensitive
        & is_after_hours,
        "outside_own_hours": OUTSIDE_WORKING_HOURS.rule.profile_test(policy),
        "outside_role": col("is_outside_expected_role"),
        "no_profile": isnull("role_name"),
        "break_glass": col("is_break_glass"),
        "failed_login": is_failed_login(policy),
        "high_risk": col("is_high_risk_statement"),
        "permission_change": statement_has_keyword(policy.permission_keywords),
        "financial_delete": statement_has_keyword(policy.delete_keywords)
        & object_or_statement_has_term(policy.financial_objects),
    }


def _feature_names(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name not in _EVENT_COLUMNS]
