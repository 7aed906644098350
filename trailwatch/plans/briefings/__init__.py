"""Jobs that collect evidence and explain it with a language model. See ``trailwatch.models``.

``mask`` redacts literals and comments in statements before they are bundled for a model. Rerunning
a job with the same ``out`` and model sends only the prompts that have no cached response; a new
``model_name`` resends every prompt.

With ``quota``, a job is rate limited to that many tokens per minute, as measured by ``clock``, and
sends the highest-risk evidence first. Rate-limited runs use a separate response cache.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, when, xxhash64

from trailwatch.functions.masking import mask_statement
from trailwatch.functions.signals import worst_first
from trailwatch.functions.times import DAY, MINUTE, as_utc
from trailwatch.models import (
    CALL_TIMEOUT,
    Model,
    template_stand_in,
    unreliable_stand_in,
)
from trailwatch.operators import evidence, explanations
from trailwatch.operators.answers import AnswerLog
from trailwatch.operators.dispatch import Dispatcher, with_token_estimates
from trailwatch.operators.grading import grade_replies
from trailwatch.operators.grouping import flag_top_n, top_n_per_group
from trailwatch.plans.inputs import DEFAULT_AS_OF, DataSource, JobInputs
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.quota import (
    TOKENS_PER_MINUTE,
    Clock,
    RateLimitedFakeModel,
    FakeClock,
    SystemClock,
)
from trailwatch.sources import schemas
from trailwatch.sources.markdown import save_report
from trailwatch.sources.scratch import materialize, resolve_output_folder
from trailwatch.sources.store import BatchId, VersionedTable

logger = logging.getLogger(__name__)


def scored_evidence(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 25,
) -> DataFrame:
    """Return the last day's top evidence, ranked by a score that needs no baseline."""
    return (
        _get_anomaly_candidates(spark, data_dir, as_of, policy)
        .orderBy(*worst_first())
        .limit(limit)
    )


def privileged_summary(
    spark: SparkSession, data_dir: DataSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each privileged user's activity over the last day."""
    inputs = JobInputs.last(spark, data_dir, DAY, as_of)
    return evidence.summarize_privileged_activity(
        inputs.structured, inputs.profiles, as_of
    )


def sensitive_evidence(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    limit: int = 50,
) -> DataFrame:
    """Return the latest accesses to sensitive customer data within the last day."""
    events = JobInputs.last(spark, data_dir, DAY, as_of).structured
    return evidence.collect_sensitive_evidence(events, as_of, policy, limit)


def user_evidence(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    users: Sequence[str] | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return each user's latest events within the last day, as context for an anomaly."""
    events = JobInputs.last(spark, data_dir, DAY, as_of).structured
    return evidence.user_evidence(events, as_of, users, limit)


def evidence_bundles(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    max_chars: int = evidence.MAX_BUNDLE_CHARS,
    mask: bool = False,
) -> DataFrame:
    """Serialize each user's top-scoring evidence as one JSON array that fits in a model request."""
    candidates = _get_anomaly_candidates(spark, data_dir, as_of, policy, mask)
    return evidence.evidence_bundles(candidates, ["user_name"], max_chars)


def explain_batch(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    model: Model = unreliable_stand_in,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    concurrency: int | None = None,
    time_limit: timedelta = CALL_TIMEOUT,
    model_name: str | None = None,
    mask: bool = False,
    quota: int | None = None,
    clock: Clock | None = None,
) -> DataFrame:
    """Generate all four report kinds for each user's bundle, and store the prompts and responses.

    A call that fails or times out is retried once. If the retry fails, its row records the error.
    """
    bundles = evidence_bundles(
        spark, data_dir, as_of=as_of, policy=policy, mask=mask
    ).withColumns(
        {
            "subject": col("user_name"),
            "kind": explode(lit(list(explanations.REPORT_KINDS))),
        }
    )
    output_dir = resolve_output_folder(spark, out, "answers")
    cache = AnswerLog(
        f"{output_dir}/replies", model, model_name, concurrency, time_limit
    )
    responses = _request_and_store_explanations(
        bundles, cache, output_dir, quota, clock
    )
    return responses.select(
        "user_name",
        "kind",
        "max_tokens",
        "system_prompt",
        "user_prompt",
        "attempts",
        "answer",
        "error_text",
    )


def model_quota_dispatch(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    model: Model | None = None,
    quota: int = TOKENS_PER_MINUTE,
    clock: Clock | None = None,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    concurrency: int = Dispatcher.concurrency,
    batch_minutes: int | None = None,
    time_limit: timedelta = CALL_TIMEOUT,
    model_name: str | None = None,
    mask: bool = False,
) -> DataFrame:
    """Send the ``explain_batch`` prompts within a tokens-per-minute quota, highest score first.

    Throttled calls are retried after a delay, so no prompt is dropped. Responses are persisted
    every ``batch_minutes``. Without a model, the job is a dry run with a fake model and simulated
    waits; ``send_minute`` then shows how long a real run would take. A prompt that fails twice for
    any other reason has no answer, and its error is stored in ``out``.
    """
    candidates = materialize(
        _get_anomaly_candidates(spark, data_dir, as_of, policy, mask)
    )
    bundles = evidence.evidence_bundles(candidates, ["user_name"]).withColumns(
        {
            "subject": col("user_name"),
            "kind": explode(lit(list(explanations.REPORT_KINDS))),
        }
    )
    prompts = explanations.build_explanation_prompts(bundles).drop("bundle")
    clock = clock or (SystemClock() if model else FakeClock())
    default_batch_minutes = (
        DAY // MINUTE if isinstance(clock, FakeClock) else Dispatcher.batch_minutes
    )
    dispatcher = Dispatcher(
        f"{resolve_output_folder(spark, out, 'dispatch')}/replies-metered",
        model or RateLimitedFakeModel(quota),
        quota,
        clock,
        model_name,
        concurrency,
        batch_minutes or default_batch_minutes,
        time_limit,
    )
    prompts_with_tokens = with_token_estimates(prompts, candidates, ["user_name"])
    return dispatcher.answer(
        prompts_with_tokens, _priority_sort_columns(prompts_with_tokens)
    ).select(
        "user_name",
        "kind",
        "top_score",
        "queue_position",
        "tokens",
        "send_minute",
        "answer",
    )


def model_explanations(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    model: Model = template_stand_in,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    concurrency: int | None = None,
    time_limit: timedelta = CALL_TIMEOUT,
    model_name: str | None = None,
    quota: int | None = None,
    clock: Clock | None = None,
) -> DataFrame:
    """Generate explanations of the day's anomalies, cases and overall activity, with citations.

    Literals are masked before statements leave the cluster. If a response has no citations or cites
    a record outside its evidence, ``explanation`` is null and the text is only stored in ``out``.
    """
    candidates = _get_anomaly_candidates(spark, data_dir, as_of, policy, mask=True)
    output_dir = resolve_output_folder(spark, out, "explanations")
    cache = AnswerLog(
        f"{output_dir}/replies", model, model_name, concurrency, time_limit
    )
    responses = _request_and_store_explanations(
        explanations.build_report_bundles(candidates), cache, output_dir, quota, clock
    )
    return explanations.check_citations(responses).select(
        "kind",
        "subject",
        "total_rows",
        "kept_rows",
        "top_score",
        when(col("is_grounded"), col("answer")).alias("explanation"),
        "is_grounded",
        "cited_records",
        "invented_records",
        "attempts",
        "error_text",
    )


def explanation_drift_check(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    model: Model = template_stand_in,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    tolerance: float = 0.05,
    concurrency: int | None = None,
    time_limit: timedelta = CALL_TIMEOUT,
    model_name: str | None = None,
    baseline_trial: int = 1,
    cases_per_detection: int | None = None,
    quota: int | None = None,
    clock: Clock | None = None,
) -> DataFrame:
    """Evaluate the model on the history's labelled anomalies, with the labels withheld.

    For each detection, report how often the model agrees with the analysts and how often it cites
    nonexistent records. Each completed run appends a numbered trial to the grades in ``out``. Drift
    is a drop in agreement relative to ``baseline_trial``. To reduce cost, set
    ``cases_per_detection``: every trial then uses the same deterministic sample of anomalies.
    """
    output_dir = resolve_output_folder(spark, out, "drift_check")
    grades_table = VersionedTable(spark, f"{output_dir}/grades")
    trial = (grades_table.last_number("trial") or 0) + 1
    cases = explanations.build_blind_cases(JobInputs(spark, data_dir).labelled, policy)
    if cases_per_detection is not None:
        hash_order = [xxhash64("subject"), "subject"]
        cases = top_n_per_group(
            cases, ["known_detection"], hash_order, cases_per_detection
        ).drop("rank")
    cache = AnswerLog(
        f"{output_dir}/replies/{trial}", model, model_name, concurrency, time_limit
    )
    responses = _request_and_store_explanations(
        cases, cache, f"{output_dir}/answers", quota, clock
    )
    grades = explanations.grade_diagnoses(responses)
    grades_table.append(grades.withColumn("trial", lit(trial)), BatchId("trial", trial))
    trials = explanations.flag_drift(grades_table.read(), baseline_trial, tolerance)
    return trials.filter(col("trial") == trial)


def explanation_grades(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Grade each recorded model response against its anomaly for hallucinations and omissions."""
    inputs = JobInputs(spark, data_dir)
    return grade_replies(inputs.read(schemas.MODEL_REPLIES), inputs.labelled)


def risk_summary_run(
    spark: SparkSession,
    data_dir: DataSource,
    *,
    model: Model | None = None,
    out: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 20,
    policy: Policy = DEFAULT_POLICY,
    time_limit: timedelta = CALL_TIMEOUT,
    mask: bool = False,
) -> DataFrame:
    """Collect the latest stored and live anomalies and summarize the highest-risk ones in a report.

    Return all the evidence, with ``in_report`` flagging the rows selected for the model. If there
    is no model or no evidence, or the model call fails twice, the previous report remains current.
    """
    inputs = JobInputs.last(spark, data_dir, 2 * DAY, as_of)
    merged_evidence = evidence.merge_evidence(
        inputs.labelled, inputs.structured, as_of, policy
    )
    flagged_evidence = flag_top_n(
        merged_evidence, [*worst_first(), "origin"], limit, "in_report"
    )
    top_evidence = _mask_statements_if_enabled(
        flagged_evidence.filter("in_report"), mask
    )
    if model is not None and (
        summary := _generate_summary(top_evidence, model, time_limit)
    ):
        heading = f"# Database risk summary as of {as_utc(as_of):%Y-%m-%d %H:%M} UTC"
        save_report(
            spark,
            resolve_output_folder(spark, out, "risk_summary"),
            f"{heading}\n\n{summary}\n",
        )
    return flagged_evidence


def _get_anomaly_candidates(
    spark: SparkSession,
    data_dir: DataSource,
    as_of: datetime,
    policy: Policy,
    mask: bool = False,
) -> DataFrame:
    inputs = JobInputs.last(spark, data_dir, DAY, as_of)
    candidates = evidence.evidence_candidates(
        inputs.structured, inputs.profiles, as_of, policy
    )
    return _mask_statements_if_enabled(candidates, mask)


def _mask_statements_if_enabled(df: DataFrame, mask: bool) -> DataFrame:
    return df.withColumn("statement", mask_statement()) if mask else df


def _request_and_store_explanations(
    bundles: DataFrame,
    cache: AnswerLog,
    path: str,
    quota: int | None,
    clock: Clock | None,
) -> DataFrame:
    prompts = explanations.build_explanation_prompts(bundles)
    if quota is None:
        responses = cache.answer(prompts)
    else:
        dispatcher = Dispatcher(
            f"{cache.path}-metered",
            cache.model,
            quota,
            clock or SystemClock(),
            cache.name,
            cache.concurrency or Dispatcher.concurrency,
            time_limit=cache.time_limit,
        )
        responses = dispatcher.answer(prompts, _priority_sort_columns(prompts))
    table = VersionedTable(bundles.sparkSession, path)
    table.replace(responses)
    return table.read()


def _priority_sort_columns(prompts: DataFrame) -> list[Column]:
    score_order = [desc("top_score")] if "top_score" in prompts.columns else []
    return [*score_order, col("subject"), col("kind")]


def _generate_summary(
    top_evidence: DataFrame, model: Model, time_limit: timedelta
) -> str | None:
    key_columns = {
        "kind": lit("daily_summary"),
        "subject": lit(explanations.ALL_USERS_SUBJECT),
    }
    bundle = evidence.evidence_bundles(
        top_evidence.withColumns(key_columns), list(key_columns)
    )
    prompt = explanations.build_explanation_prompts(bundle)
    response = explanations.call_model(
        prompt, model, concurrency=1, time_limit=time_limit
    ).first()
    if response and response.error_text:
        logger.warning(
            "The model failed, so the earlier report stands: %s", response.error_text
        )
    return response.answer if response else None
