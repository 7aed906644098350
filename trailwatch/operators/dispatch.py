"""Dispatch a queue of prompts within a model's tokens-per-minute quota.

Requests are assigned to one-minute slots (``build_dispatch_schedule``) and sent in multi-minute
batches. Each batch is partitioned across workers, and each worker stays within its share of the
per-minute quota (``quota``). Responses are persisted, and pending requests are rescheduled ahead
of lower-priority ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from math import ceil

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    least,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailwatch import quota
from trailwatch.functions.columns import ColumnOrName
from trailwatch.models import CALL_TIMEOUT, Model, Request
from trailwatch.operators.answers import request_key
from trailwatch.operators.evidence import MAX_BUNDLE_CHARS
from trailwatch.operators.explanations import REQUEST_COLUMNS
from trailwatch.operators.timetable import DispatchSchedule, build_dispatch_schedule
from trailwatch.sources.loads import LoadDirectory
from trailwatch.sources.scratch import materialize

# Pickle by value so that executors can enforce the quota without this package installed.
cloudpickle.register_pickle_by_value(quota)

_CHARS_PER_TOKEN = 4
_TOKEN_ESTIMATE_FIELDS = (
    "user_name",
    "database_name",
    "object_name",
    "client_ip",
    "statement",
)
_OUTCOME_SCHEMA = pa.schema(
    {
        "request_key": pa.string(),
        "minute": pa.int64(),
        "failures": pa.int32(),
        "answer": pa.string(),
        "error_text": pa.string(),
    }
)


class ModelUnavailableError(RuntimeError):
    """The model kept rejecting requests. Responses so far are saved; a rerun sends the rest."""


def with_token_estimates(
    prompts: DataFrame, evidence: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``tokens``: ``max_tokens`` plus the estimated token count of the group's evidence."""
    char_count = F.sum(
        sum(length(name).cast("long") for name in _TOKEN_ESTIMATE_FIELDS)
    )
    token_estimate = F.ceil(least(char_count, lit(MAX_BUNDLE_CHARS)) / _CHARS_PER_TOKEN)
    joined = prompts.join(
        evidence.groupBy(*group_keys).agg(token_estimate.alias("tokens")),
        list(group_keys),
    )
    return joined.withColumn("tokens", (col("tokens") + col("max_tokens")).cast("int"))


@dataclass(frozen=True)
class Dispatcher:
    """Rate-limited dispatcher that sends prompts to a model and stores responses under ``path``.

    An interruption loses the responses of at most one batch of ``batch_minutes``. ``name``
    identifies the model, as in ``AnswerLog``. The run fails after ``patience`` consecutive
    batches without a response.
    """

    path: str
    model: Model
    tokens_per_minute: int = quota.TOKENS_PER_MINUTE
    clock: quota.Clock = field(default_factory=quota.SystemClock)
    name: str | None = None
    concurrency: int = 4
    batch_minutes: int = 15
    time_limit: timedelta = CALL_TIMEOUT
    patience: int = 8

    def answer(self, prompts: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Add ``queue_position``, ``send_minute``, ``attempts``, ``answer`` and ``error_text``.

        ``prompts`` must contain the request columns. Token cost is read from ``tokens`` if present
        and otherwise estimated from the prompt length. Requests are deduplicated, and those with a
        cached answer are skipped. ``send_minute`` is relative to the earliest stored call.
        Rate-limit rejections do not count as attempts. A call that fails twice records its error
        and is retried on the next run.
        """
        if "tokens" not in prompts.columns:
            char_count = length("system_prompt") + length("user_prompt")
            token_estimate = col("max_tokens") + F.ceil(char_count / _CHARS_PER_TOKEN)
            prompts = prompts.withColumn("tokens", token_estimate)
        spark = prompts.sparkSession
        key = request_key(self.model, self.name)
        full_schedule = build_dispatch_schedule(
            materialize(prompts.select("*", key)), order_by, self.tokens_per_minute
        )
        queue = materialize(
            full_schedule.rows.withColumnRenamed("position", "queue_position")
        )

        answered = self._replies(spark).where(isnotnull("answer"))
        first_request = F.min(
            struct("queue_position", "tokens", *REQUEST_COLUMNS)
        ).alias("first")
        unanswered = (
            queue.join(answered, "request_key", "left_anti")
            .groupBy("request_key")
            .agg(first_request)
        )
        schedule = self._plan(
            unanswered.select("request_key", "first.*", lit(0).alias("failures"))
        )
        next_free_minute = self._replies(spark).agg(F.max("minute") + 1).first()[0] or 0
        for offset in range(0, schedule.minutes, self.batch_minutes):
            minutes = min(self.batch_minutes, schedule.minutes - offset)
            batch_rows = schedule.rows.where(
                col("minute").between(offset, offset + minutes - 1)
            )
            batch = DispatchSchedule(
                batch_rows.withColumn("minute", col("minute") - offset), minutes
            )
            next_free_minute = self._settle(batch, next_free_minute)

        responses = self._replies(spark)
        first_minute = responses.agg(F.min("minute")).first()[0] or 0
        preferred_response = F.max(
            struct(isnotnull("answer"), *_OUTCOME_SCHEMA.names[1:])
        )
        latest_responses = responses.groupBy("request_key").agg(
            preferred_response.alias("reply")
        )
        return queue.join(latest_responses, "request_key").select(
            *prompts.columns,
            "queue_position",
            (col("reply.minute") - first_minute).alias("send_minute"),
            (col("reply.failures") + isnotnull("reply.answer").cast("int")).alias(
                "attempts"
            ),
            "reply.answer",
            "reply.error_text",
        )

    def _plan(self, requests: DataFrame) -> DispatchSchedule:
        """Build a schedule, materialized in send order so each batch reads only its own rows."""
        schedule = build_dispatch_schedule(
            materialize(requests), ["queue_position"], self.tokens_per_minute
        )
        return DispatchSchedule(
            materialize(schedule.rows.orderBy("position")), schedule.minutes
        )

    def _settle(self, batch: DispatchSchedule, next_free_minute: int) -> int:
        """Send the batch, retry pending requests with backoff, and return the next free minute."""
        is_complete = isnotnull("answer") | isnotnull("error_text")
        stalled_batches = 0
        while stalled_batches < self.patience:
            start_minute = max(
                next_free_minute + quota.get_backoff_minutes(stalled_batches),
                ceil(self.clock.now() / 60),
            )
            outcomes = materialize(self._send(batch.rows, start_minute))
            max_pending_minute = F.max(when(~is_complete, col("minute")))
            completed_count, resume_at = outcomes.agg(
                count_if(is_complete), max_pending_minute
            ).first()
            if completed_count:
                with LoadDirectory(outcomes.sparkSession, self.path).adding(
                    str(start_minute)
                ) as staging:
                    outcomes.where(is_complete).write.parquet(staging.path)
            if resume_at is None:
                return start_minute + batch.minutes
            next_free_minute = max(start_minute + batch.minutes, resume_at)
            stalled_batches = 0 if completed_count else stalled_batches + 1
            pending = outcomes.where(~is_complete).select("request_key", "failures")
            batch = self._plan(batch.rows.drop("failures").join(pending, "request_key"))
        raise ModelUnavailableError(
            f"no call was answered in {self.patience} batches in a row"
        )

    def _send(self, batch_rows: DataFrame, start_minute: int) -> DataFrame:
        """Send one batch. Each task buffers its partition, whose size is bounded by the quota."""
        model = self.model
        clock = self.clock
        time_limit = self.time_limit
        request_fields = (*REQUEST_COLUMNS, "tokens")

        def send_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests_by_key = {
                row["request_key"]: quota.ScheduledRequest(
                    Request(**{name: row[name] for name in request_fields}),
                    start_minute + row["minute"],
                    row["failures"],
                )
                for record_batch in record_batches
                for row in record_batch.to_pylist()
            }
            # Task retries send nothing, as an earlier attempt may have used this task's quota.
            if TaskContext.get().attemptNumber() == 0:
                quota.process_requests(
                    list(requests_by_key.values()), model, clock, time_limit
                )
            outcomes = [
                vars(request) | {"request_key": key}
                for key, request in requests_by_key.items()
            ]
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

        # Materialize the input so that lost shuffle data cannot cause the stage to be rerun.
        partitioned = materialize(batch_rows.repartition(self.concurrency)).coalesce(
            self.concurrency
        )
        return partitioned.sortWithinPartitions("position").mapInArrow(
            send_partition, from_arrow_schema(_OUTCOME_SCHEMA)
        )

    def _replies(self, spark: SparkSession) -> DataFrame:
        paths = [self.path] if LoadDirectory(spark, self.path).names() else []
        return (
            spark.read.schema(from_arrow_schema(_OUTCOME_SCHEMA))
            .parquet(*paths)
            .drop("load")
        )
