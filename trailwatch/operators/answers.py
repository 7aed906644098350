"""A persistent cache of language model responses, to avoid repeating paid calls."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, pmod, sha2, struct, to_json, xxhash64

from trailwatch.models import CALL_TIMEOUT, Model
from trailwatch.operators.explanations import REQUEST_COLUMNS, call_model
from trailwatch.sources.scratch import materialize
from trailwatch.sources.store import VersionedTable

CALLS_PER_TASK = 500
_REPLY_COLUMNS = ("attempts", "answer", "error_text")


@dataclass(frozen=True)
class AnswerLog:
    """Wraps a model and stores all of its replies in a table keyed by request hash.

    ``name`` is part of the cache key. It defaults to the function's name, so set a new one when
    the same function switches to a different underlying model.
    """

    path: str
    model: Model
    name: str | None = None
    concurrency: int | None = None
    time_limit: timedelta = CALL_TIMEOUT

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Add a reply to each prompt, calling the model only on cache misses.

        Replies are written after each batch, so an interrupted run loses at most one batch of
        calls. Requests that failed in an earlier run are retried.
        """
        spark = prompts.sparkSession
        table = VersionedTable(spark, self.path)
        keyed_prompts = materialize(
            prompts.select("*", request_key(self.model, self.name))
        )
        cache_misses = keyed_prompts.select("request_key", *REQUEST_COLUMNS).distinct()
        if table.exists():
            cached_answers = table.read().filter(isnotnull("answer"))
            cache_misses = cache_misses.join(cached_answers, "request_key", "left_anti")
        cache_misses = materialize(cache_misses)

        num_tasks = self.concurrency or spark.sparkContext.defaultParallelism
        num_batches = max(1, ceil(cache_misses.count() / (CALLS_PER_TASK * num_tasks)))
        for batch_index in range(num_batches):
            batch = cache_misses.filter(
                pmod(xxhash64("request_key"), num_batches) == batch_index
            )
            replies = call_model(batch, self.model, num_tasks, self.time_limit)
            table.append(replies.select("request_key", *_REPLY_COLUMNS))

        best_reply = F.max(struct(isnotnull("answer"), *_REPLY_COLUMNS)).alias("reply")
        joined = keyed_prompts.join(
            table.read().groupBy("request_key").agg(best_reply), "request_key"
        )
        return joined.select(
            *prompts.columns, *(f"reply.{name}" for name in _REPLY_COLUMNS)
        )


def request_key(model: Model, name: str | None = None) -> Column:
    """Return the cache key: a SHA-256 hash of the model name and the request columns."""
    request = struct(
        lit(name or _get_model_name(model)).alias("model"), *REQUEST_COLUMNS
    )
    return sha2(to_json(request), 256).alias("request_key")


def _get_model_name(model: Model) -> str:
    func_or_class = model if hasattr(model, "__qualname__") else type(model)
    return f"{func_or_class.__module__}.{func_or_class.__qualname__}"
