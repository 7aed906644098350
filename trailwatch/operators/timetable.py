"""Distributed row numbering and scheduling of a request queue under a tokens-per-minute limit.

Each minute greedily takes the longest prefix of the remaining rows that fits, so a row's minute
depends on all preceding rows. However, a chunk of the queue depends on earlier chunks only through
the tokens already used in the minute where it starts, which only determines which of its first few
rows starts a new minute. Chunks therefore precompute the outcome for each of those rows in
parallel. The driver folds these small summaries into per-chunk offsets, and each chunk then assigns
positions and minutes to its own rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    spark_partition_id,
)

from trailwatch.functions.columns import ColumnOrName
from trailwatch.sources.scratch import materialize

ROWS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class DispatchSchedule:
    """Scheduled ``rows`` with a 1-based ``position`` and 0-based ``minute``, and total ``minutes``."""

    rows: DataFrame
    minutes: int


def build_dispatch_schedule(
    queue: DataFrame, order_by: Sequence[ColumnOrName], tokens_per_minute: int
) -> DispatchSchedule:
    """Schedule the rows of a materialized queue by their ``tokens``, in ``order_by`` order.

    Raises ``ValueError`` if a row could never be sent because its ``tokens`` value is not between
    1 and ``tokens_per_minute``.
    """
    is_within_limit = col("tokens").between(1, tokens_per_minute)
    row_count, valid_count = queue.agg(count("*"), count_if(is_within_limit)).first()
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} requests do not fit in {tokens_per_minute} tokens per minute"
        )
    # Materialize to pin the chunk boundaries, which could change if the range shuffle is retried.
    chunks = materialize(
        queue.drop("position", "minute")
        .repartitionByRange(max(1, ceil(row_count / ROWS_PER_CHUNK)), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    token_counts = chunks.select("_stretch", "_row", "tokens")
    offsets, total_minutes = _compute_chunk_offsets(
        _summarise_chunks(token_counts, tokens_per_minute), tokens_per_minute
    )
    scheduled = chunks.join(
        _assign_positions(token_counts, offsets, tokens_per_minute), "_row"
    ).drop("_stretch", "_row")
    return DispatchSchedule(scheduled, total_minutes)


def _summarise_chunks(token_counts: DataFrame, tokens_per_minute: int) -> DataFrame:
    """Return one summary row per chunk, used to compute the chunk offsets.

    ``totals`` holds the cumulative tokens of the leading rows that could fit in a minute started
    earlier. For each row that could be the first to start a new minute, ``opened`` is the number of
    minutes the chunk would then start, and ``left`` is the tokens used in the last of them.
    """

    def summarise_chunk(chunk: pa.Table) -> pa.Table:
        tokens = chunk.sort_by("_row")["tokens"].to_numpy().astype(np.int64)
        cumulative_tokens = np.cumsum(tokens)
        row_count = len(tokens)
        next_minute_start = cumulative_tokens.searchsorted(
            cumulative_tokens - tokens + tokens_per_minute, "right"
        ).tolist()
        minutes_started = [1] * row_count
        last_minute_tokens = (
            cumulative_tokens[-1] - cumulative_tokens + tokens
        ).tolist()
        for row in reversed(range(row_count)):
            if (next_start := next_minute_start[row]) < row_count:
                minutes_started[row], last_minute_tokens[row] = (
                    minutes_started[next_start] + 1,
                    last_minute_tokens[next_start],
                )
        max_prefix_length = next_minute_start[0]
        summary = {
            "stretch": chunk["_stretch"][0].as_py(),
            "length": row_count,
            "totals": cumulative_tokens[:max_prefix_length].tolist(),
            "opened": minutes_started[: max_prefix_length + 1],
            "left": last_minute_tokens[: max_prefix_length + 1],
        }
        return pa.Table.from_pylist([summary])

    schema = "stretch long, length long, totals array<long>, opened array<long>, left array<long>"
    return materialize(
        token_counts.groupBy("_stretch").applyInArrow(summarise_chunk, schema)
    )


def _compute_chunk_offsets(
    summaries: DataFrame, tokens_per_minute: int
) -> tuple[dict[int, tuple[int, int, int]], int]:
    """Return each chunk's starting ``(row offset, minute, tokens used)``, and the total minutes."""
    offsets = {}
    row_offset = 0
    minute = 0
    tokens_used = 0
    for summary in summaries.orderBy("stretch").toLocalIterator():
        offsets[summary.stretch] = row_offset, minute, tokens_used
        row_offset += summary.length
        prefix_length = bisect_right(summary.totals, tokens_per_minute - tokens_used)
        if prefix_length == summary.length:
            tokens_used += summary.totals[-1]
        else:
            minute = minute + summary.opened[prefix_length]
            tokens_used = summary.left[prefix_length]
    return offsets, minute + 1 if row_offset else 0


def _assign_positions(
    token_counts: DataFrame,
    offsets: dict[int, tuple[int, int, int]],
    tokens_per_minute: int,
) -> DataFrame:
    def schedule_chunk(chunk: pa.Table) -> pa.Table:
        row_offset, minute, tokens_used = offsets[chunk["_stretch"][0].as_py()]
        chunk, minutes = chunk.sort_by("_row"), []
        for tokens in chunk["tokens"].to_pylist():
            if tokens_used + tokens > tokens_per_minute:
                minute, tokens_used = minute + 1, 0
            tokens_used += tokens
            minutes.append(minute)
        positions = row_offset + 1 + np.arange(len(chunk))
        return pa.table(
            {"_row": chunk["_row"], "position": positions, "minute": minutes}
        )

    return token_counts.groupBy("_stretch").applyInArrow(
        schedule_chunk, "_row long, position long, minute long"
    )
