"""Assign documents to contiguous, size-balanced shards using global prefix sums of byte sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    octet_length,
)

from trailwatch.llm.tables import unique_column_name, with_prefix_sums
from trailwatch.sources.scratch import materialize


def stored_size(overhead: int = 16) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + overhead


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the ``size``, ``start`` (byte offset), ``shard`` and ``slot`` columns.

    Rows are sorted by ``order_by``, nulls first, and split into equal byte ranges. Each row is
    assigned to the shard containing its midpoint, so a shard deviates from its target size by less
    than the largest row. ``slot`` is the zero-based row index within a shard. Duplicate rows and
    texts are placed individually, so a large group of duplicates cannot skew the shards. A null
    size counts as 0. With few or very large rows some shards stay empty; empty input gives no rows.

    All columns are shuffled, so drop the text first if only the assignment is needed.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = stored_size() if size is None else coalesce(size.cast("long"), lit(0))
    sum_exprs = {"start": col("size"), "slot": lit(1)}
    offsets_df = materialize(
        with_prefix_sums(docs.withColumn("size", size), order_by, sum_exprs)
    )
    total_size = offsets_df.agg(F.sum("size")).first()[0] or 1

    twice_midpoint = (2 * col("start") + col("size")).cast("decimal(20,0)")
    shard = call_function("div", twice_midpoint * num_shards, lit(2 * total_size))
    sharded_df = offsets_df.withColumn(
        "shard", least(shard, lit(num_shards - 1)).cast("int")
    )
    first_slot_col = unique_column_name(sharded_df, "first_slot")
    first_slots_df = sharded_df.groupBy("shard").agg(
        F.min("slot").alias(first_slot_col)
    )
    return (
        sharded_df.join(broadcast(first_slots_df), "shard")
        .withColumn("slot", col("slot") - col(first_slot_col))
        .drop(first_slot_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name gives ``slot`` order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
