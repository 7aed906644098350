"""Shared DataFrame utilities: distributed prefix sums and a salted join for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from trailwatch.sources.scratch import materialize

# Word definition for all operators that count words: any run between ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 250
_MAX_SALTS = 10_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
    by: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``sum_exprs``, holding its sum over all preceding rows.

    Rows are range-partitioned and materialized so that partitions are stable across retries. A
    running sum of partition totals gives each partition's base offset, and a window within the
    partition adds the rest. With ``by``, the sums restart for each value of that column. The caller
    must bound its cardinality, because one offset per partition and value is broadcast.
    """
    group_cols = [by] if by else []
    partition_col = unique_column_name(df, "part")
    offsets_col = unique_column_name(df, "bases")
    partition_key = struct(
        spark_partition_id().alias("index"), *(col(g).alias("by") for g in group_cols)
    )
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            partition_col, partition_key
        )
    )

    def exclusive_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = partitioned_df.groupBy(partition_col).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    totals_window = Window.partitionBy(
        col(partition_col)["by"] if by else lit(0)
    ).orderBy(col(partition_col)["index"])
    offsets = struct(
        *(exclusive_sum(col(name), totals_window).alias(name) for name in sum_exprs)
    )
    local_window = Window.partitionBy(partition_col).orderBy(*order_by)
    return (
        partitioned_df.join(
            broadcast(totals_df.select(partition_col, offsets.alias(offsets_col))),
            partition_col,
        )
        .withColumns(
            {
                name: col(offsets_col)[name] + exclusive_sum(v, local_window)
                for name, v in sum_exprs.items()
            }
        )
        .drop(partition_col, offsets_col)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    counts_df: DataFrame | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting only the hot keys of ``df``.

    ``counts_df`` optionally supplies precomputed ``(key, row count)`` pairs. The 10,000 most
    frequent keys are broadcast, each with a salt count proportional to its row count; any other key
    holds less than 1/10,000 of the rows. The salt is a row hash, so it is stable across retries.
    """
    counts_df = (df.groupBy(join_key).count() if counts_df is None else counts_df).toDF(
        join_key, "count"
    )
    num_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys_df = broadcast(
        counts_df.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), join_key)
        .limit(_MAX_HOT_KEYS)
        .select(join_key, num_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
