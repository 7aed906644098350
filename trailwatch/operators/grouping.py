"""Grouping, ranking and union helpers that keep per-task work bounded on skewed data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from trailwatch.functions.columns import ColumnOrName
from trailwatch.operators.joins import lookup_join
from trailwatch.sources.scratch import materialize

_NUM_SHARDS = 4096
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000

AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def count_and_list_distinct(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    count_as: str,
    list_as: str,
    limit: int,
    totals: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Return the exact distinct count and the ``limit`` smallest distinct values per group.

    Aggregates in two stages to avoid collecting all of a group's values in one place. Values are
    hashed into disjoint shards, and each shard emits only its count and its smallest values.

    ``totals`` specifies extra aggregates as ``{name: (function, column)}``. Each function is
    applied in both stages, so it must be able to merge its own partial results (sum, min or max).
    """
    totals = totals or {}
    distinct_values = collect_set(value_col)
    shards = df.groupBy(
        *group_cols, pmod(xxhash64(value_col), _NUM_SHARDS).alias("shard")
    ).agg(
        size(distinct_values).alias(count_as),
        _smallest_n(distinct_values, limit).alias(list_as),
        *(
            agg_fn(input_col).alias(name)
            for name, (agg_fn, input_col) in totals.items()
        ),
    )
    return shards.groupBy(*group_cols).agg(
        F.sum(count_as).alias(count_as),
        _smallest_n(flatten(collect_list(list_as)), limit).alias(list_as),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
    limit: int,
    rank_as: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    The limit is first applied within each input partition, so a skewed group is never sent to one
    task in full. Spark does this automatically for limits up to 1,000.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn(rank_as, rank).filter(col(rank_as) <= limit)

    if limit > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), [*group_cols, "_part"]
        ).drop("_part")
    return rank_and_limit(df, group_cols)


def flag_top_n(
    df: DataFrame, order_cols: Sequence[ColumnOrName], limit: int, flag_as: str
) -> DataFrame:
    """Add a flag that is true for exactly the top ``limit`` rows, even with ties or duplicates."""
    with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    top_ids = (
        with_ids.orderBy(*order_cols, "_row")
        .limit(limit)
        .select("_row", lit(True).alias(flag_as))
    )
    return (
        lookup_join(with_ids, top_ids, ["_row"])
        .withColumn(flag_as, isnotnull(flag_as))
        .drop("_row")
    )


def explode_matching_tags(
    df: DataFrame, conditions: Mapping[str, Column], tag_as: str
) -> DataFrame:
    """Emit each row once per matching condition, tagged with the condition's name, in one scan."""
    tags = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.select(explode(tags).alias(tag_as), "*").filter(isnotnull(tag_as))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, which would recompute expensive columns per reference."""
    return explode_matching_tags(df, {"kept": condition}, "_tag").drop("_tag")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _smallest_n(values: Column, limit: int) -> Column:
    return F.slice(sort_array(values), 1, limit)
