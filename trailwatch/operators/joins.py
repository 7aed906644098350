"""Joins between an event log with potentially skewed keys and a smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from trailwatch.sources.scratch import estimate_size_bytes, materialize

MAX_BROADCAST_SETTING = "spark.trailwatch.maxBroadcastBytes"
SALTS_SETTING = "spark.trailwatch.joinSalts"
MAX_LITERAL_ROWS = 200
_MAX_BROADCAST_BYTES = 128 << 20
_DEFAULT_NUM_SALTS = 128
_MAX_HOT_KEYS = 200
_SAMPLE_FRACTION = 0.01
_BITMAP_WORDS = 1 << 20

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

_size_cache: WeakKeyDictionary[DataFrame, tuple[DataFrame, int]] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    salts: int | None = None,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table with only a few rows per key.

    Uses a broadcast join if ``can_broadcast`` allows it, and otherwise a shuffle join that salts
    the hot keys. Pass ``salts=1`` to disable salting if ``df`` has no hot keys.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(_get_materialized(lookup_df)), list(on), how)
    salts = salts or int(
        lookup_df.sparkSession.conf.get(SALTS_SETTING, str(_DEFAULT_NUM_SALTS))
    )
    return salted_join(df, _get_materialized(lookup_df), on, how, salts)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is small enough to broadcast.

    It qualifies if its estimated size is within Spark's auto-broadcast threshold. Otherwise it is
    materialized and its measured size is compared with ``spark.trailwatch.maxBroadcastBytes``.
    The materialized DataFrame and its size are cached for later lookups.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0 or estimate_size_bytes(df) <= threshold:
        return threshold >= 0
    if df not in _size_cache:
        materialized = materialize(df)
        _size_cache[df] = materialized, _measure_size_bytes(materialized)
    max_bytes = int(spark.conf.get(MAX_BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES)))
    return _size_cache[df][1] <= max_bytes


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect the rows if there are few enough to inline as literals, otherwise return None."""
    rows = df.take(MAX_LITERAL_ROWS + 1)
    return rows if len(rows) <= MAX_LITERAL_ROWS else None


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType, salts: int
) -> DataFrame:
    """Shuffle-join, spreading each hot key of ``df`` over ``salts`` replicas of its lookup rows.

    The hot keys are the most frequent keys in a sample. A stream cannot be sampled, so all of its
    keys are treated as hot. The salt is derived from the input partition ID rather than the row
    values, so even duplicate rows are distributed, and a retried task assigns each row the same
    salt as before. Adaptive query execution handles any remaining skew.
    """
    if salts == 1:
        return df.join(lookup_df.hint("merge"), list(on), how)
    key_hash = xxhash64(*(col(name).try_cast(dict(df.dtypes)[name]) for name in on))
    is_hot = (
        lit(True) if df.isStreaming else key_hash.isin(_find_hot_keys(df, key_hash))
    )
    salts_per_key = when(is_hot, salts).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def flag_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[Column], flag_as: str
) -> DataFrame:
    """Flag the rows whose key may be in ``keys_df``, without shuffling ``df``.

    Broadcasts a bitmap of the key hashes, at most 8 MiB regardless of the number of keys. As with
    a Bloom filter, false positives are possible but false negatives are not.
    """
    bit_index = pmod(xxhash64(*key_cols), 64 * _BITMAP_WORDS)
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(mask.alias("_mask"))
    with_mask = df.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    return with_mask.select(
        *df.columns, getbit("_mask", bit_offset).eqNullSafe(1).alias(flag_as)
    )


def _get_materialized(df: DataFrame) -> DataFrame:
    return _size_cache[df][0] if df in _size_cache else df


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") > 1)
    )
    return [value for value, _ in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def _measure_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, since compressed file sizes would understate it."""
    size = F.sum(octet_length(to_json(struct("*"))))
    return df.agg(size).first()[0] or 0
