"""Append-only Parquet directories written in named loads."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailwatch.sources.files import Folder
from trailwatch.sources.scratch import estimate_input_bytes

logger = logging.getLogger(__name__)

DAY_COLUMN = "event_date"
ROW_GROUP_BYTES = 16 << 20
_SMALL_LOAD_BYTES = 32 << 20
_LOAD_DIR_PREFIX = "load="


class LoadDirectory:
    """A directory with one ``load=<name>`` subdirectory per load, readable by any Parquet reader.

    Each load is written to a hidden staging directory and then renamed, so commits are atomic and
    retries are idempotent. This requires a single writer and a file system with atomic directory
    renames, such as HDFS. Nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.folder = Folder(spark, path)

    def names(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        return [
            name.removeprefix(_LOAD_DIR_PREFIX)
            for name in self.folder.names(f"{_LOAD_DIR_PREFIX}*")
        ]

    def has(self, name: str) -> bool:
        """Return whether the load has been committed."""
        return self.folder.has(_load_dir_name(name))

    def admits(self, name: str) -> bool:
        """Return whether the load name is unused. If it is in use, warn that nothing is added."""
        if already_exists := self.has(name):
            logger.warning(
                "%s has a load %r already, so nothing is added", self.folder.path, name
            )
        return not already_exists

    def path_of(self, name: str) -> str:
        """Return the path of the load's directory."""
        return self.folder / _load_dir_name(name)

    @contextmanager
    def adding(self, name: str) -> Iterator[Folder]:
        """Yield a new staging directory, and commit it as the load if the block succeeds."""
        staging_dir = f"_drafts/{uuid4().hex}"
        load_dir = _load_dir_name(name)
        yield Folder(self._spark, self.folder / staging_dir)
        self.folder.rename(staging_dir, load_dir)


def repartition_by_column(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` so that each value is written as a few large files.

    Rebalancing splits skewed values across tasks, but would coalesce a small write into a single
    task. Small inputs are therefore hash-partitioned at the default parallelism instead.
    """
    if estimate_input_bytes(df) <= _SMALL_LOAD_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    return df.hint("rebalance", col(column))


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Repartition by day to reduce the number of output files. Skewed days are split."""
    return repartition_by_column(df, DAY_COLUMN)


def write_partitioned_by_day(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    bloom_filter_columns: Sequence[str],
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Write day-partitioned Parquet files, sorted by ``sort_columns`` and with small row groups.

    The ``bloom_filter_columns`` get a Bloom filter per row group, so a point lookup can skip row
    groups that lack the value even when it falls within their min/max statistics.
    """
    options = {
        "parquet.block.size": row_group_bytes,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for column in bloom_filter_columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 12
        # Parquet writes no Bloom filter for a fully dictionary-encoded column.
        options[f"parquet.enable.dictionary#{column}"] = False
    writer = df.sortWithinPartitions(DAY_COLUMN, *sort_columns).write.options(**options)
    writer.parquet(path, partitionBy=DAY_COLUMN)


def _load_dir_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {name!r}"
        )
    return _LOAD_DIR_PREFIX + name
