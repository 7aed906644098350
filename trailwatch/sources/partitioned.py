"""Partitioned Parquet tables, laid out as ``<column>=<value>/load=<name>.<run>``.

Spark writes each load to a hidden staging directory, whose partitions are then moved into place.
The next writer completes an interrupted commit, and retrying a load is idempotent. This requires
a single writer and a file system with atomic directory renames.

Directory names include the run ID, and a run never deletes or moves another run's partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from trailwatch.functions.times import as_utc, is_at_or_after
from trailwatch.sources.files import Folder
from trailwatch.sources.loads import DAY_COLUMN, repartition_by_column
from trailwatch.sources.store import NULL_PARTITION

RUN = uuid4().hex
_LOAD = "load"
_SCHEMA = "_schema.json"
_SINK_LOG = "_spark_metadata"
_CUTOFF_GLOB = "[0-9]*Z"


class PartitionedFolder:
    """Base class for append-only logs and partition-overwrite tables, partitioned by ``column``."""

    def __init__(
        self, spark: SparkSession, path: str, column: str = DAY_COLUMN
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.column = column
        self._pending = Folder(spark, self.folder / "_pending")

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.folder.has(_SCHEMA)

    def schema(self) -> StructType:
        """Return the stored schema, which is available even when the table is empty."""
        if not self.exists():
            raise FileNotFoundError(f"no stored table in {self.path}")
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA)))

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists. Raise ``ValueError`` on a schema mismatch."""
        if _LOAD in map(str.lower, schema.names):
            raise ValueError(
                f"the column name {_LOAD!r} is taken by the folders of {self.path}"
            )
        if not self.exists():
            self.folder.create_text(_SCHEMA, schema.json())
        elif _get_column_types(schema) != (
            stored_types := _get_column_types(self.schema())
        ):
            raise ValueError(
                f"the table in {self.path} has the columns {stored_types}: {_get_column_types(schema)}"
            )

    def has(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        return self.folder.has(f"_loads/{_escape_file_name(load)}")

    def last_load(self, prefix: str) -> str | None:
        """Return the last committed load name, in sort order, that starts with ``prefix``."""
        escaped_name = self.folder.last_name(f"_loads/{_escape_file_name(prefix)}*")
        return escaped_name and unquote(escaped_name)

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return [
            _parse_partition_value(name)
            for name in self.folder.names(f"{self.column}=*")
        ]

    def partitions_in(self, df: DataFrame) -> list[object]:
        """Collect the distinct partition values in ``df``: one per day or bucket."""
        return [value for (value,) in df.select(self.column).distinct().collect()]

    def resume(self) -> None:
        """Commit every fully staged load by moving its partitions into place."""
        for load in self._pending.names("[^_.]*"):
            staging_dir = self._pending.read_text(load)
            for part in Folder(self.spark, self.folder / staging_dir).paths("*=*/*=*"):
                if not self.folder.has(part):
                    self.folder.rename(f"{staging_dir}/{part}", part)
            self.folder.rename(f"_pending/{load}", f"_loads/{load}")
        for staging_dir in self.folder.paths(f"_drafts/*.{RUN}"):
            self.folder.delete(staging_dir)

    def _stage(self, df: DataFrame, load: str) -> None:
        staging_dir = f"_drafts/{uuid4().hex}.{RUN}"
        writer = repartition_by_column(df, self.column).write.partitionBy(
            self.column, _LOAD
        )
        writer.parquet(self.folder / staging_dir)
        self._pending.create_text(_escape_file_name(load), staging_dir)

    def _folders(self, partitions: Sequence[object] | None) -> list[str]:
        partition_dirs = self.folder.names(f"{self.column}=*")
        if partitions is None:
            return partition_dirs
        requested_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            name
            for name in partition_dirs
            if _parse_partition_value(name) in requested_values
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(self.folder / name for name in folders)).select(
            *schema.names
        )


class PartitionOverwriteTable(PartitionedFolder):
    """A table in which each load overwrites only the partitions that it has rows for.

    Superseded directories written by this run are deleted. Those from earlier runs stay on disk:
    ``read`` skips them, and ``superseded`` lists them for the storage owner to clean up.
    """

    def replace(self, df: DataFrame, load: str) -> None:
        """Overwrite the partitions present in ``df``, unless the load is already committed."""
        self.create(df.schema)
        self.resume()
        if not self.has(load):
            versions = (
                int(_parse_partition_value(part).partition(".")[0])
                for part in self._newest().values()
            )
            load_label = f"{max(versions, default=0) + 1:012d}.{RUN}"
            self._stage(df.withColumn(_LOAD, lit(load_label)), load)
            self.resume()
        for part in self._superseded():
            if part.endswith(f".{RUN}"):
                self.folder.delete(part)

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read all partitions or the given ones. The result is valid until they are overwritten."""
        latest_parts = self._newest()
        return self._read(
            [
                latest_parts[name]
                for name in self._folders(partitions)
                if name in latest_parts
            ]
        )

    def superseded(self) -> list[str]:
        """Return the directories that have been superseded but are still on disk."""
        return [self.folder / part for part in self._superseded()]

    def _parts(self) -> list[str]:
        return self.folder.paths(f"{self.column}=*/{_LOAD}=*")

    def _newest(self) -> dict[str, str]:
        return {_get_partition_dir(part): part for part in self._parts()}

    def _superseded(self) -> list[str]:
        parts = self._parts()
        return [
            part
            for part, next_part in zip(parts, parts[1:])
            if _get_partition_dir(part) == _get_partition_dir(next_part)
        ]


class DayPartitionedLog(PartitionedFolder):
    """An append-only, day-partitioned table written by batch loads or a streaming Parquet sink.

    ``row_time`` is the SQL expression for the timestamp that determines when a row expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_time: str = "event_time",
        column: str = DAY_COLUMN,
    ) -> None:
        super().__init__(spark, path, column)
        self.row_time = row_time
        self._cutoffs = Folder(spark, self.folder / "_cutoffs")

    def is_unused(self) -> bool:
        """Return whether the directory has no committed load, streaming output or other table."""
        return not self.folder.names(f"{{[^_.]*,_loads,{_SINK_LOG}}}")

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append the rows. The write is idempotent if a load name is given."""
        if self.folder.has(_SINK_LOG):
            raise ValueError(f"the log in {self.path} is written by a stream")
        self.create(df.schema)
        self.resume()
        load = load or uuid4().hex
        if not self.has(load):
            self._stage(
                df.withColumn(_LOAD, lit(f"{_encode_partition_value(load)}.{RUN}")),
                load,
            )
            self.resume()

    def read(self, days: Sequence[object] | None = None) -> DataFrame:
        """Read the unexpired rows of all days or of the given ones."""
        folders, cutoff = self._folders(days), self._cutoff()
        if cutoff:
            folders = [
                name for name in folders if not _is_partition_before(name, cutoff)
            ]
        if self.folder.has(_SINK_LOG):
            # Spark only skips the files of failed micro-batches when reading from the table root.
            schema = self.schema()
            day = col(self.column).cast("string")
            partition_filter = coalesce(day, lit(NULL_PARTITION)).isin(
                [*map(_parse_partition_value, folders)]
            )
            df = (
                self.spark.read.schema(schema)
                .parquet(self.path)
                .filter(partition_filter)
            )
        else:
            df = self._read(self._without_spent(folders))
        return df.filter(self._is_kept(cutoff)) if cutoff else df

    def read_from(self, start: datetime) -> DataFrame:
        """Read from the day of ``start`` onward, plus the null partition, pruning earlier days."""
        return self.read(
            [day for day in self.partitions() if not _is_partition_before(day, start)]
        )

    def read_load(self, load: str) -> DataFrame:
        """Read the rows appended by the given load."""
        return self._read(self._parts_of(load))

    def days_of(self, load: str) -> list[str]:
        """Return the days that the given load appended rows to."""
        return [
            _parse_partition_value(_get_partition_dir(part))
            for part in self._parts_of(load)
        ]

    def expire(self, cutoff: datetime) -> None:
        """Expire the rows before ``cutoff``, and physically delete them from this run's files.

        Earlier days are dropped whole. Only the cutoff day and the null partition are rewritten.
        """
        self.resume()
        cutoff, previous_cutoff = as_utc(cutoff), self._cutoff()
        if previous_cutoff is None or cutoff > previous_cutoff:
            days = self._mixed_days(cutoff) if self.holds_other_runs() else []
            expired_parts = (
                [row.part for row in self._spent(days, cutoff).collect()]
                if days
                else []
            )
            self._cutoffs.create_text(
                f"{cutoff:%Y%m%dT%H%M%S.%fZ}", json.dumps(expired_parts)
            )
        current_run_parts = self.folder.paths(f"{self.column}=*/{_LOAD}=*.{RUN}")
        parts_to_delete = [
            part
            for part in current_run_parts
            if _is_partition_before(_get_partition_dir(part), cutoff)
        ]
        if boundary_parts := [
            part
            for part in current_run_parts
            if _may_straddle_cutoff(_get_partition_dir(part), cutoff)
        ]:
            load_label = regexp_extract("_metadata.file_path", r"=([^=/]+)/[^/]+$", 1)
            boundary_df = self._read(boundary_parts).withColumn(_LOAD, load_label)
            if not boundary_df.filter(~self._is_kept(cutoff)).isEmpty():
                # A rewritten directory keeps its name, so the old one must be deleted first.
                self._stage(boundary_df.filter(self._is_kept(cutoff)), uuid4().hex)
                parts_to_delete += boundary_parts
        for part in parts_to_delete:
            self.folder.delete(part)
        self.resume()

    def holds_other_runs(self) -> bool:
        """Return whether any partition or staging directory has data without this run's ID."""
        written_paths = self.folder.paths(f"{{{self.column}=*,_drafts}}/*")
        return not all(name.endswith(f".{RUN}") for name in written_paths)

    def leftovers(self) -> DataFrame:
        """List each fully expired or orphaned staging ``folder``, with its ``rows_on_disk``.

        A directory that straddles the cutoff is only listed once all its rows have expired.
        """
        staging_dirs = self.folder.paths("_drafts/*")
        cutoff = self._cutoff()
        pending_dirs = [
            self._pending.read_text(load) for load in self._pending.names("[^_.]*")
        ]
        reader = self.spark.read.schema("unread int").option(
            "recursiveFileLookup", True
        )
        orphaned_dirs = [
            self.folder / staging_dir
            for staging_dir in staging_dirs
            if staging_dir not in pending_dirs
        ]
        row_counts = [
            (folder, reader.parquet(folder).count()) for folder in orphaned_dirs
        ]
        orphaned_df = self.spark.createDataFrame(
            row_counts, "folder string, rows_on_disk long"
        )
        if cutoff is None:
            return orphaned_df
        days = [day for day in self._folders(None) if _is_partition_before(day, cutoff)]
        expired_df = self._spent(days + self._mixed_days(cutoff), cutoff)
        return orphaned_df.union(
            expired_df.select(concat(lit(f"{self.path}/"), "part"), "count")
        )

    def _mixed_days(self, cutoff: datetime) -> list[str]:
        """Return the days where individual loads may have expired. Streamed days expire whole."""
        days = [] if self.folder.has(_SINK_LOG) else self._folders(None)
        return [day for day in days if _may_straddle_cutoff(day, cutoff)]

    def _spent(self, days: Sequence[str], cutoff: datetime) -> DataFrame:
        """Return each fully expired directory (``part``) in these days, with its row ``count``."""
        pattern = rf"/({self.column}=[^/]+(?:/{_LOAD}=[^/]+)?)/[^/]+$"
        return (
            self._read(days)
            .groupBy(regexp_extract("_metadata.file_path", pattern, 1).alias("part"))
            .agg(
                count("*").alias("count"),
                bool_or(self._is_kept(cutoff)).alias("is_live"),
            )
            .filter("NOT is_live")
        )

    def _without_spent(self, days: list[str]) -> list[str]:
        """Return the directories for these days, except those the last purge marked as expired."""
        cutoff_file = self._cutoffs.last_name(_CUTOFF_GLOB)
        expired_parts = (
            set(json.loads(self._cutoffs.read_text(cutoff_file)))
            if cutoff_file
            else set()
        )
        affected_days = set(days) & set(map(_get_partition_dir, expired_parts))
        parts = [
            part
            for day in affected_days
            for part in self.folder.paths(f"{day}/{_LOAD}=*")
        ]
        return sorted({*days, *parts} - affected_days - expired_parts)

    def _parts_of(self, load: str) -> list[str]:
        return self.folder.paths(
            f"{self.column}=*/{_LOAD}={_encode_partition_value(load)}.*"
        )

    def _cutoff(self) -> datetime | None:
        cutoff_file = self._cutoffs.last_name(_CUTOFF_GLOB)
        return datetime.fromisoformat(cutoff_file) if cutoff_file else None

    def _is_kept(self, cutoff: datetime) -> Column:
        return (
            is_at_or_after(cutoff, expr(self.row_time)) | expr(self.row_time).isNull()
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _escape_file_name(load: str) -> str:
    """Escape characters that would act as a path separator, hidden-file prefix or glob pattern."""
    return (
        quote(load, safe="").replace(".", "%2E").replace("_", "%5F").replace("~", "%7E")
    )


def _encode_partition_value(load: str) -> str:
    """Encode the load name so that Spark writes it to a partition path without escaping it."""
    return _escape_file_name(load).replace("%", "~")


def _get_partition_dir(part: str) -> str:
    return part.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _is_partition_before(day: str, timestamp: datetime) -> bool:
    return _parse_partition_value(day) != NULL_PARTITION and _parse_partition_value(
        day
    ) < str(as_utc(timestamp).date())


def _may_straddle_cutoff(day: str, cutoff: datetime) -> bool:
    return _parse_partition_value(day) in (NULL_PARTITION, str(cutoff.date()))
