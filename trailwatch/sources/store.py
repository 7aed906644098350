"""Versioned result tables with atomic commits.

Each batch is written as Parquet to a new subdirectory. A small manifest (the version file) is
written last and lists the subdirectories that make up the table, so a job that fails mid-write
leaves the table unchanged. Data is never overwritten or deleted; ``released_folders`` lists the
directories that the storage owner can clean up.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailwatch.sources.files import Folder
from trailwatch.sources.loads import repartition_by_column

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        if batch is None or batch.writer not in self.batches:
            return False
        return self.batches[batch.writer] >= batch.number

    def folders_of(self, partitions: Sequence[object] | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def folders_besides(self, partitions: Sequence[object] | None) -> list[str]:
        return sorted(set(self.folders) - set(self.folders_of(partitions)))


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by one date or string column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        current = self._current()
        self.partition_by = current.partition_by if current.number else partition_by
        if partition_by not in (None, self.partition_by):
            raise ValueError(f"the table in {path} is not divided by {partition_by}")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._current().holds(batch)

    def last_number(self, writer: str) -> int | None:
        """Return the writer's latest committed batch number, or None if it has no commits."""
        return self._current().batches.get(writer)

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current().folders}
        )

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no stored table in {self.path}")
        return self._read(version, version.folders_of(partitions))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[object] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically replace the whole table, or the given partitions, with ``df``."""
        version = self._current()
        if version.holds(batch):
            return
        retained_folders = version.folders_besides(partitions)
        if retained_folders:
            self._check_columns(df, StructType.fromJson(version.schema))
        else:
            version.schema = df.schema.jsonValue()
        if batch:
            version.batches[batch.writer] = batch.number
        # Skip the shuffle when replacing a single partition: its rows need no regrouping.
        if self.partition_by and len(partitions or ()) != 1:
            df = repartition_by_column(df, self.partition_by)
        self._commit(version, retained_folders + self._write(df))

    def publish(self, df: DataFrame, view_name: str) -> None:
        """Replace the table contents and expose them to other sessions as a catalog view."""
        self.replace(df)
        if folders := self._current().folders:
            path = self._data.qualified(_parse_write_id(folders[0])).replace("`", "``")
            query = f"SELECT * FROM parquet.`{path}`"
        else:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in df.dtypes
            )
            query = f"SELECT {null_columns} LIMIT 0"
        self.spark.catalog.dropTempView(view_name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def released_folders(self) -> list[str]:
        """List the directories left by superseded or uncommitted writes.

        They are safe to delete once no job is using the table.
        """
        active_folders = set(self._current().folders)
        active_write_ids = set(map(_parse_write_id, active_folders))
        candidates = []
        for write_id in self._data.names("write=*"):
            candidates += (
                self._folders_in(write_id)
                if write_id in active_write_ids
                else [write_id]
            )
        return [
            self._data / folder for folder in candidates if folder not in active_folders
        ]

    def _current(self) -> _TableVersion:
        file_name = self._versions.last_name("*.json")
        return (
            _TableVersion(**json.loads(self._versions.read_text(file_name)))
            if file_name
            else _TableVersion()
        )

    def _commit(self, base: _TableVersion, folders: list[str]) -> None:
        version = _TableVersion(
            base.number + 1, base.schema, self.partition_by, folders, base.batches
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )

    def _read(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self._data.path)
        return reader.parquet(*(self._data / folder for folder in folders)).select(
            *schema.names
        )

    def _check_columns(self, df: DataFrame, schema: StructType) -> None:
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"the table in {self.path} has the columns {expected_dtypes}: {df.dtypes}"
            )

    def _write(self, df: DataFrame) -> list[str]:
        write_id = f"write=w{uuid4().hex}"
        df.write.parquet(self._data / write_id, partitionBy=self.partition_by)
        return self._folders_in(write_id)

    def _folders_in(self, write_id: str) -> list[str]:
        if not self.partition_by:
            return [write_id]
        return [
            f"{write_id}/{name}"
            for name in self._data.names(f"{write_id}/{self.partition_by}=*")
        ]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
