"""Storage for the raw feeds, partitioned by load and date and optimised for lookups.

Each feed is plain Parquet with its own schema, in ``<feed>.parquet/load=<name>/event_date=<day>``.
Within a date partition, rows are sorted by user, with Bloom filters on the user and record ID.
Jobs can therefore prune partitions by date, and a drill-down reads only a few row groups.

Each load's metrics are collected during the write and saved in a manifest next to its files.
Coverage reports read only these manifests and never scan the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    from_json,
    lit,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from trailwatch.functions.times import utc_date
from trailwatch.sources import schemas
from trailwatch.sources.files import Folder
from trailwatch.sources.loads import (
    DAY_COLUMN,
    ROW_GROUP_BYTES,
    LoadDirectory,
    repartition_by_day,
    write_partitioned_by_day,
)
from trailwatch.sources.schemas import TableSchema
from trailwatch.sources.store import NULL_PARTITION
from trailwatch.sources.validation import get_event_time_column

# The user column of each feed. The host log has none: its users appear only in the raw text.
USER_COLUMNS = {
    schemas.DB_AUDIT_LOG.name: "server_principal_name",
    schemas.AUDIT_HISTORY.name: "user_name_s",
    schemas.IDENTITY_ACTIVITY.name: "user_principal_name",
}
_MANIFEST_FILE = "_receipt.json"
_MANIFEST_SCHEMA = (
    "row_count bigint, days array<date>, first_micros bigint, last_micros bigint"
)
_DECLARED_COLUMNS_NAME = "declared-columns"


class FeedStore:
    """A folder of feeds that jobs can read in place of those in their data folder."""

    def __init__(
        self, spark: SparkSession, path: str, row_group_bytes: int = ROW_GROUP_BYTES
    ):
        self.spark = spark
        self.path = str(path)
        self._row_group_bytes = row_group_bytes

    def load(self, feed: TableSchema, df: DataFrame, name: str) -> None:
        """Append the rows in one scan, keeping duplicates, unless a load with this name exists."""
        loads = self._loads(feed)
        if not loads.admits(name):
            return
        time_column = get_event_time_column(feed)
        observation = Observation()
        typed_columns = (
            col(column).cast(data_type) for column, data_type in feed.columns.items()
        )
        dated_df = (
            feed.complete(df)
            .select(*typed_columns)
            .withColumn(DAY_COLUMN, utc_date(time_column))
        )
        # Observe after the shuffle, in the write stage, so that retried tasks are counted only once.
        observed_df = repartition_by_day(dated_df).observe(
            observation,
            count("*").alias("row_count"),
            sort_array(collect_set(DAY_COLUMN)).cast("array<string>").alias("days"),
            unix_micros(F.min(time_column)).alias("first_micros"),
            unix_micros(F.max(time_column)).alias("last_micros"),
        )
        lookup_keys = [
            key
            for key in (USER_COLUMNS.get(feed.name), "record_id")
            if key in feed.columns
        ]
        with loads.adding(name) as staging_dir:
            write_partitioned_by_day(
                observed_df,
                staging_dir.path,
                lookup_keys,
                lookup_keys,
                self._row_group_bytes,
            )
            if staging_dir.names(f"{DAY_COLUMN}=*"):
                staging_dir.create_text(_MANIFEST_FILE, json.dumps(observation.get))
            else:
                self._write_columns(feed, staging_dir)
                staging_dir.create_text(
                    _MANIFEST_FILE, json.dumps({"row_count": 0, "days": []})
                )

    def declare(self, feed: TableSchema) -> str:
        """Return the feed's fully qualified path, writing a schema-only file if it has no loads."""
        loads = self._loads(feed)
        if not loads.names():
            with loads.adding(_DECLARED_COLUMNS_NAME) as staging_dir:
                self._write_columns(feed, staging_dir)
        return loads.folder.qualified("")

    def receipts(self, feeds: Sequence[TableSchema] = schemas.FEEDS) -> DataFrame:
        """Read the load manifests, one row per ``feed`` and ``load``.

        Each row has ``row_count``, ``days``, ``first_seen`` and ``last_seen``.
        """
        manifest_rows = []
        for feed in feeds:
            loads = self._loads(feed)
            for name in set(loads.names()) - {_DECLARED_COLUMNS_NAME}:
                manifest_json = Folder(self.spark, loads.path_of(name)).read_text(
                    _MANIFEST_FILE
                )
                manifest_rows.append((feed.name, name, manifest_json))
        return (
            self.spark.createDataFrame(
                manifest_rows, "feed string, load string, receipt string"
            )
            .withColumn("receipt", from_json("receipt", _MANIFEST_SCHEMA))
            .select(
                *("feed", "load", "receipt.row_count", "receipt.days"),
                timestamp_micros("receipt.first_micros").alias("first_seen"),
                timestamp_micros("receipt.last_micros").alias("last_seen"),
            )
        )

    def coverage(self, feeds: Sequence[TableSchema] = schemas.FEEDS) -> DataFrame:
        """Build the ``validation.compute_source_coverage`` report from all loads' manifests alone."""
        feed_names_df = self.spark.range(1).select(
            explode(lit([feed.name for feed in feeds]))
        )
        return (
            self.receipts(feeds)
            .unionByName(feed_names_df.toDF("feed"), allowMissingColumns=True)
            .groupBy("feed")
            .agg(
                (count("load") > 0).alias("is_present"),
                zeroifnull(F.sum("row_count")).alias("row_count"),
                size(array_distinct(flatten(collect_list("days"))))
                .cast("long")
                .alias("distinct_days"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    def _loads(self, feed: TableSchema) -> LoadDirectory:
        return LoadDirectory(self.spark, f"{self.path}/{feed.name}.parquet")

    def _write_columns(self, feed: TableSchema, staging_dir: Folder) -> None:
        """Write an empty Parquet file, since schema inference needs at least one file."""
        empty_df = self.spark.createDataFrame([], feed.ddl()).limit(0)
        empty_df.write.parquet(staging_dir / f"{DAY_COLUMN}={NULL_PARTITION}")
