"""An event log stored as a bucketed Spark table, so that joins do not shuffle it.

Scoring joins each event to its user's profile and to that user's object access history. At scale
neither table can be broadcast, so every run would shuffle all statements. This log shuffles each
load once, at write time: its files are bucketed by ``BUCKET_KEY``, so a join on that key shuffles
only the smaller side.

The last key column is a salt, which is 0 for most events. A skewed (user, object) pair that would
overload its bucket is spread over as many salt values as needed, recomputed for each load.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from trailwatch.functions.columns import sql_text
from trailwatch.sources.loads import LoadDirectory
from trailwatch.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from trailwatch.sources.scratch import materialize

BUCKET_KEY = ("user_name", "object_name", "salt")
# Spark's default bucket limit. It also bounds the number of hot keys that are broadcast.
MAX_BUCKETS = 100_000
# Salting limits each key to roughly 1 / _KEYS_PER_BUCKET of the average bucket size.
_KEYS_PER_BUCKET = 16
_LAYOUT_FILE = "_layout.json"


class BucketedLog:
    """An append-only bucketed log stored as plain Parquet. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._loads = LoadDirectory(spark, path)

    def load(self, events: DataFrame, name: str, buckets: int | None = None) -> None:
        """Append the events as one file per bucket, unless a load with this name already exists.

        The first load sets the number of ``buckets``, which defaults to the session's shuffle
        partition count. Each bucket is read by one task, so allow one per few hundred megabytes.
        """
        buckets = self._fix_buckets(buckets)
        if not self._loads.admits(name):
            return
        salted_df = _add_salt(events.select(*EVENT_COLUMNS), buckets).repartition(
            buckets, *BUCKET_KEY
        )
        with self._loads.adding(name) as staging_dir, self._passing_table() as table:
            salted_df.write.bucketBy(buckets, *BUCKET_KEY).saveAsTable(
                table, "parquet", path=staging_dir.path
            )

    def read(self) -> DataFrame:
        """Read the events, including ``salt``, as a table bucketed by ``BUCKET_KEY``."""
        with self._passing_table() as table:
            self.register(table)
            return self._spark.table(table)

    def register(self, table: str) -> None:
        """Register the log in the session catalog as a new external table, for use from SQL."""
        self._spark.sql(
            f"""CREATE TABLE {table} ({EVENT_SCHEMA}, salt int) USING parquet
            OPTIONS (recursiveFileLookup true)
            CLUSTERED BY ({", ".join(BUCKET_KEY)}) INTO {self._buckets()} BUCKETS
            LOCATION {sql_text(self._loads.folder.qualified(""))}"""
        )

    def _buckets(self) -> int:
        if not self._loads.folder.has(_LAYOUT_FILE):
            raise FileNotFoundError(f"no bucketed log in {self._loads.folder.path}")
        return int(json.loads(self._loads.folder.read_text(_LAYOUT_FILE))["buckets"])

    def _fix_buckets(self, requested_buckets: int | None) -> int:
        if not self._loads.folder.has(_LAYOUT_FILE):
            buckets = requested_buckets or int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            if not 0 < buckets <= MAX_BUCKETS:
                raise ValueError(f"a log has from 1 to {MAX_BUCKETS} buckets")
            self._loads.folder.create_text(
                _LAYOUT_FILE, json.dumps({"buckets": buckets})
            )
        if requested_buckets not in (None, self._buckets()):
            raise ValueError(
                f"the log has {self._buckets()} buckets, not {requested_buckets}"
            )
        return self._buckets()

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucket metadata from the catalog. Dropping an external table keeps its files.
        """
        table = f"bucketed_log_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _add_salt(events: DataFrame, buckets: int) -> DataFrame:
    """Add a ``salt`` column that spreads skewed (user, object) pairs across buckets.

    The salt also depends on the input partition ID, so even duplicate rows are spread.
    """
    key_hash = xxhash64(*BUCKET_KEY[:-1]).alias("pair")
    key_counts = materialize(events.groupBy(key_hash).count())
    total_rows = key_counts.agg(zeroifnull(F.sum("count"))).first()[0]
    max_rows_per_key = 1 + total_rows // (buckets * _KEYS_PER_BUCKET)
    # Fewer than ``buckets * _KEYS_PER_BUCKET`` keys can exceed this threshold.
    hot_keys = key_counts.filter(col("count") > max_rows_per_key)
    num_salts = coalesce(ceil(col("count") / max_rows_per_key), lit(1))
    salt = pmod(xxhash64("record_id", spark_partition_id()), num_salts).cast("int")
    joined_df = events.select("*", key_hash).join(broadcast(hot_keys), "pair", "left")
    return joined_df.select(*events.columns, salt.alias("salt"))
