"""Intermediate tables in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trailwatch.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailwatch-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, or else a unique path for the job in the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else get_shared_folder(spark) / f"{job_name}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark).temporary_child()}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache the rows within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total estimated size of the query plan's inputs (its leaf nodes)."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_get_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
