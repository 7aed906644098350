"""Helpers to collect Spark and DuckDB results in a common format and compare them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.tables import TABLES
from trailwatch.plans import sql


def rows(frame: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps normalized to UTC."""
    return _to_normalized_rows((frame.select(*columns) if columns else frame).toArrow())


def values(frame: DataFrame, *columns: str) -> list:
    """Return sorted values if one column is given, otherwise sorted row tuples."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in rows(frame, *columns)), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_single_row(frame: DataFrame, *columns: str) -> dict:
    """Return the only row, raising if there is not exactly one."""
    (row,) = rows(frame, *columns)
    return row


def rows_on_disk(directory: Path | str) -> list[dict]:
    """Read every Parquet file under a directory, including files no table still references."""
    files = Path(directory).rglob("*.parquet")
    return [
        row
        for file in files
        for row in _to_normalized_rows(pq.ParquetFile(file).read())
    ]


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan, as printed by ``explain``."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def sum_scan_metric(frame: DataFrame, metric_name: str) -> int:
    """Run the query and sum a Spark metric across all its file scans."""
    conf = frame.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_aqe = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        replanned_df = frame.select("*")
        replanned_df.collect()
    finally:
        conf.set(aqe_key, original_aqe)
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    scan_metrics = (
        metrics
        for metrics in leaf_metrics
        if metrics.contains("numFiles") and metrics.contains(metric_name)
    )
    return sum(metrics.apply(metric_name).value() for metrics in scan_metrics)


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def run_named_query(name: str, data_dir: Path | str) -> list[dict]:
    """Run the named SQL query against the tables in ``data_dir``."""
    return run_duckdb_query(sql.build_query(name), data_dir)


def run_duckdb_query(query: str, data_dir: Path | str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
        return _to_normalized_rows(conn.sql(query).to_arrow_table())


def assert_matches_sql(
    frame: DataFrame, name: str, data_dir: Path | str, has_rows: bool = True
) -> None:
    """Assert that a job matches its reference SQL. Columns the SQL omits must still be present."""
    expected = run_named_query(name, data_dir)
    omitted_columns = sql.get_omitted_columns(name)
    assert (
        bool(expected) == has_rows
    ), "a result that is empty by accident would prove nothing"
    assert set(omitted_columns) <= set(frame.columns)
    assert_same_rows(rows(frame.drop(*omitted_columns)), expected)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equal rows in any order. Doubles may differ by one unit in the sixth decimal place."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: (
                pytest.approx(value, abs=1.1e-6) if isinstance(value, float) else value
            )
            for name, value in expected_row.items()
        }


def _to_normalized_rows(table: pa.Table) -> list[dict]:
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def _non_float_sort_key(row: dict) -> list:
    return _nulls_first_key(
        None if isinstance(value, float) else value for value in row.values()
    )
