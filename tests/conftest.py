from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest

from tests.tables import InputTables
from trailwatch.session import build_session
from trailwatch.sources import partitioned
from trailwatch.sources.files import Folder

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The tests run many tiny jobs, so compilation and opening files dominate the runtime.
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def estate(tmp_path) -> InputTables:
    """Return an empty input table directory for the test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def new_run(monkeypatch):
    """Simulate a new process by resetting the run id that identifies this run's files."""
    return lambda: monkeypatch.setattr(partitioned, "RUN", uuid4().hex)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject and expect a failure at a job's n-th commit, after that commit's files are written."""

    @contextmanager
    def inject_failure(n: int):
        commit_counter = count(1)
        create_text = Folder.create_text

        def create_or_fail(folder: Folder, name: str, text: str) -> None:
            if next(commit_counter) == n:
                raise RuntimeError("stopped by the test")
            create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_or_fail)
            yield

    return inject_failure


@pytest.fixture
def stop_at(monkeypatch):
    """Inject and expect a failure just before the n-th partition move or deletion."""

    @contextmanager
    def inject_failure(method: str, n: int):
        call_counter = count(1)
        original = getattr(Folder, method)

        def call_or_fail(folder: Folder, *names: str) -> None:
            if "/load=" in names[-1] and next(call_counter) == n:
                raise RuntimeError("stopped by the test")
            original(folder, *names)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="by the test"
        ):
            patch.setattr(Folder, method, call_or_fail)
            yield

    return inject_failure
