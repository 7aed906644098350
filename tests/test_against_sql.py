"""Check each job against its reference SQL, if it has any, on sample and edge-case data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import EdgeCaseDataGenerator
from tests.results import assert_matches_sql, plan_of
from tests.tables import InputTables
from trailwatch.plans import sql
from trailwatch.plans.registry import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
# Only the edge-case dataset has a burst of failed logins followed by a successful login.
KNOWN_EMPTY = {("logins_after_failures", "sample")}


@pytest.fixture(scope="module")
def estates(test_data, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = InputTables(tmp_path_factory.mktemp("awkward") / "tables").add(
        **EdgeCaseDataGenerator(1).tables()
    )
    return {"sample": str(test_data / "sf0.01"), "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, estates):
    """Run the selected comparisons concurrently, since each uses only one or two cores."""

    def compare(job_name: str, dataset: str) -> None:
        result_df = JOBS[job_name](spark.newSession(), estates[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(result_df)
        )
        assert_matches_sql(
            result_df,
            job_name,
            estates[dataset],
            has_rows=(job_name, dataset) not in KNOWN_EMPTY,
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = (
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_job_without_sql_handles_edge_case_and_empty_input(
    spark, estates, estate, name
):
    assert JOBS[name](spark, estates["awkward"]).collect()
    assert not JOBS[name](spark, estate.complete()).collect()
