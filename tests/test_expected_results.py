"""Check each job against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.catalog import JOBS, expected_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
JOBS_WITHOUT_EXPECTED_SQL = [
    name for name in JOBS if name not in JOBS_WITH_EXPECTED_SQL
]

# Physical plans must not contain joins without join keys, unpartitioned windows or Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoop|Python|Window .*\n.*\n.*SinglePartition"
)

# Whether to check the physical plans of the current test case's writes. Once per job is enough.
INSPECTING = ContextVar("inspecting", default=False)


@pytest.fixture(scope="module")
def guarded_writes():
    """Apply the physical plan check for job results to intermediate and published writes too."""

    def with_plan_check(write):
        def checked_write(writer, *args, **kwargs):
            assert not (
                INSPECTING.get()
                and UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
            )
            return write(writer, *args, **kwargs)

        return checked_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="module")
def results(request, spark, awkward, guarded_writes):
    """Submit all selected cases to a thread pool, since one small job leaves most cores idle."""

    def run_job(name, input_dir):
        INSPECTING.set(input_dir == awkward)
        result_df = JOBS[name](spark, input_dir)
        arrow_table = result_df.toArrow()
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
        return arrow_table

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), expected_sql(JOBS[name]))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_EXPECTED_SQL)
def test_job_without_expected_sql_returns_rows_only_for_nonempty_input(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "awkward")
