"""Compare each job's output with its DuckDB reference query, where one exists."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tailback.plans.catalog import discover_jobs
from tailback.sources import stored
from tests.comparing import assert_same_rows, collect_dicts, fetch_sql_rows
from tests.observing import get_physical_plan


def assert_efficient_plan(df) -> None:
    plan = get_physical_plan(df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )


def get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle.

    A job that publishes a table returns only a scan of its output, so each write's plan is checked before commit.
    """
    original_commit = stored._StoredTable._commit

    def check_and_commit(table, df, *args, **kwargs):
        assert_efficient_plan(df)
        original_commit(table, df, *args, **kwargs)

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df, collect_dicts(result_df)

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(stored._StoredTable, "_commit", check_and_commit)
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_job_sql(job)]
)
def test_job_matches_reference_sql(job, outcomes, duck):
    expected = fetch_sql_rows(duck, get_job_sql(job))
    result_df, rows = outcomes[job].result()
    assert expected
    assert_same_rows(rows, expected)
    assert_efficient_plan(result_df)
