"""Check that every job with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.cli import discover_jobs
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.made_up import LARGE_DATA_SETTINGS

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_reference_sql(job)]

# Jobs that compare two periods or two classes.
COMPARISON_JOBS = [
    job
    for job in JOBS_WITH_SQL
    if job.__module__.endswith(("monitoring", "evaluation"))
    or job.__name__ in ("class_balance", "score_new_batch", "promote_to_production")
]

CASES = [
    *(("small_data", job) for job in JOBS_WITH_SQL),
    *(("odd_data", job) for job in JOBS_WITH_SQL),
    *(("one_sided_data", job) for job in COMPARISON_JOBS),
    *(("empty_data", job) for job in JOBS_WITH_SQL),
]

SETTINGS = {
    "odd_data": LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"}
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently as one job leaves most cores idle."""

    def run_job(job, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return job(session, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            fixture_name, job = (
                item.callspec.params["tables"],
                item.callspec.params["job"],
            )
            data_dir = request.getfixturevalue(fixture_name)
            futures[fixture_name, job] = pool.submit(
                run_job, job, data_dir, SETTINGS.get(fixture_name, {})
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_sql(results, request, tables, job):
    expected = run_sql(get_reference_sql(job), request.getfixturevalue(tables))
    assert_same_table(results[tables, job].result(), expected)
