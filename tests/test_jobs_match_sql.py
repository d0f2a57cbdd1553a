"""Check that each job with a reference SQL query matches its results, and that all jobs handle empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleet_alarms import jobs
from fleet_alarms.plain_sql import load_job_sql
from tests.builders import write_tables
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name in jobs.__all__ if load_job_sql(getattr(jobs, name))]
MAIN_JOBS = (
    "decode_telemetry",
    "coerce_columns",
    "alarm_episodes",
    "update_bundles",
    "live_alarm_tracking",
)

CASES = [
    *((name, "rough_dir") for name in JOBS_WITH_SQL),
    *(
        pytest.param(
            name, "sample_dir", marks=() if name in MAIN_JOBS else pytest.mark.slow
        )
        for name in JOBS_WITH_SQL
    ),
    *((name, "empty_dir") for name in jobs.__all__),
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since a single job leaves most cores idle on tables this small."""

    def assert_job_output(name: str, tables: str, data_dir: str) -> None:
        job = getattr(jobs, name)
        if tables == "empty_dir":
            assert job(spark, data_dir).collect() == []
        else:
            assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_job_output, **case, data_dir=request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_returns_expected_rows(outcomes, name, tables):
    outcomes[name, tables].result()
