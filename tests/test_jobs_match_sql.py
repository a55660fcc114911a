"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    JOBS,
    assert_matches_sql,
    configured,
    get_reference_sql,
)

# Maps each dataset's fixture name to the Spark session config to run it with.
CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": {
        **LARGE_SCALE_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(job_name: str) -> None:
        assert_matches_sql(JOBS[job_name](spark, data_dir), job_name, data_dir)

    with configured(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        job_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {job_name: pool.submit(compare, job_name) for job_name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
