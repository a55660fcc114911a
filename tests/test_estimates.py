"""Check that estimates stay within their error bounds and offer probabilities satisfy the Markov chain equations."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from hirefunnel.analytics import estimates as sketches
from hirefunnel.plans import estimates, history
from hirefunnel.plans.history_sql import RESPONSE_TIMES, STATUS_HISTORY
from hirefunnel.plans.ingest_sql import UNION_SOURCES
from hirefunnel.plans.sql_fragments import slugify
from tests.support import LARGE_SCALE_CONF, configured, run_sql, to_sorted_tuples

COMPANY_ROLE_SLUGS_SQL = f"SELECT {slugify('company')} AS c, {slugify('role')} AS r, date_found FROM ({UNION_SOURCES}) WHERE c <> ''"


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark):
    """Yield each dataset with partition coalescing disabled, so sketches merge across tasks, including empty ones."""
    with configured(spark, LARGE_SCALE_CONF):
        yield request.getfixturevalue(request.param)


def assert_frequent_companies(
    actual_rows: list[tuple], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual_rows
    }
    for name, estimate, reported_total in actual_rows:
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total
        assert reported_total == total


def test_monthly_reach(spark, data_dir):
    exact_sql = f"""SELECT coalesce(strftime(date_found, '%Y-%m'), 'ALL'), count(*),
        count(DISTINCT c), count(DISTINCT (c, r))
        FROM ({COMPANY_ROLE_SLUGS_SQL}) WHERE date_found IS NOT NULL GROUP BY ROLLUP (strftime(date_found, '%Y-%m'))"""
    assert to_sorted_tuples(estimates.approx_monthly_reach(spark, data_dir)) == [
        (
            period,
            count,
            *[pytest.approx(value, rel=0.05, abs=2) for value in distinct_counts],
        )
        for period, count, *distinct_counts in to_sorted_tuples(
            run_sql(data_dir, exact_sql)
        )
    ]


def test_frequent_companies(spark, data_dir):
    exact_counts = dict(
        to_sorted_tuples(
            run_sql(
                data_dir,
                f"SELECT c, count(*) FROM ({COMPANY_ROLE_SLUGS_SQL}) GROUP BY c",
            )
        )
    )
    assert_frequent_companies(
        to_sorted_tuples(estimates.approx_frequent_companies(spark, data_dir)),
        exact_counts,
    )


def test_frequent_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 200 = 2 THEN -3 ELSE id END"
    df = spark.range(0, 300_000, 1, 5).select(
        expr(f"concat('c', replace(string({company_expr}), '-', 'x')) AS company")
    )
    assert_frequent_companies(
        to_sorted_tuples(sketches.frequent_companies(df)),
        dict(to_sorted_tuples(df.groupBy("company").count())),
    )


def test_wait_percentiles(spark, data_dir):
    exact_sql = f"""SELECT company, list(wait_days) FROM ({RESPONSE_TIMES}) JOIN jobs ON id = job_id
        WHERE wait_days IS NOT NULL GROUP BY company"""
    waits_by_company = dict(to_sorted_tuples(run_sql(data_dir, exact_sql)))
    result = to_sorted_tuples(estimates.approx_wait_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        company: len(days) for company, days in waits_by_company.items()
    }
    for company, count, *percentiles in result:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in waits_by_company[company]
            assert (
                sum(wait <= value for wait in waits_by_company[company])
                >= (quantile - 0.01) * count
            )
            assert (
                sum(wait < value for wait in waits_by_company[company])
                <= (quantile + 0.01) * count
            )


def test_offer_probabilities_satisfy_markov_chain_equations(spark, data_dir):
    transitions_sql = f"SELECT status, lead(status) OVER (PARTITION BY job_id ORDER BY spell_no) FROM ({STATUS_HISTORY})"
    transitions = defaultdict(list)
    for status, next_status in to_sorted_tuples(run_sql(data_dir, transitions_sql)):
        transitions[status].append(next_status)

    result = to_sorted_tuples(history.offer_chance_by_status(spark, data_dir))
    probabilities = {None: 0.0} | {status: value for status, _, value in result}
    assert {status: count for status, count, _ in result} == {
        status: len(next_statuses) for status, next_statuses in transitions.items()
    }
    for status, next_statuses in transitions.items():
        mean = sum(probabilities[next_status] for next_status in next_statuses) / len(
            next_statuses
        )
        assert probabilities[status] == pytest.approx(
            {"offer": 1.0, "rejected": 0.0}.get(status, mean), abs=1e-12
        )
