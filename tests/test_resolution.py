"""Test entity resolution against a sequential reference implementation that scans every key for each row."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirefunnel.operators.resolution import resolve
from hirefunnel.plans import merging
from hirefunnel.settings import SKEWED_GROUP_ROW_LIMIT
from tests.support import LARGE_SCALE_CONF, configured, to_sorted_tuples

# Row limits at which no companies, only the larger ones, or all of them are treated as skewed.
HOT_GROUP_ROWS_BY_STRATEGY = {"replay": 10**6, "mixed": 9, "spans": 0}

# Rows are (company, role, location), where '@' is a placeholder for a company name unique to the case.
CASES = {
    "exact key": (
        [("@", "Analyst", "Seattle"), ("@", "ANALYST", "seattle")],
        ["new", "exact"],
    ),
    "second city": (
        [("@", "Analyst", "Seattle"), ("@", "Analyst", "Chicago")],
        ["new", "prefix"],
    ),
    "short title first": (
        [("@", "Analyst II", None), ("@", "Analyst III", None)],
        ["new", "new"],
    ),
    "long title first": (
        [("@", "Analyst III", None), ("@", "Analyst II", None)],
        ["new", "prefix"],
    ),
    "ambiguous prefix": (
        [
            ("@", "Analyst", "Seattle"),
            ("@", "Analyst II", None),
            ("@", "Analyst", "Chicago"),
        ],
        ["new", "new", "ambiguous"],
    ),
    "role without a slug": (
        [("@", "Analyst", "Seattle"), ("@", "数据分析", None)],
        ["new", "prefix"],
    ),
    "company without a slug": (
        [("数据", "@", "Analyst"), ("@", "Analyst", None)],
        ["new", "exact"],
    ),
    "joining adds no key": (
        [
            ("@", "Analyst", None),
            ("@", "Analyst", "Seattle"),
            ("@", "Analyst II", None),
            ("@", "Analyst", "Seattle"),
        ],
        ["new", "prefix", "new", "ambiguous"],
    ),
    "company alone": (
        [("@", None, None), ("@", "Analyst", None), ("@", None, None)],
        ["new", "new", "exact"],
    ),
    "place that reads like a title": (
        [("@", None, "Remote US"), ("@", "Remote", None)],
        ["new", "prefix"],
    ),
}


def resolve_with_strategy(spark, rows: list[tuple], strategy: str):
    shuffled_rows = Random(0).sample(list(enumerate(rows)), len(rows))
    schema = (
        "position long, company string, role string, location string, jd_url string"
    )
    observations_df = spark.createDataFrame(
        [(position, *row, None) for position, row in shuffled_rows], schema
    )
    with configured(
        spark, {SKEWED_GROUP_ROW_LIMIT.key: str(HOT_GROUP_ROWS_BY_STRATEGY[strategy])}
    ):
        return resolve(observations_df).rows


def resolve_sequentially(keys: list[tuple[str, str]]) -> list[tuple[str, str]]:
    entities, outcomes = set(), []
    for key, prefix in keys:
        prefix_matches = {entity for entity in entities if entity.startswith(prefix)}
        if key in entities:
            outcomes.append((key, "exact"))
        elif len(prefix_matches) == 1:
            outcomes.append((*prefix_matches, "prefix"))
        else:
            outcomes.append((key, "ambiguous" if prefix_matches else "new"))
            entities.add(key)
    return outcomes


@pytest.mark.parametrize("strategy", ["replay", "spans"])
def test_known_cases_produce_expected_decisions(spark, strategy):
    rows = [
        tuple(name if cell == "@" else cell for cell in row)
        for name, case in CASES.items()
        for row in case[0]
    ]
    decisions = iter(
        row.decision
        for row in resolve_with_strategy(spark, rows, strategy)
        .orderBy("position")
        .collect()
    )
    actual = {
        name: [next(decisions) for _ in expected]
        for name, (_, expected) in CASES.items()
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


@pytest.mark.parametrize("strategy", HOT_GROUP_ROWS_BY_STRATEGY)
def test_random_rows_with_overlapping_titles_and_nulls_match_reference(spark, strategy):
    rng = Random(strategy)
    words = ["a", "ab", "abc", "ab d", "abd", "ac", "b", "ba"]
    rows = []
    for company in (f"c{number}" for number in range(700)):
        vocabulary = [None, None, *rng.sample(words, rng.randint(1, 5))]
        for _ in range(rng.randint(2, 14)):
            role, location = rng.choices(vocabulary, k=2)
            rows.append(
                rng.choice(
                    [(company, role, location)] * 8
                    + [(None, company, location), (None, None, location)]
                )
            )
    rng.shuffle(rows)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        result = sorted(resolve_with_strategy(spark, rows, strategy).collect())
    assert len(result) == len(rows)
    assert [(r.entity_key, r.decision) for r in result] == resolve_sequentially(
        [(r.exact_key, r.match_prefix) for r in result]
    )


def test_downstream_filter_is_not_pushed_below_resolution(spark):
    resolved_df = resolve_with_strategy(
        spark,
        [("Acme", "Analyst", "Seattle"), ("Acme", "Analyst", "Chicago")],
        "replay",
    )
    filtered_df = resolved_df.where(col("position") == 1)
    assert filtered_df.agg(F.min("entity_key")).first()[0] == "acme::analyst::seattle"


@pytest.mark.parametrize("strategy", ["replay", "mixed"])
def test_recomputation_after_shuffle_output_loss_returns_same_result(
    spark, odd_dir, strategy
):
    with configured(
        spark,
        {
            **LARGE_SCALE_CONF,
            SKEWED_GROUP_ROW_LIMIT.key: str(HOT_GROUP_ROWS_BY_STRATEGY[strategy]),
        },
    ):
        merged_df = merging.merge_sources(spark, odd_dir)
        first_result = to_sorted_tuples(merged_df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert to_sorted_tuples(merged_df) == first_result
