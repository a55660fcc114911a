import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hirefunnel.llm.mixing import fixed_weights, mix, plan_mix, repeating_weights
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, split_words
from tests.support import LARGE_SCALE_CONF, configured

WEIGHTS = repeating_weights(5, 2, 1)


def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = ["B"] * 6 + ["a"] * 200 + ["b"] * 300 + ["é"] * 250 + [None] * 150
    lengths = [
        int(rng.lognormvariate(4.5 if source == "b" else 3.5, 0.8)) + 1
        for source in sources
    ]
    rows = [
        (n, "word " * lengths[n], rng.choice(["en", "de"]), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (5000, "", "en", "empty"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 9009),
    ]


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in sources_over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, corpus()), WEIGHTS).collect()


def test_sampled_sizes_approximate_capped_source_targets(plan):
    sizes = Counter()
    for _, text, _, source in corpus():
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert len(plan) == len(corpus()) and targets["B"] == 3 * sizes["B"]

    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            target, rel=0.002, abs=60 * (source == "web")
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )


def test_sampling_rates_follow_exponential_tilt_with_shared_slope(plan):
    def fit_slope(source: str) -> float:
        points = [
            (math.log1p(row.size), math.log(row.rate))
            for row in plan
            if row.source == source and row.rate < 3
        ]
        (slope, _), (squared_error,), *_ = np.polyfit(*zip(*points), 1, full=True)
        assert squared_error < 1e-6
        return slope

    # The source with long documents is downsampled, so long documents get higher rates to compensate.
    assert (
        fit_slope("a") == pytest.approx(fit_slope("b"), rel=1e-3)
        and fit_slope("a") > 0.1
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    docs = documents(spark, corpus(), partitions=7)
    with configured(spark, LARGE_SCALE_CONF):
        mixed = mix(docs, WEIGHTS)
        sampled = [(row.doc_id, len(split_words(row.text))) for row in mixed.collect()]
    assert mixed.columns == docs.columns
    assert sort_rows(sampled) == sort_rows(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )


def test_balances_feature_and_splits_large_group_of_identical_documents(spark):
    languages = {
        "news": ["en"] * 9 + ["de"],
        "forum": ["en"] + ["de"] * 9,
        "spam": ["en", "de"] * 5,
    }
    rows = [
        (n, "a b c", languages[source][n % 10], source)
        for n, source in enumerate(sorted([*languages] * 200))
    ]
    with configured(spark, LARGE_SCALE_CONF):
        weight_fn = fixed_weights({"news": 2, "forum": 1})
        is_english = col("lang") == "en"
        plan_rows = plan_mix(
            documents(spark, rows), weight_fn, cap=10, features=[is_english]
        ).collect()
    sampled_counts = Counter(row.source for row in plan_rows for _ in range(row.copies))
    assert sampled_counts == {"news": 400, "forum": 200}
    # Without the feature, 380 of the 600 would be English; the corpus has 300.
    assert sum(
        row.rate for row in plan_rows if rows[row.doc_id][2] == "en"
    ) == pytest.approx(300, abs=20)
