"""Test the generic operators against brute-force results, on both their small-data and large-data code paths."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from math import comb
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

from hirefunnel.operators.absorption import absorption_probabilities
from hirefunnel.operators.components import connected_components
from hirefunnel.operators.ordering import (
    SkewAwareWindow,
    has_skewed_group,
    exact_median_by_key,
    with_row_numbers,
)
from hirefunnel.operators.set_similarity import candidate_pairs, similar_pairs
from hirefunnel.settings import (
    DIRECT_CHAIN_TRANSITION_LIMIT,
    SKEWED_GROUP_ROW_LIMIT,
    SINGLE_TASK_EDGE_LIMIT,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    to_sorted_tuples,
)

TRANSITIONS_SCHEMA = "state string, next_state string"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two keys hold most of the rows and all other keys have very few."""
    rng = Random(3)
    keys = [rng.choice([20, 20, 21, rng.randrange(60)]) for _ in range(900)]
    rows = [(key, position, rng.randrange(40)) for position, key in enumerate(keys)]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, turn int, value int"
    )


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with configured(spark, LARGE_SCALE_CONF):
        assert to_sorted_tuples(
            with_row_numbers(skewed, ["turn"], "id", start=10).select("turn", "id")
        ) == [(position, position + 10) for position in range(900)]
        assert with_row_numbers(skewed.limit(0), ["turn"], "id").isEmpty()


def test_group_is_skewed_only_if_both_large_and_dominant(spark, skewed):
    assert not has_skewed_group(skewed, ["key"])
    with configured(spark, {SKEWED_GROUP_ROW_LIMIT.key: "10"}):
        assert has_skewed_group(skewed, ["key"])
        assert not has_skewed_group(skewed, ["value"])


@pytest.mark.parametrize("split", [False, True])
def test_skew_aware_window_matches_native_window(spark, skewed, split):
    window = Window.partitionBy("key").orderBy("turn")
    # This filter leaves some sub-partitions of the skewed groups empty.
    row_filter = (col("turn") < 30) | (col("turn") > 870)
    expected_df = (
        skewed.withColumn("previous", lag("value").over(window))
        .where(row_filter)
        .withColumn("before", F.sum("value").over(window) - col("value"))
        .withColumn("next", lead("value").over(window))
    )
    with configured(spark, LARGE_SCALE_CONF):
        skew_window = SkewAwareWindow.of(
            skewed, ["key"], ["turn"], split=split
        ).with_previous("previous", "value")
        result_df = (
            skew_window.where(row_filter)
            .with_total_before("before", "value")
            .with_next("next", "value")
            .rows
        )
        assert_same_rows(result_df, expected_df)


def test_medians_of_skewed_groups_are_exact(spark, skewed):
    values_by_key = defaultdict(list)
    for key, position, value in skewed.collect():
        values_by_key[key].append(value if key == 20 else position)
    df = skewed.withColumn(
        "value", when(col("key") == 20, col("value")).otherwise(col("turn"))
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert dict(to_sorted_tuples(exact_median_by_key(df, ["key"], "value"))) == {
            key: median(values) for key, values in values_by_key.items()
        }


@pytest.mark.parametrize("edges_per_task", [0, 60, 10**6])
def test_connected_components_on_long_chain_star_and_small_cliques(
    spark, edges_per_task
):
    rng = Random(4)
    nodes = rng.sample(range(10_000), 400)
    chain = nodes[:130]
    star = nodes[130:250]
    cliques = [nodes[start : start + 3] for start in range(250, 400, 3)]
    edges = [*zip(chain, chain[1:]), *[(leaf, star[0]) for leaf in star]]
    edges += [pair for clique in cliques for pair in combinations(clique, 2)]

    with configured(spark, {SINGLE_TASK_EDGE_LIMIT.key: str(edges_per_task)}):
        labels = connected_components(
            spark.createDataFrame(edges * 2, "x long, y long")
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *cliques])
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    words = [f"w{number}" for number in range(45)]
    token_sets = []
    for size in [*range(1, 16), 25, 40] * 2:
        group, base = rng.choice("gh"), set(rng.sample(words, size))
        for _ in range(9):
            dropped = rng.sample(sorted(base), min(size, rng.randrange(3)))
            num_added = rng.randrange(3)
            token_sets.append(
                (
                    group,
                    f"item{len(token_sets):03}",
                    base.difference(dropped).union(rng.sample(words, num_added)),
                )
            )

    expected = [
        (group, item_a, item_b, len(a & b) / len(a | b))
        for (group, item_a, a), (other_group, item_b, b) in combinations(token_sets, 2)
        if group == other_group and a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    schema = "group string, item string, words array<string>"
    df = spark.createDataFrame(
        [(group, item, sorted(tokens)) for group, item, tokens in token_sets], schema
    )
    assert expected
    assert to_sorted_tuples(similar_pairs(df, threshold)) == sorted(expected)


@pytest.mark.parametrize(("phrase", "own", "vocabulary"), [(0, 20, 60), (18, 5, 3000)])
def test_candidate_pairs_prunes_most_pairs_of_long_titles_in_one_group(
    spark, phrase, own, vocabulary
):
    rng = Random(6)
    titles = [
        {*range(-phrase, 0), *rng.sample(range(vocabulary), own)} for _ in range(2000)
    ]
    titles.append(titles[0] | {9001, 9002, 9003, 9004})
    rows = [
        ("g", str(number), sorted(map(str, words)))
        for number, words in enumerate(titles)
    ]
    df = spark.createDataFrame(rows, "group string, item string, words array<string>")
    candidates = to_sorted_tuples(
        candidate_pairs(df, Fraction(4, 5)).select("smaller.item", "larger.item")
    )
    assert ("0", "2000") in candidates and len(candidates) < comb(len(titles), 2) / 200


@pytest.mark.parametrize("direct_limit", [1000, 0])
def test_absorption_probabilities_handle_cycles_and_stop_at_absorbing_states(
    spark, direct_limit
):
    transition_counts = {
        ("a", "b"): 1,
        ("a", "lost"): 6,
        ("a", None): 3,
        ("b", "a"): 1,
        ("b", "won"): 9,
        ("won", "lost"): 9,
        ("lost", "won"): 15,
        ("c", "lost"): 1,
    }
    transitions_df = spark.createDataFrame(
        list(Counter(transition_counts).elements()), TRANSITIONS_SCHEMA
    )
    with configured(spark, {DIRECT_CHAIN_TRANSITION_LIMIT.key: str(direct_limit)}):
        result = to_sorted_tuples(
            absorption_probabilities(transitions_df, goal="won", dead_end="lost")
        )
    assert result == [
        ("a", 10, pytest.approx(1 / 11, abs=1e-11)),
        ("b", 10, pytest.approx(10 / 11, abs=1e-11)),
        ("c", 1, 0.0),
        ("lost", 15, 0.0),
        ("won", 9, 1.0),
    ]


def test_absorption_probabilities_on_long_path_and_cycle_with_low_exit_probability(
    spark,
):
    path = [*(f"step {number}" for number in range(200)), *["ping", "pong"] * 5_000]
    walks = [[*path, "won"], ["pong", "lost"]]
    transitions_df = spark.createDataFrame(
        [transition for walk in walks for transition in pairwise([*walk, None])],
        TRANSITIONS_SCHEMA,
    )
    with configured(spark, {DIRECT_CHAIN_TRANSITION_LIMIT.key: "70"}):
        probabilities = dict(
            to_sorted_tuples(
                absorption_probabilities(
                    transitions_df, goal="won", dead_end="lost"
                ).drop("visit_count")
            )
        )
    assert probabilities == pytest.approx(
        {**dict.fromkeys(path, 0.5), "won": 1.0, "lost": 0.0}, abs=1e-11
    )
