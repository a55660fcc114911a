import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hirefunnel.llm import tiles
from hirefunnel.llm.minhash import MinHash
from hirefunnel.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    make_document_rows,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def cluster_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets, labels = [shingles(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        for component in labels
    ]
    component_ids = [min(ids, default=None) for ids in member_ids]
    return sort_rows(
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_edge_case_texts() -> list[str]:
    base_text = prose(1, 200)
    shared_prefix = prose(2, 150)
    numbered_words = [f"w{number}" for number in range(400)]
    return [
        *(mutate_text(base_text, seed, 1 + seed % 16) for seed in range(70)),
        *(f"{shared_prefix} {prose(seed, 15 + seed % 20)}" for seed in range(100, 140)),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 9)),
        *[
            "a b c d e",
            "A\tB  c d e f",
            "p q r s",
            "p q r s t",
            "Solo",
            "solo",
            "École",
            "école",
            "",
            "",
            base_text,
            base_text,
        ],
    ]


@pytest.mark.parametrize(("width", "blocks"), [(2, (400, 6_000)), (5, (2**16, 2**20))])
def test_connected_components_match_brute_force(spark, width, blocks):
    rows = [*make_document_rows(make_edge_case_texts()), *EDGE_CASE_ROWS]
    actual = near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width), *blocks
    )
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id", "kept"
    ) == cluster_brute_force(rows, width)


def test_keeps_one_document_per_cluster(spark):
    rows = [*EDGE_CASE_ROWS, (9500, mutate_text(prose(9005), 1, 1), "en", "web")]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:4] for row in deduplicated.collect()) == sort_rows(
        set(EDGE_CASE_ROWS)
    )


def test_large_cluster_uses_linear_comparisons_and_bounded_tiles(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_edge_predicate(payloads: list[bytes]) -> tiles.EdgePredicate:
        assert len(payloads) < 300
        labels = np.array(payloads)

        def has_edge(node: int, candidates: np.ndarray) -> np.ndarray:
            comparison_count.add(len(candidates))
            return labels[candidates] == labels[node]

        return has_edge

    payload_expr = "cast(if(id in (17, 4242), 'b', 'a') as binary) as payload"
    members = spark.range(5000).selectExpr("0 as group", "id as node", payload_expr)
    component_sizes = (
        tiles.find_components_within_groups(
            members, make_edge_predicate, block_bytes=100
        )
        .groupBy("component")
        .count()
    )
    assert collect_sorted_rows(component_sizes, "count") == [(2,), (4998,)]
    assert comparison_count.value < 10 * 5000


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=2, bands=64, bits=bits)
    texts = [
        prose(1, 300),
        *(mutate_text(prose(1, 300), seed, 5 * seed) for seed in range(60)),
    ]
    signatures = np.array(
        [
            np.frombuffer(packed, np.uint64)
            for packed in minhash.sketch(pa.array(texts))["signature"]
        ]
    )
    base_set, *_ = shingle_sets = [shingles(text, 2) for text in texts]
    errors = minhash.estimate(signatures[0], signatures) - [
        len(base_set & other) / len(base_set | other) for other in shingle_sets
    ]
    assert signatures.shape[1] * 64 == 384 * bits
    assert errors[0] == 0 and abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.17
