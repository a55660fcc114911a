from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirefunnel.llm.numerics import chi2_quantile
from hirefunnel.llm.quality import drop_low_quality, evaluate_quality
from hirefunnel.llm.robust_covariance import fit_robust_covariance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    sort_rows,
    prose,
    split_words,
)

# Synthetic corruptions used to generate low-quality text.
CORRUPTION_FUNCTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "### ".join(words),
    lambda words: " ".join(f"{word} {word}" for word in words),
    lambda words: " ".join(
        str(len(word) * 7919 + index) for index, word in enumerate(words)
    ),
)

CLEAN_ROWS = make_document_rows(prose(seed, 15 + 7 * seed) for seed in range(60))
JUNK_ROWS = make_document_rows(
    (
        CORRUPTION_FUNCTIONS[seed % 5](split_words(prose(seed)))
        for seed in range(100, 135)
    ),
    start=100,
)
TABULAR_ROWS = make_document_rows(
    (CORRUPTION_FUNCTIONS[0](split_words(prose(seed))) for seed in range(200, 245)),
    "de",
    "tables",
    start=200,
)
SMALL_SOURCE_ROWS = make_document_rows(
    [prose(300), CORRUPTION_FUNCTIONS[1](split_words(prose(301)))],
    source="tiny",
    start=300,
)
DUPLICATE_JUNK_ROWS = make_document_rows([JUNK_ROWS[2][1]] * 200, start=400)
BOUNDARY_ROWS = make_document_rows(
    [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "a b c d e " + " ".join(f"w{n}" for n in range(40)) + " a b c d e",
        "a b c d e " + " ".join(f"w{n}" for n in range(39)) + " a b c d e",
        "go go go go go go",
        "same line\n\n \nsame line\n \nsame line \nsame line",
    ],
    start=700,
)
ROWS = [
    *CLEAN_ROWS,
    *JUNK_ROWS,
    *TABULAR_ROWS,
    *SMALL_SOURCE_ROWS,
    *DUPLICATE_JUNK_ROWS,
    *BOUNDARY_ROWS,
    *EDGE_CASE_ROWS,
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(documents(spark, ROWS)).collect()


def get_keep_flags(verdicts, rows) -> list[bool]:
    keep_flag_by_id = {row.doc_id: row.kept for row in verdicts}
    return [keep_flag_by_id[doc_id] for doc_id, *_ in rows]


def test_metrics_and_base_rules_match_reference(verdicts):
    assert sort_rows(row[:7] for row in verdicts) == sort_rows(
        compute_expected_metrics(*row[:2]) for row in ROWS
    )
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_drops_junk_and_keeps_clean_text_when_junk_is_majority(verdicts):
    assert all(get_keep_flags(verdicts, CLEAN_ROWS))
    assert not any(get_keep_flags(verdicts, JUNK_ROWS + DUPLICATE_JUNK_ROWS))
    assert [row.kept for row in verdicts if row.doc_id in (9005, 9006, 9009)] == [
        True
    ] * 5


def test_fits_model_per_source_and_small_sources_fall_back_to_broader_group(verdicts):
    assert all(get_keep_flags(verdicts, TABULAR_ROWS))
    assert get_keep_flags(verdicts, SMALL_SOURCE_ROWS) == [True, False]
    groups = {row.doc_id: row.judged_among for row in verdicts}
    assert [groups[doc_id] for doc_id in (200, 300, 9005)] == [
        '["de","tables"]',
        '["en"]',
        "[]",
    ]


def test_small_corpus_falls_back_to_base_rules(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert sort_rows(row[:4] for row in filtered.collect()) == sort_rows(
        r for r in EDGE_CASE_ROWS if len(split_words(r[1])) >= 10
    )


def test_robust_covariance_ignores_outliers_and_is_independent_of_block_size(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 240], [240, 225]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 3000),
            rng.normal([90, -90], 3, (1800, 2)),
        ]
    )
    vectors = spark.createDataFrame(
        pa.table({"group": ["only"] * len(points), "vector": points.tolist()})
    )
    single_block_fit, multi_block_fit = (
        fit_robust_covariance(vectors, 2, block_rows).first()
        for block_rows in (10_000, 500)
    )

    whitener = np.reshape(single_block_fit.whitener, (2, 2))
    assert single_block_fit.center == pytest.approx([5, -5], abs=1.5)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, rel=0.2)
    assert multi_block_fit.center + multi_block_fit.whitener == pytest.approx(
        single_block_fit.center + single_block_fit.whitener
    )


def test_chi_squared_quantiles_match_reference_values():
    assert [chi2_quantile(0.95, 1), chi2_quantile(0.975, 9)] == pytest.approx(
        [3.8415, 19.0228], abs=1e-4
    )
