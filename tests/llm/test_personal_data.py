"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from hirefunnel.llm.label_model import LabelModelPriors, estimate_reliabilities
from hirefunnel.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    sort_rows,
    prose,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a@b.co",
    "@",
    "x.y",
    ".",
    " ",
    "-",
    "+",
    "1",
    "+49 30 1234567",
    "4111 1111 1111 1111",
    "10.0.0.255",
    "256",
]
TEXT_FRAGMENTS += ["(", ")", "é", "🙂", "\n", "_", "0000000000001.2.3.4"]

LABELED_SENTENCES = {
    "Please ask Dr. Maria Garcia about it.": [("name", "Maria Garcia")],
    "Contact John Smith today": [("name", "John Smith")],
    "Licensed under the Apache License, Version 2.0.": [],
    "They moved to New Haven in spring.": [],
    "My SSN is 512-44-1234, keep it safe": [("national_id", "512-44-1234")],
    "Part number 512-44-1234 is sold out": [],
    "🙂 call (415) 555-2671 now": [("local_phone", "(415) 555-2671")],
    "Pay to DE89 3704 0044 0532 0130 00 soon": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "Pay to DE88 3704 0044 0532 0130 00 soon": [],
    "She was born on 1984-03-09 at dawn": [("birth_date", "1984-03-09")],
    "It was published 2024-03-09 at dawn": [],
    "He lives at 12 Baker Street now": [("address", "12 Baker Street")],
    "order 4111111111111112 has shipped": [],
}
_rng = random.Random(1)
ROWS = [
    *make_document_rows(LABELED_SENTENCES),
    *make_document_rows(
        ("".join(_rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(600)), start=100
    ),
    *make_document_rows(map(prose, range(30)), start=1000),
    *EDGE_CASE_ROWS,
]
LONG_RUNS = make_document_rows(
    ["1 " * 50_000, "a" * 100_000 + " b@" + "c." * 30_000 + "d", "a@b.co " * 20_000],
    start=2000,
)


@pytest.fixture(scope="module")
def found(spark):
    return find_personal_data(documents(spark, ROWS + LONG_RUNS)).collect()


def test_base_spans_match_reference_detectors(found):
    def compute_expected_spans(text: str) -> list[tuple]:
        search_text = text if re.search("[0-9@]", text) else ""
        matches = (
            (kind, match)
            for kind, (pattern, _) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, search_text)
        )
        return [
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_DETECTORS[kind][1](match[0])
        ]

    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.base]) for row in found
    ]
    expected = [
        (doc_id, compute_expected_spans(text or "")) for doc_id, text, *_ in ROWS
    ]
    assert sort_rows(
        row for row in actual if row[0] not in (2000, 2001, 2002)
    ) == sort_rows(expected)
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_label_model_adds_spans_without_false_positives(found):
    spans = {row.doc_id: row.spans for row in found}
    for doc_id, (text, expected) in enumerate(LABELED_SENTENCES.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans[doc_id]
        ] == expected, text
    assert not any(spans[doc_id] for doc_id in range(1000, 1030))


def test_handles_long_runs_and_many_matches_without_truncation(found):
    spans = {row.doc_id: row.spans for row in found}
    assert spans[2000] == []
    assert [span[:3] for span in spans[2001]] == [("email", 100_001, 160_004)]
    assert [span.start for span in spans[2002]] == list(range(0, 140_000, 7))


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.82, 0.75])
    true_labels = np.where(rng.random((30_000, 1)) < 0.3, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((30_000, 4)) < accuracies, 1, -1)
        * (rng.random((30_000, 4)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_reliabilities(
        patterns, counts, LabelModelPriors(prevalence=0.3)
    )
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
