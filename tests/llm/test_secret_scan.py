"""All credentials in this module are randomly generated test data and grant no access."""

import random
import re
import string

import numpy as np
import pytest

from hirefunnel.llm.char_cnn import CharCnn, Finding, to_windows
from hirefunnel.llm.secret_scan import find_secrets, train_secret_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    sort_rows,
    prose,
    split_words,
)

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "Password",
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "AKIA",
    "Z9Z9Z9",
    "0123456789abcdef",
]
TEXT_FRAGMENTS += ["🙂", "ſecret"]
FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


def labelled(seed: int) -> tuple[str, str, str, bool]:
    """Generate a labelled finding. Half can be classified only by context, and half only by value."""
    rng = random.Random(seed)
    random_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )
    prefix, value, is_secret = rng.choice(
        [
            ("Bearer ", random_token, True),
            ("trace id ", random_token, False),
            ("", "demo_" + random_token, True),
            ("", "_".join(re.findall(r"\w+", prose(seed, 7))) + "_2", False),
        ]
    )
    return f"{prose(seed + 1, 6)} {prefix}", value, " " + prose(seed + 2, 3), is_secret


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled, range(2000)),
        (None, "demo_1", None, True),
        ("a", None, "b", True),
        ("a", "b", "c", None),
    ]
    return train_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA), steps=150)


def test_model_has_high_recall_and_calibrated_probabilities_on_held_out_data(model):
    held_out = list(map(labelled, range(5000, 6000)))
    labels = np.array([row[3] for row in held_out])
    probabilities = model.probabilities([Finding(*row[:3]) for row in held_out])
    assert np.mean(probabilities[labels] >= model.threshold) >= 0.97
    assert np.mean(probabilities[~labels] >= model.threshold) <= 0.03
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_threshold_is_lowered_to_meet_min_recall(spark):
    # Add label noise: one in five negatives is labelled a secret but is indistinguishable from the other four.
    rows = [
        (*row[:3], row[3] or seed % 5 == 0)
        for seed, row in enumerate(map(labelled, range(4000)))
    ]
    noisy_model = train_secret_model(
        spark.createDataFrame(rows[:3000], FINDINGS_SCHEMA), min_recall=0.95, steps=100
    )
    scores = noisy_model.probabilities(
        [Finding(*row[:3]) for row in rows[3000:] if row[3]]
    )
    assert (
        np.mean(scores >= 0.5) < 0.9
        and np.mean(scores >= noisy_model.threshold) >= 0.94
    )


def test_training_rejects_too_few_findings(spark):
    with pytest.raises(ValueError, match="too few"):
        train_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA))


def test_base_spans_match_reference_regexes(spark, model):
    def compute_expected_spans(text: str) -> list[tuple]:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in BASE_RULES.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    rng = random.Random(2)
    rows = [
        *make_document_rows(
            [
                "f" * 100_000,
                *("".join(rng.choices(TEXT_FRAGMENTS, k=14)) for _ in range(800)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = find_secrets(documents(spark, rows), model).collect()
    expected = [
        (doc_id, compute_expected_spans(text or "")) for doc_id, text, *_ in rows
    ]
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.base]) for row in actual
    ) == sort_rows(expected)
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_RULES)


def test_model_detects_secrets_missed_by_base_rules(spark, model):
    cases = list(map(labelled, range(7000, 7040)))
    spans_by_doc = dict(
        find_secrets(
            documents(spark, make_document_rows("".join(case[:3]) for case in cases)),
            model,
        ).collect()
    )
    for doc_id, (before, value, _, is_secret) in enumerate(cases):
        assert [span[:3] for span in spans_by_doc[doc_id]] == [
            ("token", len(before), len(before + value))
        ] * is_secret


def test_empty_input_returns_no_rows(spark, model):
    assert find_secrets(documents(spark, []), model).collect() == []


def test_windows_cover_entire_long_value():
    value = "".join(split_words(prose(1, 60)))
    windows, finding_indices = to_windows([Finding("", value, "")])
    assert len(windows) == -(-len(value) // 64) and not finding_indices.any()
    assert value[-64:].encode() in windows[-1].tobytes()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = CharCnn.untrained(rng).weights
    network = CharCnn(
        {
            name: values + rng.normal(0, 0.05, values.shape)
            for name, values in weights.items()
        }
    )
    (windows, _), targets = to_windows(
        [Finding(*labelled(seed)[:3]) for seed in range(4)]
    ), np.array([1.0, 0, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = CharCnn(
            {**network.weights, name: network.weights[name] + delta}
        ).forward(windows)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(windows, targets).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-3)
