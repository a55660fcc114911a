"""Secret detection: regex rules generate candidates, and a character-level CNN scores each one in context.

The network is trained on labelled findings. One held-out set calibrates its probabilities, and another sets the
decision threshold to meet a target recall.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, left, lit, right, xxhash64

from hirefunnel.llm.batches import replace_column
from hirefunnel.llm.char_cnn import AFTER, BEFORE, VALUE, CharCnn, Finding
from hirefunnel.llm.documents import text_or_empty
from hirefunnel.llm.numerics import binomial_lower_bound, fit_logistic, sigmoid


@dataclass(frozen=True)
class Rule:
    """A regex whose ``value`` group is a candidate if it meets ``min_length``. ``base`` matches are always reported."""

    kind: str
    pattern: str
    min_length: int
    base: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_SETTING_NAMES = "key|pwd|pass|password|passphrase|secret|token|auth|credentials?"

RULES = (
    Rule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
        True,
    ),
    Rule("access", r"(?P<value>AKIA[A-Z0-9]+)", 16, True),
    Rule("hex", r"(?P<value>[0-9a-f]{32,})", 32, True),
    Rule("url_password", r"://[^\s/:@]{1,64}:(?P<value>[^\s/@]+)@", 4),
    Rule(
        "setting",
        rf"""(?i:{_SETTING_NAMES}){_ASSIGNMENT_PATTERN}(?P<value>[^\s"',;]+)""",
        6,
    ),
    Rule(
        "token", r"(?P<value>[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9+/_-]=*)", 20
    ),
)

# Lowercase, uppercase or capitalized runs of letters are treated as ordinary words rather than tokens.
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z.-]+|[A-Z.-]+")

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"


@dataclass(frozen=True)
class SecretModel:
    """A trained network, the intercept and slope that calibrate its logits, and the decision threshold."""

    network: CharCnn
    calibration: np.ndarray
    threshold: float

    def probabilities(self, findings: list[Finding]) -> np.ndarray:
        return sigmoid(
            self.calibration[0] + self.calibration[1] * self.network.logits(findings)
        )


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.97,
    confidence: float = 0.95,
    max_findings: int = 12_000,
    steps: int = 400,
    seed: int = 0,
) -> SecretModel:
    """Train a secret classifier on rows of ``before``, ``value``, ``after`` and the label ``is_secret``.

    At most ``max_findings`` distinct rows are sampled by hash, truncated and collected to the driver. 60% train
    the network and 20% calibrate it with Platt scaling. The remaining 20% set the threshold: 0.5, or lower if
    needed to reach ``min_recall`` at the given confidence. Rows with a null label or value are dropped, and null
    context is treated as empty. Raises ``ValueError`` if there are too few held-out secrets to establish that recall.
    """
    rows = findings.where(isnotnull("is_secret") & isnotnull("value")).select(
        right(coalesce("before", lit("")), lit(BEFORE)).alias("before"),
        left("value", lit(4 * VALUE)).alias("value"),
        left(coalesce("after", lit("")), lit(AFTER)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample = (
        rows.distinct()
        .orderBy(xxhash64(lit(seed), *rows.columns))
        .limit(max_findings)
        .collect()
    )
    examples = [Finding(*row[:3]) for row in sample]
    labels = np.array([row["is_secret"] for row in sample], float)
    n_holdout = len(sample) // 5
    positives = [
        example for example, label in zip(examples[:n_holdout], labels) if label
    ]
    max_false_negatives = (
        binomial_lower_bound(len(positives), 1 - min_recall, 1 - confidence) - 1
    )
    if max_false_negatives < 0:
        raise ValueError(
            f"{len(positives)} held-out secrets are too few to vouch for a recall of {min_recall}."
        )

    network = CharCnn.train(
        examples[2 * n_holdout :], labels[2 * n_holdout :], steps, seed
    )
    features = np.column_stack(
        [np.ones(n_holdout), network.logits(examples[n_holdout : 2 * n_holdout])]
    )
    calibration = fit_logistic(
        features,
        labels[n_holdout : 2 * n_holdout],
        np.ones(n_holdout),
        np.array([0, 1]),
        penalty=1.0,
    )
    scores = np.sort(SecretModel(network, calibration, 0.5).probabilities(positives))
    return SecretModel(
        network, calibration, min(0.5, float(scores[max_false_negatives]))
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for every row, with spans sorted by start, then by ``RULES`` order.

    A span has ``kind``, ``start``, ``end``, ``base`` and ``probability``; offsets are in code points, end exclusive.
    A base span covers the full match. Other values are reported if they reach the model's threshold and are not
    contained in an earlier span.

    Texts are scanned without truncation; null and empty texts have no spans. Rows are processed independently, so
    null ids and duplicate rows pass through and there is no shuffle. Other columns are ignored, and empty input
    produces empty output.
    """
    rows = docs.select("doc_id", text_or_empty())
    return replace_column(
        rows, "text", lambda texts: {"spans": _scan(texts, model)}, _SPANS_SCHEMA
    )


def _scan(texts: pa.Array, model: SecretModel) -> list[list[dict]]:
    locations, findings = [], []
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow's regex engine: it skips non-matching texts much faster than Python, but returns no offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                (start, end), value = match.span("value"), match["value"]
                if len(value) >= rule.min_length and not (
                    rule.kind == "token" and _PLAIN_WORD.fullmatch(value)
                ):
                    locations.append(
                        (row, rule, *(match.span() if rule.base else (start, end)))
                    )
                    findings.append(
                        Finding(
                            text[max(start - BEFORE, 0) : start],
                            value,
                            text[end : end + AFTER],
                        )
                    )

    spans_by_row = [[] for _ in range(len(texts))]
    for (row, rule, start, end), probability in zip(
        locations, model.probabilities(findings).tolist()
    ):
        if rule.base or probability >= model.threshold:
            spans_by_row[row].append(
                dict(
                    kind=rule.kind,
                    start=start,
                    end=end,
                    base=rule.base,
                    probability=probability,
                )
            )
    return list(map(_drop_covered_spans, spans_by_row))


def _drop_covered_spans(spans: list[dict]) -> list[dict]:
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["base"] or span["end"] > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span["end"])
    return filtered_spans
