"""PII detection by weak supervision, using only native Spark expressions.

Regexes generate candidate spans, and regex, gazetteer and context labeling functions vote on each one. The corpus is
aggregated into vote-pattern counts, from which expectation-maximization estimates the reliability of each labeling
function per PII type. A span classifier is trained on the resulting soft labels, and its weights are embedded in the
query plan as literals.

Texts are read once and never shuffled, and matched values are never written to scratch storage.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    expr,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from hirefunnel.llm.documents import text_or_empty
from hirefunnel.llm.label_model import LabelModelPriors, train_classifier
from hirefunnel.llm.personal_data_rules import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    PiiType,
    votes,
)
from hirefunnel.storage.scratch import materialize

_CONTEXT_CHARS = 48

# Classifier features used in addition to the votes, as (column, regex) pairs.
_FEATURE_PATTERNS = (
    ("before", r"(?:^|[.!?\n])\s*$"),
    ("before", r"[:=]\s*$"),
    ("before", r"[\p{L}\p{N}]$"),
    ("value", r"^.{20}"),
)


@dataclass(frozen=True)
class SpanModel:
    """Labeling function reliabilities and classifier weights, keyed by PII type."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        weights = get(
            lit([self.weights[pii_type.name] for pii_type in PII_TYPES]), "kind"
        )
        features = concat(array(lit(1)), "votes", "traits")
        terms = zip_with(features, weights, lambda feature, weight: feature * weight)
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.5,
    priors: LabelModelPriors = LabelModelPriors(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted in ``PII_TYPES`` order and then by start offset.

    A span has ``kind``, ``start``, ``end``, ``base`` and ``probability``; offsets are in code points, end exclusive.
    Valid email addresses, IP addresses, card numbers and international phone numbers are flagged as ``base`` and
    always reported. Any other candidate is reported if its probability is at least ``threshold``.

    Texts are scanned without truncation; null and empty texts have no spans. Each input row produces one output row,
    even with null ids or duplicate rows. Other columns are ignored, and empty input produces empty output.
    """
    candidates = label_candidates(docs)
    probability = train_span_model(candidates, priors).probability()
    is_base = col("kind").isin(
        [i for i, pii_type in enumerate(PII_TYPES) if pii_type.base]
    ) & (col("votes")[0] == 1)
    offset_window = (
        Window.partitionBy("row", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("gap") + col("length")).over(offset_window)
    scored = candidates.repartition("row").withColumns(
        {"end": end, "base": is_base, "probability": probability}
    )
    span = struct(
        get(lit([pii_type.name for pii_type in PII_TYPES]), "kind").alias("kind"),
        (col("end") - col("length")).alias("start"),
        *("end", "base", "probability"),
    )
    detection = when(
        col("base") | (col("probability") >= threshold),
        struct("kind", span.alias("span")),
    )
    return (
        scored.groupBy("row", "doc_id")
        .agg(sort_array(collect_list(detection))["span"].alias("spans"))
        .drop("row")
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match with its ``votes`` and ``traits``. A text with no matches gets one null-``kind`` row.

    Spark's regex extraction does not return offsets, so each match carries its length and the gap since the previous one.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", text_or_empty()
    )
    extracted = texts.withColumn("has_digit", col("text").rlike("[0-9]")).withColumns(
        {
            pii_type.name: when(
                expr(pii_type.needs),
                regexp_extract_all("text", lit(pii_type.pattern), 0),
            )
            for pii_type in PII_TYPES
        }
    )
    matches_by_type = [
        _extract_matches_with_gaps(i, pii_type) for i, pii_type in enumerate(PII_TYPES)
    ]
    # Splitting yields one more gap than there are matches, so drop the trailing one.
    pairs = F.slice("pairs", 1, size("pairs") - 1)
    matches = (
        extracted.select(
            "row", "doc_id", inline_outer(array_compact(array(*matches_by_type)))
        )
        .select("row", "doc_id", "kind", posexplode_outer(pairs).alias("place", "pair"))
        .withColumns(
            {
                "before": right("pair.gap", lit(_CONTEXT_CHARS)),
                "value": col("pair.value"),
            }
        )
    )
    left_context = col("before")
    value = col("value")
    votes_by_type = [
        when(col("kind") == i, votes(pii_type, left_context, value))
        for i, pii_type in enumerate(PII_TYPES)
    ]
    labeled = matches.select(
        *("row", "doc_id", "kind", "place"),
        length("pair.gap").alias("gap"),
        length("value").alias("length"),
        coalesce(*votes_by_type).alias("votes"),
        array(
            *[
                col(column).rlike(pattern).cast("int")
                for column, pattern in _FEATURE_PATTERNS
            ]
        ).alias("traits"),
    )
    return materialize(labeled, "candidate-spans")


def train_span_model(
    candidates: DataFrame, priors: LabelModelPriors = LabelModelPriors()
) -> SpanModel:
    """Train on all candidates, collecting at most 15,360 counts (10 types x 96 vote patterns x 16 feature patterns)."""
    pattern_counts = sorted(
        candidates.where(isnotnull("kind"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    model = SpanModel({}, {})
    for type_index, pii_type in enumerate(PII_TYPES):
        type_rows = [
            [row["count"], *row["votes"], *row["traits"]]
            for row in pattern_counts
            if row["kind"] == type_index
        ]
        matrix = np.array(type_rows, float).reshape(
            -1, 1 + len(LABELING_FUNCTIONS) + len(_FEATURE_PATTERNS)
        )
        counts, vote_matrix, features = np.split(
            matrix, [1, 1 + len(LABELING_FUNCTIONS)], axis=1
        )
        reliabilities, weights = train_classifier(
            vote_matrix, features, counts.ravel(), priors
        )
        model.reliabilities[pii_type.name] = dict(
            zip(LABELING_FUNCTIONS, reliabilities.tolist())
        )
        model.weights[pii_type.name] = weights.tolist()
    return model


def _extract_matches_with_gaps(type_index: int, pii_type: PiiType) -> Column:
    pairs = arrays_zip(
        split("text", pii_type.pattern).alias("gap"), col(pii_type.name).alias("value")
    )
    return when(
        size(pii_type.name) > 0,
        struct(lit(type_index).alias("kind"), pairs.alias("pairs")),
    )
