"""Quality filtering: reject documents whose statistics are outliers within their language and source.

Each text is reduced to a feature vector of transformed statistics. A minimum covariance determinant (MCD) estimate
models the typical documents of each language and source, and tolerates nearly half of them being outliers. A document
is rejected when its Mahalanobis distance from that estimate exceeds a threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    to_json,
)

from hirefunnel.llm.batches import replace_column
from hirefunnel.llm.documents import (
    WORD_PATTERN,
    apply_copy_counts,
    text_hash,
    text_or_empty,
)
from hirefunnel.llm.numerics import chi2_quantile
from hirefunnel.llm.robust_covariance import (
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from hirefunnel.llm.words import Words, factorize_pairs
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

_REPEAT_WINDOW, _SHORT_WORD = 5, 3
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_marks": r"\p{P}",
}
_WORD_COUNT_COLUMNS = ("n_words", "n_short_words", "n_echo_words", "n_repeat_words")
_COUNT_COLUMNS = (
    *_WORD_COUNT_COLUMNS,
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_CHAR_COUNT_PATTERNS,
)

# Ratio features as (numerator, denominator, scale), where scale is the smallest meaningful difference after the
# arcsine transform. Digits and repeated lines are common in good text, so they get larger scales.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_upper", "word_chars", 0.05),
    ("n_marks", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.10),
    ("n_short_words", "n_words", 0.05),
    ("n_echo_words", "n_words", 0.04),
    ("n_repeat_words", "n_words", 0.12),
    ("n_dup_lines", "n_lines", 0.16),
)
_LOG_WORD_LENGTH_UNIT = 0.06
_VECTOR_SIZE = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``min_words`` and ``max_repeat_percent`` are the base rules, which need no model. ``tail`` is the probability of
    exceeding the distance limit under a normal distribution. Short texts have noisier statistics, so the squared limit
    is multiplied by ``1 + noise_words / n_words``. Fitting a model requires at least ``min_vectors`` distinct feature
    vectors, which are processed in blocks of about ``block_rows``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 1e-6
    noise_words: int = 30
    min_vectors: int = 40
    block_rows: int = 8192


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics, ``base_failed``, ``kept`` and ``distance`` for every input row.

    Requires ``doc_id``, ``text``, ``lang`` and ``source``. Documents that fail a base rule, including null and empty
    texts, are rejected and excluded from model fitting. A null language or source forms its own group. Feature vectors
    are deduplicated before fitting so that heavily duplicated texts cannot dominate the model, and duplicate rows get
    the same result. A source with too few vectors falls back to the model for its language, then for the corpus. If
    the corpus is also too small, ``distance`` is null and only the base rules apply.
    Texts are read without truncation, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", text_hash(), _peer_groups().alias("peers"), text_or_empty()
    )
    text_counts = replace_column(
        texts,
        "text",
        _compute_text_counts,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    features = materialize(text_counts, "text-statistics").withColumns(
        {"base_failed": base_failed, "vector": _feature_vector()}
    )

    models = _fit_peer_group_models(features.where(~col("base_failed")), rules)
    distance_limit = sqrt(
        chi2_quantile(1 - rules.tail, _VECTOR_SIZE)
        * (1 + rules.noise_words / greatest(n_words, lit(1)))
    )
    scored = skew_safe_join(features, models, "peers").withColumn(
        "distance", sqrt(squared_mahalanobis_distance(_VECTOR_SIZE))
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (
            ~col("base_failed") & coalesce(col("distance") <= distance_limit, lit(True))
        ).alias("kept"),
        F.round("distance", 4).alias("distance"),
        F.round(distance_limit, 4).alias("distance_limit"),
        col("group").alias("judged_among"),
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    return apply_copy_counts(docs, evaluate_quality(docs, rules), count_if("kept"))


def _peer_groups() -> Column:
    """Return a document's group keys, most specific first: language and source, language, whole corpus."""
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _feature_vector() -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    word_length = log1p(ratio("word_chars", "n_words")) / _LOG_WORD_LENGTH_UNIT
    return array(
        word_length,
        *[
            asin(sqrt(ratio(num, denom))) / scale
            for num, denom, scale in _RATIO_FEATURES
        ],
    )


def _fit_peer_group_models(features: DataFrame, rules: QualityRules) -> DataFrame:
    """For each ``peers`` value, return the model fitted on its most specific group that has enough vectors."""
    vectors = materialize(features.select("peers", "vector").distinct(), "vectors")
    candidate_groups = (
        vectors.groupBy("peers")
        .count()
        .select("*", posexplode("peers").alias("width", "group"))
    )
    large_groups = (
        candidate_groups.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .where(col("size") >= rules.min_vectors)
    )
    eligible_groups = skew_safe_join(
        candidate_groups, large_groups, "group", how="inner"
    )
    selected_groups = materialize(
        eligible_groups.groupBy("peers").agg(min_by("group", "width").alias("group")),
        "peer-groups",
    )

    group_vectors = vectors.select(explode("peers").alias("group"), "vector")
    training_vectors = skew_safe_join(
        group_vectors,
        selected_groups.select("group").distinct(),
        "group",
        how="left_semi",
    )
    return materialize(
        skew_safe_join(
            selected_groups,
            fit_robust_covariance(training_vectors, _VECTOR_SIZE, rules.block_rows),
            "group",
        ),
        "models",
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.spellings).to_numpy()[words.codes]
    bigram_starts = words.window_starts(2)
    line_text_indices, is_duplicate = _flag_duplicate_lines(texts)
    return {
        "n_words": count_per_text(words.owners),
        "word_chars": count_per_text(words.owners, word_lengths),
        "n_short_words": count_per_text(words.owners[word_lengths <= _SHORT_WORD]),
        "n_echo_words": count_per_text(
            words.owners[
                bigram_starts[
                    words.codes[bigram_starts] == words.codes[bigram_starts + 1]
                ]
            ]
        ),
        "n_repeat_words": count_per_text(words.owners[_flag_repeated_ngrams(words)]),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices[is_duplicate]),
        **{
            name: count_per_text(
                words.owners,
                pc.count_substring_regex(words.spellings, pattern).to_numpy()[
                    words.codes
                ],
            )
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        },
    }


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line containing a word, return its text index and whether it duplicates an earlier line of that text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = factorize_pairs(
        text_indices,
        lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    return text_indices, is_duplicate


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    ngram_starts = words.repeated_windows(_REPEAT_WINDOW)
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeated_ngram[ngram_starts + offset] = True
    return in_repeated_ngram
