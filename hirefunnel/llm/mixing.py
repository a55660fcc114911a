"""Resample sources to target mixture weights using entropy balancing.

Each document is assigned a sampling rate, its expected number of copies. The rates are as close to 1 as possible,
in relative entropy over the corpus's words, while giving each source its target word count. They also keep the
means of selected document features near the corpus means, so that reweighting sources does not shift, for example,
document length. The solution is an exponential tilt, ``min(cap, exp(level + slopes . features))``, with one level
(intercept) per source. Levels and slopes minimize a convex dual, solved by Newton's method with one aggregation
per iteration. Rates are then rounded to integer copy counts so that rounding errors cancel within each source.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hirefunnel.llm.documents import (
    WORD_PATTERN,
    apply_copy_counts,
    text_hash,
    text_or_empty,
)
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.operators.ordering import SkewAwareWindow, with_row_numbers
from hirefunnel.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)

_TOLERANCE, _MAX_STEPS = 1e-4, 40

# Targets are hard constraints. The feature means may be infeasible, so they are relaxed by this much per unit of slope.
_FEATURE_SLACK = 0.1

# A source whose rates are all capped has zero curvature, so curvature is floored at this fraction of its target.
_MIN_CURVATURE = 0.01


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that looks up weights by source name. Unlisted and null sources get ``default``."""
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default))
    )


def repeating_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns the weights round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_numbers(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "rank",
            start=0,
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    cap: int = 3,
    features: Sequence[Column] = (),
    seed: int = 0,
) -> DataFrame:
    """Compute each row's ``size`` in words, source ``source_size`` and ``target``, ``taken``, ``rate`` and ``copies``.

    The corpus word count is the total budget for all sources. No document is sampled more than ``cap`` times, so no
    target exceeds ``cap`` times its source's size; the excess is redistributed to the other sources by weight. Log
    size is always balanced, and ``features`` adds further numeric expressions, with nulls treated as 0.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and are never sampled. Duplicate
    rows count separately. Other columns are ignored, empty input gives empty output, and the result is
    deterministic for a given seed.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    extra_features = array(
        *[zeroifnull(feature.cast("double")) for feature in features]
    ).cast("array<double>")
    key = struct(col("source").cast("string").alias("source")).alias("key")
    doc_features = materialize(
        docs.select("doc_id", text_hash(), key, size, extra_features.alias("features")),
        "sizes",
    )
    doc_features = doc_features.withColumn(
        "features", array_prepend("features", log1p("size"))
    )

    sources = (
        doc_features.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("key.source"))
    )
    targets = _with_targets(
        materialize(weight_fn(materialize(sources, "sources")), "weights"), cap
    )
    doc_rates = _solve_sampling_rates(
        doc_features,
        targets.select("key", "source_size", "target"),
        len(features) + 1,
        cap,
    )
    return _with_copies(materialize(doc_rates, "rates"), seed).select(
        *("doc_id", "size", "source_size", "target"),
        (col("copies") * col("size")).alias("taken"),
        *("key.source", F.round("rate", 6).alias("rate"), "copies", "text_hash"),
    )


def mix(
    docs: DataFrame, weight_fn: WeightFunction, cap: int = 3, seed: int = 0
) -> DataFrame:
    """Resample documents by the copy counts from :func:`plan_mix`. Copies keep all columns, including the id."""
    return apply_copy_counts(
        docs, plan_mix(docs, weight_fn, cap, seed=seed), F.sum("copies")
    )


def _with_targets(sources: DataFrame, cap: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    max_words = cap * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words = F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _solve_sampling_rates(
    doc_features: DataFrame, targets: DataFrame, n_features: int, cap: int
) -> DataFrame:
    """Compute sampling rates by solving the dual with damped Newton steps.

    The Hessian is diagonal in the levels, so they are eliminated per source. Only the reduced system for the
    ``n_features`` slopes is collected to the driver; the levels stay in a DataFrame for any number of sources.
    """
    doc_features = _standardize_features(doc_features, n_features)
    slopes = np.zeros(n_features)
    target, size = col("target"), col("size")
    is_free = (target > 0) & (target < cap * col("source_size"))
    levels = targets.withColumn(
        "level", when(is_free, log(target / col("source_size")))
    )

    for _ in range(_MAX_STEPS):
        tilted_rate = least(
            exp(col("level") + _dot("features", slopes)), lit(float(cap))
        )
        rate = (
            when((size == 0) | (target == 0), 0.0)
            .when(is_free, tilted_rate)
            .otherwise(float(cap))
        )
        doc_rates = skew_safe_join(doc_features, levels, "key").withColumn("rate", rate)
        newton_terms = materialize(
            _aggregate_newton_terms(doc_rates, levels.columns, n_features, cap),
            "dual-sums",
        )
        error, step, damping = _compute_newton_step(newton_terms, slopes)
        if error < _TOLERANCE:
            break
        level_step = least(greatest("own_step", lit(-1.0)), lit(1.0)) - _dot(
            "centers", step
        )
        levels = newton_terms.withColumn(
            "level", col("level") + damping * level_step
        ).select(levels.columns)
        slopes = slopes + damping * step
    else:
        _log.warning(
            "The mix is still %.2g off its constraints after %d steps.",
            error,
            _MAX_STEPS,
        )
    return doc_rates.drop("features", "level")


def _standardize_features(doc_features: DataFrame, n_features: int) -> DataFrame:
    """Scale features to mean 0 and variance 1, weighted by word count. Constant features become 0."""
    values = [col("features")[i] for i in range(n_features)]
    size = col("size")
    moments = [
        _weighted_mean(value**power, size) for power in (1, 2) for value in values
    ]
    means, mean_squares = np.reshape(
        doc_features.agg(*moments).first(), (2, n_features)
    )
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    scales = [
        1 / stddev if stddev > 1e-6 * abs(mean) else 0.0
        for mean, stddev in zip(means, stddevs)
    ]
    scaled = [
        (value - float(mean)) * float(scale)
        for value, mean, scale in zip(values, means, scales)
    ]
    return doc_features.withColumn("features", array(*scaled))


def _aggregate_newton_terms(
    doc_rates: DataFrame, keys: Sequence[str], n_features: int, cap: int
) -> DataFrame:
    """Aggregate each source's contribution to the gradient and Hessian, with its level eliminated."""
    values = [col("features")[i] for i in range(n_features)]
    expected_words = col("size") * col("rate")
    uncapped_words = when(col("rate") < cap, expected_words).otherwise(0.0)
    newton_terms = doc_rates.groupBy(*keys).agg(
        F.sum(expected_words).alias("words"),
        F.sum(uncapped_words).alias("movable"),
        array(*[F.sum(expected_words * value) for value in values]).alias("moments"),
        array(*[_weighted_mean(value, uncapped_words) for value in values]).alias(
            "centers"
        ),
        array(
            *[F.sum(uncapped_words * x_i * x_j) for x_i in values for x_j in values]
        ).alias("products"),
    )
    curvature = greatest("movable", _MIN_CURVATURE * col("target"))
    return newton_terms.withColumn(
        "own_step", zeroifnull(try_divide(col("target") - col("words"), curvature))
    )


def _compute_newton_step(
    newton_terms: DataFrame, slopes: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the maximum relative constraint violation, the Newton step for the slopes and its damping factor."""
    n_features = len(slopes)
    centers = col("centers")
    residual = col("target") - col("words")
    scatter = [
        F.sum(
            col("products")[i * n_features + j]
            - col("movable") * centers[i] * centers[j]
        )
        for i in range(n_features)
        for j in range(n_features)
    ]
    total_target, max_violation, moments, products = newton_terms.agg(
        F.sum("target"),
        F.max(F.abs(try_divide(residual, "target"))),
        array(
            *[
                F.sum(col("moments")[i] + residual * centers[i])
                for i in range(n_features)
            ]
        ),
        array(*scatter),
    ).first()
    if not total_target:
        return 0.0, np.zeros(n_features), 0.0
    gradient = np.array(moments) / total_target + _FEATURE_SLACK * slopes
    covariance = np.reshape(products, (n_features, n_features)) / total_target
    step = -np.linalg.solve(covariance + _FEATURE_SLACK * np.eye(n_features), gradient)
    log_rate_change = np.sqrt(max(step @ covariance @ step, 0))
    return (
        max(max_violation, np.abs(gradient).max()),
        step,
        float(1 / max(1, 2 * log_rate_change)),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return zeroifnull(try_divide(F.sum(weight * value), F.sum(weight)))


def _dot(array_col: str, coefficients: np.ndarray) -> Column:
    return sum(
        col(array_col)[i] * float(coefficient)
        for i, coefficient in enumerate(coefficients)
    )


def _with_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate to a copy count. Pareto sampling selects which documents of each size are rounded up.

    A source has far fewer distinct sizes than documents, and duplicates all share one size, so ranking uses a
    skew-aware window that splits groups evenly.
    """
    base_copies = floor(F.round("rate", 9))
    fraction = F.round("rate", 9) - base_copies
    classes = doc_rates.groupBy("key", "size").agg(
        F.sum(fraction).alias("owed"), count_if(fraction > 0).alias("open")
    )
    quotas = classes.groupBy("key").applyInArrow(
        _compute_round_up_quotas, "key struct<source: string>, size long, quota long"
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2**52
    odds_ratio = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    candidates = doc_rates.withColumn("order", coalesce(odds_ratio, lit(np.inf)))
    keys = ["key", "size"]
    # ``serial`` only breaks ties between duplicate rows, which are interchangeable, so large runs of them can be split.
    candidates = candidates.withColumn("serial", monotonically_increasing_id())
    window = SkewAwareWindow.of(candidates, keys, ["order", "serial"], split=True)
    ranked = skew_safe_join(
        window.with_total_before("ahead", lit(1)).rows, quotas, *keys
    )
    return ranked.withColumn(
        "copies", base_copies + (col("ahead") < col("quota")).cast("long")
    )


def _compute_round_up_quotas(classes: pa.Table) -> pa.Table:
    """Compute how many documents of each size to round up, carrying the rounding error to the next smaller size.

    A source of w words has fewer than ``sqrt(2 w) + 1`` distinct sizes, so this table stays small.
    """
    classes, quotas, carry = classes.sort_by([("size", "descending")]), [], 0.0
    for size, fraction_sum, n_eligible in zip(
        *(classes[name].to_numpy().tolist() for name in ("size", "owed", "open"))
    ):
        carry += fraction_sum * size
        quotas.append(min(max(round(round(carry / max(size, 1), 6)), 0), n_eligible))
        carry -= quotas[-1] * size
    return classes.select(["key", "size"]).append_column(
        "quota", pa.array(quotas, pa.int64())
    )
