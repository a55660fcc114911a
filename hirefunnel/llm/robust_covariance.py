"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest determinant.
It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic starts,
one elliptical and one spherical, and then reweighted. The identity is added to every covariance, as in the
regularized variant of Boudt et al. (2020), so that a feature that is constant in most of a group does not make
it singular. Callers should therefore scale each feature so that 1 is the smallest meaningful difference.

A C-step needs only the moment sums per distance bin, which are additive across blocks of rows. A group that
fits in one block runs all its steps in a single task. A larger group runs each step as a Spark job over its
blocks. Both paths apply the same computation to all rows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hirefunnel.llm.numerics import chi2_cdf, chi2_quantile
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

_STARTS = 2
_SPHERICAL_STEPS = 2
_MAX_STEPS = 20
_TOLERANCE = 0.01
_BINS, _BINS_PER_LOG = 160, 16
_SUPPORT, _REWEIGHTED_SUPPORT = 0.5, 0.975

_FIT_SCHEMA = "group string, step long, done boolean, log_det double, center array<double>, whitener array<double>"


class _ConcentrationStep:
    """The aggregate and update phases of a C-step. A fit is a ``_FIT_SCHEMA`` row, with one estimate per start until done."""

    def __init__(self, size: int):
        self.size = size
        self.shape = (_STARTS, _BINS, size + 1, size + 1)
        self.reweighted_bins = (
            int(_distance_to_bin(chi2_quantile(_REWEIGHTED_SUPPORT, size))) + 1
        )
        # Consistency factors: trimming a normal sample underestimates its covariance by these amounts.
        self.widening = {
            support: support / chi2_cdf(chi2_quantile(support, size), size + 2)
            for support in (_SUPPORT, _REWEIGHTED_SUPPORT)
        }

    def first(self, group: str) -> dict:
        """Return the initial fit. All distances are 0, so the first step yields the sample mean and covariance."""
        center = np.zeros(_STARTS * self.size)
        whitener = np.zeros(_STARTS * self.size**2)
        return {
            "group": group,
            "step": 0,
            "done": False,
            "log_det": np.inf,
            "center": center,
            "whitener": whitener,
        }

    def moments(self, block: np.ndarray, fit: dict) -> np.ndarray:
        """Sum the outer products of (1, vector) per start and distance bin."""
        vectors = block.reshape(-1, self.size)
        augmented = np.column_stack([np.ones(len(vectors)), vectors])
        centers = np.reshape(fit["center"], (_STARTS, self.size))
        whiteners = np.reshape(fit["whitener"], (_STARTS, self.size, self.size))
        sums = np.zeros(self.shape)
        for start in range(_STARTS):
            bins = _distance_to_bin(
                (((vectors - centers[start]) @ whiteners[start].T) ** 2).sum(axis=1)
            )
            for bin_index in np.unique(bins):
                bin_rows = augmented[bins == bin_index]
                sums[start, bin_index] = bin_rows.T @ bin_rows
        return sums

    def advance(self, fit: dict, sums: np.ndarray) -> dict:
        """Refit each start on the nearest half of the group, or reweight the best one on convergence or the last step."""
        centers, whiteners = map(
            np.array,
            zip(
                *(
                    self._estimate(_nearest_half_moments(bins), _SUPPORT)
                    for bins in sums
                )
            ),
        )
        log_dets = -2 * np.log(np.diagonal(whiteners, axis1=1, axis2=2)).sum(axis=1)
        step = fit["step"] + 1
        log_det = float(log_dets.min())
        done = step == _MAX_STEPS or (
            step > _SPHERICAL_STEPS + 1 and fit["log_det"] - log_det < _TOLERANCE
        )
        if done:
            inlier_moments = sums[log_dets.argmin(), : self.reweighted_bins].sum(axis=0)
            centers, whiteners = self._estimate(inlier_moments, _REWEIGHTED_SUPPORT)
        elif step <= _SPHERICAL_STEPS:
            whiteners[-1] = np.eye(self.size)
        estimate = {"center": centers.ravel(), "whitener": whiteners.ravel()}
        return {
            "group": fit["group"],
            "step": step,
            "done": done,
            "log_det": log_det,
            **estimate,
        }

    def _estimate(
        self, moments: np.ndarray, support: float
    ) -> tuple[np.ndarray, np.ndarray]:
        center = moments[0, 1:] / moments[0, 0]
        covariance = (
            moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        ) * self.widening[support]
        return center, np.linalg.inv(np.linalg.cholesky(covariance + np.eye(self.size)))


def _distance_to_bin(squared_distance: np.ndarray | float) -> np.ndarray:
    return np.minimum(np.log1p(squared_distance) * _BINS_PER_LOG, _BINS - 1).astype(int)


def _nearest_half_moments(bins: np.ndarray) -> np.ndarray:
    """Sum the moments of the nearest half. All rows in the boundary bin, including ties, get a fractional weight."""
    counts = bins[:, 0, 0]
    remaining = _SUPPORT * counts.sum() - (counts.cumsum() - counts)
    return np.tensordot(np.clip(remaining / np.maximum(counts, 1), 0, 1), bins, axes=1)


def fit_robust_covariance(
    vectors: DataFrame, size: int, block_rows: int = 8192
) -> DataFrame:
    """Fit an MCD estimate per group and return ``group``, ``center`` and ``whitener``.

    The input has a string ``group`` and a ``vector`` of ``size`` doubles. The whitener is the inverse Cholesky
    factor of the covariance, in row-major order.
    """
    block_counts = vectors.groupBy("group").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    packed = (
        skew_safe_join(vectors, block_counts, "group")
        .groupBy(
            "group", "blocks", pmod(xxhash64("vector"), col("blocks")).alias("block_no")
        )
        .agg(flatten(sort_array(collect_list("vector"))).alias("block"))
    )
    blocks = materialize(packed, "vector-blocks")
    c_step = _ConcentrationStep(size)
    single_block, multi_block = (
        blocks.where(condition).select("group", "block")
        for condition in ("blocks = 1", "blocks > 1")
    )
    fits = [
        _fit_in_tasks(single_block, c_step),
        *_fit_across_tasks(multi_block, c_step),
    ]
    return materialize(
        reduce(DataFrame.union, fits).select("group", "center", "whitener"),
        "covariances",
    )


def squared_mahalanobis_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the same row's ``center`` and ``whitener``."""
    deviations = [f"(vector[{i}] - center[{i}])" for i in range(size)]
    rows = (
        " + ".join(
            f"whitener[{row * size + i}] * {deviations[i]}" for i in range(row + 1)
        )
        for row in range(size)
    )
    return expr(" + ".join(f"pow({row}, 2)" for row in rows))


def _fit_in_tasks(blocks: DataFrame, c_step: _ConcentrationStep) -> DataFrame:
    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, block in zip(batch["group"].to_pylist(), batch["block"]):
                fit = c_step.first(group)
                while not fit["done"]:
                    fit = c_step.advance(
                        fit, c_step.moments(block.values.to_numpy(), fit)
                    )
                yield pa.RecordBatch.from_pylist([fit])

    return blocks.mapInArrow(fit_groups, _FIT_SCHEMA)


def _fit_across_tasks(
    blocks: DataFrame, c_step: _ConcentrationStep
) -> Iterator[DataFrame]:
    """Yield the fits that finish at each step. Blocks are pre-aggregated in each task before the shuffle."""

    def init_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [c_step.first(group) for group in batch["group"].to_pylist()]
            )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, block in zip(batch["fit"].to_pylist(), batch["block"]):
                sums = c_step.moments(block.values.to_numpy(), fit).ravel()
                cells = np.flatnonzero(sums)
                yield pa.record_batch(
                    {
                        "group": pa.repeat(fit["group"], len(cells)),
                        "cell": cells,
                        "sum": sums[cells],
                    }
                )

    def update_fit(fits: pa.Table, cell_sums: pa.Table) -> pa.Table:
        sums = np.zeros(c_step.shape)
        sums.flat[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy()
        return pa.Table.from_pylist([c_step.advance(fits.to_pylist()[0], sums)])

    active_fits = blocks.select("group").distinct().mapInArrow(init_fits, _FIT_SCHEMA)
    while not active_fits.isEmpty():
        joined = skew_safe_join(
            blocks,
            active_fits.select("group", struct("*").alias("fit")),
            "group",
            how="inner",
        )
        partial_sums = joined.mapInArrow(
            compute_moments, "group string, cell long, sum double"
        )
        cell_sums = partial_sums.groupBy("group", "cell").agg(F.sum("sum").alias("sum"))
        updated = (
            active_fits.groupBy("group")
            .cogroup(cell_sums.groupBy("group"))
            .applyInArrow(update_fit, _FIT_SCHEMA)
        )
        fits = materialize(updated, "concentration")
        yield fits.where("done")
        active_fits = fits.where("not done")
