"""Principal component analysis (PCA) of sample compositions.

The full covariance matrix of the taxa is never built. Each pass over the samples multiplies it by a narrow block of
basis vectors, which converges to the principal axes in a few passes (subspace iteration).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commensa.learning.compositions import Compositions, SparseRows
from commensa.learning.wide_compositions import WideCompositions
from commensa.schemas import DOUBLE, make_schema

_OVERSAMPLING_AXES = 29
_OVERSAMPLING_AXES_IN_JOINS = 7
_CONVERGENCE_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-15
_MIN_VARIANCE = 1e-20


class Ordination(NamedTuple):
    """``(sample_id, norm, pc1, ...)`` per sample, and ``(axis, variance, taxon, mean, weight)`` per axis and taxon."""

    scores: DataFrame
    axes: DataFrame


def ordinate(
    compositions: Compositions | WideCompositions, n_axes: int = 3
) -> Ordination:
    """Project each centred sample onto the top ``n_axes`` principal axes. Zero-variance axes give scores of zero."""
    if isinstance(compositions, WideCompositions):
        return Ordination(
            *compositions.ordinate(
                n_axes,
                n_axes + _OVERSAMPLING_AXES_IN_JOINS,
                _CONVERGENCE_TOLERANCE,
                _MIN_VARIANCE,
            )
        )
    n_taxa = len(compositions.taxa)
    sums = compositions.add_up(
        lambda rows: np.append(
            np.bincount(rows.column, rows.value, n_taxa), rows.n_rows
        ),
        (n_taxa + 1,),
    )
    n_samples = max(sums[-1], 1)
    mean = sums[:-1] / n_samples
    axes = np.zeros((n_taxa, n_axes))
    variances = np.zeros(n_axes)
    if n_taxa:
        eigenvalues, eigenvectors = _compute_principal_axes(
            compositions, mean, n_samples, n_axes
        )
        n_nonzero = np.count_nonzero(eigenvalues > _MIN_VARIANCE)
        axes[:, :n_nonzero], variances[:n_nonzero] = (
            eigenvectors[:, :n_nonzero],
            eigenvalues[:n_nonzero],
        )

    def project(rows: SparseRows) -> list[np.ndarray]:
        return [
            np.sqrt(rows.squared_distances(mean[:, None])[:, 0]),
            *(rows.times(axes) - mean @ axes).T.copy(),
        ]

    scores = compositions.describe(
        project,
        make_schema(norm=DOUBLE, **{f"pc{i + 1}": DOUBLE for i in range(n_axes)}),
    )
    loadings = {
        "axis": np.repeat(np.arange(1, n_axes + 1), n_taxa),
        "variance": np.repeat(variances, n_taxa),
        "taxon": pa.array(compositions.taxa * n_axes, pa.string()),
        "mean": np.tile(mean, n_axes),
        "weight": axes.T.ravel(),
    }
    return Ordination(scores, scores.sparkSession.createDataFrame(pa.table(loadings)))


def _compute_principal_axes(
    compositions: Compositions, mean: np.ndarray, n_samples: float, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top variances and axes by subspace iteration. Each axis's largest-magnitude loading is positive."""
    block = np.random.default_rng(0).standard_normal(
        (len(mean), min(len(mean), n_axes + _OVERSAMPLING_AXES))
    )
    variances = np.inf
    while True:
        basis = np.linalg.qr(block).Q
        block = _multiply_scatter_matrix(compositions, mean, basis) / n_samples
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ block)
        prev_variances = variances
        variances = eigenvalues[::-1][:n_axes]
        if np.all(
            np.abs(variances - prev_variances)
            <= _CONVERGENCE_TOLERANCE * np.abs(variances) + _ROUNDING_TOLERANCE
        ):
            break
    axes = basis @ eigenvectors[:, ::-1][:, :n_axes]
    largest_loadings = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return variances, axes * np.sign(largest_loadings)


def _multiply_scatter_matrix(
    compositions: Compositions, mean: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def compute_partial_product(rows: SparseRows) -> np.ndarray:
        centred = rows.times(basis) - mean @ basis
        return rows.transposed_times(centred) - np.outer(mean, centred.sum(axis=0))

    return compositions.add_up(compute_partial_product, basis.shape)
