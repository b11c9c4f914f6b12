"""Community typing by k-means clustering of sample compositions.

k-means converges to a local optimum, so it is run from multiple random starts. All starts share each pass over the
samples, so the I/O cost is about the same as for a single start.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from commensa.learning.compositions import Compositions, SparseRows
from commensa.learning.wide_compositions import WideCompositions
from commensa.schemas import DOUBLE, INT, LONG, make_schema

N_STARTS = 16

# Stop when an iteration reduces the best start's sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-5
_DISTANCE_TOLERANCE = 1e-7


class CommunityTypes(NamedTuple):
    """Assignments ``(sample_id, n_taxa, community_type, distance)`` and means ``(community_type, taxon, mean)``."""

    samples: DataFrame
    means: DataFrame


class _LloydStepResult(NamedTuple):
    """One Lloyd iteration's cluster means (by taxon, start and type), sizes and within-cluster sums of squares."""

    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def find_community_types(
    compositions: Compositions | WideCompositions,
    n_types: int = 4,
    n_starts: int = N_STARTS,
) -> CommunityTypes:
    """Assign each sample to a community type and compute its exact distance to that type's mean vector."""
    if isinstance(compositions, WideCompositions):
        return CommunityTypes(
            *compositions.cluster(n_types, n_starts, _CONVERGENCE_TOLERANCE)
        )
    n_taxa = len(compositions.taxa)
    centroids = means = np.zeros((n_taxa, n_types))
    if n_taxa:
        centroids, step = _fit_best_start(
            compositions, _init_random_centroids(compositions, n_starts, n_types)
        )
        for _ in range(n_types):
            if (
                step.sizes.all()
                or (
                    outlier := _find_farthest_sample(
                        compositions, centroids, step.means
                    )
                )
                is None
            ):
                break
            step.means[:, step.sizes.argmin()] = outlier
            centroids, step = _fit_best_start(compositions, step.means[:, None, :])
        means = step.means

    assignments = _assign_clusters(compositions, centroids, means)
    means_data = {
        "community_type": np.repeat(np.arange(n_types), n_taxa),
        "taxon": pa.array(compositions.taxa * n_types, pa.string()),
        "mean": means.T.ravel(),
    }
    return CommunityTypes(
        assignments, assignments.sparkSession.createDataFrame(pa.table(means_data))
    )


def _collect_dense_vectors(
    compositions: Compositions, selected_vectors: DataFrame
) -> np.ndarray:
    rows = selected_vectors.collect()
    points = np.zeros((len(compositions.taxa), len(rows)))
    for i, row in enumerate(rows):
        points[row["columns"], i] = row["values"]
    return points


def _init_random_centroids(
    compositions: Compositions, n_starts: int, n_types: int
) -> np.ndarray:
    seeds = _collect_dense_vectors(
        compositions,
        compositions.vectors.orderBy(xxhash64("sample_id")).limit(n_starts * n_types),
    )
    rng = np.random.default_rng(0)
    return seeds[
        :,
        [np.resize(rng.permutation(seeds.shape[1]), n_types) for _ in range(n_starts)],
    ]


def _fit_best_start(
    compositions: Compositions, centroids: np.ndarray
) -> tuple[np.ndarray, _LloydStepResult]:
    """Iterate all starts until the best one converges; return its last input centroids and their step result."""
    while True:
        step = _lloyd_step(compositions, centroids)
        best = step.costs.sum(axis=1).argmin()
        best_result = centroids[:, best], _LloydStepResult(
            step.means[:, best], step.sizes[best], step.costs[best]
        )
        cost_reduction = step.sizes[best] @ (
            (step.means[:, best] - centroids[:, best]) ** 2
        ).sum(axis=0)
        if (
            cost_reduction
            <= _CONVERGENCE_TOLERANCE * step.costs[best].sum() + _DISTANCE_TOLERANCE**2
        ):
            return best_result
        centroids = step.means


def _lloyd_step(compositions: Compositions, centroids: np.ndarray) -> _LloydStepResult:
    n_taxa, n_starts, n_types = centroids.shape

    def compute_cluster_sums(rows: SparseRows) -> np.ndarray:
        labels = (
            rows.squared_distances(centroids.reshape(n_taxa, -1))
            .reshape(-1, n_starts, n_types)
            .argmin(axis=2)
        )
        sums = np.zeros((n_taxa + 2, n_starts, n_types))
        for start, sample_labels in enumerate(labels.T):
            entry_labels = sample_labels[rows.row]
            flat_indices = rows.column * n_types + entry_labels
            sums[:-2, start] = np.bincount(
                flat_indices, rows.value, n_taxa * n_types
            ).reshape(n_taxa, n_types)
            sums[-2, start] = np.bincount(sample_labels, minlength=n_types)
            sums[-1, start] = np.bincount(entry_labels, rows.value**2, n_types)
        return sums

    sums = compositions.add_up(compute_cluster_sums, (n_taxa + 2, n_starts, n_types))
    sizes, sum_squares = sums[-2], sums[-1]
    means = np.where(sizes > 0, sums[:-2] / np.maximum(sizes, 1), centroids)
    return _LloydStepResult(
        means, sizes, np.maximum(sum_squares - sizes * (means**2).sum(axis=0), 0)
    )


def _assign_clusters(
    compositions: Compositions, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_batch(rows: SparseRows) -> list[np.ndarray]:
        labels = rows.squared_distances(centroids).argmin(axis=1)
        distance = np.sqrt(
            rows.squared_distances(means)[np.arange(rows.n_rows), labels]
        )
        return [
            np.bincount(rows.row, minlength=rows.n_rows),
            labels.astype(np.int32),
            distance,
        ]

    return compositions.describe(
        assign_batch, make_schema(n_taxa=LONG, community_type=INT, distance=DOUBLE)
    )


def _find_farthest_sample(
    compositions: Compositions, centroids: np.ndarray, means: np.ndarray
) -> np.ndarray | None:
    """Return the vector farthest from its cluster mean to reseed an empty cluster, or None if all match their mean."""
    farthest = (
        _assign_clusters(compositions, centroids, means)
        .orderBy(desc("distance"), "sample_id")
        .first()
    )
    if farthest.distance <= _DISTANCE_TOLERANCE:
        return None
    return _collect_dense_vectors(
        compositions,
        compositions.vectors.filter(col("sample_id") == farthest.sample_id),
    )[:, 0]
