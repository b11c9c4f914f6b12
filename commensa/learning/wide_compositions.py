"""K-means community typing and PCA for when there are too many taxa to hold a dense row in driver memory.

Centroids and axes stay in DataFrames with a short array ``w`` per taxon, and every matrix product with them is a join.
This costs several shuffles per pass, so it is used only above ``compositions.MAX_TAXA``.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    max_by,
    posexplode,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from commensa.scaling.joins import lookup_join
from commensa.scratch import IterationState, materialize

_VECTOR_COLUMN = "w"


@dataclass(frozen=True)
class WideCompositions:
    """A materialized table of ``(sample_id, taxon, value)``. Each sample's values have unit L2 norm."""

    entries: DataFrame

    def cluster(
        self, n_clusters: int, n_runs: int, tolerance: float
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the ``CommunityTypes`` tables by k-means, using ``n_runs`` k-means++ runs that share each pass."""
        width, runs = n_runs * n_clusters, range(n_runs)
        assignment_state = IterationState("types")
        centroid_state = IterationState("centres")
        centroids = self._spread_centres(n_clusters, n_runs)
        costs = np.full(n_runs, np.inf)
        while True:
            nearest = (
                array_position(distances, array_min(distances)) - 1
                for distances in _slice_vector(n_runs, n_clusters)
            )
            assignments = assignment_state.advance(
                self._distances(centroids, width)
                .withColumn("types", array(*nearest))
                .drop(_VECTOR_COLUMN)
            )
            is_member = (
                col("types")[run] == cluster_id
                for run in runs
                for cluster_id in range(n_clusters)
            )
            memberships = assignments.select(
                "sample_id",
                _to_vector_column(flag.cast("double") for flag in is_member),
            )
            sizes = _collect_sums(memberships, _parts(width))
            sums = self._times(memberships, "sample_id", width)
            centroids = centroid_state.advance(
                _scale_columns(sums, 1 / np.maximum(sizes, 1))
            )
            explained = sizes * _collect_sums(
                centroids, (element * element for element in _parts(width))
            )
            prev_costs = costs
            costs = (sizes - explained).reshape(n_runs, n_clusters).sum(axis=1)
            best_run = int(
                np.lexsort(
                    (costs, (sizes == 0).reshape(n_runs, n_clusters).sum(axis=1))
                )[0]
            )
            if prev_costs[best_run] - costs[best_run] <= tolerance * abs(
                costs[best_run]
            ):
                break

        centroids = centroids.withColumn(
            _VECTOR_COLUMN, _slice_vector(n_runs, n_clusters)[best_run]
        )
        assigned_cluster = col("types")[best_run].cast("int")
        samples = self._distances(centroids, n_clusters).join(
            assignments.drop("n_taxa"), "sample_id"
        )
        columns = assigned_cluster.alias("community_type"), sqrt(
            col(_VECTOR_COLUMN)[assigned_cluster]
        ).alias("distance")
        means = centroids.select(
            "taxon", posexplode(_VECTOR_COLUMN).alias("community_type", "mean")
        )
        return samples.select("sample_id", "n_taxa", *columns), means.select(
            "community_type", "taxon", "mean"
        )

    def ordinate(
        self, n_axes: int, width: int, tolerance: float, min_variance: float
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the ``Ordination`` tables by subspace iteration with a block of ``width`` basis vectors."""
        n_samples = self.entries.select("sample_id").distinct().count()
        block_state = IterationState("axes")
        score_state = IterationState("scores")
        mean = materialize(
            self.entries.groupBy("taxon").agg(
                _to_vector_column([F.sum("value") / n_samples])
            ),
            "mean",
        )
        block = mean.select(
            "taxon",
            _to_vector_column(
                xxhash64("taxon", lit(i)) / 2.0**63 for i in range(width)
            ),
        )
        variances = np.full(n_axes, np.inf)
        while True:
            block = block_state.advance(block)
            squared_norms, eigenvectors = np.linalg.eigh(
                _compute_gram_matrix(block, width)
            )
            is_nonzero = squared_norms > max(1e-12 * squared_norms.max(), min_variance)
            basis = _right_multiply(
                block,
                eigenvectors
                * is_nonzero
                / np.sqrt(np.where(is_nonzero, squared_norms, 1)),
            )
            scores = _centre_columns(
                score_state.advance(self._times(basis, "taxon", width)), width
            )
            eigenvalues, eigenvectors = np.linalg.eigh(
                _compute_gram_matrix(scores, width) / n_samples
            )
            prev_variances = variances
            variances = eigenvalues[::-1][:n_axes]
            if np.all(
                np.abs(variances - prev_variances)
                <= tolerance * np.abs(variances) + 1e-14
            ):
                break
            block = self._times(scores, "sample_id", width)

        is_nonzero = variances > max(1e-14, min_variance)
        eigenvectors = eigenvectors[:, ::-1][:, :n_axes] * is_nonzero
        variances = variances * is_nonzero
        norms = self._distances(mean, 1).select(
            "sample_id", sqrt(col(_VECTOR_COLUMN)[0]).alias("norm")
        )
        components = (
            element.alias(f"pc{axis}") for axis, element in enumerate(_parts(n_axes), 1)
        )
        loadings = _right_multiply(basis, eigenvectors).select(
            "taxon", posexplode(_VECTOR_COLUMN).alias("place", "weight")
        )
        axes = loadings.join(mean, "taxon").select(
            (col("place") + 1).alias("axis"),
            lit(variances.tolist())[col("place")].alias("variance"),
            "taxon",
            col(_VECTOR_COLUMN)[0].alias("mean"),
            "weight",
        )
        return (
            norms.join(_right_multiply(scores, eigenvectors), "sample_id").select(
                "sample_id", "norm", *components
            ),
            axes,
        )

    def _times(self, matrix: DataFrame, join_key: str, width: int) -> DataFrame:
        """Multiply the entries by ``matrix``. A matrix keyed by taxon gives one keyed by sample, and vice versa."""
        products = _to_vector_column(
            F.sum(col("value") * element) for element in _parts(width)
        )
        group_key = "sample_id" if join_key == "taxon" else "taxon"
        return (
            lookup_join(self.entries, matrix, join_key, "inner")
            .groupBy(group_key)
            .agg(products)
        )

    def _distances(self, points: DataFrame, width: int) -> DataFrame:
        """Return each sample's taxon count and its squared distances to the columns of ``points``."""
        squared_norms = _collect_sums(
            points, (element * element for element in _parts(width))
        ).tolist()
        dot_products = (
            coalesce(F.sum(col("value") * element), lit(0.0))
            for element in _parts(width)
        )
        squared_distances = (
            greatest(1 - 2 * dot + squared_norm, lit(0.0))
            for dot, squared_norm in zip(dot_products, squared_norms)
        )
        by_sample = lookup_join(self.entries, points, "taxon").groupBy("sample_id")
        return by_sample.agg(
            count("*").alias("n_taxa"), _to_vector_column(squared_distances)
        )

    def _spread_centres(self, n_clusters: int, n_runs: int) -> DataFrame:
        """Pick k-means++ initial centroids, weighting samples by squared distance to the run's nearest centroid."""
        seed_ids_by_run = [[] for _ in range(n_runs)]
        centroids = None
        samples, weights = self.entries.select("sample_id"), [lit(1.0)] * n_runs
        for n_chosen in range(n_clusters):
            if n_chosen:
                samples = self._distances(centroids, n_runs * n_chosen)
                weights = [
                    array_min(distances)
                    for distances in _slice_vector(n_runs, n_chosen)
                ]
            uniforms = (
                xxhash64("sample_id", lit(run), lit(n_chosen)) / 2.0**64
                for run in range(n_runs)
            )
            sampling_keys = (
                try_divide(weight, -log(uniform + 0.5))
                for weight, uniform in zip(weights, uniforms)
            )
            for run_seed_ids, sample_id in zip(
                seed_ids_by_run,
                samples.agg(
                    *(max_by("sample_id", key) for key in sampling_keys)
                ).first(),
            ):
                run_seed_ids.append(sample_id)
            seed_ids = [
                sample_id
                for run_seed_ids in seed_ids_by_run
                for sample_id in run_seed_ids
            ]
            seed_values = (
                F.sum(when(col("sample_id") == seed_id, col("value")).otherwise(0.0))
                for seed_id in seed_ids
            )
            seeds = self.entries.filter(col("sample_id").isin(seed_ids))
            centroids = materialize(
                seeds.groupBy("taxon").agg(_to_vector_column(seed_values)), "centres"
            )
        return centroids


def _parts(width: int) -> list[Column]:
    return [col(_VECTOR_COLUMN)[i] for i in range(width)]


def _slice_vector(n_slices: int, length: int) -> list[Column]:
    return [F.slice(_VECTOR_COLUMN, 1 + i * length, length) for i in range(n_slices)]


def _to_vector_column(values: Iterable[Column]) -> Column:
    return array(*values).alias(_VECTOR_COLUMN)


def _collect_sums(df: DataFrame, values: Iterable[Column]) -> np.ndarray:
    return np.array(df.agg(_to_vector_column(map(F.sum, values))).first()[0], float)


def _compute_gram_matrix(matrix: DataFrame, width: int) -> np.ndarray:
    cells = matrix.select(
        _VECTOR_COLUMN, posexplode(_VECTOR_COLUMN).alias("row", "value")
    )
    rows = cells.groupBy("row").agg(
        _to_vector_column(F.sum(col("value") * element) for element in _parts(width))
    )
    return np.array([products for _, products in sorted(rows.collect())])


def _centre_columns(matrix: DataFrame, width: int) -> DataFrame:
    means = matrix.agg(*map(avg, _parts(width))).first()
    return matrix.withColumn(
        _VECTOR_COLUMN,
        array(*(element - mean for element, mean in zip(_parts(width), means))),
    )


def _scale_columns(matrix: DataFrame, factors: np.ndarray) -> DataFrame:
    return matrix.withColumn(
        _VECTOR_COLUMN,
        zip_with(
            _VECTOR_COLUMN, lit(factors.tolist()), lambda value, factor: value * factor
        ),
    )


def _right_multiply(matrix: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    elements = _parts(len(local_matrix))
    return matrix.withColumn(
        _VECTOR_COLUMN,
        array(
            *(
                sum(x * y for x, y in zip(elements, column))
                for column in local_matrix.T.tolist()
            )
        ),
    )
