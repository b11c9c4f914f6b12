"""Product quantization: compress vectors to one byte per subvector (Jégou, Douze and Schmid, 2011).

Codebooks are trained on the full dataset with k-means (Lloyd's algorithm). Each task builds cover trees over its
partition once. Every iteration reuses the materialized trees to assign whole subtrees to centroids and emit partial
sums, so vectors are never shuffled. All arithmetic uses integers, and the result is independent of input partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, desc, forall, size

from commensa.llm import batches
from commensa.llm.cover_tree import CoverTree
from commensa.llm.model_files import load_arrays, save_arrays
from commensa.schemas import require_columns
from commensa.scratch import materialize, scratch_scope

MAX_ENTRIES = 256
TREE_VECTORS = 16_384


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with one codebook per subspace.

    ``codebooks[part, entry]`` is a centroid in fixed-point units, where a component ``x`` maps to ``floor(scale * x)``.
    """

    codebooks: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Quantizer":
        """Load a quantizer from ``path``."""
        arrays = load_arrays(spark, path, "quantizer")
        return cls(arrays["codebooks"], arrays["scale"].item())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the quantizer to a new ``path``. Its codes cannot be decoded without it."""
        save_arrays(
            spark, path, "quantizer", codebooks=self.codebooks, scale=self.scale
        )

    def digest(self) -> str:
        """Return the SHA-256 hash of the codebook components, serialized as comma-separated decimals.

        The hash identifies which codebooks produced a code.
        """
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``code`` (the nearest centroid's index, one byte per subvector) and ``error`` (the squared distance).

        Ties resolve to the lowest index. A row is dropped if its ``embedding`` is null, does not match the quantizer's
        dimension, or contains a component that is null, non-finite, or large enough to overflow 64-bit distances.
        """
        n_parts, _, subvector_dim = self.codebooks.shape

        @arrow_udf("struct<code: binary, error: long>")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        self._encode_block,
                        _iter_subvector_blocks(embeddings, n_parts, self.scale),
                    )
                )
            )

        valid_df = require_columns(vectors_df, ["embedding"], "the vectors").filter(
            _is_valid_embedding(n_parts * subvector_dim, self.scale)
        )
        encoded_df = valid_df.withColumn(
            "code", batches.evaluate_once(encode_batch)("embedding")
        )
        return encoded_df.withColumns(
            {"code": col("code.code"), "error": col("code.error")}
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from ``code``, in the original units. Return null for a null code."""
        n_parts, _, subvector_dim = self.codebooks.shape

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            data, offsets = batches.byte_view(codes.fill_null(b""))
            centroids = self.codebooks[np.arange(n_parts), data.reshape(-1, n_parts)]
            list_offsets = pa.array(offsets * subvector_dim, pa.int32())
            return pa.ListArray.from_arrays(
                list_offsets,
                (centroids.ravel() + 0.5) / self.scale,
                mask=codes.is_null(),
            )

        return decode_batch(code)

    def _encode_block(self, subvectors: np.ndarray) -> pa.StructArray:
        codes = np.stack(
            [
                CoverTree.build(points).nearest(centroids)
                for points, centroids in zip(subvectors, self.codebooks)
            ]
        )
        errors = np.square(
            subvectors - self.codebooks[np.arange(len(subvectors))[:, None], codes]
        ).sum(axis=(0, 2))
        offsets = np.arange(0, codes.size + 1, len(subvectors))
        return batches.struct_array(
            code=batches.binary_array(offsets, codes.T.ravel().astype(np.uint8)),
            error=errors,
        )


def train_quantizer(
    vectors_df: DataFrame,
    n_parts: int = 16,
    n_entries: int = MAX_ENTRIES,
    n_iterations: int = 10,
    scale: int = 256,
) -> Quantizer:
    """Train one codebook for each of ``n_parts`` equal-length, contiguous subvectors of ``(vec_id, embedding)`` rows.

    Centroids are initialized from the first ``n_entries`` vectors (or all, if there are fewer), ordered by ID with
    nulls last and then by embedding. Each iteration updates a centroid to the mean of its assigned subvectors, rounded
    down. Centroids of empty clusters are left unchanged. Rows are not deduplicated.

    The dimension is the most common embedding length divisible by ``n_parts``, with ties resolved to the shortest.
    Rows that ``encode`` would drop are ignored. If no valid rows remain, the codebooks are empty.
    """
    require_columns(vectors_df, ["vec_id", "embedding"], "the vectors")
    if min(n_parts, scale) < 1 or n_iterations < 0 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"n_parts and scale must be positive, n_iterations not negative, n_entries 1 to {MAX_ENTRIES}"
        )
    dim = _most_common_length(vectors_df, n_parts)
    valid_df = vectors_df.select("vec_id", "embedding").filter(
        _is_valid_embedding(dim, scale)
    )
    seed_rows = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").take(n_entries)
    codebooks = _to_integer_subvectors(
        np.array([row["embedding"] for row in seed_rows]).reshape(-1, dim),
        n_parts,
        scale,
    )

    with scratch_scope(vectors_df.sparkSession):
        trees_df = valid_df.select("embedding").mapInArrow(
            partial(_build_trees, n_parts, scale), "part long, tree binary"
        )
        trees_df = materialize(trees_df, "cover-trees")
        for _ in range(n_iterations if seed_rows else 0):
            codebooks = _update_centroids(trees_df, codebooks)
    return Quantizer(codebooks, scale)


def _most_common_length(vectors_df: DataFrame, n_parts: int) -> int:
    length = col("length")
    length_counts_df = (
        vectors_df.groupBy(size("embedding").alias("length"))
        .count()
        .filter((length > 0) & (length % n_parts == 0))
    )
    most_common = length_counts_df.orderBy(desc("count"), length).first()
    return most_common["length"] if most_common else n_parts


def _is_valid_embedding(dim: int, scale: int) -> Column:
    magnitude_limit = (math.isqrt(2**63 // dim) // 2 - 1) / scale
    return (size("embedding") == dim) & forall(
        "embedding", lambda component: F.abs(component) < magnitude_limit
    )


def _to_integer_subvectors(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    """Convert vectors to fixed-point subvectors of shape ``(n_parts, n_vectors, subvector_dim)``."""
    return np.stack(
        np.split(
            np.floor(vectors.astype(np.float64) * scale).astype(np.int64),
            n_parts,
            axis=1,
        )
    )


def _iter_subvector_blocks(
    embeddings: pa.ListArray, n_parts: int, scale: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(embeddings), TREE_VECTORS):
        block = embeddings[start : start + TREE_VECTORS]
        yield _to_integer_subvectors(
            block.flatten().to_numpy().reshape(len(block), -1), n_parts, scale
        )


def _build_trees(
    n_parts: int, scale: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for subvectors in (
        block
        for batch in rows
        for block in _iter_subvector_blocks(batch["embedding"], n_parts, scale)
    ):
        serialized_trees = [CoverTree.build(points).to_bytes() for points in subvectors]
        yield pa.record_batch(
            [np.arange(n_parts), serialized_trees], names=["part", "tree"]
        )


def _update_centroids(trees_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks.

    The per-partition and global aggregations each emit at most one row per codebook component.
    """

    def aggregate_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(codebooks)
        sums = np.zeros_like(codebooks)
        for subspace, serialized_tree in (
            row
            for batch in rows
            for row in zip(batch["part"].to_pylist(), batch["tree"])
        ):
            cluster_sizes, cluster_sums = CoverTree.from_bytes(
                serialized_tree.as_py()
            ).totals(codebooks[subspace])
            counts[subspace] += cluster_sizes[:, None]
            sums[subspace] += cluster_sums
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts.flat[nonzero_indices], sums.flat[nonzero_indices]],
            names=["component", "n", "total"],
        )

    totals_df = (
        trees_df.mapInArrow(aggregate_partition, "component long, n long, total long")
        .groupBy("component")
        .sum("n", "total")
    )
    component_indices, counts, sums = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    updated_codebooks = codebooks.copy()
    updated_codebooks.flat[component_indices] = sums // counts
    return updated_codebooks
