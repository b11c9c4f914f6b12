"""Sparse sample vectors of Hellinger-transformed relative abundances, for which Euclidean distance is meaningful."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, sqrt, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commensa.learning.wide_compositions import WideCompositions
from commensa.scaling.joins import lookup_join
from commensa.scaling.tasks import TooManyRowsError, collect_bounded
from commensa.schemas import DOUBLE, LONG, STRING, make_schema
from commensa.scratch import materialize

# Centroids and axes are kept in driver memory up to this many taxa (several times the number of known genera).
MAX_TAXA = 200_000


class SparseRows(NamedTuple):
    """The vectors of one Arrow batch as a sparse matrix in coordinate (COO) format."""

    n_rows: int
    n_columns: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with ``n_columns`` rows."""
        return np.column_stack(
            [
                np.bincount(self.row, self.value * m[self.column], self.n_rows)
                for m in matrix.T
            ]
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a dense matrix with ``n_rows`` rows."""
        return np.column_stack(
            [
                np.bincount(self.column, self.value * m[self.row], self.n_columns)
                for m in matrix.T
            ]
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each row to each column of ``points``."""
        squared_norms = np.bincount(self.row, self.value**2, self.n_rows)
        return np.maximum(
            squared_norms[:, None] - 2 * self.times(points) + (points**2).sum(axis=0), 0
        )


@dataclass(frozen=True)
class Compositions:
    """Materialized sparse vectors ``(sample_id, columns, values)`` and the taxon for each column index."""

    vectors: DataFrame
    taxa: list[str]

    @classmethod
    def of(
        cls, shares: DataFrame, max_taxa: int = MAX_TAXA
    ) -> "Compositions | WideCompositions":
        """Build vectors from ``taxon_shares`` output, falling back to a long-format table above ``max_taxa`` taxa."""
        shares = materialize(shares, "shares")
        try:
            taxa = collect_bounded(
                shares.select("taxon").distinct(), max_taxa, "taxa"
            ).sort_by("taxon")
        except TooManyRowsError:
            return WideCompositions(
                shares.select("sample_id", "taxon", sqrt("share").alias("value"))
            )
        taxon_index = shares.sparkSession.createDataFrame(
            taxa.append_column("column", [np.arange(len(taxa))])
        )
        entries = sort_array(
            collect_list(struct("column", sqrt("share").alias("value")))
        )
        vectors = (
            lookup_join(shares, taxon_index, "taxon")
            .groupBy("sample_id")
            .agg(entries.alias("entries"))
        )
        vectors = vectors.select("sample_id", "entries.column", "entries.value").toDF(
            "sample_id", "columns", "values"
        )
        return cls(materialize(vectors, "vectors"), taxa["taxon"].to_pylist())

    def add_up(
        self, batch_fn: Callable[[SparseRows], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all batches in a single pass, aggregating the per-partition sums in Spark."""
        n_columns = len(self.taxa)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (batch_fn(_to_sparse_rows(batch, n_columns)) for batch in batches),
                np.zeros(shape),
            ).ravel()
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                [nonzero_indices, total[nonzero_indices]], ["cell", "value"]
            )

        partial_sums = self.vectors.drop("sample_id").mapInArrow(
            sum_partition, make_schema(cell=LONG, value=DOUBLE)
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(shape)
        total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return total

    def describe(
        self,
        batch_fn: Callable[[SparseRows], list[np.ndarray]],
        result_schema: StructType,
    ) -> DataFrame:
        """Return ``sample_id`` and the ``result_schema`` columns that ``batch_fn`` computes for each sample."""
        n_columns = len(self.taxa)
        schema = StructType([*make_schema(sample_id=STRING), *result_schema])
        arrow_schema = to_arrow_schema(schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [batch["sample_id"], *batch_fn(_to_sparse_rows(batch, n_columns))],
                    arrow_schema,
                )

        return self.vectors.mapInArrow(map_partition, schema)


def _to_sparse_rows(batch: pa.RecordBatch, n_columns: int) -> SparseRows:
    columns = batch["columns"]
    row = np.repeat(np.arange(len(batch)), columns.value_lengths().to_numpy())
    return SparseRows(
        len(batch),
        n_columns,
        row,
        columns.flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )
