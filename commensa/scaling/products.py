"""Pairwise sums over taxa, computed by block matrix multiplication.

A self-join on a sample's taxa produces one row per pair, sample and reaction. Instead, each task multiplies its
samples' matrices into one tile of the taxon-by-taxon result, so unaggregated pairs are never materialized.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from commensa.scaling.joins import semi_join, anti_join
from commensa.scaling.tasks import hash_bucket, estimate_partition_count
from commensa.schemas import DOUBLE, LONG, STRING, make_schema

TILE_ITEMS = 2048
CELLS_PER_TASK = 250_000

_PAIRS_SCHEMA = make_schema(first=STRING, second=STRING, total=DOUBLE, n_layers=LONG)
_ROWS_PER_PRODUCT = 256


def pair_totals(
    cells: DataFrame,
    item: str,
    row: str,
    group_cols: Sequence[str] = (),
    tile_items: int = TILE_ITEMS,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Sum the first item's ``left`` times the second's ``right`` for each ordered pair that co-occurs in a row.

    ``cells`` is a materialized table with one record per ``(*group_cols, row, item)`` and the weights ``left`` and
    ``right``, which are null if the item is absent from that side. Returns ``(*group_cols, first, second, total)``,
    excluding self-pairs.
    """
    tiles = _compute_partial_products(
        cells, item, row, None, group_cols, tile_items, cells_per_task
    )
    return tiles.groupBy(*group_cols, "first", "second").agg(
        F.sum("total").alias("total")
    )


def layered_pair_totals(
    cells: DataFrame,
    item: str,
    row: str,
    layer: str,
    tile_items: int = TILE_ITEMS,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Compute ``pair_totals`` per ``layer`` and aggregate to ``(first, second, total, n_layers)``.

    Each task pre-aggregates many small layers before emitting pairs. Layers too large for one task are split by row.
    """
    oversized = cells.groupBy(layer).count().where(col("count") > cells_per_task)
    if oversized.isEmpty():
        tiles = _compute_partial_products(
            cells, item, row, layer, (), tile_items, cells_per_task
        )
    else:
        oversized_totals = pair_totals(
            semi_join(cells, oversized, layer),
            item,
            row,
            [layer],
            tile_items,
            cells_per_task,
        )
        tiles = _compute_partial_products(
            anti_join(cells, oversized, layer),
            item,
            row,
            layer,
            (),
            tile_items,
            cells_per_task,
        )
        tiles = tiles.unionByName(
            oversized_totals.drop(layer).withColumn("n_layers", lit(1))
        )
    return tiles.groupBy("first", "second").agg(
        F.sum("total").alias("total"), F.sum("n_layers").alias("n_layers")
    )


def _compute_partial_products(
    cells: DataFrame,
    item: str,
    row: str,
    layer: str | None,
    group_cols: Sequence[str],
    tile_items: int,
    cells_per_task: int,
) -> DataFrame:
    """Compute partial sums with one task per tile pair and stripe (a hash bucket of layers if given, else of rows)."""
    n_cells, n_items = cells.agg(count("*"), approx_count_distinct(item, 0.2)).first()
    if group_cols:
        # Size by the largest group: groups are striped separately, and each extra stripe emits their pairs again.
        n_cells = cells.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    n_tiles = max(1, math.ceil(n_items / tile_items))
    n_stripes = max(1, math.ceil(n_cells / n_tiles / cells_per_task))
    if not group_cols:
        n_stripes = max(
            n_stripes,
            math.ceil(cells.sparkSession.sparkContext.defaultParallelism / n_tiles**2),
        )

    item_tile = hash_bucket(n_tiles, lit("tile"), item)
    all_tiles = explode(sequence(lit(0).cast("long"), lit(n_tiles - 1)))

    def build_operand(weight_col: str) -> DataFrame:
        return cells.where(col(weight_col).isNotNull()).select(
            *group_cols,
            (item_tile if weight_col == "left" else all_tiles).alias("left_tile"),
            (all_tiles if weight_col == "left" else item_tile).alias("right_tile"),
            hash_bucket(n_stripes, layer or row).alias("stripe"),
            *([col(layer).alias("layer")] if layer else []),
            col(row).alias("row"),
            col(item).alias("item"),
            lit(weight_col == "left").alias("is_left"),
            col(weight_col).cast("double").alias("weight"),
        )

    def multiply(tile: pd.DataFrame) -> pd.DataFrame:
        return _multiply_tile(tile).assign(
            **{name: tile[name].iat[0] for name in group_cols}
        )

    # Assign partition IDs explicitly: with about as many groups as tasks, hash collisions would cause skew.
    group_id = (col("left_tile") * n_tiles + col("right_tile")) * n_stripes + col(
        "stripe"
    )
    n_tasks = max(estimate_partition_count(cells), n_tiles**2 * n_stripes)
    partition_id = (
        group_id + hash_bucket(n_tasks, *group_cols) if group_cols else group_id
    ) % n_tasks
    return (
        build_operand("left")
        .unionByName(build_operand("right"))
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", *group_cols, "left_tile", "right_tile", "stripe")
        .applyInPandas(
            multiply,
            StructType([*_PAIRS_SCHEMA, *(cells.schema[name] for name in group_cols)]),
        )
        .where(col("first") != col("second"))
    )


def _multiply_tile(tile: pd.DataFrame) -> pd.DataFrame:
    item, names = pd.factorize(tile["item"])
    row = pd.factorize(tile["row"])[0]
    layer = (
        pd.factorize(tile["layer"])[0] if "layer" in tile else row // _ROWS_PER_PRODUCT
    )
    is_left = tile["is_left"].to_numpy()
    weight = tile["weight"].to_numpy()

    total = np.zeros((len(names), len(names)))
    n_layers = np.zeros((len(names), len(names)), np.int32)
    layer_order = np.argsort(layer, kind="stable")
    for idx in np.split(layer_order, np.flatnonzero(np.diff(layer[layer_order])) + 1):
        items, column = np.unique(item[idx], return_inverse=True)
        sums, cooccurs = _multiply_layer(
            np.unique(row[idx], return_inverse=True)[1],
            column,
            is_left[idx],
            weight[idx],
        )
        total[np.ix_(items, items)] += sums
        n_layers[np.ix_(items, items)] += cooccurs

    first, second = pairs = np.nonzero(n_layers)
    return pd.DataFrame(
        dict(
            zip(
                _PAIRS_SCHEMA.names,
                (names[first], names[second], total[pairs], n_layers[pairs]),
            )
        )
    )


def _multiply_layer(
    row: np.ndarray, column: np.ndarray, is_left: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise column dot products and a co-occurrence mask, computed in dense chunks of rows."""
    n_rows = row.max() + 1
    n_columns = column.max() + 1
    sums = np.zeros((n_columns, n_columns))
    cooccurs = np.zeros((n_columns, n_columns), bool)
    for first_row in range(0, n_rows, _ROWS_PER_PRODUCT):
        in_chunk = (row >= first_row) & (row < first_row + _ROWS_PER_PRODUCT)
        shape = 2, min(n_rows, _ROWS_PER_PRODUCT), n_columns
        weights = np.zeros(shape)
        present = np.zeros(shape, np.float32)
        idx = (
            np.where(is_left[in_chunk], 0, 1),
            row[in_chunk] - first_row,
            column[in_chunk],
        )
        weights[idx], present[idx] = weight[in_chunk], 1
        sums += weights[0].T @ weights[1]
        cooccurs |= present[0].T @ present[1] > 0
    return sums, cooccurs
