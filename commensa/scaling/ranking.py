"""Row numbers, running totals and exact quantiles for groups of any size.

A window sorts a whole group in one task, and ``percentile`` holds it in one buffer. This module range-partitions
the table instead, so a large group spans many tasks and each partition is offset by the preceding row count.
"""

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from commensa.scaling.joins import Keys, normalize_keys, null_safe_lookup_join
from commensa.scratch import materialize

ExportCallback = Callable[[DataFrame], None]
SortOrder = Sequence[Column | str]

_GROUP_SIZE = "_group_size"
_POSITION = "_place"
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    keys: Keys,
    order: SortOrder,
    output_col: str,
    export: ExportCallback | None = None,
) -> DataFrame:
    """Add ``output_col`` as the 1-based row number per group, sorted by ``order``. With no keys, numbering is global.

    ``export`` is called with the globally sorted ``df``, so it can write ordered output without a second sort.
    """
    return _assign_row_numbers(
        df, normalize_keys(keys), order, output_col, export
    ).drop(_GROUP_SIZE)


def with_running_totals(
    df: DataFrame, keys: Keys, order: SortOrder, **values: Column | str
) -> DataFrame:
    """Add an inclusive running total per group, sorted by ``order``, for each of ``values``, named by its keyword."""
    sorted_df, keys = _materialize_sorted_partitions(df, normalize_keys(keys), order)
    partition_keys = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = {name: f"_{name}_before" for name in values}
    offsets = (
        sorted_df.groupBy(partition_keys)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in values.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(offset_window), lit(0))
                for name in offset_cols.values()
            }
        )
    )
    local_totals = sorted_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    return (
        null_safe_lookup_join(local_totals, offsets, partition_keys)
        .withColumns({name: col(name) + col(offset_cols[name]) for name in values})
        .drop("_whole_table", "_slice", "_serial", *offset_cols.values())
    )


def rank_values(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Rank values for ``quantile`` and ``lower_median``. Values must be non-null; group the result by the same keys."""
    return _assign_row_numbers(df, normalize_keys(keys), [value_col], _POSITION)


def quantile(value_col: str, p: float) -> Column:
    """Aggregate ``rank_values`` output to the exact quantile, interpolated at zero-based position ``p * (n - 1)``."""
    position = p * (col(_GROUP_SIZE) - 1)
    lower = _value_at(value_col, floor(position) + 1)
    upper = _value_at(value_col, ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def lower_median(value_col: str) -> Column:
    """Aggregate ``rank_values`` output to the value at rank ``ceil(n / 2)`` in ascending order."""
    return _value_at(value_col, ceil(col(_GROUP_SIZE) / 2))


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(when(col(_POSITION) == position, col(value_col)))


def _materialize_sorted_partitions(
    df: DataFrame,
    keys: list[str],
    order: SortOrder,
    export: ExportCallback | None = None,
) -> tuple[DataFrame, list[str]]:
    """Sort and materialize ``df``. Return it with partition ID ``_slice`` and row ID ``_serial``, plus group keys."""
    if not keys:
        df = df.withColumn("_whole_table", lit(True))
        keys = ["_whole_table"]
    # Break ties by source partition ID, which, unlike a random number, is stable across retries.
    df = df.withColumn("_origin", spark_partition_id())
    sort_key = [*keys, *order, "_origin"]
    if export:
        # Spark reuses a sort across two writes only if it can tell that both have the same input.
        df = materialize(df, "unsorted")
    partitioned = (
        df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key).drop("_origin")
    )
    try:
        if export:
            export(partitioned.persist(StorageLevel.DISK_ONLY).drop("_whole_table"))
        sorted_df = materialize(
            partitioned.withColumn("_serial", monotonically_increasing_id()), "sorted"
        )
    finally:
        partitioned.unpersist()
    return sorted_df.withColumn("_slice", shiftright("_serial", _ROW_BITS)), keys


def _assign_row_numbers(
    df: DataFrame,
    keys: list[str],
    order: SortOrder,
    output_col: str,
    export: ExportCallback | None = None,
) -> DataFrame:
    sorted_df, keys = _materialize_sorted_partitions(df, keys, order, export)
    # This window sees only one row for each partition that the group spans.
    window = Window.partitionBy(keys)
    preceding_rows = F.sum("_rows").over(window.orderBy("_slice")) - col("_rows")
    offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumns(
            {
                "_shift": preceding_rows + 1 - col("_first"),
                _GROUP_SIZE: F.sum("_rows").over(window),
            }
        )
        .drop("_rows", "_first")
    )
    return (
        null_safe_lookup_join(sorted_df, offsets, [*keys, "_slice"])
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_whole_table", "_slice", "_serial", "_shift")
    )
