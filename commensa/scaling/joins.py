"""Skew-resistant equi-joins that distribute hot keys across tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
)

from commensa.scaling.tasks import hash_bucket
from commensa.scratch import materialize

Keys = str | Sequence[str]

SHARD_ROWS = 256
BROADCAST_ROWS = 2_000_000


def normalize_keys(keys: Keys) -> list[str]:
    """Return one or more column names as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with few rows per key. Null keys never match.

    Spark broadcasts ``lookup`` if it is small and otherwise splits the skewed partitions of ``facts``. Splitting
    requires both sides to come directly from a shuffle, which Spark skips if ``lookup`` was just aggregated by the
    join key. A null-safe comparison partitions by different expressions, which forces that shuffle.
    """
    return null_safe_lookup_join(
        facts, lookup.filter(reduce(and_, map(isnotnull, normalize_keys(on)))), on, how
    )


def null_safe_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but null keys match each other."""
    key_aliases = {key: f"_{key}_in_table" for key in normalize_keys(on)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(facts: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``facts`` whose join key exists in ``other``."""
    return lookup_join(
        facts, other.select(normalize_keys(on)).distinct(), on, "left_semi"
    )


def anti_join(facts: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``facts`` whose join key is null or missing from ``other``."""
    return lookup_join(
        facts, other.select(normalize_keys(on)).distinct(), on, "left_anti"
    )


def with_match_flag(
    facts: DataFrame, other: DataFrame, on: Keys, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row's join key exists in ``other``."""
    flagged_keys = (
        other.select(normalize_keys(on)).distinct().withColumn(output_col, lit(True))
    )
    return lookup_join(facts, flagged_keys, on).withColumn(
        output_col, col(output_col).isNotNull()
    )


def with_group_aggregates(df: DataFrame, keys: Keys, **aggregates: Column) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without forcing a group into one task."""
    aggregated = df.groupBy(normalize_keys(keys)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_lookup_join(df, aggregated, keys)


def with_share(df: DataFrame, keys: Keys, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` as ``value_col`` divided by its group total, or null if the total is zero."""
    with_totals = with_group_aggregates(df, keys, _total=F.sum(value_col))
    return with_totals.withColumn(output_col, try_divide(value_col, "_total")).drop(
        "_total"
    )


def find_hot_keys(df: DataFrame, keys: Keys, threshold: int = SHARD_ROWS) -> DataFrame:
    """Return a materialized table of the ``keys`` with more than ``threshold`` rows, with counts in ``_n_rows``."""
    key_counts = df.groupBy(normalize_keys(keys)).agg(count("*").alias("_n_rows"))
    return materialize(key_counts.filter(col("_n_rows") > threshold), "frequent-keys")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    shard_rows: int = SHARD_ROWS,
    hot_keys: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a salted inner join for hot keys in ``right``, where a small input produces many output rows.

    Adaptive execution only sees input sizes and cannot balance such a join. Each hot key's rows in ``right`` are
    hashed into shards of about ``shard_rows``, and rows of ``left`` are replicated to every shard of their key.
    ``right`` is read twice, so it should be materialized or cheap to compute. Its duplicate rows share a shard.
    Pass ``hot_keys`` to reuse its ``find_hot_keys`` result, and ``n_tasks`` to override size-based partitioning.
    """
    keys = normalize_keys(on)
    hot_keys = find_hot_keys(right, keys, shard_rows) if hot_keys is None else hot_keys
    hot_keys = hot_keys.select(
        *keys, ceil(col("_n_rows") / shard_rows).alias("_n_shards")
    )
    n_shards = coalesce("_n_shards", lit(1))
    salted = lookup_join(right, hot_keys, keys).withColumn(
        "_shard", hash_bucket(n_shards, *right.columns)
    )
    replicated = lookup_join(left, hot_keys, keys).withColumn(
        "_shard", explode(sequence(lit(0), n_shards - 1))
    )
    if n_tasks:
        salted, replicated = (
            side.repartition(n_tasks, *keys, "_shard") for side in (salted, replicated)
        )
    # Size estimates ignore ``explode``, so without the hint a huge table of words could be broadcast.
    return (
        replicated.drop("_n_shards")
        .join(salted.drop("_n_shards").hint("merge"), [*keys, "_shard"])
        .drop("_shard")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and hint a broadcast join up to ``max_rows``, otherwise a sort-merge join. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")
