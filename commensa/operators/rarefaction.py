"""Subsampling of every sample to the same read depth, without replacement or exploding to one row per read.

Each sample's ASVs are hash-partitioned into shards of bounded size. The depth is allocated first across shards and
then within each shard. Both steps use multivariate hypergeometric draws, so together they are equivalent to a single
draw over the whole sample.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from commensa.operators.counts import sum_reads_by
from commensa.scaling.joins import null_safe_lookup_join, with_group_aggregates
from commensa.scaling.tasks import (
    flat_map_records,
    hash_bucket,
    estimate_partition_count,
)
from commensa.schemas import LONG, STRING, STRING_ARRAY, make_schema

DEFAULT_DEPTH = 5000
ASVS_PER_SHARD = 20_000

_DRAWS_SCHEMA = make_schema(
    sample_id=STRING, asv=STRING_ARRAY, reads=ArrayType(LONG), drawn=ArrayType(LONG)
)
# NumPy's hypergeometric generator requires a population below this size.
_MAX_POPULATION = 10**9


def rarefy(
    counts: DataFrame,
    depth: int = DEFAULT_DEPTH,
    seed: int = 0,
    asvs_per_shard: int = ASVS_PER_SHARD,
) -> DataFrame:
    """Rarefy samples with at least ``depth`` reads, returning ``(sample_id, asv, reads, drawn)``.

    The result is deterministic for a given ``seed`` and input, regardless of row order or task retries.
    """
    reads = sum_reads_by(counts, "sample_id", "asv")
    reads = with_group_aggregates(
        reads, "sample_id", total=F.sum("reads"), n_asvs=count("*")
    )
    sharded = reads.filter(col("total") >= depth).withColumn(
        "shard", hash_bucket(ceil(col("n_asvs") / asvs_per_shard), "asv")
    )
    shard_sizes = (
        sharded.filter(col("n_asvs") > asvs_per_shard)
        .groupBy("sample_id", "shard")
        .agg(F.sum("reads").alias("reads"))
        .groupBy("sample_id")
        .agg(sort_array(collect_list(struct("shard", "reads"))).alias("shards"))
    )
    shards = (
        sharded.repartition(estimate_partition_count(counts), "sample_id", "shard")
        .groupBy("sample_id", "shard")
        .agg(sort_array(collect_list(struct("asv", "reads"))).alias("asvs"))
    )

    def subsample_shard(
        sample_id, sample_hash, shard, asvs, asv_reads, all_shards, shard_reads
    ) -> Iterator[tuple]:
        entropy = [seed, int(sample_hash) % 2**64]
        shard_depth = depth
        if all_shards is not None:
            shard_depth = _sample_without_replacement(entropy, shard_reads, depth)[
                np.searchsorted(all_shards, shard)
            ]
        yield sample_id, asvs, asv_reads, _sample_without_replacement(
            [*entropy, 1 + shard], asv_reads, shard_depth
        )

    shard_inputs = null_safe_lookup_join(shards, shard_sizes, "sample_id").select(
        "sample_id",
        xxhash64("sample_id").alias("sample_hash"),
        "shard",
        "asvs.asv",
        "asvs.reads",
        col("shards.shard").alias("all_shards"),
        col("shards.reads").alias("shard_reads"),
    )
    draws = flat_map_records(
        shard_inputs, subsample_shard, _DRAWS_SCHEMA, rows_per_batch=256
    )
    return draws.select("sample_id", inline(arrays_zip("asv", "reads", "drawn")))


def _sample_without_replacement(
    entropy: list[int], group_sizes: np.ndarray, n_reads: int
) -> np.ndarray:
    """Draw ``n_reads`` reads without replacement and return the number drawn from each group."""
    rng = np.random.default_rng(entropy)
    cumulative_sizes = np.cumsum(group_sizes)
    if cumulative_sizes[-1] < _MAX_POPULATION:
        return rng.multivariate_hypergeometric(group_sizes, n_reads)
    read_indices = rng.choice(
        cumulative_sizes[-1], n_reads, replace=False, shuffle=False
    )
    return np.bincount(
        np.searchsorted(cumulative_sizes, read_indices, "right"),
        minlength=len(group_sizes),
    )
