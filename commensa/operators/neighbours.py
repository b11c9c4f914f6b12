"""Approximate nearest neighbour search over samples, avoiding an all-pairs comparison.

The cohort is sorted several times, each time by a different weighted MinHash of each sample's taxa. Within a sort,
a taxon has the same hash in all samples, so similar samples sort close together. Tasks compute exact overlaps within
blocks of consecutive samples, and the best matches across all sorts are kept. Blocks have a fixed size, so the cost
is linear even if a third of the samples are similar.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    ln,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from commensa.scaling.tasks import (
    records,
    estimate_partition_count,
    ensure_min_partitions,
)
from commensa.schemas import DOUBLE, STRING, make_schema
from commensa.scratch import materialize

N_SORTINGS = 8
BLOCK_SIZE = 512

_MATCHES_SCHEMA = make_schema(sample_id=STRING, neighbour_id=STRING, overlap=DOUBLE)
_TAXA_IN_KEY = 6


def nearest_neighbours(
    shares: DataFrame,
    n_neighbours: int = 5,
    n_sortings: int = N_SORTINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each sample's neighbours as ``(sample_id, position, neighbour_id, overlap)``, given ``taxon_shares``.

    Overlap is the exact sum of the minimum relative abundance over shared taxa; neighbour selection is approximate.
    Each sample is shuffled as a single row with one entry per taxon, regardless of its row count before aggregation.
    """
    entry = struct(xxhash64("taxon").alias("taxon"), "share")
    profiles = materialize(
        shares.groupBy("sample_id").agg(collect_list(entry).alias("entries")),
        "profiles",
    )
    n_partitions = max(
        1,
        min(
            estimate_partition_count(shares),
            profiles.count() * n_sortings // (2 * block_size),
        ),
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ()
        for rows in batched(
            (row for batch in batches for row in records(batch)), block_size
        ):
            # Pad a partial final block with rows from the previous block.
            block = (*block, *rows)[-block_size:]
            yield _best_matches(block, n_neighbours)

    sort_keys = ["sorting", "key", xxhash64("sorting", "sample_id")]
    matches = (
        ensure_min_partitions(profiles)
        .withColumn("sorting", explode(lit(list(range(n_sortings)))))
        .withColumn("key", _weighted_minhash_key())
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("sample_id", "entries.taxon", "entries.share")
        .mapInArrow(compare_blocks, _MATCHES_SCHEMA)
    )
    overlap_window = Window.partitionBy("sample_id").orderBy(
        desc("overlap"), "neighbour_id"
    )
    return (
        matches.repartition("sample_id")
        .groupBy("sample_id", "neighbour_id")
        .agg(F.max("overlap").alias("overlap"))
        .select(
            "sample_id",
            row_number().over(overlap_window).alias("position"),
            "neighbour_id",
            "overlap",
        )
        .filter(col("position") <= n_neighbours)
    )


def _weighted_minhash_key() -> Column:
    """Build a sort key from the taxa with the smallest exponential draws, using relative abundance as the rate."""

    def draw_exponential(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("sorting", entry["taxon"]), 11) + 1
        ) / math.pow(2, 53)
        return struct(
            (-ln(uniform) / (entry["share"] + 1e-300)).alias("time"),
            entry["taxon"].alias("taxon"),
        )

    return F.slice(sort_array(transform("entries", draw_exponential)), 1, _TAXA_IN_KEY)[
        "taxon"
    ]


def _best_matches(block: tuple, n_neighbours: int) -> pa.RecordBatch:
    sample_ids, taxa, shares = zip(*{row[0]: row for row in block}.values())
    n_samples = len(sample_ids)
    sample_idx = np.repeat(
        np.arange(n_samples), [len(sample_taxa) for sample_taxa in taxa]
    )
    flat_taxa = np.concatenate(taxa)
    flat_shares = np.concatenate(shares)

    overlap = np.zeros((n_samples, n_samples))
    taxon_order = np.argsort(flat_taxa, kind="stable")
    for indices in np.split(
        taxon_order, np.flatnonzero(np.diff(flat_taxa[taxon_order])) + 1
    ):
        overlap[np.ix_(sample_idx[indices], sample_idx[indices])] += np.minimum.outer(
            flat_shares[indices], flat_shares[indices]
        )
    np.fill_diagonal(overlap, -1)

    top_k = min(n_neighbours, n_samples - 1)
    query_idx = np.repeat(np.arange(n_samples), top_k)
    match_idx = np.argpartition(-overlap, top_k, axis=1)[:, :top_k].ravel()
    ids = pa.array(sample_ids, pa.string())
    return pa.record_batch(
        [ids.take(query_idx), ids.take(match_idx), overlap[query_idx, match_idx]],
        _MATCHES_SCHEMA.names,
    )
