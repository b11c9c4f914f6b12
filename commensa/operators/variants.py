"""Exact single-linkage clustering of equal-length ASVs by Hamming distance.

For a maximum distance ``d``, sequences are split into ``d + 1`` interleaved parts. By the pigeonhole principle, linked
sequences share at least one part, so each shared part defines a candidate bucket. A task processes one bounded block of
a bucket at a time and emits at most one edge per sequence rather than every matching pair. In oversized buckets,
cross-block comparisons are limited to sequences that the first pass left outside the bucket's largest cluster
(outliers), so the cost for a group of near-duplicates is roughly linear in its size. Buckets with many outliers are first
subdivided the same way, with positions randomly reassigned to parts, for as long as that lowers the cost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from commensa.functions.dna import plain_bases
from commensa.scaling.graphs import connected_components, local_components
from commensa.scaling.joins import (
    fan_out_join,
    lookup_join,
    semi_join,
    anti_join,
    with_group_aggregates,
)
from commensa.scaling.tasks import (
    flat_map_records,
    hash_bucket,
    memoize,
    estimate_partition_count,
    ensure_min_partitions,
)
from commensa.schemas import STRING, make_schema
from commensa.scratch import materialize
from commensa.sources.tables import concat_tables

BLOCK_SIZE = 512

_EDGES_SCHEMA = make_schema(src=STRING, dst=STRING)


def cluster_variants(
    sequences: DataFrame, percent_apart: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(asv, cluster_id, cluster_size)`` for each distinct ``seq_id``, using the lowest ASV ID as cluster ID.

    Matching is case-insensitive. Any character other than A, C, G or T counts as a mismatch, even against itself.
    """
    records = sequences.select("seq_id", "sequence").distinct()
    records = records.select(
        col("seq_id").alias("asv"), plain_bases("sequence").alias("bases")
    )
    variants = materialize(_distinct_variants(records, percent_apart), "variants")
    buckets = materialize(_candidate_buckets(variants, percent_apart), "buckets")
    clusters = connected_components(
        _edges_within_blocks(buckets, variants, percent_apart, block_size)
    )

    assignments = lookup_join(lookup_join(records, variants, "bases"), clusters, "node")
    assignments = assignments.select(
        "asv", coalesce("component", "node", "asv").alias("cluster_id")
    )
    oversized = buckets.filter(col("size") > block_size)
    if not oversized.isEmpty():
        unresolved = split_crowded(
            oversized, clusters, variants, percent_apart, block_size
        )
        merge_edges = _edges_between_blocks(
            unresolved, variants, percent_apart, block_size
        )
        assignments = lookup_join(
            assignments,
            connected_components(merge_edges).toDF("cluster_id", "merged_id"),
            "cluster_id",
        )
        assignments = assignments.select(
            "asv", coalesce("merged_id", "cluster_id").alias("cluster_id")
        )
    return with_group_aggregates(
        materialize(assignments, "assigned"), "cluster_id", cluster_size=F.count("*")
    )


def split_crowded(
    crowded: DataFrame,
    clusters: DataFrame,
    variants: DataFrame,
    percent_apart: int,
    block_size: int,
) -> DataFrame:
    """Return the members of multi-cluster buckets, subdividing the buckets while that lowers the estimated cost."""
    members = materialize(_find_unresolved_members(crowded, clusters), "unsettled")
    finalized = []
    # Comparing replicates each member once per outlier block; splitting replicates it once per part.
    n_copies = 1 + col("n_outside") / block_size
    is_split_candidate = n_copies > 2 * _n_parts(col("bucket.length"), percent_apart)
    for level in count(1):
        if (candidates := members.filter(is_split_candidate)).isEmpty():
            return concat_tables([*finalized, members])
        parts = materialize(
            _refine_buckets(
                lookup_join(candidates, variants, "node"), percent_apart, level
            ),
            "parts",
        )
        refined = materialize(
            _find_unresolved_members(
                with_group_aggregates(parts, "bucket", size=F.count("*")), clusters
            ),
            "unsettled",
        )
        refined_costs = refined.groupBy(col("whole").alias("bucket")).agg(
            F.sum(n_copies).alias("after")
        )
        costs = lookup_join(
            candidates.groupBy("bucket").agg(F.sum(n_copies).alias("before")),
            refined_costs,
            "bucket",
        )
        buckets_to_split = materialize(
            costs.filter(coalesce("after", lit(0)) < col("before")).select("bucket"),
            "split",
        )
        finalized.append(anti_join(members, buckets_to_split, "bucket"))
        members = semi_join(refined, buckets_to_split.toDF("whole"), "whole").drop(
            "whole"
        )


def _n_parts(length: Column, percent_apart: int) -> Column:
    return floor(length * percent_apart / 100).cast("int") + 1


def _refine_buckets(members: DataFrame, percent_apart: int, level: int) -> DataFrame:
    """Subdivide buckets by this ``level``'s random parts into ``(whole, bucket, node)``; ``whole`` is the parent bucket."""

    @arrow_udf("array<long>")
    def hash_parts(sequences: pa.Array) -> pa.Array:
        encoded = (
            np.frombuffer(bases.encode(), np.uint8) for bases in sequences.to_pylist()
        )
        return pa.array(
            [seq @ _part_weights(len(seq), percent_apart, level) for seq in encoded],
            pa.list_(pa.int64()),
        )

    parts = members.select(
        col("bucket").alias("whole"), "node", posexplode(hash_parts("bases"))
    )
    bucket = struct(xxhash64("whole.part", "pos", "col").alias("part"), "whole.length")
    return parts.select("whole", bucket.alias("bucket"), "node")


@memoize(16)
def _part_weights(length: int, percent_apart: int, level: int) -> np.ndarray:
    """Build a hash weight matrix with one column per part: random at the part's positions and zero elsewhere."""
    rng = np.random.default_rng(level)
    n_parts = length * percent_apart // 100 + 1
    part_mask = rng.permutation(length)[:, None] % n_parts == np.arange(n_parts)
    return part_mask * rng.integers(2**62, size=(length, 1))


def _distinct_variants(records: DataFrame, percent_apart: int) -> DataFrame:
    """Deduplicate sequences into ``(bases, node)``, keeping the lowest ASV ID and dropping those too ambiguous to link."""
    length = F.length("bases")
    n_ambiguous = length - F.length(replace("bases", lit("N")))
    linkable = records.filter(
        (length > 0) & (100 * n_ambiguous <= percent_apart * length)
    )
    return linkable.groupBy("bases").agg(F.min("asv").alias("node"))


def _candidate_buckets(variants: DataFrame, percent_apart: int) -> DataFrame:
    """Return ``(bucket, node, size)`` for buckets with more than one variant."""
    n_parts = _n_parts(col("length"), percent_apart)
    stride_pattern = format_string("(.).{0,%d}", n_parts - 1)
    parts = (
        ensure_min_partitions(variants.select("node", "bases"))
        .withColumn("length", F.length("bases"))
        .withColumn("part_no", explode(sequence(lit(1), n_parts)))
        .withColumn(
            "part",
            regexp_replace(substr("bases", "part_no"), stride_pattern, lit("$1")),
        )
        .filter(~col("bases").contains("N") | ~col("part").contains("N"))
    )
    bucket = struct(xxhash64("part_no", "part").alias("part"), "length")
    members = materialize(parts.select(bucket.alias("bucket"), "node"), "parts")
    return with_group_aggregates(members, "bucket", size=F.count("*")).filter(
        col("size") > 1
    )


def _split_into_blocks(
    members: DataFrame,
    variants: DataFrame,
    group_keys: list[str],
    label: str,
    block_size: int,
) -> DataFrame:
    """Hash-partition each group of ``size`` members into blocks, returning ``(*group_keys, block, labels, bases)``."""
    block = hash_bucket(ceil(col("size") / block_size), "bucket", "node")
    return (
        lookup_join(members.withColumn("block", block), variants, "node")
        .repartition(estimate_partition_count(members), *group_keys, "block")
        .groupBy(*group_keys, "block")
        .agg(collect_list(struct(col(label).alias("labels"), "bases")).alias("members"))
        .select(*group_keys, "block", "members.labels", "members.bases")
    )


def _edges_within_blocks(
    buckets: DataFrame, variants: DataFrame, percent_apart: int, block_size: int
) -> DataFrame:
    def find_edges(labels: np.ndarray, bases: np.ndarray) -> Iterator[tuple]:
        return _spanning_edges(labels, bases, labels, bases, percent_apart)

    blocks = _split_into_blocks(buckets, variants, ["bucket"], "node", block_size)
    return flat_map_records(blocks.select("labels", "bases"), find_edges, _EDGES_SCHEMA)


def _find_unresolved_members(crowded: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of oversized multi-cluster buckets, flagging those ``outside`` the bucket's largest cluster."""
    members = lookup_join(crowded, clusters, "node").withColumn(
        "component", coalesce("component", "node")
    )
    largest_clusters = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.count("*").alias("n_clusters"),
        )
        .filter(col("n_clusters") > 1)
    )
    is_outside = col("component") != col("largest.component")
    n_inside = col("largest.count")
    n_outside = col("size") - n_inside
    return lookup_join(members, largest_clusters, "bucket", "inner").withColumns(
        {
            "outside": is_outside,
            "n_outside": n_outside,
            "size": when(is_outside, n_outside).otherwise(n_inside),
        }
    )


def _edges_between_blocks(
    unresolved: DataFrame, variants: DataFrame, percent_apart: int, block_size: int
) -> DataFrame:
    """Link clusters by comparing each outlier block with itself, later outlier blocks and the largest cluster's blocks."""
    blocks = _split_into_blocks(
        unresolved, variants, ["bucket", "outside"], "component", block_size
    )
    blocks = materialize(
        blocks.withColumn("id", monotonically_increasing_id()), "blocks"
    )
    other_blocks = blocks.withColumnsRenamed(
        {name: f"other_{name}" for name in ("id", "outside", "labels", "bases")}
    )
    outlier_blocks = blocks.filter("outside").select("bucket", "id")
    block_pairs = (
        fan_out_join(
            outlier_blocks,
            other_blocks.select("bucket", "other_id", "other_outside"),
            "bucket",
        )
        .filter(~col("other_outside") | (col("other_id") >= col("id")))
        .repartition(estimate_partition_count(blocks), "id", "other_id")
    )
    block_pairs = lookup_join(block_pairs, blocks.select("id", "labels", "bases"), "id")
    block_pairs = lookup_join(
        block_pairs,
        other_blocks.select("other_id", "other_labels", "other_bases"),
        "other_id",
    )
    find_edges = partial(_spanning_edges, percent_apart=percent_apart)
    return flat_map_records(
        block_pairs.select("labels", "bases", "other_labels", "other_bases"),
        find_edges,
        _EDGES_SCHEMA,
    )


def _spanning_edges(
    labels: np.ndarray,
    bases: np.ndarray,
    other_labels: np.ndarray,
    other_bases: np.ndarray,
    percent_apart: int,
) -> Iterator[tuple]:
    """Reduce the matching pairs of two blocks to at most one edge per label, preserving connectivity."""
    left_idx, right_idx = _close_pairs(bases, other_bases, percent_apart)
    unique_labels, node_ids = np.unique(
        np.concatenate([labels, other_labels]), return_inverse=True
    )
    roots = local_components(
        node_ids[left_idx], node_ids[len(labels) + right_idx], len(unique_labels)
    )
    is_non_root = roots != np.arange(len(unique_labels))
    return zip(unique_labels[is_non_root], unique_labels[roots[is_non_root]])


def _close_pairs(
    left: np.ndarray, right: np.ndarray, percent_apart: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs within the distance threshold using a one-hot matrix product, skipping invariant positions."""
    length = len(left[0])
    encoded = np.frombuffer("".join([*left, *right]).encode(), np.uint8).reshape(
        -1, length
    )
    variable_sites = encoded[
        :, ((encoded != encoded[0]) | (encoded == ord("N"))).any(axis=0)
    ]
    one_hot = np.concatenate(
        [variable_sites == code for code in b"ACGT"], axis=1
    ).astype(np.float32)
    n_matches = one_hot[: len(left)] @ one_hot[len(left) :].T
    return np.nonzero(
        variable_sites.shape[1] - n_matches <= length * percent_apart // 100
    )
