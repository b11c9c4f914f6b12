"""Distinguish PCR chimeras, which are spliced from two templates, from variants of trusted ASVs (their *parents*).

Sequences are compared position by position and split into short windows at fixed offsets. A segment with at most ``d``
mismatches to a parent matches it exactly in at least one of any ``d + 1`` windows. Each query (an untrusted sequence)
therefore probes just enough of its rarest windows to cover every relevant segment, and is joined only to parents that
share one. This misses no parent and avoids conserved windows. Each task compares blocks of bounded size and returns,
per query, a bitmask of the cut positions supported by any parent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from commensa.functions.dna import plain_bases, sequence_key
from commensa.operators.hits import flag_hits, select_best_hits
from commensa.scaling.joins import (
    fan_out_join,
    with_match_flag,
    lookup_join,
    semi_join,
    anti_join,
    with_group_aggregates,
)
from commensa.scaling.tasks import (
    flat_map_records,
    hash_bucket,
    run_concurrently,
    estimate_partition_count,
)
from commensa.schemas import BINARY, BOOLEAN, INT, LONG, make_schema
from commensa.scratch import materialize

BLOCK_SIZE = 512

# Bit ``b`` stands for cut ``64 * word + b``. It is set in ``heads`` if a parent matches the prefix before the cut,
# and in ``tails`` if a parent matches the suffix.
_SUPPORT_SCHEMA = make_schema(
    key=BINARY, is_variant=BOOLEAN, word=INT, heads=LONG, tails=LONG
)
_CELLS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class ChimeraRules:
    """Minimum percent identity for a variant, and for each chimera part of at least ``min_part`` bases."""

    variant_percent: int = 95
    part_percent: int = 97
    min_part: int = 28

    def __post_init__(self):
        if not (
            0 < self.variant_percent <= 100
            and 0 < self.part_percent <= 100
            and self.min_part > 0
        ):
            raise ValueError(
                "the percentages must lie between 1 and 100, and min_part must be positive"
            )

    @cached_property
    def window(self) -> int:
        """The largest window size for which every segment contains more windows than allowed mismatches."""

        def is_valid_size(size: int) -> bool:
            # Both sides of each comparison grow with period ``100 * size``, so longer segments need no checking.
            part_lengths, full_lengths = (
                np.arange(start, start + 200 * size) for start in (self.min_part, size)
            )
            parts_covered = (part_lengths - size + 1) // size > _max_mismatches(
                part_lengths, self.part_percent
            )
            return (
                parts_covered.all()
                and (
                    full_lengths // size
                    > _max_mismatches(full_lengths, self.variant_percent)
                ).all()
            )

        return max(filter(is_valid_size, range(1, self.min_part + 1)))

    def telling_windows(self, length: int, parent_counts: np.ndarray) -> np.ndarray:
        """Select the windows to probe, given each one's parent count. A count of zero is a guaranteed mismatch."""
        part_lengths = np.arange(self.min_part, length - self.min_part + 1)
        mismatch_limits, shortest = np.unique(
            _max_mismatches(part_lengths, self.part_percent), return_index=True
        )
        segments = [
            (start, n, d)
            for n, d in zip(part_lengths[shortest], mismatch_limits)
            for start in (0, length - n)
        ]
        costs = parent_counts.astype(float)
        for start, n_bases, n_allowed in (
            *segments,
            (0, length, _max_mismatches(length, self.variant_percent)),
        ):
            segment_costs = costs[
                math.ceil(start / self.window) : max(
                    1, (start + n_bases) // self.window
                )
            ]
            for _ in range(n_allowed + 1 - np.isinf(segment_costs).sum()):
                segment_costs[segment_costs.argmin()] = np.inf
        return np.flatnonzero(np.isinf(costs) & (parent_counts > 0))

    def support(
        self, keys: np.ndarray, queries: np.ndarray, parents: np.ndarray
    ) -> Iterator[tuple]:
        """Compare a block of queries with a block of parents and yield ``_SUPPORT_SCHEMA`` rows."""
        width = max(map(len, queries))
        for parent_batch in batched(parents, max(1, _CELLS_PER_STEP // width)):
            padded = "".join(
                parent[:width].ljust(width, "N") for parent in parent_batch
            ).replace("N", "-")
            parent_bases = (
                np.frombuffer(padded.encode(), np.uint8).reshape(-1, width).T.copy()
            )
            for key, query in zip(keys, queries):
                mismatches = (
                    parent_bases[: len(query)]
                    != np.frombuffer(query.encode(), np.uint8)[:, None]
                )
                yield from (
                    (key, *row)
                    for row in self._supported_cuts(
                        np.cumsum(mismatches, axis=0, dtype=np.int32)
                    )
                )

    def _supported_cuts(self, n_mismatches: np.ndarray) -> Iterator[tuple]:
        """Yield one query's support rows. ``n_mismatches[i, parent]`` is cumulative through position ``i``."""
        length = len(n_mismatches)
        if n_mismatches[-1].min() <= _max_mismatches(length, self.variant_percent):
            yield True, 0, 0, 0
            return
        cuts = np.arange(1, length + 1)
        bits = np.zeros((2, length // 64 * 64 + 64), bool)
        min_mismatches = n_mismatches.min(axis=1), (
            n_mismatches[-1] - n_mismatches
        ).min(axis=1)
        for side, n_bases in enumerate((cuts, length - cuts)):
            bits[side, cuts] = (n_bases >= self.min_part) & (
                min_mismatches[side] <= _max_mismatches(n_bases, self.part_percent)
            )
        words = np.packbits(bits, axis=1, bitorder="little").view("<i8").T.tolist()
        yield from (
            (False, word, heads, tails)
            for word, (heads, tails) in enumerate(words)
            if heads or tails
        )


def screen_chimeras(
    sequences: DataFrame,
    hits: DataFrame,
    rules: ChimeraRules = ChimeraRules(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Classify each distinct ``seq_id`` and return ``(asv, status, cut)``.

    An ASV is ``trusted`` if its best hit passes the checks. Otherwise it is a ``variant`` if it matches one parent,
    or else a ``chimera`` if its two parts each match a parent. The rest, including empty sequences, are
    ``unexplained``. ``cut`` is the minimum length of a chimera's first part. Matching is case-insensitive; characters
    other than A, C, G and T, and positions past the end of a parent, count as mismatches.
    """
    passing_hits = flag_hits(
        select_best_hits(hits, "pident", "query_length", "align_length")
    ).filter("passed")
    records = sequences.select(
        col("seq_id").alias("asv"), plain_bases("sequence").alias("bases")
    ).distinct()
    records = records.withColumn("key", sequence_key("bases"))
    records = materialize(
        with_match_flag(records, passing_hits, "asv", "trusted"), "asvs"
    )
    unique_seqs = records.filter(col("bases") != "").drop("asv").distinct()
    support = _compute_parent_support(
        unique_seqs.filter("NOT trusted"),
        unique_seqs.filter("trusted"),
        rules,
        block_size,
    )

    cut_mask = bit_or("heads").bitwiseAND(bit_or("tails"))
    first_cut = when(
        cut_mask != 0, 64 * col("word") + instr(reverse(F.bin(cut_mask)), "1") - 1
    )
    by_word = support.groupBy("key", "word").agg(
        F.max("is_variant").alias("is_variant"), first_cut.alias("cut")
    )
    by_sequence = by_word.groupBy("key").agg(
        F.max("is_variant").alias("is_variant"), F.min("cut").alias("cut")
    )
    status = (
        when(col("trusted"), "trusted")
        .when(col("is_variant"), "variant")
        .when(col("cut").isNotNull(), "chimera")
        .otherwise("unexplained")
    )
    cut = when(status == "chimera", col("cut"))
    return lookup_join(records, by_sequence, "key").select(
        "asv", status.alias("status"), cut.alias("cut")
    )


def _max_mismatches(
    n_bases: np.ndarray | int, percent_identity: int
) -> np.ndarray | int:
    return n_bases * (100 - percent_identity) // 100


def _bucket(window_index: Column, size: Column | int) -> Column:
    return xxhash64(
        window_index,
        substring(col("bases").cast("binary"), window_index * size + 1, size),
    )


def _window_hashes(window_size: int) -> Column:
    """Hash the index and bases of each complete window. A sequence shorter than ``window_size`` is a single window."""
    last_index = greatest(
        floor(F.length("bases") / window_size).cast("int") - 1, lit(0)
    )
    return transform(
        sequence(lit(0), last_index), lambda index: _bucket(index, window_size)
    )


def _compute_parent_support(
    queries: DataFrame, parents: DataFrame, rules: ChimeraRules, block_size: int
) -> DataFrame:
    """Compare queries with the parents in their buckets, in two passes.

    Most queries in a large bucket are variants that the first block of parents identifies, so they skip the rest.
    """
    short_lengths = (
        queries.select(F.length("bases").alias("n"))
        .filter(col("n") < rules.window)
        .distinct()
        .collect()
    )
    parent_buckets = concat(
        _window_hashes(rules.window),
        array(*(_bucket(lit(0), row["n"]) for row in short_lengths)),
    )
    parent_index = parents.select(
        "key", "bases", explode(parent_buckets).alias("bucket")
    )
    probes = materialize(
        _select_probe_windows(
            queries, parent_index.groupBy("bucket").agg(count("*").alias("size")), rules
        ),
        "asking",
    )
    parent_index = lookup_join(
        parent_index, probes.select("bucket", "size").distinct(), "bucket", "inner"
    )

    def build_query_blocks(df: DataFrame) -> DataFrame:
        return _split_into_blocks(
            with_group_aggregates(df.drop("size"), "bucket", size=count("*")),
            block_size,
        )

    block_jobs = (
        lambda: build_query_blocks(probes),
        lambda: _split_into_blocks(parent_index, block_size),
    )
    query_blocks, parent_blocks = run_concurrently(queries.sparkSession, *block_jobs)
    support = materialize(
        _compare_with_parents(
            query_blocks, parent_blocks.filter(col("block") == 0), rules
        ),
        "support",
    )
    if (remaining_blocks := parent_blocks.filter(col("block") > 0)).isEmpty():
        return support
    unresolved = anti_join(
        semi_join(probes, remaining_blocks, "bucket"),
        support.filter("is_variant"),
        "key",
    )
    return support.union(
        _compare_with_parents(build_query_blocks(unresolved), remaining_blocks, rules)
    )


def _select_probe_windows(
    queries: DataFrame, bucket_sizes: DataFrame, rules: ChimeraRules
) -> DataFrame:
    """Return ``(key, bases, bucket, size)`` for each query window selected by ``rules.telling_windows``."""

    @arrow_udf("array<long>")
    def select_windows(lengths: pa.Array, sizes: pa.Array) -> pa.Array:
        indices = map(
            rules.telling_windows,
            lengths.to_pylist(),
            sizes.to_numpy(zero_copy_only=False),
        )
        return pa.array(list(indices), pa.list_(pa.int64()))

    windows = queries.select(
        "key", posexplode(_window_hashes(rules.window)).alias("n", "bucket")
    )
    sorted_windows = sort_array(collect_list(struct("n", "bucket", "size"))).alias(
        "windows"
    )
    return (
        lookup_join(windows, bucket_sizes, "bucket")
        .fillna({"size": 0})
        .groupBy("key")
        .agg(sorted_windows)
        .join(queries, "key")
        .withColumn("chosen", select_windows(F.length("bases"), "windows.size"))
        .select(
            "key",
            "bases",
            inline(transform("chosen", lambda index: col("windows")[index])),
        )
        .drop("n")
    )


def _split_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition the ``size`` members of each bucket into blocks, materialized as ``(bucket, block, id, key, bases)``."""
    assigned = members.withColumn(
        "block", hash_bucket(ceil(col("size") / block_size), "bucket", "key")
    )
    blocks = assigned.groupBy("bucket", "block").agg(
        collect_list(struct("key", "bases")).alias("members")
    )
    block_id = monotonically_increasing_id().alias("id")
    return materialize(
        blocks.select("bucket", "block", block_id, "members.key", "members.bases"),
        "blocks",
    )


def _compare_with_parents(
    queries: DataFrame, parents: DataFrame, rules: ChimeraRules
) -> DataFrame:
    parents = parents.select(
        "bucket", col("id").alias("parent_id"), col("bases").alias("parents")
    )
    block_pairs = fan_out_join(
        queries.select("bucket", "id"), parents.drop("parents"), "bucket"
    )
    block_pairs = lookup_join(
        lookup_join(block_pairs, queries.drop("bucket"), "id"),
        parents.drop("bucket"),
        "parent_id",
    )
    repartitioned = block_pairs.repartition(
        estimate_partition_count(block_pairs), "id", "parent_id"
    )
    return flat_map_records(
        repartitioned.select("key", "bases", "parents"), rules.support, _SUPPORT_SCHEMA
    )
