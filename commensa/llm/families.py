"""Candidate generation within a *family*, the set of followers of one leader.

Followers that match the leader are already connected through it, so only unmatched followers need to probe for
matches. In a small family they probe every member. In a large one that approaches an all-pairs comparison, and LSH
bands cannot separate members this similar.

A large family is therefore split by its *differences*: the shingles in the symmetric difference of a follower and the
leader. An unmatched follower can be similar to another follower only if their differences overlap, and their sizes
determine the minimum overlap. That minimum bounds the position of the rarest shared difference in both
frequency-sorted lists, so comparing followers only within candidate groups (*circles*) keyed by their rare differences
loses no links. This is prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008), applied to differences instead
of whole sets. A follower with too many unique differences, such as one of many templated pages, is in no group at all.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from commensa.llm import batches
from commensa.llm.minhash import MinHash
from commensa.scaling.joins import (
    lookup_join,
    semi_join,
    anti_join,
    with_group_aggregates,
)
from commensa.scratch import materialize

GROUP_KEYS = ["leader", "circle"]

# A family is large if its unmatched followers exceed this many blocks. Each block requires a copy of the whole family.
_LARGE_BLOCKS = 2
_MATCHED_LABEL = 2**63 - 1
_BELOW_ALL_LABELS = -1


class Differences(NamedTuple):
    """The symmetric difference of a follower's and its leader's shingles, and the minimum overlap needed for a match.

    ``to_ask`` applies to any candidate, and is None if the follower matches the leader. ``to_be_asked`` applies to
    candidates that do not match the leader and are no closer to it than the follower is.
    """

    shingles: np.ndarray
    to_ask: int | None
    to_be_asked: int


def compute_differences(
    leader: np.ndarray, follower: np.ndarray, threshold: Fraction
) -> Differences:
    """Compute the symmetric difference and minimum overlaps for two sets of shingle hashes.

    A follower's distance is the number of shingles it lacks, plus ``threshold`` for each one it adds. Two followers
    are similar if and only if their summed distances, minus ``1 + threshold`` per shared difference, are within the slack.
    """
    shingles = np.setxor1d(leader, follower, assume_unique=True).view(np.int64)
    n_added = (len(shingles) + len(follower) - len(leader)) // 2
    distance = len(shingles) - n_added + threshold * n_added
    slack = (1 - threshold) * len(leader)
    if distance <= slack:
        return Differences(shingles, None, math.floor(distance / (1 + threshold)) + 1)
    return Differences(
        shingles,
        math.ceil(distance - slack),
        math.ceil((2 * distance - slack) / (1 + threshold)),
    )


def form_circles(
    followers: DataFrame, texts: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Build candidate groups from materialized ``followers`` and the ``(node, text)`` rows in ``texts``.

    Returns ``(leader, circle, node, seats, label, above, asks, asked)``. Within a group, each probe (``asks``) must be
    compared with every target (``asked``) whose label differs from its own and exceeds its ``above``. Members with the
    same label are known to be connected. A family is one group unless it is large and splitting it uses fewer slots.
    """
    is_unmatched = ~col("matched")
    label = when(is_unmatched, col("node")).otherwise(_MATCHED_LABEL)
    unsplit_df = _select_members(
        followers,
        circle=lit(0),
        label=label,
        above=label,
        asks=is_unmatched,
        asked=lit(True),
    )
    total_slots = F.sum("seats").alias("load")
    large_families = (
        followers.filter(is_unmatched)
        .groupBy("leader")
        .agg(total_slots)
        .filter(col("load") > _LARGE_BLOCKS * block)
    )
    if large_families.isEmpty():
        return unsplit_df

    labelled_df = lookup_join(
        semi_join(followers, large_families, "leader"),
        _find_anchor_leaders(followers),
        "node",
    ).withColumn(
        "label",
        when(is_unmatched, coalesce("anchor", "node")).otherwise(_MATCHED_LABEL),
    )
    split_df = _group_by_difference(_find_rare_differences(labelled_df, texts, minhash))
    costs = _count_tile_slots(
        semi_join(unsplit_df, large_families, "leader"), block, "whole"
    )
    costs = lookup_join(costs, _count_tile_slots(split_df, block, "split"), "leader")
    families_to_split = materialize(
        costs.filter(coalesce("split", lit(0)) < col("whole")), "split-families"
    )
    return anti_join(unsplit_df, families_to_split, "leader").unionByName(
        semi_join(split_df, families_to_split, "leader")
    )


def sum_slots_for_role(role_col: str) -> Column:
    """Sum the slots (``seats``) of members where ``role_col`` is true, returning null if there are none."""
    return F.sum(when(col(role_col), col("seats")))


def _select_members(
    df: DataFrame,
    circle: Column,
    label: Column,
    above: Column,
    asks: Column,
    asked: Column,
) -> DataFrame:
    numeric_cols = {"circle": circle, "label": label, "above": above}
    numeric_cols = (
        value.cast("long").alias(name) for name, value in numeric_cols.items()
    )
    return df.select(
        "leader",
        "node",
        "seats",
        *numeric_cols,
        asks.alias("asks"),
        asked.alias("asked")
    )


def _find_anchor_leaders(followers: DataFrame) -> DataFrame:
    """For each ``node``, find its matching leader with the most matches, which connects it to nodes across families."""
    matches = followers.filter("matched").select("leader", "node")
    matches_with_counts = lookup_join(
        matches, matches.groupBy("leader").count(), "leader"
    )
    return matches_with_counts.groupBy("node").agg(
        F.max(struct("count", "leader"))["leader"].alias("anchor")
    )


def _find_rare_differences(
    followers: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return one row per follower and shared ``difference`` that passes the probe or target prefix filter."""
    arrow_type = pa.struct(
        {
            "shingles": pa.list_(pa.int64()),
            "to_ask": pa.int64(),
            "to_be_asked": pa.int64(),
        }
    )

    @arrow_udf("struct<shingles: array<long>, to_ask: long, to_be_asked: long>")
    def compare(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_shingles = lru_cache(2)(
            lambda text: minhash.shingle_hashes(pa.array([text]))[0]
        )
        for leader_texts, follower_texts in pairs:
            hashed_chunks = (
                minhash.shingle_hashes(follower_texts[chunk])
                for chunk in batches.chunks(follower_texts)
            )
            shingle_sets = (
                shingles
                for hashes, offsets in hashed_chunks
                for shingles in np.split(hashes, offsets[1:-1])
            )
            differences = [
                compute_differences(get_shingles(a.as_py()), b, minhash.exact_threshold)
                for a, b in zip(leader_texts, shingle_sets)
            ]
            yield pa.array(differences, arrow_type)
        batches.release_memory()

    member_cols = ["leader", "node", "seats", "label"]
    pairs = lookup_join(
        lookup_join(followers.select(member_cols), texts, "node"),
        texts.toDF("leader", "leader_text"),
        "leader",
    )
    differences_df = materialize(
        pairs.select(*member_cols, compare("leader_text", "text").alias("found")),
        "differences",
    )
    exploded_df = (
        differences_df.select(*member_cols, "found.*")
        .withColumn("difference", explode("shingles"))
        .drop("shingles")
    )
    shared_differences = (
        exploded_df.groupBy("leader", "difference").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("leader", "node").orderBy(
        desc("count"), "difference"
    )
    rank = col("place")
    rare_differences = (
        lookup_join(exploded_df, shared_differences, ["leader", "difference"], "inner")
        .withColumn("place", row_number().over(frequency_window))
        .withColumns(
            {
                "asks": (rank >= col("to_ask")).eqNullSafe(True),
                "asked": rank >= col("to_be_asked"),
            }
        )
        .filter("asks OR asked")
    )
    return materialize(rare_differences.drop("count", "to_ask"), "rare-differences")


def _group_by_difference(rare_differences: DataFrame) -> DataFrame:
    """Build two candidate groups per difference so that members with its most common label are never paired.

    In one group those members probe the rest; in the other, the rest probe all members.
    """
    main_labels = (
        rare_differences.groupBy("leader", "difference", "label")
        .agg(count("*").alias("n"), F.max("asked").alias("asked"))
        .groupBy("leader", "difference")
        .agg(
            when(
                (count("*") > 1) & F.max("asked"), F.max(struct("n", "label"))["label"]
            ).alias("main")
        )
        .dropna(subset="main")
    )
    candidates = lookup_join(
        rare_differences, main_labels, ["leader", "difference"], "inner"
    )
    candidates = candidates.withColumn("main_asks", explode(lit([False, True])))
    is_main = col("label") == col("main")
    main_is_probe = col("main_asks")
    is_probe = col("asks")
    is_target = col("asked")
    roles = {
        "asks": is_probe & (is_main == main_is_probe),
        "asked": is_target & ~(is_main & main_is_probe),
    }
    candidates = candidates.withColumns(
        {"circle": xxhash64("difference", main_is_probe), **roles}
    ).filter(is_probe | is_target)
    return materialize(_apply_positional_filter(candidates), "circles")


def _apply_positional_filter(candidates: DataFrame) -> DataFrame:
    """Prune candidates that cannot reach the minimum overlap.

    A pair only needs to be compared at its rarest shared difference, whose rank (``place``) bounds the overlap.
    """
    is_probe, is_target, rank, min_overlap = map(
        col, ("asks", "asked", "place", "to_be_asked")
    )
    bounds_df = with_group_aggregates(
        candidates,
        GROUP_KEYS,
        most=F.max(when(is_probe, rank)),
        least=F.min(when(is_target, min_overlap)),
    )
    members = _select_members(
        bounds_df.filter(col("most") >= col("least")),
        circle=col("circle"),
        label=col("label"),
        above=lit(_BELOW_ALL_LABELS),
        asks=is_probe & (rank >= col("least")),
        asked=is_target & (min_overlap <= col("most")),
    )
    return members.filter(is_probe | is_target)


def _count_tile_slots(members: DataFrame, block: int, output_col: str) -> DataFrame:
    """Count the slots per leader across all tiles, where each probe block is paired with each target block."""
    probe_slots = sum_slots_for_role("asks")
    target_slots = sum_slots_for_role("asked")
    group_slots = (
        probe_slots * ceil(target_slots / block)
        + target_slots * ceil(probe_slots / block)
    ).alias(output_col)
    return (
        members.groupBy(GROUP_KEYS)
        .agg(group_slots)
        .groupBy("leader")
        .agg(F.sum(output_col).alias(output_col))
    )
