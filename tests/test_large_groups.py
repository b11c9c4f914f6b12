"""Tests for the code paths that handle oversized groups, triggered by lowering the size thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from commensa.operators import variants
from commensa.operators.counts import estimate_richness
from commensa.operators.neighbours import nearest_neighbours
from commensa.operators.rarefaction import rarefy
from commensa.operators.reassignment import reassign_reads
from commensa.operators.variants import cluster_variants
from commensa.schemas import COUNTS_SCHEMA
from tests.support import dna
from tests.support.compare import assert_same_rows, create_df, group_by_key, to_tuples

SEQUENCES_SCHEMA = "seq_id string, sequence string"


def test_cluster_variants_preserves_edges_across_blocks_of_oversized_bucket(spark):
    rng = random.Random(11)
    ancestor = dna.random_bases(rng, 100)
    sequences = [dna.with_substitutions(rng, ancestor, 1) for _ in range(40)]
    for chain_length in [20, *[2] * 30]:
        # Each step substitutes three bases but never every fourth one, so edges appear only in the shared bucket.
        bases = [
            base if position % 4 == 0 else rng.choice("ACGT")
            for position, base in enumerate(ancestor)
        ]
        for _ in range(chain_length):
            for offset in (1, 2, 3):
                position = 4 * rng.randrange(25) + offset
                bases[position] = dna.with_substitutions(rng, bases[position], 1)
            sequences.append("".join(bases))
    sequences_by_id = {
        f"v{i}": sequence
        for i, sequence in enumerate(rng.sample(sequences, len(sequences)))
    }

    clusters_df = cluster_variants(
        create_df(spark, SEQUENCES_SCHEMA, sequences_by_id.items()), block_size=8
    )

    assert dict(
        to_tuples(clusters_df.select("asv", "cluster_id"))
    ) == dna.hamming_clusters(sequences_by_id)


def test_oversized_bucket_with_many_clusters_is_split_before_block_comparison(
    spark, monkeypatch
):
    rng, sequences, original_split, n_outside = (
        random.Random(13),
        [],
        variants.split_crowded,
        [],
    )
    for _ in range(400):
        # All sequences share every fourth base. Each pair differs once at each of the other three offsets (mod 4).
        bases = "".join("A" + dna.random_bases(rng, 3) for _ in range(25))
        sequences += [
            bases,
            bases[:41] + dna.with_substitutions(rng, bases[41:44], 3) + bases[44:],
        ]
    sequences_by_id = {f"v{i}": sequence for i, sequence in enumerate(sequences)}

    def split_spy(*args):
        members_df = original_split(*args)
        n_outside.extend(n for (n,) in to_tuples(members_df.select("n_outside")))
        return members_df

    monkeypatch.setattr(variants, "split_crowded", split_spy)
    clusters_df = cluster_variants(
        create_df(spark, SEQUENCES_SCHEMA, sequences_by_id.items()), block_size=16
    )

    assert dict(
        to_tuples(clusters_df.select("asv", "cluster_id"))
    ) == dna.hamming_clusters(sequences_by_id)
    assert 0 < max(n_outside) < 16


def test_join_based_reassignment_matches_single_task_reassignment(spark):
    counts_df = create_df(
        spark,
        COUNTS_SCHEMA,
        [("big", "x", 30), ("big", "y", 10), ("big", "xy", 40), ("small", "xy", 8)],
    )
    tied_hits = [(asv, genome_id, 9.0) for asv in ("x", "y", "xy") for genome_id in asv]
    hits_df = create_df(
        spark, "asv string, accession string, bitscore double", tied_hits
    )
    taxonomy_df = create_df(
        spark, "id string, species string", [("x", "X"), ("y", "Y")]
    )
    expected = [("big", "X", 57.5, 57.5 / 80, 30), ("big", "Y", 22.5, 22.5 / 80, 10)]
    expected += [("small", species, 4.0, 0.5, 0) for species in "XY"]

    for claims_per_task in (3, 100):
        assert_same_rows(
            reassign_reads(counts_df, hits_df, taxonomy_df, 2, claims_per_task),
            expected,
        )


def test_sharded_rarefaction_is_exact_unbiased_and_ignores_row_order(spark):
    rows = [(f"S{s}", f"a{a}", 1 + a) for s in range(150) for a in range(40)] + [
        ("shallow", "a0", 99)
    ]

    first, second = (
        sorted(
            to_tuples(rarefy(create_df(spark, COUNTS_SCHEMA, r), 100, asvs_per_shard=6))
        )
        for r in (rows, rows[::-1])
    )

    assert first == second
    assert Counter(
        map(sum, group_by_key((row[0], row[3]) for row in first).values())
    ) == {100: 150}
    for read_count, draws in group_by_key(row[2:] for row in first).items():
        mean = 150 * 100 * read_count / 820
        assert max(draws) <= read_count and abs(sum(draws) - mean) < 4.5 * mean**0.5


def test_richness_estimate_above_sketch_size_is_accurate_and_ignores_duplicates(spark):
    columns = (
        "string(id) AS asv",
        "1 AS count",
        "'b' AS batch_id",
        "timestamp(0) AS loaded_at",
    )
    counts_df = spark.range(100_000).selectExpr(*columns)
    duplicated_df = counts_df.union(counts_df).repartition(3)

    baseline, with_duplicates = (
        {row[-1] for row in to_tuples(estimate_richness(df))}
        for df in (counts_df.coalesce(1), duplicated_df)
    )

    assert baseline == with_duplicates and list(baseline) == [
        pytest.approx(100_000, rel=0.03)
    ]


@pytest.mark.parametrize("n_samples", [1, 4, 600])
def test_nearest_neighbours_covers_all_samples_when_a_third_are_duplicates(
    spark, n_samples
):
    shares = np.random.default_rng(12).dirichlet(np.full(12, 0.3), n_samples)
    shares[::3] = shares[0]
    rows = [(str(i), str(taxon), share) for (i, taxon), share in np.ndenumerate(shares)]
    shares_df = create_df(spark, "sample_id string, taxon string, share double", rows)

    neighbours = to_tuples(nearest_neighbours(shares_df, block_size=64))

    exact_similarities = np.minimum(shares[:, None], shares[None]).sum(axis=2)
    pairs = {
        (sample_id, neighbour_id)
        for sample_id, _, neighbour_id, _ in neighbours
        if sample_id != neighbour_id
    }
    assert len(pairs) == len(neighbours) == n_samples * min(5, n_samples - 1)
    assert (
        sum(row[3] for row in neighbours)
        >= 0.98 * np.sort(exact_similarities)[:, -6:-1].sum()
    )
