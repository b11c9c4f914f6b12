"""Test that splitting a large near-duplicate cluster prunes most pairs without losing edges. All texts are synthetic."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from commensa.llm import near_duplicates
from commensa.llm.families import compute_differences, form_circles
from commensa.llm.minhash import MinHash
from commensa.llm.near_duplicates import near_duplicate_groups
from commensa.scratch import materialize
from tests.llm.support import (
    brute_force_components,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows, create_df, to_tuples

MINHASH = MinHash(3, 0.85)
ARTICLE = generate_text(0, 120)
EDITED_ARTICLE = apply_random_edits("rewrite", ARTICLE, 6)


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (30, 50, 80, 85)]
)
def test_differences_of_similar_followers_meet_overlap_bound(threshold):
    leader, universe = np.arange(5), range(8)
    sets = [
        frozenset(subset)
        for size in universe
        for subset in combinations(universe, size + 1)
    ]
    diffs = {
        shingles: compute_differences(leader, np.array(list(shingles)), threshold)
        for shingles in sets
    }

    def is_similar(a, b):
        return len(a & b) >= threshold * len(a | b)

    assert all(
        (diffs[shingles].to_ask is None) == is_similar(shingles, set(leader))
        for shingles in sets
    )
    for a, b in (
        (diffs[a], diffs[b]) for a, b in combinations(sets, 2) if is_similar(a, b)
    ):
        required_overlaps = [
            max(probe.to_ask, candidate.to_be_asked)
            for probe, candidate in ((a, b), (b, a))
            if probe.to_ask
        ]
        assert len({*a.shingles} & {*b.shingles}) >= min(required_overlaps, default=0)


def test_large_cluster_has_fewer_candidate_pairs_than_members(spark):
    unmatched_nodes = range(2, 402)
    matched_nodes = range(402, 802)
    texts = [
        (0, ARTICLE),
        (1, EDITED_ARTICLE),
        *((node, apply_random_edits(node, ARTICLE, 5)) for node in unmatched_nodes),
    ]
    texts += [
        (node, apply_random_edits(node, EDITED_ARTICLE, 1)) for node in matched_nodes
    ]
    followers = [(0, node, 1, True, False) for node, _ in texts[1:]] + [
        (1, node, 1, True, True) for node in matched_nodes
    ]
    followers = create_df(
        spark,
        "leader long, node long, seats long, plausible boolean, matched boolean",
        followers,
    )

    members = form_circles(
        materialize(followers),
        create_df(spark, "node long, text string", texts),
        MINHASH,
        block=8,
    )

    bucket_sizes = defaultdict(lambda: np.zeros(2, int))
    for leader, bucket, *role_flags in to_tuples(
        members.select("leader", "circle", "asks", "asked")
    ):
        bucket_sizes[leader, bucket] += role_flags
    assert sum(
        n_probes * n_candidates for n_probes, n_candidates in bucket_sizes.values()
    ) < len(texts)


def test_candidate_pairs_scale_linearly_for_templated_pages(spark, monkeypatch):
    template = generate_text("template", 210)
    pair_counts = []

    def form_circles_spy(*args):
        members = materialize(form_circles(*args))
        pairs_per_bucket = members.groupBy("leader", "circle").agg(
            (count_if("asks") * count_if("asked")).alias("n")
        )
        pair_counts.append(pairs_per_bucket.agg(F.sum("n")).first()[0])
        return members

    monkeypatch.setattr(near_duplicates, "form_circles", form_circles_spy)
    for n_pages in (1000, 4000):
        texts = [f"{template} {generate_text(seed, 90)}" for seed in range(n_pages)]
        groups = near_duplicate_groups(
            materialize(
                make_documents(spark, [*texts, apply_random_edits(0, texts[7], 2)])
            ),
            MINHASH,
        )
        assert to_tuples(
            groups.filter("NOT kept").select("doc_id", "component_id")
        ) == [(n_pages, 7)]

    assert pair_counts[1] <= 6 * pair_counts[0]


def test_finds_all_borderline_matches_in_large_cluster(spark):
    cluster = [apply_random_edits(seed, ARTICLE, seed % 8) for seed in range(240)]
    borderline = [
        apply_random_edits(seed, member, 1 + seed % 3)
        for seed, member in enumerate(cluster[3::4], 1000)
    ]
    rewrites = [
        apply_random_edits(seed, EDITED_ARTICLE, seed % 4) for seed in range(2000, 2030)
    ]
    truncated = [" ".join(ARTICLE.split()[:n_words]) for n_words in range(70, 120, 5)]
    extended = [
        f"{ARTICLE} {generate_text('appendix', n_words)}"
        for n_words in range(10, 70, 10)
    ]
    texts = [*borderline, *cluster, *rewrites, *truncated, *extended]

    actual = near_duplicate_groups(
        materialize(make_documents(spark, texts)), MINHASH, block=4
    )

    assert_same_rows(actual, brute_force_components(dict(enumerate(texts)), 3, 85))
