"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from commensa.llm.minhash import MinHash
from commensa.llm.near_duplicates import near_duplicate_groups
from commensa.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    apply_random_edits,
    generate_text,
    get_shingles,
)
from tests.support.compare import assert_same_rows, create_df


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(shingle_words=3, bits=bits)
    for n_edits in (5, 30, 200):
        pairs = [
            (
                generate_text(seed, 200),
                apply_random_edits(seed, generate_text(seed, 200), n_edits),
            )
            for seed in range(40)
        ]
        left, right = (
            np.array(minhash.sketch(pa.array(side)).field("signature").to_pylist())
            for side in zip(*pairs)
        )
        shingle_sets = [[get_shingles(text, 3) for text in pair] for pair in pairs]
        exact_jaccard = np.mean([len(a & b) / len(a | b) for a, b in shingle_sets])
        assert minhash.estimate(left, right).diagonal().mean() == pytest.approx(
            exact_jaccard, abs=0.03
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_spark_and_numpy_estimates_match(spark, bits):
    minhash = MinHash(bits=bits)
    text = generate_text(0, 100)
    left, right = (
        minhash.sketch(pa.array([text, apply_random_edits(0, text, 5)]))
        .field("signature")
        .to_pylist()
    )
    actual = create_df(spark, "a array<long>, b array<long>", [(left, right)]).select(
        minhash.estimate_pair("a", "b")
    )
    assert actual.first()[0] == pytest.approx(
        minhash.estimate(np.array([left]), np.array([right]))[0, 0]
    )


def test_groups_match_brute_force_components(spark):
    article = generate_text(0, 150)
    chain = [generate_text(1, 150)]
    for seed in range(12):
        chain.append(apply_random_edits(seed, chain[-1], 3))
    cluster = [apply_random_edits(seed, article, seed % 7) for seed in range(120)]
    member_variants = [
        apply_random_edits(seed, member, 1) for seed, member in enumerate(cluster[6::7])
    ]
    # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is just below it.
    borderline = [
        " ".join(generate_text(seed, 22).split()[:n])
        for seed, n in ((2, 22), (2, 19), (3, 21), (3, 18))
    ]
    extreme_length_texts = [
        "Two words",
        "two\tWORDS",
        "two words too",
        "É",
        "é",
        generate_text(4, 20_000),
        apply_random_edits(5, generate_text(4, 20_000), 50),
    ]
    texts = [
        *cluster,
        *chain[::-1],
        *member_variants,
        *borderline,
        *extreme_length_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]

    actual = near_duplicate_groups(
        make_documents(spark, texts).repartition(3), MinHash(3, 0.85), block=8
    )

    assert_same_rows(actual, brute_force_components(dict(enumerate(texts)), 3, 85))


def test_duplicate_ids_share_edges_and_null_ids_stay_isolated(spark):
    first = generate_text(0, 30)
    second = generate_text(1, 30)
    actual = near_duplicate_groups(
        make_documents(spark, [first, first, second, second, first], [1, 5, 5, 9, None])
    )
    assert_same_rows(
        actual,
        [
            (1, 26, 1, True),
            *[(5, 26, 1, False)] * 2,
            (9, 26, 1, False),
            (None, 26, None, True),
        ],
    )


def test_heavily_duplicated_rows_are_not_compared_pairwise(spark):
    text, n_repeats = generate_text(0, 100), 10_000
    docs = make_documents(
        spark, [text, apply_random_edits(0, text, 1)] * n_repeats, [1, 2] * n_repeats
    )
    actual = (
        near_duplicate_groups(materialize(docs))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert_same_rows(actual, [(1, 1, n_repeats), (2, 1, n_repeats)])


def test_rejects_invalid_settings():
    for settings in ({"threshold": 0}, {"bits": 3}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHash(**settings)
