"""Test cover tree invariants, and product quantization codes against brute-force Lloyd's algorithm."""

import hashlib
from itertools import combinations
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from commensa.llm.cover_tree import CoverTree
from commensa.llm.quantization import train_quantizer
from tests.llm.support import brute_force_lloyd
from tests.support.compare import assert_same_rows, create_df, to_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
GRID_POINTS = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=80
).map(np.array)


@settings(deadline=None)
@given(GRID_POINTS)
def test_cover_tree_satisfies_covering_and_separation_invariants(points):
    tree = CoverTree.build(points, leaf_points=1)
    pivots = tree.points[tree.starts]
    first_children = np.cumsum(tree.n_children) - tree.n_children + 1

    assert sorted(tree.order) == list(range(len(points))) and np.array_equal(
        points[tree.order], tree.points
    )
    for node, (start, size, squared_radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.squared_radii)
    ):
        assert (
            np.square(tree.points[start : start + size] - pivots[node])
            .sum(axis=1)
            .max()
            == squared_radius
        )
        children = first_children[node] + np.arange(tree.n_children[node])
        assert tree.sizes[children].sum() == (size if squared_radius else 0)
        assert all(4 * tree.squared_radii[children] <= squared_radius) and all(
            tree.starts[children[:1]] == start
        )
        assert all(
            4 * np.square(a - b).sum() > squared_radius
            for a, b in combinations(pivots[children], 2)
        )


@settings(deadline=None, max_examples=300)
@given(GRID_POINTS, GRID_POINTS, st.integers(1, 8), st.sampled_from([1, 10**7]))
def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_index(
    points, centroids, leaf_size, scale
):
    points, centroids = scale * points, scale * centroids
    tree = CoverTree.from_bytes(CoverTree.build(points, leaf_size).to_bytes())
    expected = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)

    counts, sums = tree.totals(centroids)

    assert np.array_equal(tree.nearest(centroids), expected)
    assert np.array_equal(counts, np.bincount(expected, minlength=len(centroids)))
    assert np.array_equal(
        sums,
        [
            points[expected == cluster_id].sum(axis=0)
            for cluster_id in range(len(centroids))
        ],
    )


def test_clusters_and_duplicate_points_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (64, 4))
    points = centroids[rng.integers(64, size=15_000)] + rng.integers(
        -15, 15, (15_000, 4)
    )
    points[::3] = points[0]

    assignment = CoverTree.build(points).assign(centroids)

    assert len(assignment.nodes) < 200 and assignment.n_distances < len(points)


@pytest.mark.parametrize(("n_vectors", "n_partitions"), [(5, 2), (900, 1), (900, 13)])
def test_codes_match_brute_force_lloyd_regardless_of_partitioning(
    spark, n_vectors, n_partitions
):
    vectors = np.random.default_rng(1).integers(-9, 9, (n_vectors, 12)) / 512
    vectors[::3] = vectors[0]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, reversed(list(enumerate(vectors.tolist())))
    ).repartition(n_partitions)

    quantizer = train_quantizer(vectors_df, n_parts=4, n_entries=20, n_iterations=3)

    codebooks, codes, errors = brute_force_lloyd(vectors, 4, 20, 3)
    assert np.array_equal(quantizer.codebooks, codebooks)
    assert_same_rows(
        quantizer.encode(vectors_df).select("vec_id", "code", "error"),
        zip(range(n_vectors), codes, errors),
    )


def test_drops_invalid_vectors_and_round_trips_valid_vectors(spark):
    valid_rows = [
        (None, [0.5, -0.25]),
        (7, [0.1, 0.2]),
        (7, [0.1, 0.2]),
        (7, [-3.0, 9000.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1e30, 0.0],
        [1.0],
        [1.0] * 4,
    ]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["Code", "error", "length", "count", "a.b"], lit("mine"))
    )

    quantizer = train_quantizer(vectors_df, n_parts=2, n_iterations=1)
    encoded_df = quantizer.encode(vectors_df)

    assert_same_rows(
        encoded_df.select("vec_id", "error", "`a.b`"),
        [(vec_id, 0, "mine") for vec_id, _ in valid_rows],
    )
    assert quantizer.codebooks[:, -1].tolist() == [[128], [-64]]
    decoded_df = encoded_df.select(
        "embedding",
        quantizer.decode("code"),
        quantizer.decode(lit(None).cast("binary")),
    )
    assert all(
        decoded == pytest.approx(original, abs=1 / 500) and decoded_null is None
        for original, decoded, decoded_null in to_tuples(decoded_df)
    )


def test_empty_input_produces_empty_codebooks(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    quantizer = train_quantizer(empty_df)
    assert (
        quantizer.encode(empty_df).isEmpty()
        and quantizer.digest() == hashlib.sha256().hexdigest()
    )
