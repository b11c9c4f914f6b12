"""Test the profile queries that have no SQL reference against brute-force implementations."""

import re
from collections import Counter

import numpy as np
import pytest

from commensa.queries import communities, coverage
from tests.support.cohort import is_finite_above
from tests.support.compare import assert_same_rows, group_by_key, to_tuples
from tests.support.names import edit_distance


def build_genus_matrix(cohort):
    abundances = cohort.shares("genus")
    genera = sorted({genus for profile in abundances.values() for genus in profile})
    return sorted(abundances), np.array(
        [
            [abundances[sample_id].get(genus, 0) for genus in genera]
            for sample_id in sorted(abundances)
        ]
    )


def test_suggest_overrides(spark, cohort):
    def normalize_name(name):
        name = re.sub(
            r"[\[\]]", "", re.sub("[A-Z]", lambda match: match[0].lower(), name)
        )
        return re.sub("[ _\t\N{NO-BREAK SPACE}]+", " ", name).strip(" ")

    catalog_names = {name: normalize_name(name) for name in cohort.modelled_species}
    row_counts = Counter(
        row.species
        for row in cohort.rows("taxon_profiles")
        if is_finite_above(row.abundance)
    )
    expected = []
    for name in set(row_counts) - set(catalog_names) - {None}:
        normalized = normalize_name(name)
        species_by_distance = group_by_key(
            (edit_distance(normalized, candidate, 2), species)
            for species, candidate in catalog_names.items()
        )
        if (distance := min(species_by_distance)) <= 2:
            expected.append(
                (
                    name,
                    min(species_by_distance[distance]),
                    distance,
                    len(species_by_distance[distance]),
                    row_counts[name],
                )
            )
    assert_same_rows(coverage.suggest_overrides(spark, cohort.path), expected)


def test_greedy_models_to_add(spark, cohort):
    profiles = cohort.shares("species").values()
    covered_species = set(cohort.modelled_species)
    expected = []
    for step in range(1, 11):
        gains, objective = Counter(), 0
        for profile in profiles:
            current_coverage = sum(
                abundance
                for species, abundance in profile.items()
                if species in covered_species
            )
            objective += min(current_coverage, 0.9)
            for species in profile.keys() - covered_species:
                gains[species] += min(current_coverage + profile[species], 0.9) - min(
                    current_coverage, 0.9
                )
        if (max_gain := max(gains.values(), default=0)) <= 1e-6:
            break
        best_species = min(
            species for species, gain in gains.items() if gain >= max_gain - 1e-9
        )
        covered_species.add(best_species)
        n_samples = sum(best_species in profile for profile in profiles)
        expected.append(
            (
                step,
                best_species,
                gains[best_species],
                objective + gains[best_species],
                n_samples,
            )
        )
    assert_same_rows(coverage.greedy_models_to_add(spark, cohort.path), expected)


def test_nearest_samples(spark, cohort):
    sample_ids, abundances = build_genus_matrix(cohort)
    rows_by_sample = group_by_key(
        (row[0], row[1:])
        for row in sorted(to_tuples(communities.nearest_samples(spark, cohort.path)))
    )
    sample_index = {sample_id: i for i, sample_id in enumerate(sample_ids)}
    total_overlap = 0
    optimal_overlap = 0
    assert list(rows_by_sample) == sample_ids
    for sample_id, rows in rows_by_sample.items():
        ranks, neighbours, overlaps = zip(*rows)
        exact_overlaps = np.minimum(
            abundances, abundances[sample_index[sample_id]]
        ).sum(axis=1)
        assert ranks == (1, 2, 3, 4, 5) and len(set(neighbours) - {sample_id}) == 5
        assert list(overlaps) == sorted(overlaps, reverse=True)
        assert overlaps == pytest.approx(
            [exact_overlaps[sample_index[neighbour]] for neighbour in neighbours],
            abs=1e-9,
        )
        total_overlap = total_overlap + sum(overlaps)
        optimal_overlap = (
            optimal_overlap
            + np.sort(np.delete(exact_overlaps, sample_index[sample_id]))[-5:].sum()
        )
    assert total_overlap >= 0.98 * optimal_overlap


def test_community_types(spark, cohort):
    sample_ids, abundances = build_genus_matrix(cohort)
    rows = sorted(to_tuples(communities.community_types(spark, cohort.path)))
    assert [row[:2] for row in rows] == [
        (sample_id, np.count_nonzero(vector))
        for sample_id, vector in zip(sample_ids, abundances)
    ]
    if not rows:
        return
    vectors = np.sqrt(abundances)
    cluster_ids = np.array([row[2] for row in rows])
    actual_distances = np.array([row[3] for row in rows])

    def compute_distances(centroids):
        return np.array(
            [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
        )

    def compute_centroids(assignments):
        return [
            vectors[assignments == cluster_id].mean(axis=0)
            for cluster_id in np.unique(assignments)
        ]

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(vectors, 4, replace=False)
        for _ in range(40):
            centroids = compute_centroids(compute_distances(centroids).argmin(axis=0))
        return (compute_distances(centroids).min(axis=0) ** 2).sum()

    assert set(cluster_ids) == {0, 1, 2, 3}
    assert actual_distances == pytest.approx(
        compute_distances(compute_centroids(cluster_ids))[
            cluster_ids, np.arange(len(rows))
        ],
        abs=1e-6,
    )
    assert (
        np.mean(
            compute_distances(compute_centroids(cluster_ids)).argmin(axis=0)
            == cluster_ids
        )
        >= 0.98
    )
    assert (actual_distances**2).sum() <= 1.1 * min(map(compute_kmeans_cost, range(10)))


def test_profile_ordination(spark, cohort):
    sample_ids, abundances = build_genus_matrix(cohort)
    rows = sorted(to_tuples(communities.profile_ordination(spark, cohort.path)))
    assert [row[0] for row in rows] == sample_ids
    if not rows:
        return
    centred = np.sqrt(abundances) - np.sqrt(abundances).mean(axis=0)
    scores = np.array([row[2:] for row in rows])
    assert [row[1] for row in rows] == pytest.approx(np.linalg.norm(centred, axis=1))
    assert scores.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert scores.var(axis=0) == pytest.approx(
        np.linalg.svd(centred, compute_uv=False)[:3] ** 2 / len(rows), rel=1e-3
    )
    assert np.corrcoef(scores.T) == pytest.approx(np.eye(3), abs=1e-6)
