"""Test subject, diet and model release queries against pure-Python reference implementations."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean, median_low

import pytest

from commensa.queries import communities, subjects
from tests.support.cohort import is_held_out
from tests.support.compare import assert_same_rows, group_by_key, to_tuples


def compute_production_totals(cohort):
    distinct_rows = {row._replace(tradeoff="any") for row in cohort.lines("exchanges")}
    valid_rows = (row for row in distinct_rows if None not in row and row.flux)
    amounts = group_by_key(
        ((row.sample_id, row.reaction), row.abundance * max(row.flux, 0.0))
        for row in valid_rows
    )
    return {key: sum(values) for key, values in amounts.items()}


def mann_whitney(cases, controls):
    n_pairs = len(cases) * len(controls)
    n = len(cases) + len(controls)
    u_stat = sum((a > b) + (a == b) / 2 for a in cases for b in controls)
    tie_term = sum(size**3 - size for size in Counter(cases + controls).values())
    variance = n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    return u_stat / n_pairs, (
        math.erfc(abs(u_stat - n_pairs / 2) / math.sqrt(2 * variance))
        if variance
        else 1.0
    )


def test_subject_time_course(spark, cohort):
    abundances = cohort.shares("species")
    expected = []
    metadata = (
        row
        for row in cohort.rows("sample_metadata")
        if row.time_point is not None and row.sample_id in abundances
    )
    for subject_id, samples in group_by_key(
        (row.subject_id, row) for row in metadata
    ).items():
        history = []
        for time, profiles in sorted(
            group_by_key(
                (row.time_point, abundances[row.sample_id]) for row in samples
            ).items()
        ):
            mean = {
                name: fmean(profile.get(name, 0) for profile in profiles)
                for name in set().union(*profiles)
            }
            comparison = [None] * 5
            if history:
                (_, baseline), (previous_time, previous) = history[0], history[-1]
                overlaps = (
                    sum(min(mean[name], other.get(name, 0.0)) for name in mean)
                    for other in (previous, baseline)
                )
                comparison = [
                    previous_time,
                    len(mean.keys() - previous),
                    len(previous.keys() - mean),
                    *overlaps,
                ]
            history.append((time, mean))
            expected.append(
                (subject_id, time, len(profiles), len(mean), len(history), *comparison)
            )
    assert_same_rows(subjects.subject_time_course(spark, cohort.path), expected)


def test_compare_phenotype_groups(spark, cohort):
    features = {
        ("production", reaction, sample_id): value
        for (sample_id, reaction), value in compute_production_totals(cohort).items()
    }
    rates = (
        row
        for row in cohort.lines("rates")
        if row.tradeoff == 0.6 and row.growth_rate is not None
    )
    for key, values in group_by_key(
        (("growth", row.taxon, row.sample_id), row.growth_rate) for row in rates
    ).items():
        features[key] = max(values) if max(values) > 1e-6 else 0.0
    metadata = {
        row.sample_id: row
        for row in cohort.rows("sample_metadata")
        if row.phenotype is not None
    }
    by_subject = group_by_key(
        (
            (
                kind,
                feature,
                metadata[sample_id].phenotype,
                metadata[sample_id].subject_id,
            ),
            value,
        )
        for (kind, feature, sample_id), value in features.items()
        if sample_id in metadata and feature is not None and math.isfinite(value)
    )
    groups = group_by_key(
        (key[:3], median_low(values)) for key, values in by_subject.items()
    )
    tests = [
        (*key, len(cases), len(controls), *mann_whitney(cases, controls))
        for key, cases in groups.items()
        if key[2] != "healthy" and (controls := groups.get((*key[:2], "healthy")))
    ]
    expected = []
    for family in group_by_key(((test[0], test[2]), test) for test in tests).values():
        family.sort(key=lambda test: test[-1])
        scaled_p_values = [
            test[-1] * len(family) / rank for rank, test in enumerate(family, 1)
        ]
        expected += [(*test, min(scaled_p_values[i:])) for i, test in enumerate(family)]
    assert_same_rows(subjects.compare_phenotype_groups(spark, cohort.path), expected)


def test_predict_phenotype(spark, cohort):
    sample_ids = {sample_id for sample_id, _ in compute_production_totals(cohort)}
    metadata = (
        row
        for row in cohort.rows("sample_metadata")
        if row.phenotype is not None and row.sample_id in sample_ids
    )

    rows = to_tuples(subjects.predict_phenotype(spark, cohort.path))

    expected = [
        (row.sample_id, is_held_out(str(row.subject_id)), row.phenotype == "flare")
        for row in metadata
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    if residuals := [risk - flare for _, held_out, flare, risk in rows if not held_out]:
        assert fmean(residuals) == pytest.approx(0, abs=0.01)


def test_diet_comparison(spark, cohort):
    diets, expected = {}, []
    for name, rows in sorted(cohort.diets.items()):
        fluxes_by_reaction = group_by_key(
            row for row in rows if row.flux is not None and math.isfinite(row.flux)
        )
        diets[name] = {
            reaction: max(fluxes) for reaction, fluxes in fluxes_by_reaction.items()
        }
    for sample_id, reaction, n_members, current, _ in to_tuples(
        cohort.sql(communities.APPLY_MEDIUM_SQL)
    ):
        limits = {name: diet.get(reaction, 0.0) for name, diet in diets.items()}
        if any(limit != current for limit in limits.values()):
            min_diet = min(limits, key=limits.get)
            max_diet = max(limits, key=limits.get)
            below_above_counts = (
                sum(sign * limit > sign * current for limit in limits.values())
                for sign in (-1, 1)
            )
            extremes = limits[min_diet], min_diet, limits[max_diet], max_diet
            expected.append(
                (
                    sample_id,
                    reaction,
                    n_members,
                    current,
                    len(set(limits.values())),
                    *below_above_counts,
                    *extremes,
                )
            )
    assert_same_rows(communities.diet_comparison(spark, cohort.path), expected)


def test_model_release_impact(spark, cohort):
    expected = []
    for (_, old), (path, new) in pairwise(cohort.releases.items()):
        for sample_id, abundances in cohort.shares("species").items():
            present = {
                name for name, abundance in abundances.items() if abundance > 0.0001
            }
            added, removed = (
                present & new.keys() - old.keys(),
                present & old.keys() - new.keys(),
            )
            changed = {
                name
                for name in present & old.keys() & new.keys()
                if old[name][::4] != new[name][::4]
            }
            affected = [abundances[name] for name in added | removed | changed]
            expected.append(
                (
                    sample_id,
                    path,
                    *map(len, (added, removed, changed)),
                    sum(affected, 0.0),
                    bool(affected),
                )
            )
    assert_same_rows(communities.model_release_impact(spark, cohort.path), expected)
