"""Test that sketches, random sampling and the growth rate surrogate model stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

from commensa.queries import counts, tradeoffs
from tests.support.cohort import is_finite_above, is_held_out
from tests.support.compare import assert_same_rows, group_by_key, to_tuples


def test_approx_asv_richness(spark, cohort):
    rows_with_reads = [row for row in cohort.rows("asv_counts") if (row.count or 0) > 0]
    asvs_by_month = group_by_key(
        (f"{row.loaded_at:%Y-%m}", row.asv) for row in rows_with_reads
    )
    asvs_by_scope = group_by_key(
        (("batch", row.batch_id), row.asv) for row in rows_with_reads
    )
    for month, asvs in asvs_by_month.items():
        asvs_by_scope["month", month] = asvs
        asvs_by_scope["to_date", month] = [
            asv
            for load_month in asvs_by_month
            if load_month <= month
            for asv in asvs_by_month[load_month]
        ]

    rows = to_tuples(counts.approx_asv_richness(spark, cohort.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(asvs)) for key, asvs in asvs_by_scope.items()],
    )
    for scope, label, _, estimate in rows:
        exact_count = len(set(asvs_by_scope[scope, label]))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3)


def test_approx_growth_quantiles(spark, cohort):
    valid_rows = [
        row
        for row in cohort.rows("tradeoff_rates")
        if is_finite_above(row.tradeoff, -math.inf)
    ]
    growing_rows = [row for row in valid_rows if is_finite_above(row.growth_rate, 1e-6)]
    rates_by_key = group_by_key(
        ((row.tradeoff, taxon), row.growth_rate)
        for row in growing_rows
        for taxon in (row.taxon, None)
    )

    rows = to_tuples(tradeoffs.approx_growth_quantiles(spark, cohort.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(rates)) for key, rates in rates_by_key.items()],
    )
    for tradeoff, taxon, n, *estimates in rows:
        rates = sorted(rates_by_key[tradeoff, taxon])
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = range(
                bisect_left(rates, estimate) + 1, bisect_right(rates, estimate) + 1
            )
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_rarefy_counts(spark, cohort):
    read_counts, sample_totals = Counter(), Counter()
    for row in cohort.rows("asv_counts"):
        if (row.count or 0) > 0:
            read_counts[row.sample_id, row.asv] += row.count
            sample_totals[row.sample_id] += row.count

    rows = to_tuples(counts.rarefy_counts(spark, cohort.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, n) for key, n in read_counts.items() if sample_totals[key[0]] >= 5000],
    )
    assert all(0 <= observed <= n for _, _, n, observed in rows)
    assert all(
        sum(rarefied_counts) == 5000
        for rarefied_counts in group_by_key((row[0], row[3]) for row in rows).values()
    )

    def is_within_tolerance(observed, mean):
        return abs(observed - mean) <= 5 * math.sqrt(mean) + 3

    draws = [
        (observed, 5000 * n / sample_totals[sample_id])
        for sample_id, _, n, observed in rows
    ]
    assert sum(is_within_tolerance(*draw) for draw in draws) >= 0.999 * len(draws)
    assert is_within_tolerance(
        sum(observed for observed, mean in draws if mean < 1),
        sum(mean for _, mean in draws if mean < 1),
    )


def test_growth_rate_surrogate(spark, cohort):
    valid_rows = [
        row
        for row in cohort.latest_rates
        if is_finite_above(row.tradeoff)
        and is_finite_above(row.abundance)
        and is_finite_above(row.growth_rate, 1e-6)
    ]
    rates_by_key = group_by_key((row[:3], row.growth_rate) for row in valid_rows)

    rows = to_tuples(tradeoffs.growth_rate_surrogate(spark, cohort.path))
    expected = [
        (*key, is_held_out(key[0]), math.log10(max(rates)))
        for key, rates in rates_by_key.items()
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(math.isfinite(row[5]) for row in rows)
    training_rows, held_out_rows = (
        [row for row in rows if row[3] == held_out] for held_out in (False, True)
    )
    if len({row[0] for row in training_rows}) >= 30:
        training_mean = fmean(row[4] for row in training_rows)
        mse = fmean(
            (observed - predicted) ** 2 for *_, observed, predicted in held_out_rows
        )
        assert mse <= 0.6**2 * fmean(
            (observed - training_mean) ** 2 for *_, observed, _ in held_out_rows
        )
