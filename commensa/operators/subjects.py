"""Longitudinal and between-group comparisons of subjects, based on sample sheet metadata."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    cume_dist,
    desc,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from commensa.functions.numbers import is_finite
from commensa.operators.tradeoffs import GROWTH_TOLERANCE
from commensa.scaling.joins import lookup_join, semi_join
from commensa.scaling.ranking import (
    lower_median,
    with_row_number,
    rank_values,
    with_running_totals,
)
from commensa.scratch import materialize

HEALTHY = "healthy"

_FEATURE_COLUMNS = ["kind", "feature"]


def time_course(shares: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Return per-visit counts of species gained and lost, and the overlap with the previous and first visits.

    A visit is a subject's time point with samples in the materialized ``taxon_shares``; shares are averaged over those
    samples. Overlap is the sum of the smaller share of each common species. All comparisons are null for a first visit.
    """
    time_keys = ["subject_id", "time_point"]
    visit_keys = ["subject_id", "visit_no"]
    samples = semi_join(
        sample_sheet.select("sample_id", *time_keys).dropna(), shares, "sample_id"
    )
    visits = samples.groupBy(time_keys).agg(count("*").alias("n_samples"))
    visits = materialize(
        with_row_number(visits, "subject_id", ["time_point"], "visit_no"), "visits"
    )
    totals = (
        lookup_join(shares, samples, "sample_id", "inner")
        .groupBy(*time_keys, "taxon")
        .agg(F.sum("share").alias("sum"))
    )
    means = lookup_join(totals, visits, time_keys).select(
        *visit_keys, "taxon", (col("sum") / col("n_samples")).alias("share")
    )
    means = materialize(means, "visit-shares")

    next_visit_no = (col("visit_no") + 1).alias("visit_no")
    previous_shares = means.select(
        "subject_id", next_visit_no, "taxon", col("share").alias("previous")
    )
    first_shares = means.filter(col("visit_no") == 1).select(
        "subject_id", "taxon", col("share").alias("first")
    )
    min_shares = {
        reference: least("share", coalesce(reference, lit(0.0)))
        for reference in ("previous", "first")
    }
    overlaps = (
        F.sum(share).alias(f"overlap_{reference}")
        for reference, share in min_shares.items()
    )
    visit_stats = (
        lookup_join(
            lookup_join(means, previous_shares, [*visit_keys, "taxon"]),
            first_shares,
            ["subject_id", "taxon"],
        )
        .groupBy(visit_keys)
        .agg(
            count("*").alias("n_species"), count("previous").alias("n_kept"), *overlaps
        )
    )
    visit_stats = materialize(visit_stats.join(visits, visit_keys), "compared-visits")
    previous_stats = visit_stats.select(
        "subject_id", next_visit_no, "time_point", "n_species"
    ).toDF(*visit_keys, "time", "n_before")
    comparisons = {
        "previous_time": col("time"),
        "n_gained": col("n_species") - col("n_kept"),
        "n_lost": col("n_before") - col("n_kept"),
        "overlap_previous": col("overlap_previous"),
        "overlap_first": col("overlap_first"),
    }
    return visit_stats.join(previous_stats, visit_keys, "left").select(
        *time_keys,
        "n_samples",
        "n_species",
        col("visit_no").cast("int"),
        *(
            when(col("visit_no") > 1, value).alias(name)
            for name, value in comparisons.items()
        ),
    )


def sample_features(rates: DataFrame, totals: DataFrame, tradeoff: float) -> DataFrame:
    """Return ``(kind, feature, sample_id, value)`` with maximum ``growth`` per taxon and ``production`` per reaction."""
    max_rate = F.max("growth_rate")
    growth = (
        rates.filter((col("tradeoff") == tradeoff) & is_finite("growth_rate"))
        .groupBy(
            lit("growth").alias("kind"), col("taxon").alias("feature"), "sample_id"
        )
        .agg(when(max_rate > GROWTH_TOLERANCE, max_rate).otherwise(0.0).alias("value"))
    )
    production = totals.select(
        lit("production").alias("kind"), "reaction", "sample_id", "production"
    )
    return growth.union(production.filter(is_finite("production"))).dropna()


def compare_groups(
    features: DataFrame, sample_sheet: DataFrame, baseline: str = HEALTHY
) -> DataFrame:
    """Test each feature from ``sample_features`` for differences between each phenotype and ``baseline``.

    Each subject contributes one value per phenotype: the lower median of its samples. ``effect`` is the probability that
    a subject's value exceeds a baseline subject's, with ties weighted by 0.5. ``p_value`` comes from a two-sided
    Mann-Whitney U test (normal approximation with tie correction), and ``q_value`` is its Benjamini-Hochberg adjustment
    within kind and phenotype. Values are joined to the baseline's cumulative counts to avoid a cross join of subjects.
    """
    subject_keys = [*_FEATURE_COLUMNS, "phenotype", "subject_id"]
    value_keys = [*_FEATURE_COLUMNS, "value"]
    labelled = lookup_join(
        features,
        sample_sheet.select("sample_id", "subject_id", "phenotype").dropna(),
        "sample_id",
        "inner",
    )
    by_subject = rank_values(
        materialize(labelled, "labelled"), subject_keys, "value"
    ).groupBy(subject_keys)
    value_counts = (
        by_subject.agg(lower_median("value").alias("value"))
        .groupBy(*value_keys, "phenotype")
        .count()
    )
    value_counts = materialize(value_counts, "tallies")
    is_baseline = col("phenotype") == baseline

    def compute_tie_term(size: Column) -> Column:
        return F.pow(size, 3) - size

    n, n_equal = col("count"), col("equal")
    baseline_counts = value_counts.groupBy(value_keys).agg(
        F.sum(when(is_baseline, n).otherwise(0)).alias("equal")
    )
    baseline_stats = baseline_counts.groupBy(_FEATURE_COLUMNS).agg(
        F.sum(n_equal).alias("n_healthy"),
        F.sum(compute_tie_term(n_equal)).alias("own_ties"),
    )
    group_stats = (
        lookup_join(
            value_counts.filter(~is_baseline),
            with_running_totals(
                baseline_counts, _FEATURE_COLUMNS, ["value"], up_to="equal"
            ),
            value_keys,
        )
        .groupBy(*_FEATURE_COLUMNS, "phenotype")
        .agg(
            F.sum(n).alias("n_subjects"),
            F.sum(n * (col("up_to") - n_equal / 2)).alias("wins"),
            F.sum(compute_tie_term(n + n_equal) - compute_tie_term(n_equal)).alias(
                "added_ties"
            ),
            F.max(n + n_equal).alias("largest_tie"),
        )
    )
    n_pairs = col("n_subjects").cast("double") * col("n_healthy")
    n_total = col("n_subjects") + col("n_healthy")
    variance = (
        n_pairs
        / 12
        * (
            n_total
            + 1
            - (col("own_ties") + col("added_ties")) / n_total / (n_total - 1)
        )
    )
    z = when(
        col("largest_tie") < n_total,
        try_divide(col("wins") - n_pairs / 2, sqrt(variance)),
    )
    test_results = lookup_join(
        group_stats,
        baseline_stats.filter(col("n_healthy") > 0),
        _FEATURE_COLUMNS,
        "inner",
    ).select(
        *_FEATURE_COLUMNS,
        "phenotype",
        "n_subjects",
        "n_healthy",
        (col("wins") / n_pairs).alias("effect"),
        arrow_udf(_two_sided_p_values, "double")(coalesce(z, lit(0.0))).alias(
            "p_value"
        ),
    )
    return _with_q_values(test_results)


def _two_sided_p_values(z_scores: pa.Array) -> pa.Array:
    """Convert z-scores to two-sided p-values. Spark has no ``erfc``, and this UDF only processes one row per test."""
    return pa.array(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores.to_pylist()], pa.float64()
    )


def _with_q_values(test_results: DataFrame) -> DataFrame:
    # Each window partition has one row per modelled taxon or reaction, regardless of the number of subjects.
    window = Window.partitionBy("kind", "phenotype")
    scaled_p_value = col("p_value") / cume_dist().over(window.orderBy("p_value"))
    running_min = F.min("q_value").over(window.orderBy(desc("p_value")))
    return test_results.withColumn("q_value", scaled_p_value).withColumn(
        "q_value", running_min
    )
