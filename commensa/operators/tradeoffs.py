"""Summarize a tradeoff sweep to help select the tradeoff for the growth stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    percentile_approx,
    when,
)

from commensa.functions.numbers import is_finite, is_finite_above
from commensa.scaling.joins import lookup_join
from commensa.scaling.ranking import quantile, rank_values
from commensa.scratch import materialize

# Rates at or below the solver tolerance are treated as numerical noise.
GROWTH_TOLERANCE = 1e-6
DEFAULT_GRID = tuple(step / 10 for step in range(1, 11))

_SKETCH_ACCURACY = 1000


def is_growing(tolerance: float = GROWTH_TOLERANCE) -> Column:
    """Check whether ``growth_rate`` is finite and strictly above ``tolerance``."""
    return is_finite_above("growth_rate", tolerance)


def latest_attempts(rates: DataFrame) -> DataFrame:
    """Return the rows with the highest attempt number for each sample."""
    max_attempts = rates.groupBy("sample_id").agg(F.max("attempt").alias("attempt"))
    return lookup_join(rates, max_attempts, ["sample_id", "attempt"], "left_semi")


def merge_attempts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both tables on the columns of ``existing``, keep each sample's latest attempt and deduplicate."""
    return latest_attempts(
        existing.unionByName(incoming.select(existing.columns))
    ).distinct()


def tradeoff_summary(
    rates: DataFrame, tolerance: float = GROWTH_TOLERANCE
) -> DataFrame:
    """Count the distinct growing taxa per sample and finite tradeoff."""
    max_rate = F.max(when(is_finite("growth_rate"), col("growth_rate")))
    by_taxon = rates.filter(is_finite("tradeoff")).groupBy(
        "sample_id", "tradeoff", "taxon"
    )
    return count_growing(by_taxon.agg(max_rate.alias("growth_rate")), tolerance)


def count_growing(rates: DataFrame, tolerance: float = GROWTH_TOLERANCE) -> DataFrame:
    """Compute ``tradeoff_summary`` for rates that are already unique by sample, tradeoff and taxon."""
    return (
        rates.groupBy("sample_id", "tradeoff")
        .agg(
            count("*").alias("n_taxa"),
            count_if(is_growing(tolerance)).alias("n_growing"),
        )
        .withColumn("fraction_growing", col("n_growing") / col("n_taxa"))
    )


def growth_distribution(
    rates: DataFrame, tolerance: float = GROWTH_TOLERANCE
) -> DataFrame:
    """Compute the min, max and exact quartiles of the rates of growing taxa per tradeoff, ignoring duplicate rows."""
    growing = rates.filter(is_finite("tradeoff") & is_growing(tolerance))
    deduplicated = (
        growing.select("sample_id", "taxon", "tradeoff", "growth_rate")
        .distinct()
        .drop("taxon")
    )
    return (
        rank_values(deduplicated, "tradeoff", "growth_rate")
        .groupBy("tradeoff")
        .agg(
            count("*").alias("n_rates"),
            count_distinct("sample_id").alias("n_samples"),
            F.min("growth_rate").alias("min_rate"),
            quantile("growth_rate", 0.25).alias("q1"),
            quantile("growth_rate", 0.5).alias("median"),
            quantile("growth_rate", 0.75).alias("q3"),
            F.max("growth_rate").alias("max_rate"),
        )
    )


def estimate_quantiles(
    rates: DataFrame, tolerance: float = GROWTH_TOLERANCE
) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles per tradeoff and taxon; a null taxon marks the all-taxa rollup."""
    return (
        rates.filter(is_finite("tradeoff") & is_growing(tolerance))
        .groupingSets([["tradeoff", "taxon"], ["tradeoff"]], "tradeoff", "taxon")
        .agg(
            count("*").alias("n_rates"),
            percentile_approx("growth_rate", [0.05, 0.5, 0.95], _SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {name: col("estimates")[i] for i, name in enumerate(("p05", "p50", "p95"))}
        )
        .drop("estimates")
    )


def recommend_tradeoff(
    rates: DataFrame, min_growing_percent: int = 80, min_sample_percent: int = 50
) -> DataFrame:
    """Find each sample's largest tradeoff with enough growing taxa, and the largest that qualifies in enough samples."""
    meets_threshold = 100 * col("n_growing") >= min_growing_percent * col("n_taxa")
    candidates = materialize(
        tradeoff_summary(rates).select(
            "sample_id", when(meets_threshold, col("tradeoff")).alias("suitable")
        ),
        "verdicts",
    )
    n_samples = candidates.agg(count_distinct("sample_id")).scalar()
    cohort_candidates = (
        candidates.groupBy("suitable")
        .count()
        .filter(100 * col("count") >= min_sample_percent * n_samples)
    )
    cohort_tradeoff = lit(cohort_candidates.agg(F.max("suitable")).first()[0]).cast(
        "double"
    )
    return candidates.groupBy("sample_id").agg(
        F.max("suitable").alias("best_tradeoff"),
        cohort_tradeoff.alias("cohort_tradeoff"),
        (count_if(col("suitable") == cohort_tradeoff) > 0).alias("suited"),
    )


def finished_sweeps(
    rates: DataFrame, n_tradeoffs: int = len(DEFAULT_GRID)
) -> DataFrame:
    """Return the samples whose latest attempt covers at least ``n_tradeoffs`` distinct finite tradeoffs."""
    return (
        rates.groupBy("sample_id", "attempt")
        .agg(
            count_distinct(when(is_finite("tradeoff"), col("tradeoff"))).alias(
                "n_tradeoffs"
            )
        )
        .groupBy("sample_id")
        .agg(max_by("n_tradeoffs", "attempt").alias("n_tradeoffs"))
        .filter(col("n_tradeoffs") >= n_tradeoffs)
        .select("sample_id")
    )
