"""Queries over a simulator's tradeoff sweeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commensa.learning.growth_surrogate import (
    GrowthSurrogate,
    build_rate_examples,
    root_mean_squared_error,
)
from commensa.learning.holdout import report_metrics, with_holdout_flag
from commensa.operators import tradeoffs
from commensa.queries.shared_sql import GROWING_TAXA_CTE, LATEST_RATES_CTE
from commensa.scratch import materialize, scratch_path
from commensa.sources.tables import cohort_table


def _load_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tradeoffs.latest_attempts(cohort_table(spark, data_dir, "tradeoff_rates"))


def tradeoff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count growing taxa per sample and tradeoff, as the basis for tradeoff selection."""
    return tradeoffs.tradeoff_summary(_load_latest_rates(spark, data_dir))


TRADEOFF_SUMMARY_SQL = f"WITH {GROWING_TAXA_CTE} SELECT *, n_growing / n_taxa AS fraction_growing FROM growing_taxa"


def growth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact growth rate distribution of growing taxa at each tradeoff."""
    return tradeoffs.growth_distribution(_load_latest_rates(spark, data_dir))


GROWTH_DISTRIBUTION_SQL = f"""
WITH {LATEST_RATES_CTE},
rates AS (
    SELECT DISTINCT sample_id, taxon, tradeoff, growth_rate AS rate FROM latest
    WHERE isfinite(tradeoff) AND isfinite(growth_rate) AND growth_rate > 1e-6)
SELECT tradeoff, count(*) AS n_rates, count(DISTINCT sample_id) AS n_samples, min(rate) AS min_rate,
       quantile_cont(rate, 0.25) AS q1, median(rate) AS median, quantile_cont(rate, 0.75) AS q3, max(rate) AS max_rate
FROM rates GROUP BY tradeoff
"""


def choose_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the largest tradeoff at which most taxa still grow, per sample and for the whole cohort."""
    return tradeoffs.recommend_tradeoff(_load_latest_rates(spark, data_dir))


CHOOSE_TRADEOFF_SQL = f"""
WITH {GROWING_TAXA_CTE},
verdicts AS (SELECT sample_id, if(5 * n_growing >= 4 * n_taxa, tradeoff, NULL) AS suitable FROM growing_taxa),
popular AS (
    SELECT suitable FROM verdicts GROUP BY suitable
    HAVING 2 * count(*) >= (SELECT count(DISTINCT sample_id) FROM verdicts))
SELECT sample_id, max(suitable) AS best_tradeoff, cohort_tradeoff, bool_or(suitable = cohort_tradeoff) IS TRUE AS suited
FROM verdicts, (SELECT max(suitable) AS cohort_tradeoff FROM popular) GROUP BY sample_id, cohort_tradeoff
"""


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate growth rate quantiles per taxon and tradeoff to summarize very large sweeps quickly."""
    return tradeoffs.estimate_quantiles(cohort_table(spark, data_dir, "tradeoff_rates"))


def growth_rate_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a surrogate model on 80% of the samples and predict growth rates for all samples."""
    examples = build_rate_examples(_load_latest_rates(spark, data_dir)).dropna(
        subset="log_rate"
    )
    examples = materialize(with_holdout_flag(examples, "sample_id"), "examples")
    model_path = scratch_path(spark, "growth-surrogate")
    predictions = GrowthSurrogate.fit(
        examples.filter(~col("held_out")), model_path
    ).predict(examples)
    report_metrics(
        spark,
        model_path,
        log_rate_error=root_mean_squared_error(predictions.filter("held_out")),
    )
    return predictions.select(
        "sample_id", "taxon", "tradeoff", "held_out", "log_rate", "predicted"
    )
