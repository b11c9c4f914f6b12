"""A lightweight surrogate model that estimates simulated growth rates from composition and tradeoff.

On a log scale, the rate is approximately linear in the tradeoff, the taxon's abundance and the community's
concentration. The regression residuals are averaged per taxon to give a taxon-specific effect.
"""

import json
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log10,
    sqrt,
    when,
)

from commensa.functions.numbers import is_finite_above
from commensa.learning.linear import LinearModel, fit_linear
from commensa.operators.tradeoffs import is_growing
from commensa.scaling.joins import lookup_join
from commensa.sources.paths import join_path, read_text, write_text

# Shrink each taxon's effect as if it had this many extra rows with zero residual (one tradeoff sweep).
_PRIOR_ROWS = 10


def build_rate_examples(rates: DataFrame) -> DataFrame:
    """Build one row of features per sample, taxon and tradeoff; ``log_rate`` is null when there is no growth.

    The features also cover non-growing members, to avoid target leakage.
    """
    members = rates.filter(is_finite_above("abundance"))
    concentration = (
        members.groupBy("sample_id", "taxon")
        .agg(F.max("abundance").alias("abundance"))
        .groupBy("sample_id")
        .agg(F.sum(F.pow("abundance", 2)).alias("concentration"))
    )
    examples = (
        members.filter(is_finite_above("tradeoff"))
        .groupBy("sample_id", "taxon", "tradeoff")
        .agg(
            F.max("abundance").alias("abundance"),
            log10(F.max(when(is_growing(), col("growth_rate")))).alias("log_rate"),
        )
    )
    return lookup_join(examples, concentration, "sample_id")


@dataclass(frozen=True)
class GrowthSurrogate:
    """A regression shared by all taxa, and a table of ``(taxon, effect)``."""

    trend: LinearModel
    effects: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> "GrowthSurrogate":
        """Fit on the materialized output of ``build_rate_examples`` and save the model to ``path``."""
        labelled = examples.dropna(subset="log_rate")
        trend = fit_linear(
            LinearRegression(regParam=1e-4), labelled, _build_features(), "log_rate"
        )
        effect = F.sum(col("log_rate") - trend.apply(_build_features())) / (
            count("*") + _PRIOR_ROWS
        )
        labelled.groupBy("taxon").agg(effect.alias("effect")).write.parquet(
            join_path(path, "effects")
        )
        write_text(
            examples.sparkSession,
            join_path(path, "trend.json"),
            json.dumps(trend._asdict()),
        )
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GrowthSurrogate":
        """Load the model saved at ``path``."""
        trend = LinearModel(
            **json.loads(read_text(spark, join_path(path, "trend.json")))
        )
        return cls(trend, spark.read.parquet(join_path(path, "effects")))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted``, the estimate of ``log_rate``. Unseen taxa use only the shared regression."""
        predicted = self.trend.apply(_build_features()) + coalesce("effect", lit(0.0))
        return (
            lookup_join(examples, self.effects, "taxon")
            .withColumn("predicted", predicted)
            .drop("effect")
        )


def root_mean_squared_error(predictions: DataFrame) -> float | None:
    """Return the RMSE of ``predicted`` against ``log_rate``, or ``None`` if there are no rows."""
    return predictions.agg(
        sqrt(avg(F.pow(col("predicted") - col("log_rate"), 2)))
    ).first()[0]


def _build_features() -> dict[str, Column]:
    # A sum of squares can underflow or overflow, so clamp it to keep its logarithm finite.
    concentration = least(greatest("concentration", lit(1e-300)), lit(1e300))
    return {
        "tradeoff": log10("tradeoff"),
        "abundance": log10("abundance"),
        "concentration": log10(concentration),
    }
