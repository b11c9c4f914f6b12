"""Predict the probability of a phenotype from a community's simulated metabolite production.

With many reactions and often few subjects, a full regression would overfit. Instead, each sample is projected onto
the line between the two class centroids, and logistic regression only calibrates that single score.
The weights are stored as a table, so no reaction has to be dropped.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sqrt

from commensa.functions.numbers import is_finite_above, sum_where
from commensa.learning.linear import LinearModel, fit_linear, logistic
from commensa.scaling.joins import lookup_join
from commensa.scratch import materialize
from commensa.sources.paths import join_path, read_text, write_text
from commensa.sources.tables import save_table


@dataclass(frozen=True)
class PhenotypeModel:
    """A table of ``(reaction, weight)``, and a linear model that maps a sample's weighted sum to log odds."""

    weights: DataFrame
    log_odds: LinearModel

    @classmethod
    def fit(
        cls, samples: DataFrame, totals: DataFrame, label_col: str, path: str
    ) -> "PhenotypeModel":
        """Fit and save a model of the boolean ``label_col`` from materialized ``samples`` and their ``reaction_totals``."""
        n_positive, n_negative = samples.agg(
            count_if(label_col), count_if(~col(label_col))
        ).first()
        positive_mean = sum_where(label_col, "amount") / max(n_positive, 1)
        negative_mean = sum_where(~col(label_col), "amount") / max(n_negative, 1)
        labelled = lookup_join(
            _sqrt_transform_totals(totals),
            samples.select("sample_id", label_col),
            "sample_id",
            "inner",
        )
        weights = labelled.groupBy("reaction").agg(
            (positive_mean - negative_mean).alias("weight")
        )
        weights = save_table(weights, join_path(path, "weights"))

        scored = materialize(_with_score(samples, totals, weights), "scores")
        estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5)
        log_odds = fit_linear(estimator, scored, {"score": col("score")}, label_col)
        write_text(
            samples.sparkSession,
            join_path(path, "model.json"),
            json.dumps(log_odds._asdict()),
        )
        return cls(weights, log_odds)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhenotypeModel":
        """Load the model saved at ``path``."""
        log_odds = LinearModel(
            **json.loads(read_text(spark, join_path(path, "model.json")))
        )
        return cls(spark.read.parquet(join_path(path, "weights")), log_odds)

    def predict(self, samples: DataFrame, totals: DataFrame) -> DataFrame:
        """Add ``risk``, between 0 and 1. Missing, negative and non-finite production values are treated as 0."""
        risk = logistic(self.log_odds.apply({"score": col("score")}))
        return (
            _with_score(samples, totals, self.weights)
            .withColumn("risk", risk)
            .drop("score")
        )


def _sqrt_transform_totals(totals: DataFrame) -> DataFrame:
    """Apply a square-root transform so that a few abundant metabolites do not dominate."""
    valid_totals = totals.filter(is_finite_above("production"))
    return valid_totals.select(
        "sample_id", "reaction", sqrt("production").alias("amount")
    )


def _with_score(samples: DataFrame, totals: DataFrame, weights: DataFrame) -> DataFrame:
    by_sample = lookup_join(
        _sqrt_transform_totals(totals), weights, "reaction", "inner"
    ).groupBy("sample_id")
    scores = by_sample.agg(F.sum(col("amount") * col("weight")).alias("score"))
    return lookup_join(samples, scores, "sample_id").fillna({"score": 0.0})
