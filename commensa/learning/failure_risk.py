"""Predict a growth run's failure probability by logistic regression on community model size and solver.

Per-solver effects are stored in a table and joined to the runs, so the number of solvers is not limited.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, try_divide, when

from commensa.learning.linear import LinearModel, fit_linear, logistic
from commensa.scaling.joins import with_match_flag, null_safe_lookup_join
from commensa.schemas import LONG, STRING, make_schema
from commensa.scratch import IterationState
from commensa.sources.csv_blocks import parse_blocks
from commensa.sources.paths import join_path, read_text, write_text

_SIZE_COLUMNS = ("n_reactions", "n_metabolites")
# L2 penalty on solver effects, which shrinks rarely used solvers toward the shared baseline.
_SHRINKAGE = 2.0
_CONVERGENCE_TOLERANCE = 0.02


def label_run_outcomes(manifest_blocks: DataFrame, succeeded: DataFrame) -> DataFrame:
    """Parse sizes and solver from each manifest's first row; label samples absent from ``succeeded`` as failed."""
    first_lines = manifest_blocks.filter(col("block_no") == 0).withColumn(
        "lines", F.slice("lines", 1, 1)
    )
    runs = parse_blocks(
        first_lines,
        make_schema(n_reactions=LONG, n_metabolites=LONG, solver=STRING),
        keep=["stem"],
    )
    flagged = with_match_flag(
        runs.withColumnRenamed("stem", "sample_id"), succeeded, "sample_id", "succeeded"
    )
    return flagged.withColumn("failed", ~col("succeeded")).drop("succeeded")


@dataclass(frozen=True)
class FailureModel:
    """A log-odds model on size features, mean log sizes for imputation, and a ``(solver, effect)`` table."""

    log_odds: LinearModel
    typical: dict[str, float]
    effects: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame, path: str) -> "FailureModel":
        """Train on materialized ``label_run_outcomes`` output and save the model to ``path``."""
        means = runs.agg(*(avg(_log_size(name)) for name in _SIZE_COLUMNS)).first()
        mean_log_sizes = {name: mean or 0.0 for name, mean in zip(_SIZE_COLUMNS, means)}
        estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5)
        empty_effects = runs.select("solver", lit(0.0).alias("effect")).limit(0)
        model = cls(
            fit_linear(estimator, runs, _build_features(mean_log_sizes), "failed"),
            mean_log_sizes,
            empty_effects,
        )
        if model.log_odds.weights and math.isfinite(model.log_odds.intercept):
            model = _fit_solver_effects(model, runs)
        model.effects.write.parquet(join_path(path, "effects"))
        params = {"log_odds": model.log_odds._asdict(), "typical": mean_log_sizes}
        write_text(runs.sparkSession, join_path(path, "model.json"), json.dumps(params))
        return cls.load(runs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load the model from ``path``."""
        params = json.loads(read_text(spark, join_path(path, "model.json")))
        return cls(
            LinearModel(**params["log_odds"]),
            params["typical"],
            spark.read.parquet(join_path(path, "effects")),
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add the failure probability ``risk`` and the solver's log-odds ``effect`` (0 for unseen solvers)."""
        runs = null_safe_lookup_join(runs, self.effects, "solver").fillna(
            {"effect": 0.0}
        )
        return runs.withColumn(
            "risk",
            logistic(
                self.log_odds.apply(_build_features(self.typical)) + col("effect")
            ),
        )


def _fit_solver_effects(model: FailureModel, runs: DataFrame) -> FailureModel:
    """Jointly fit the solver effects and intercept by Newton's method until convergence, capping steps at 1."""
    state = IterationState("solver-effects")
    max_step = math.inf
    gradient = col("surplus")
    curvature = col("curvature")
    effect = col("effect")
    # Each solver's Newton step with the intercept held fixed, and the fraction of the intercept step to subtract.
    base_step = (gradient - _SHRINKAGE * effect) / (curvature + _SHRINKAGE)
    coupling = curvature / (curvature + _SHRINKAGE)
    while max_step > _CONVERGENCE_TOLERANCE:
        sums = model.predict(runs).groupBy("solver", "effect")
        sums = state.advance(
            sums.agg(
                F.sum(col("failed").cast("double") - col("risk")).alias("surplus"),
                F.sum(col("risk") * (1 - col("risk"))).alias("curvature"),
            )
        )
        intercept_step = sums.agg(
            try_divide(
                F.sum(gradient - curvature * base_step),
                F.sum(curvature * (1 - coupling)),
            )
        ).first()[0]
        intercept_step, effect_step = intercept_step or 0.0, base_step - coupling * (
            intercept_step or 0.0
        )
        max_step = max(
            abs(intercept_step),
            sums.agg(F.max(F.abs(effect_step + intercept_step))).first()[0],
        )
        log_odds = model.log_odds._replace(
            intercept=model.log_odds.intercept + intercept_step / max(max_step, 1)
        )
        effects = sums.select(
            "solver", (effect + effect_step / max(max_step, 1)).alias("effect")
        )
        model = replace(model, log_odds=log_odds, effects=effects)
    return model


def _log_size(column_name: str) -> Column:
    return when(col(column_name) >= 0, log1p(column_name))


def _build_features(mean_log_sizes: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: coalesce(_log_size(name) - mean_log_sizes[name], lit(0.0))
        for name in _SIZE_COLUMNS
    }
