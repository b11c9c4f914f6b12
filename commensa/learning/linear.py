"""Linear models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit


class LinearModel(NamedTuple):
    """An intercept and a weight per named feature."""

    intercept: float
    weights: dict[str, float]

    def apply(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of ``features`` plus the intercept."""
        return sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_linear(
    estimator: Estimator, df: DataFrame, features: Mapping[str, Column], label_col: str
) -> LinearModel:
    """Fit ``estimator`` on the materialized ``df``. Empty input gives a model that always outputs zero."""
    if df.isEmpty():
        return LinearModel(0.0, {})
    vectors = array_to_vector(array(*features.values()))
    model = estimator.fit(
        df.select(
            vectors.alias("features"), col(label_col).cast("double").alias("label")
        )
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
