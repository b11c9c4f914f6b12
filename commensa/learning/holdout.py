"""Train/holdout splitting and evaluation metrics."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from commensa.sources.paths import join_path, write_text

log = logging.getLogger(__name__)

N_FOLDS = 5


def with_holdout_flag(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``held_out``, true for about a fifth of the ids in ``id_col``. The split is stable as the cohort grows."""
    return df.withColumn(
        "held_out", crc32(col(id_col).cast("string").cast("binary")) % N_FOLDS == 0
    )


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``risk`` against the boolean ``label_col``, or ``None`` unless both classes are present."""
    if predictions.select(label_col).distinct().count() < 2:
        return None
    labelled = predictions.select("risk", col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def report_metrics(
    spark: SparkSession, model_path: str, **metrics: float | None
) -> None:
    """Log the holdout metrics and save them alongside the model."""
    log.info("held-out quality of %s: %s", model_path, metrics)
    write_text(spark, join_path(model_path, "held_out.json"), json.dumps(metrics))
