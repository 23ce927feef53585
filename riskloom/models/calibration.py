"""Isotonic calibration: fits a non-decreasing mapping from scores to observed outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from riskloom.session import checkpoint


def fit_calibration(labelled: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression of `target` on `score`, or return None if there are no rows.

    Equal scores are pre-aggregated into one weighted point to avoid hot keys. MLlib then pools each
    score range within a task, and only the resulting steps are merged centrally.
    """
    points = checkpoint(
        labelled.groupBy("score").agg(
            avg("target").alias("rate"), count("*").alias("n")
        )
    )
    if points.isEmpty():
        return None
    column_params = {"featuresCol": "score", "labelCol": "rate", "weightCol": "n"}
    return IsotonicRegression(**column_params, predictionCol="probability").fit(points)


def with_probability(
    scored: DataFrame, calibration: IsotonicRegressionModel | None
) -> DataFrame:
    if calibration is None:
        return scored.withColumn("probability", lit(None).cast("double"))
    return calibration.transform(scored)
