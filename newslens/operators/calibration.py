"""Curves that turn a model's confidence into the chance of being right."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.operators.evaluation import predicted_index
from newslens.session import work_dir


def confidence_curves(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """Steps of each model version's rising curve with the least squared error on its evaluated rows.

    A step covers the confidences from ``confidence_from`` to ``confidence_to``;
    ``calibrated`` is the share of its ``rows`` that were right. Rows are added up
    by confidence before the fit, one fit per model version.
    """
    work_dir(pred.sparkSession)
    lookup = broadcast_if_small(labels.select("model_version", "label", F.col("label_index").alias("true_index")))
    points = (pred.groupBy("model_version", "label", predicted_index().alias("index"),
                           F.array_max("probability").alias("confidence")).agg(F.count("*").alias("rows"))
              .join(lookup, ["model_version", "label"])
              .groupBy("model_version", "confidence", F.coalesce(F.col("index") == F.col("true_index"), F.lit(False))
                       .cast("double").alias("right")).agg(F.sum("rows").cast("double").alias("rows"))
              .checkpoint())
    fit = IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="rows", predictionCol="step")
    curves = points.select("*", F.lit(0.0).alias("step")).limit(0)
    for version in [r[0] for r in points.select("model_version").distinct().collect()]:
        own = points.where(F.col("model_version") == version)
        curves = curves.union(fit.fit(own).transform(own))
    steps = curves.groupBy("model_version", "step").agg(
        F.min("confidence").alias("from"), F.max("confidence").alias("to"), F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("right")).alias("right"))
    # Steps that differ only by rounding are one.
    return (steps.groupBy("model_version", (F.col("right") / F.col("rows")).alias("calibrated"))
            .agg(F.min("from").alias("confidence_from"), F.max("to").alias("confidence_to"), F.sum("rows").cast("long").alias("rows"))
            .select("model_version", "confidence_from", "confidence_to", "rows", "calibrated"))
