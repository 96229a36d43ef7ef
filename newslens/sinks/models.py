"""The model store: a fitted pipeline and its index -> label list."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from newslens.operators.training import labels_frame, model_labels


def save_model(model: PipelineModel, folder: str) -> None:
    """Save ``<folder>/model`` and ``<folder>/labels``, overwriting both."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(folder, "model"))
    labels_frame(spark, model_labels(model)).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "labels"))


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, list[str]]:
    """The fitted pipeline and its label list, read from the model itself."""
    model = PipelineModel.load(os.path.join(folder, "model"))
    return model, model_labels(model)
