"""Scoring headlines with a trained model and shaping results rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, functions as F

from newslens.schemas import RESULT_COLUMNS

UNKNOWN = "unknown"


def with_dense_coefficients(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The same classifier with its coefficients stored densely, which gives equal scores faster.

    A fitted model stores them sparsely when many hash buckets are unused. Each
    row is then compared with every stored coefficient; a dense matrix is read
    only at the row's own few terms.
    """
    fitted = model._java_obj
    coefficients = fitted.coefficientMatrix()
    dense = LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", model.uid, coefficients.toDense(),
        fitted.interceptVector(), fitted.numClasses(), coefficients.numRows() > 1))
    return model._copyValues(dense)


def with_dense_classifier(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline with its classifier's coefficients stored densely."""
    return PipelineModel([with_dense_coefficients(s) if isinstance(s, LogisticRegressionModel) else s
                          for s in model.stages])


def serving_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, its classifier's coefficients dense.

    Unlabelled rows can then be scored as they are; a placeholder label would
    be silently dropped by the indexer whenever the model never saw it.
    """
    return with_dense_classifier(PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)]))


def label_at(labels: list[str], index: Column) -> Column:
    """``labels[index]`` or 'unknown' when the index is out of range."""
    arr = F.array(*[F.lit(l) for l in labels]) if labels else F.array().cast("array<string>")
    return F.coalesce(F.get(arr, index), F.lit(UNKNOWN))


def decode_label(df: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``sentiment``: the label at the predicted index, or 'unknown'."""
    return df.withColumn("sentiment", label_at(labels, F.expr("try_cast(prediction AS INT)")))


def add_confidence(df: DataFrame) -> DataFrame:
    """The largest class probability (at least 1/K for K classes)."""
    return df.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probability``; one output row per input row.

    The text column must be non-null (parsing drops null headlines first).
    The plan is narrow -- no shuffle -- so it runs unchanged on a stream.
    """
    return serving_model(model).transform(df)


def score_to_results(model: PipelineModel, labels: list[str], parsed: DataFrame,
                     keep: list[str] | None = None) -> DataFrame:
    """Parsed news (``text, ingested_at, source``) -> results rows."""
    keep = keep if keep is not None else []
    scored = add_confidence(decode_label(score(model, parsed), labels))
    return scored.select(*keep, F.col("text").alias("headline"), "sentiment", "confidence",
                         "ingested_at", "source")


def to_results(df: DataFrame) -> DataFrame:
    """Just the five columns of the results table, in its order."""
    return df.select(*RESULT_COLUMNS)


def rescore_results(results: DataFrame, model: PipelineModel, labels: list[str]) -> DataFrame:
    """Stored results rows re-scored with ``model``; the stored sentiment is kept
    as ``old_sentiment``.  Works on a batch or a streaming DataFrame."""
    rows = results.select(F.col("headline").alias("text"), F.col("sentiment").alias("old_sentiment"),
                          "ingested_at", "source")
    scored = score_to_results(model, labels, rows, keep=["old_sentiment"])
    return scored.select("headline", "old_sentiment", "sentiment", "confidence", "ingested_at", "source")
