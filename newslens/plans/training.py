"""Training and batch-scoring jobs.

The model is trained from ``headline_corpus`` once per data folder and
session, saved to the shared work folder, and loaded from there by every
scoring job, the way a training job hands its model to the scoring jobs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newslens.functions.partitioning import spread
from newslens.operators.challenge import challenge_models
from newslens.operators.explain import explain_predictions
from newslens.operators.scoring import rescore_results, score_to_results
from newslens.operators.training import model_labels, train_model
from newslens.operators.tuning import suspect_labels, tune_classifier
from newslens.plans.corpus import cleaned_corpus
from newslens.session import fresh_dir, work_dir
from newslens.sinks.models import load_model, save_model
from newslens.sources.tables import read_table

_models: dict[str, tuple[PipelineModel, list[str]]] = {}


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir`` is saved, under the shared work folder, named by the corpus's rows."""
    corpus = cleaned_corpus(spark, data_dir)
    # An order-free digest of the rows: a changed corpus has another model.
    seen = corpus.agg(F.count("*"), F.sum(F.xxhash64(*corpus.columns).cast("decimal(38,0)"))).first()
    key = hashlib.sha1(f"{seen[0]}:{seen[1]}".encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "models", key)


def train_and_save(spark: SparkSession, data_dir: str,
                   folder: str | None = None) -> tuple[PipelineModel, list[str], DataFrame]:
    """Train on the corpus in ``data_dir``, save model and labels, return the metrics.

    ``folder`` is the corpus's :func:`model_folder` where the caller knows it already.
    """
    model, metrics = train_model(cleaned_corpus(spark, data_dir))
    folder = folder or model_folder(spark, data_dir)
    save_model(model, folder)
    labels = model_labels(model)
    _models[folder] = (model, labels)
    return model, labels, metrics


def trained_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str]]:
    """The saved model for ``data_dir``, training it first when there is none."""
    folder = model_folder(spark, data_dir)
    if folder in _models:
        return _models[folder]
    try:
        _models[folder] = load_model(spark, folder)
        return _models[folder]
    except Exception as error:
        if "does not exist" not in str(error):  # only a missing model is trained afresh
            raise
    model, labels, _ = train_and_save(spark, data_dir, folder)
    return model, labels


def train_sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate on the held-out fifth, save; returns ``metric, label, value``."""
    _, _, metrics = train_and_save(spark, data_dir)
    return metrics


def tune_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated scores of each regularisation strength; the model with the best one is saved."""
    model, report = tune_classifier(cleaned_corpus(spark, data_dir))
    if model:
        save_model(model, fresh_dir(spark, "tuned-models"))
    return report


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus sentences with the chance of their label, those whose label is probably wrong ranked first."""
    return suspect_labels(cleaned_corpus(spark, data_dir))


def fit_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier's per-class parameters: intercept, coefficient norm
    and non-zero coefficient count, one row per trained label."""
    model, labels, _ = train_and_save(spark, data_dir)
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    if len(labels) == 2 and len(coef) == 1:  # two classes share one row, which describes the second
        coef, intercepts = np.concatenate((-coef, coef)), np.concatenate((-intercepts, intercepts))
    rows = [(labels[i] if i < len(labels) else None, i, float(intercepts[i]),
             float((coef[i] ** 2).sum() ** 0.5), int((coef[i] != 0).sum()))
            for i in range(coef.shape[0])]
    return spark.createDataFrame(
        rows, "label string, label_index int, intercept double, coef_norm double, nonzero_coefs int")


def score_headlines_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored held-out headline; one row per input row."""
    model, labels = trained_model(spark, data_dir)
    rows = spread(read_table(spark, data_dir, "holdout_predictions")).select(
        "row_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.lit(None).cast("long").alias("ingested_at"), F.lit(None).cast("string").alias("source"))
    scored = score_to_results(model, labels, rows, keep=["row_id"])
    return scored.select("row_id", "sentiment", "confidence")


def explain_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored held-out headline, the terms that moved its class most."""
    model, labels = trained_model(spark, data_dir)
    return explain_predictions(spread(read_table(spark, data_dir, "holdout_predictions")), model, labels)


def challenge_stored_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model against every stored version on the same held-out rows."""
    model, labels = trained_model(spark, data_dir)
    return challenge_models(spread(read_table(spark, data_dir, "holdout_predictions")),
                            read_table(spark, data_dir, "model_labels"), model, labels)


def rescore_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How re-scoring the stored results with the current model would change
    them: rows by stored sentiment and new sentiment, with each pair's share
    of its stored sentiment's rows."""
    model, labels = trained_model(spark, data_dir)
    rescored = rescore_results(spread(read_table(spark, data_dir, "sentiment_results")), model, labels)
    pairs = rescored.groupBy("old_sentiment", "sentiment").agg(F.count(F.lit(1)).alias("rows"))
    per_old = Window.partitionBy("old_sentiment")
    return pairs.withColumn("share_of_old", F.col("rows") / F.sum("rows").over(per_old))
