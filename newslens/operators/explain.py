"""Which terms moved the model towards or away from the class it chose."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.sql import DataFrame, Window, functions as F

from newslens.functions.vectors import vector_entries
from newslens.operators.evaluation import predicted_index
from newslens.operators.scoring import serving_model


def _stage(model: PipelineModel, kind: type):
    return next(stage for stage in model.stages if isinstance(stage, kind))


def explain_predictions(headlines: DataFrame, model: PipelineModel, labels: list[str], id_col: str = "row_id") -> DataFrame:
    """Per headline and term: its part in the score of the chosen class, largest first, and a row for the intercept.

    ``headlines`` has ``id_col`` and ``text``; null texts count as empty. A term's part
    is its count times the bucket's IDF times the class's coefficient, so the
    parts and the intercept add up to the score before it becomes a
    probability. The intercept has rank 0 and no term.
    """
    spark = headlines.sparkSession
    regression = _stage(model, LogisticRegressionModel)
    coefficients, intercepts = regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()
    if len(coefficients) == 1:  # two classes share one row, which describes the second
        coefficients, intercepts = np.concatenate((-coefficients, coefficients)), np.concatenate((-intercepts, intercepts))
    weights = coefficients * _stage(model, IDFModel).idf.toArray()
    # As large as the model: an array of class weights for each bucket.
    buckets = spark.createDataFrame([(i, w) for i, w in enumerate(weights.T.tolist())], "bucket int, weights array<double>")
    scored = (serving_model(model).transform(headlines.select(id_col, F.coalesce("text", F.lit("")).alias("text")))
              .select(id_col, predicted_index().alias("class"), "filtered_tokens"))
    terms = (scored.select(id_col, "class", F.explode("filtered_tokens").alias("term"))
             .groupBy(id_col, "class", "term").agg(F.count("*").cast("int").alias("occurrences"))
             .withColumn("filtered_tokens", F.array("term")))
    bucket = F.get(vector_entries("raw_features"), F.lit(0))["index"]
    parts = (_stage(model, HashingTF).transform(terms).withColumn("bucket", bucket).join(F.broadcast(buckets), "bucket")
             .select(id_col, "class", "term", "occurrences",
                     (F.col("occurrences") * F.get("weights", F.col("class"))).alias("contribution")))
    intercept = F.get(F.array(*map(F.lit, intercepts.tolist())), F.col("class"))
    parts = parts.unionByName(scored.select(id_col, "class", F.lit(None).cast("string").alias("term"), F.lit(0).alias("occurrences"),
                                            intercept.alias("contribution")))
    headline = Window.partitionBy(id_col)
    rank = F.row_number().over(headline.orderBy(F.col("term").isNotNull(), F.desc(F.abs("contribution")), "term")) - 1
    return parts.select(id_col, F.get(F.array(*map(F.lit, labels)), F.col("class")).alias("sentiment"),
                        F.sum("contribution").over(headline).alias("score"), rank.cast("int").alias("rank"),
                        "term", "occurrences", "contribution")
