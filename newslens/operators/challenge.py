"""A new model against stored ones, on the rows those were evaluated on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.operators.scoring import score_to_results


def challenge_models(predictions: DataFrame, model_labels: DataFrame, model: PipelineModel,
                     labels: list[str]) -> DataFrame:
    """Per stored version: rows that it, the new ``model``, or only one of them has right.

    A row is evaluated when its label is one that its version was trained on.
    ``replace`` says that the new model has more rows right.
    """
    names = model_labels.groupBy("model_version").agg(
        F.map_from_entries(F.collect_set(F.struct("label_index", "label"))).alias("names"))
    old = F.col("names")[F.expr("try_cast(prediction AS INT)")]
    rows = (predictions.join(broadcast_if_small(names), "model_version")
            .where(F.array_contains(F.map_values("names"), F.col("label")))
            .select("model_version", "label", F.coalesce(old == F.col("label"), F.lit(False)).alias("old"),
                    F.coalesce("text", F.lit("")).alias("text"),
                    F.lit(None).cast("long").alias("ingested_at"), F.lit(None).cast("string").alias("source")))
    scored = (score_to_results(model, labels, rows, keep=["model_version", "label", "old"])
              .select("model_version", "old", (F.col("sentiment") == F.col("label")).alias("new")))
    return (scored.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("old").alias("old_right"), F.count_if("new").alias("new_right"),
                 F.count_if(F.col("old") & ~F.col("new")).alias("only_old"),
                 F.count_if(F.col("new") & ~F.col("old")).alias("only_new"))
            .withColumn("replace", F.col("new_right") > F.col("old_right")))
