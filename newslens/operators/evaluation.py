"""Classifier evaluation from one confusion table.

Every metric here is computed from counts by (model, true class, predicted
class): a table of at most models x classes^2 rows, so one aggregation over
the predictions feeds all of them.  The formulas are those of MLlib's
``MulticlassClassificationEvaluator`` (accuracy, weighted F1, per-class F1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.session import work_dir

UNKNOWN = "unknown"


def predicted_index() -> Column:
    """The predicted class index, the prediction truncated to an integer."""
    return F.expr("try_cast(prediction AS INT)")


def decode_predictions(pred: DataFrame, labels: DataFrame,
                       keep: list[str] | None = None) -> DataFrame:
    """``sentiment`` = the model's label at the predicted index ('unknown' if none),
    ``confidence`` = the largest class probability."""
    keep = keep if keep is not None else ["row_id", F.col("text").alias("headline")]
    lookup = broadcast_if_small(labels.select(
        "model_version", F.col("label_index").alias("_pi"), F.col("label").alias("_pl")))
    joined = pred.withColumn("_pi", predicted_index()).join(lookup, ["model_version", "_pi"], "left")
    return joined.select(*keep, F.coalesce("_pl", F.lit(UNKNOWN)).alias("sentiment"),
                         F.array_max("probability").alias("confidence"))


def prediction_counts(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """All predictions counted by (model, label string, predicted index) in one
    pass, then looked up in the model label lists.

    The aggregation shrinks the predictions to at most models x labels x
    classes rows before any join, and that small table is computed once for
    every metric.  ``true_index`` is null for rows that are not evaluated
    (null label, or a label not exactly in the model's list); ``predicted`` is
    the label at the predicted index or 'unknown'.
    """
    work_dir(pred.sparkSession)
    counts = (pred.groupBy("model_version", "label", predicted_index().alias("pred_index"))
              .agg(F.count(F.lit(1)).alias("count")).checkpoint())
    lab = labels.select("model_version", "label", F.col("label_index").alias("true_index"))
    names = labels.select("model_version", F.col("label_index").alias("pred_index"),
                          F.col("label").alias("_pl"))
    return (counts.join(lab, ["model_version", "label"], "left")
            .join(names, ["model_version", "pred_index"], "left")
            .withColumn("predicted", F.coalesce("_pl", F.lit(UNKNOWN))).drop("_pl"))


def confusion_counts(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluated rows by model, true class and predicted class (names and indices)."""
    return (prediction_counts(pred, labels).where(F.col("true_index").isNotNull())
            .select("model_version", "label", "true_index", "predicted", "pred_index", "count"))


def confusion_matrix(confusion: DataFrame) -> DataFrame:
    """The confusion counts by label name: ``model_version, label, predicted, count``."""
    return confusion.select("model_version", "label", "predicted", "count")


def accuracy(confusion: DataFrame) -> DataFrame:
    """Evaluated rows and the share whose predicted index equals the true index."""
    return (confusion.groupBy("model_version")
            .agg(F.sum("count").alias("rows"),
                 F.sum(F.when(F.col("true_index") == F.col("pred_index"), F.col("count")).otherwise(0))
                 .alias("_ok"))
            .select("model_version", F.col("rows").cast("long"),
                    (F.col("_ok") / F.col("rows")).alias("accuracy")))


def per_class_f1(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """F1 of every class in each evaluated model's label list, plus its support.

    ``f1 = 2TP / (2TP + FP + FN) = 2TP / (support + predicted)``; a class never
    true and never predicted scores 0.
    """
    # Each confusion row speaks once for its true class and once for its predicted one.
    none = F.lit(0).cast("long")
    hit = F.when(F.col("true_index") == F.col("pred_index"), F.col("count")).otherwise(none)
    sides = F.array(
        F.struct(F.col("true_index").alias("label_index"), hit.alias("tp"), F.col("count").alias("support"),
                 none.alias("predicted")),
        F.struct(F.col("pred_index").alias("label_index"), none.alias("tp"), none.alias("support"),
                 F.col("count").alias("predicted")))
    counts = (confusion.select("model_version", F.inline(sides)).groupBy("model_version", "label_index")
              .agg(*[F.sum(c).alias(c) for c in ("tp", "support", "predicted")]))
    models = confusion.select("model_version").distinct()
    classes = labels.select("model_version", "label_index", "label").join(models, "model_version")
    stats = (classes.join(counts, ["model_version", "label_index"], "left")
             .fillna(0, subset=["tp", "support", "predicted"]))
    denom = F.col("support") + F.col("predicted")
    f1 = F.when(denom > 0, 2.0 * F.col("tp") / denom).otherwise(F.lit(0.0))
    return stats.select("model_version", "label", "label_index", f1.alias("f1"),
                        F.col("support").cast("long"))


def weighted_f1(class_f1: DataFrame) -> DataFrame:
    """Per-class F1 weighted by each class's share of true labels."""
    return (class_f1.groupBy("model_version")
            .agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1")))


def macro_f1(class_f1: DataFrame) -> DataFrame:
    """Plain mean of per-class F1 over the model's whole label list."""
    return class_f1.groupBy("model_version").agg(F.avg("f1").alias("macro_f1"))


def compare_models(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """One scorecard row per model version present in the predictions."""
    counts = prediction_counts(pred, labels)
    confusion = (counts.where(F.col("true_index").isNotNull())
                 .select("model_version", "label", "true_index", "predicted", "pred_index", "count"))
    class_f1 = per_class_f1(confusion, labels)
    totals = counts.groupBy("model_version").agg(F.sum("count").alias("rows"))
    classes = labels.groupBy("model_version").agg(F.count(F.lit(1)).cast("int").alias("classes"))
    acc = accuracy(confusion)
    out = (totals.join(classes, "model_version", "left")
           .join(acc.withColumnRenamed("rows", "_evaluated"), "model_version", "left")
           .join(weighted_f1(class_f1), "model_version", "left")
           .join(macro_f1(class_f1), "model_version", "left"))
    return out.select("model_version", F.coalesce("classes", F.lit(0)).alias("classes"),
                      F.col("rows").cast("long"),
                      (F.col("rows") - F.coalesce("_evaluated", F.lit(0))).cast("long").alias("dropped"),
                      "accuracy", "weighted_f1", "macro_f1")


def confidence_calibration(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model version and confidence decile (top class probability, bins of
    0.1, the last one closed), the evaluated rows, the mean confidence and the
    accuracy -- whether a confidence threshold would pick reliable rows.

    Predictions are aggregated by (model, label, predicted index, decile) in
    one pass before the small lookup in the label lists.
    """
    confidence = F.array_max("probability")
    decile = F.least(F.floor(confidence * 10), F.lit(9)).cast("int")
    counts = (pred.groupBy("model_version", "label", predicted_index().alias("pred_index"),
                           decile.alias("decile"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(confidence).alias("_conf")))
    lab = labels.select("model_version", "label", F.col("label_index").alias("true_index"))
    evaluated = counts.join(broadcast_if_small(lab), ["model_version", "label"])
    correct = F.when(F.col("true_index") == F.col("pred_index"), F.col("rows")).otherwise(0)
    return (evaluated.groupBy("model_version", "decile")
            .agg(F.sum("rows").cast("long").alias("rows"), F.sum("_conf").alias("_conf"),
                 F.sum(correct).alias("_ok"))
            .select("model_version", "decile", "rows", (F.col("_conf") / F.col("rows")).alias("mean_confidence"),
                    (F.col("_ok") / F.col("rows")).alias("accuracy")))
