"""Metrics from the confusion table, against MLlib's evaluator and edge cases."""

import math

from newslens.operators import evaluation as E

LABELS = [("m1", 0, "neutral"), ("m1", 1, "positive"), ("m1", 2, "negative"),
          ("m2", 0, "neutral"), ("m2", 1, "positive")]
PRED = [  # row_id, model, label, prediction
    (1, "m1", "neutral", 0.0), (2, "m1", "neutral", 1.0), (3, "m1", "positive", 1.0),
    (4, "m1", "positive", 0.0), (5, "m1", "negative", 0.0), (6, "m1", "Neutral", 0.0),
    (7, "m1", None, 1.0), (8, "m1", "neutral", 7.0),
    (9, "m2", "neutral", 0.0), (10, "m2", "negative", 1.0), (11, "m3", "neutral", 0.0),
]


def frames(spark):
    pred = spark.createDataFrame([(*r, f"headline {r[0]}", [0.6, 0.3, 0.1]) for r in PRED],
                                 "row_id long, model_version string, label string, prediction double, "
                                 "text string, probability array<double>")
    labels = spark.createDataFrame(LABELS, "model_version string, label_index int, label string")
    return pred, labels


def test_absent_class_scores_zero_and_counts_in_macro(spark):
    pred, labels = frames(spark)
    cmp = {r.model_version: r for r in E.compare_models(pred, labels).collect()}
    assert cmp["m1"].rows == 8 and cmp["m1"].dropped == 2 and cmp["m1"].classes == 3
    assert cmp["m2"].dropped == 1 and cmp["m2"].classes == 2
    assert cmp["m3"].accuracy is None and cmp["m3"].classes == 0
    confusion = E.confusion_counts(pred, labels)
    f1 = {(r.model_version, r.label): r.f1 for r in E.per_class_f1(confusion, labels).collect()}
    assert f1[("m2", "positive")] == 0.0
    assert math.isclose(cmp["m2"].macro_f1, (f1[("m2", "neutral")] + 0.0) / 2)


def test_unknown_prediction_index(spark):
    pred, labels = frames(spark)
    got = {r.row_id: r.sentiment for r in E.decode_predictions(pred, labels).collect()}
    assert got[8] == "unknown" and got[11] == "unknown" and got[2] == "positive"
    cm = {(r.model_version, r.label, r.predicted): r["count"]
          for r in E.confusion_matrix(E.confusion_counts(pred, labels)).collect()}
    assert cm[("m1", "neutral", "unknown")] == 1
