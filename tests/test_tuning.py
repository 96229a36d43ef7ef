"""Tuning, phrases and confidence curves against plain versions."""

import os
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from newslens.operators.calibration import confidence_curves
from newslens.operators.tuning import suspect_labels, tune_classifier, with_fold
from newslens.plans.corpus import cleaned_corpus


def test_folds_hold_equal_sentences_together(spark, sf001):
    folds = with_fold(cleaned_corpus(spark, sf001), 3)
    assert folds.groupBy("text").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and max(sizes) < 1.2 * min(sizes)


def test_tuning_chooses_the_best_setting(spark, sf001):
    model, report = tune_classifier(cleaned_corpus(spark, sf001), reg_params=(0.01, 100.0))
    rows = {r.reg_param: r for r in report.collect()}
    assert rows[0.01].chosen and not rows[100.0].chosen
    assert rows[0.01].accuracy >= 0.8 and rows[0.01].macro_f1 > rows[100.0].macro_f1
    assert model.stages[-1].getRegParam() == 0.01
    empty, report = tune_classifier(cleaned_corpus(spark, sf001).where("false"), reg_params=(0.01,))
    assert empty is None and report.count() == 1


def test_planted_wrong_labels_are_suspect(spark, sf001):
    corpus = cleaned_corpus(spark, sf001).where(F.col("label").isin("neutral", "positive", "negative"))
    planted = F.crc32("text") % 100 == 7
    wrong = F.when(F.col("label") == "neutral", "positive").otherwise("neutral")
    rows = corpus.withColumn("label", F.when(planted, wrong).otherwise(F.col("label"))).withColumn("planted", planted)
    found = suspect_labels(rows).join(rows.dropDuplicates(["text", "label"]), ["text", "label"])
    seen = [(r.planted, r.suggested is not None, r["rank"], r.copies) for r in found.collect()]
    assert sum(s[3] for s in seen) == rows.count()
    hits = [s[1] for s in seen if s[0]]
    assert hits and sum(hits) >= 0.6 * len(hits)
    assert sum(s[1] for s in seen) < 0.05 * len(seen)
    assert sorted(s[2] for s in seen if s[1]) == list(range(1, 1 + sum(s[1] for s in seen)))
    assert suspect_labels(rows.where("false")).count() == 0


def test_confidence_curves_equal_plain_merging(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    labels = {(r.model_version, r.label): r.label_index for r in read("model_labels").collect()}
    rows = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in read("holdout_predictions").collect():
        if (r.model_version, r.label) in labels:
            point = rows[r.model_version][max(r.probability)]
            point[0] += int(r.prediction) == labels[r.model_version, r.label]
            point[1] += 1
    expected = {}
    for version, points in rows.items():
        steps = []
        for confidence in sorted(points):
            steps.append([confidence, confidence, *points[confidence]])
            while len(steps) > 1 and Fraction(steps[-2][2], steps[-2][3]) >= Fraction(steps[-1][2], steps[-1][3]):
                _, end, right, n = steps.pop()
                steps[-1][1:] = end, steps[-1][2] + right, steps[-1][3] + n
        expected |= {(version, a): (b, n, right / n) for a, b, right, n in steps}
    found = confidence_curves(read("holdout_predictions"), read("model_labels")).collect()
    assert {(r.model_version, r.confidence_from): (r.confidence_to, r.rows, r.calibrated) for r in found} == expected
