"""The classifier pipeline: structure, scoring invariants, persistence, quality."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from newslens.operators import scoring as S
from newslens.operators.training import (build_pipeline, evaluation_metrics, fit_classifier, model_labels,
                                         )
from newslens.operators.corpus import clean_corpus
from newslens.sinks.models import load_model, save_model

TEN = [  # 4 positive, 3 negative, 3 neutral lower-case sentences, made up for the test
    ("shipping group lifts its dividend after record orders", "positive", 1.0),
    ("bank raises profit guidance on strong lending", "positive", 1.0),
    ("miner reports record output and higher profit", "positive", 1.0),
    ("retailer wins large contract and lifts sales", "positive", 1.0),
    ("retailer warns on orders and closes stores", "negative", 1.0),
    ("airline cuts jobs after profit warning", "negative", 1.0),
    ("steel maker posts loss as orders fall", "negative", 1.0),
    ("the board meets in march to review the dividend", "neutral", 1.0),
    ("annual general meeting set for april", "neutral", 1.0),
    ("company to publish results on monday", "neutral", 1.0),
]


def test_pipeline_has_six_stages(spark):
    assert len(build_pipeline().getStages()) == 6


def test_fit_ten_rows_and_score_each(spark):
    df = spark.createDataFrame(TEN, "text string, label string, weight double")
    model = fit_classifier(df)
    assert model_labels(model) == ["positive", "negative", "neutral"]
    out = S.score(model, df.select("text"))
    assert out.count() == 10
    assert {"prediction", "probability"} <= set(out.columns)
    sums = out.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(math.isclose(r.s, 1.0) for r in sums.collect())


def test_serving_model_scores_unseen_labels_and_tokenless_text(spark, small_model):
    model, labels, _ = small_model
    parsed = spark.createDataFrame([("Profit up", 1, "A"), ("Profit up", 2, "B"), ("!!", 3, None), (" ", 4, "C")],
                                   "text string, ingested_at long, source string")
    rows = S.score_to_results(model, labels, parsed).collect()
    assert len(rows) == 4
    assert rows[0].sentiment == rows[1].sentiment and rows[0].confidence == rows[1].confidence
    assert all(r.confidence >= 1 / len(labels) - 1e-12 for r in rows)
    assert all(r.sentiment in labels for r in rows)


def test_label_decoding_out_of_range(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (5.0,)], "prediction double")
    got = [r.sentiment for r in S.decode_label(df, ["a", "b", "c"]).collect()]
    assert got == ["a", "c", "unknown"]


def test_saved_model_predicts_the_same(spark, small_model, scratch):
    model, labels, _ = small_model
    save_model(model, scratch)
    loaded, loaded_labels = load_model(spark, scratch)
    assert loaded_labels == labels
    df = spark.createDataFrame([("Profit climbs at bank",), ("Loss widens",)], "text string")
    a = [r.probability.toArray().tolist() for r in S.score(model, df).collect()]
    b = [r.probability.toArray().tolist() for r in S.score(loaded, df).collect()]
    assert a == b


def test_to_results_keeps_the_table_columns(spark):
    df = spark.createDataFrame([("h", "positive", 0.9, 1, "s", "extra")],
                               "headline string, sentiment string, confidence double, ingested_at long, "
                               "source string, other string")
    assert S.to_results(df).columns == ["headline", "sentiment", "confidence", "ingested_at", "source"]


def test_served_coefficients_are_dense_and_score_alike(spark, small_model):
    model = small_model[0]
    served = S.serving_model(model)
    assert type(model.stages[-1].coefficientMatrix).__name__ == "SparseMatrix"
    assert type(served.stages[-1].coefficientMatrix).__name__ == "DenseMatrix"
    features = PipelineModel(served.stages[:-1]).transform(spark.createDataFrame([(t[0],) for t in TEN] + [("",)], "text string"))
    found, plain = (m.stages[-1].transform(features).select("text", "rawPrediction", "probability", "prediction").collect()
                    for m in (served, model))
    assert found == plain


def test_fitting_passes_read_hashed_terms_from_memory(spark, monkeypatch):
    seen, plain = [], IDF._fit

    def fit(self, df):
        seen.append((df.columns, df.storageLevel.useMemory))
        return plain(self, df)

    monkeypatch.setattr(IDF, "_fit", fit)
    df = spark.createDataFrame([(t[0], "a" if i % 2 else "b", 1.0) for i, t in enumerate(TEN)], "text string, label string, weight double")
    assert len(fit_classifier(df).stages) == 6
    assert seen == [(["raw_features", "label", "weight"], True)]


def test_evaluation_reads_dense_coefficients(spark, small_model, monkeypatch):
    seen, plain = [], LogisticRegressionModel._transform

    def transform(self, df):
        seen.append(type(self.coefficientMatrix).__name__)
        return plain(self, df)

    monkeypatch.setattr(LogisticRegressionModel, "_transform", transform)
    model, labels, _ = small_model
    found = evaluation_metrics(model, spark.createDataFrame([(t[0], labels[0]) for t in TEN], "text string, label string"))
    assert found.count() == 3 + len(labels)
    assert seen == ["DenseMatrix"]
