"""The parts of a prediction add up to the model's own score."""

from pyspark.ml.functions import vector_to_array

from newslens.operators.explain import explain_predictions
from newslens.operators.scoring import serving_model


def test_parts_add_up_to_the_score(spark, small_model):
    model, labels, _ = small_model
    texts = ["Profit rises, profit up 10 percent", "Sales fell and the loss widened", "", None, "the of and", "zzzunknown word word"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id int, text string")
    found = explain_predictions(rows, model, labels).collect()
    scored = serving_model(model).transform(rows.fillna("")).select("row_id", "prediction", vector_to_array("rawPrediction").alias("raw")).collect()
    for r in scored:
        own = sorted((f for f in found if f.row_id == r.row_id), key=lambda f: f["rank"])
        assert [f["rank"] for f in own] == list(range(len(own))) and own[0].term is None
        assert {f.sentiment for f in own} == {labels[int(r.prediction)]}
        assert abs(sum(f.contribution for f in own) - r.raw[int(r.prediction)]) < 1e-9
        assert all(abs(f.score - r.raw[int(r.prediction)]) < 1e-9 for f in own)
    assert {f.term: f.occurrences for f in found if f.row_id == 0 and f.term} == {
        "profit": 2, "rises": 1, "10": 1, "percent": 1}
