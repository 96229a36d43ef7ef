"""Grouped cross-validation: choosing the classifier's regularisation and finding wrong labels."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from newslens.functions.hashing import seeded_unit
from newslens.functions.ordering import dense_positions
from newslens.operators.corpus import DEFAULT_SEED, attach_weights, class_weights
from newslens.operators.evaluation import predicted_index
from newslens.operators.reports import SENTIMENTS
from newslens.operators.scoring import with_dense_coefficients
from newslens.operators.training import build_pipeline, classifier, fit_classifier, fit_partitions, label_indexer
from newslens.session import work_dir

REG_PARAMS = (0.001, 0.01, 0.1)


def with_fold(corpus: DataFrame, folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``, which follows from the seed and the text, so equal sentences share one."""
    return corpus.withColumn("fold", F.least(F.floor(seeded_unit(seed, F.col("text")) * folds), F.lit(folds - 1)).cast("int"))


def _folds(rows: DataFrame, folds: int) -> Iterator[tuple[list[str], DataFrame, DataFrame]]:
    """Per fold: the labels by index, and features of the other folds and of its own.

    Document frequencies and class weights come from the other folds alone. A
    fold is passed over if the others hold fewer than two classes.
    """
    for fold in range(folds):
        known = rows.where(F.col("fold") != fold)
        weights = class_weights(known).checkpoint()
        if weights.count() < 2:
            continue
        train = attach_weights(known, weights).repartition(fit_partitions(weights))
        features = Pipeline(stages=build_pipeline().getStages()[:-2]).fit(train)
        index = label_indexer().fit(train)
        train = index.transform(features.transform(train)).select("features", "label_index", "weight").persist()
        test = features.transform(rows.where(F.col("fold") == fold)).select("features", "text", "label").persist()
        yield list(index.labelsArray[0]), train, test
        train.unpersist()
        test.unpersist()


def _scores(counts: dict[tuple[str, str], int]) -> tuple[float, float]:
    """Accuracy and mean F1 of the three classes from rows by (label, predicted label)."""
    total = sum(counts.values())
    f1 = []
    for s in SENTIMENTS:
        right, sure = counts.get((s, s), 0), sum(n for pair, n in counts.items() for label in pair if label == s)
        f1.append(2 * right / sure if sure else 0.0)
    return sum(n for (a, b), n in counts.items() if a == b) / total if total else 0.0, sum(f1) / len(f1)


def tune_classifier(corpus: DataFrame, reg_params: tuple[float, ...] = REG_PARAMS, folds: int = 3,
                    seed: int = DEFAULT_SEED) -> tuple[PipelineModel | None, DataFrame]:
    """The model with the best ``reg_param``, trained on all rows, and a row of scores for each setting.

    ``corpus`` has ``text`` and ``label``; only the three sentiments take part. Each
    fold is scored by models whose features and class weights know nothing of
    it; the features are fitted once for all settings. The largest mean ``macro_f1``
    is chosen, ties to the stronger regularisation. Without rows there is no model.
    """
    spark = corpus.sparkSession
    work_dir(spark)
    rows = with_fold(corpus.where(F.col("label").isin(*SENTIMENTS)), folds, seed).select("text", "label", "fold").checkpoint()
    found: dict[float, list[tuple[float, float]]] = {r: [] for r in reg_params}
    for labels, train, test in _folds(rows, folds):
        for reg_param in reg_params:
            predicted = with_dense_coefficients(classifier(reg_param=reg_param).fit(train)).transform(test)
            # At most nine rows.
            counts = predicted.groupBy("label", predicted_index().alias("index")).count().collect()
            found[reg_param].append(_scores({(r["label"], labels[r["index"]]): r["count"] for r in counts}))
    means = {r: tuple(sum(s[k] for s in scores) / max(len(scores), 1) for k in (0, 1)) for r, scores in found.items()}
    chosen = max(reg_params, key=lambda r: (means[r][1], r))
    report = spark.createDataFrame([(r, *means[r], r == chosen) for r in reg_params],
                                   "reg_param double, accuracy double, macro_f1 double, chosen boolean")
    weights = class_weights(rows).checkpoint()
    if weights.count() < 2:
        return None, report
    weighted = attach_weights(rows.drop("fold"), weights).repartition(fit_partitions(weights)).persist()
    try:
        return fit_classifier(weighted, reg_param=chosen), report
    finally:
        weighted.unpersist()


def suspect_labels(corpus: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per text and label with the chance of that label, and for suspects a likelier one.

    Chances come from models that never saw the text. A class is likely for a row
    when its chance reaches the mean chance of that class over the rows labelled with
    it. A row is suspect if its most probable likely class is another than its
    label. ``rank`` begins with the clearest case and is null for other rows.
    """
    work_dir(corpus.sparkSession)
    rows = with_fold(corpus.where(F.col("label").isin(*SENTIMENTS)), folds, seed).select("text", "label", "fold").checkpoint()
    judged = rows.select("text", "label", F.lit(None).cast("map<string,double>").alias("chance")).limit(0)
    for labels, train, test in _folds(rows, folds):
        chances = F.map_from_arrays(F.array(*map(F.lit, labels)), vector_to_array("probability"))
        scored = with_dense_coefficients(classifier().fit(train)).transform(test)
        judged = judged.union(scored.select("text", "label", chances.alias("chance")).checkpoint())
    own = F.coalesce(F.try_element_at("chance", F.col("label")), F.lit(0.0))
    judged = (judged.groupBy("text", "label").agg(F.count("*").alias("copies"), F.first("chance").alias("chance"))
              .withColumn("label_probability", own).checkpoint())
    # One row with the threshold of each class.
    limits = judged.agg(F.map_from_entries(F.array(*[F.struct(F.lit(s), F.try_divide(
        F.sum(F.when(F.col("label") == s, F.col("label_probability") * F.col("copies"))),
        F.sum(F.when(F.col("label") == s, F.col("copies"))))) for s in SENTIMENTS])).alias("limits"))
    likely = F.array_max(F.transform(F.filter(F.map_entries("chance"), lambda e: e["value"] >= F.try_element_at("limits", e["key"])),
                                     lambda e: F.struct(e["value"].alias("chance"), e["key"].alias("label"))))
    found = judged.join(F.broadcast(limits)).withColumn("likely", likely)
    suspect = F.coalesce(F.col("likely.label") != F.col("label"), F.lit(False))
    found = found.select("text", "label", "copies", "label_probability", F.when(suspect, F.col("likely.label")).alias("suggested"),
                         F.when(suspect, F.col("likely.chance")).alias("suggested_probability")).checkpoint()
    clearest = [F.desc(F.col("suggested_probability") - F.col("label_probability")), F.col("text"), F.col("label")]
    ranked = dense_positions(found.where("suggested is not null"), clearest, "rank").withColumn("rank", F.col("rank") + 1)
    return ranked.unionByName(found.where("suggested is null").withColumn("rank", F.lit(None).cast("bigint")))
