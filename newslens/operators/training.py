"""The sentiment classifier: pipeline, class-weighted fit and held-out metrics."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.session import work_dir
from newslens.operators import evaluation as ev
from newslens.operators import features as fx
from newslens.operators.corpus import (DEFAULT_SEED, DEFAULT_TEST_FRACTION, attach_weights,
                                       class_weights, split_train_test)
from newslens.operators.scoring import with_dense_classifier

MAX_ITER = 100
REG_PARAM = 0.01
TRAINED = "trained"
# Each optimiser iteration is one Spark job over the training rows, so small
# corpora fit fastest in few partitions; large ones use every core.  Each
# partition also sends a gradient as large as the model in every iteration, so
# beyond one per core they grow in size before they grow in number.
ROWS_PER_FIT_PARTITION = 50_000
MOST_ROWS_PER_FIT_PARTITION = 500_000


def label_indexer(input_col: str = "label", output_col: str = "label_index") -> StringIndexer:
    """Most frequent label first, ties alphabetical; unseen or null labels are skipped."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid="skip",
                         stringOrderType="frequencyDesc")


def classifier(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> LogisticRegression:
    """Weighted logistic regression; multinomial above two classes, L2, standardised."""
    return LogisticRegression(labelCol="label_index", featuresCol="features", weightCol="weight",
                              maxIter=max_iter, regParam=reg_param)


def build_pipeline(num_features: int = fx.NUM_FEATURES, min_doc_freq: int = fx.MIN_DOC_FREQ,
                   max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> Pipeline:
    """Tokenise, drop stop words, hash, IDF, index labels, logistic regression."""
    return Pipeline(stages=[
        fx.tokenizer("text", "tokens"),
        fx.stop_words_remover("tokens", "filtered_tokens"),
        fx.hashing_tf("filtered_tokens", "raw_features", num_features),
        fx.idf("raw_features", "features", min_doc_freq),
        label_indexer(),
        classifier(max_iter, reg_param),
    ])


def fit_classifier(weighted_train: DataFrame, **params) -> PipelineModel:
    """Fit the whole pipeline on ``text, label, weight`` rows.

    The texts are split and hashed once; every fitting pass then reads the
    persisted term counts.
    """
    stages = build_pipeline(**params).getStages()
    first = next(i for i, s in enumerate(stages) if isinstance(s, Estimator))
    hashing = PipelineModel(stages[:first])
    hashed = hashing.transform(weighted_train).select("raw_features", "label", "weight").persist()
    try:
        fitted = Pipeline(stages=stages[first:]).fit(hashed)
    finally:
        hashed.unpersist()
    return PipelineModel([*hashing.stages, *fitted.stages])


def model_labels(model: PipelineModel) -> list[str]:
    """The index -> label list, read from the model's label indexer (found by type)."""
    from pyspark.ml.feature import StringIndexerModel
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labelsArray[0])
    raise ValueError("model has no label indexer")


def labels_frame(spark: SparkSession, labels: list[str], model_version: str = TRAINED) -> DataFrame:
    """The label list as a ``model_version, label_index, label`` table (class-sized)."""
    return spark.createDataFrame([(model_version, i, l) for i, l in enumerate(labels)],
                                 "model_version string, label_index int, label string")


def evaluation_metrics(model: PipelineModel, test: DataFrame) -> DataFrame:
    """``metric, label, value`` rows on the test split: accuracy, weighted_f1,
    macro_f1 and one f1 per trained label.  Test rows whose label was not
    trained are dropped by the label indexer before evaluation."""
    spark = test.sparkSession
    labels = model_labels(model)
    lab = labels_frame(spark, labels)
    pred = with_dense_classifier(model).transform(test.select("text", "label"))
    work_dir(spark)
    confusion = (
        pred.groupBy(F.col("label_index").cast("int").alias("true_index"),
                     ev.predicted_index().alias("pred_index"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("model_version", F.lit(TRAINED)).checkpoint())
    class_f1 = ev.per_class_f1(confusion, lab)
    acc = ev.accuracy(confusion).select(F.lit("accuracy").alias("metric"),
                                        F.lit(None).cast("string").alias("label"),
                                        F.col("accuracy").alias("value"))
    wf1 = ev.weighted_f1(class_f1).select(F.lit("weighted_f1").alias("metric"),
                                          F.lit(None).cast("string").alias("label"),
                                          F.col("weighted_f1").alias("value"))
    mf1 = ev.macro_f1(class_f1).select(F.lit("macro_f1").alias("metric"),
                                       F.lit(None).cast("string").alias("label"),
                                       F.col("macro_f1").alias("value"))
    per = class_f1.select(F.lit("f1").alias("metric"), "label", F.col("f1").alias("value"))
    return acc.unionByName(wf1).unionByName(mf1).unionByName(per)


def fit_partitions(weights: DataFrame, rows_per_partition: int | None = None) -> int:
    """Partitions for the rows that the class counts in ``weights`` add up to, without an upper limit.

    By default one per ``ROWS_PER_FIT_PARTITION`` rows up to the number of cores, and
    more only where they would exceed ``MOST_ROWS_PER_FIT_PARTITION`` rows.
    """
    rows = weights.agg(F.sum("count")).first()[0] or 0
    if rows_per_partition:
        return max(1, -(-rows // rows_per_partition))
    cores = weights.sparkSession.sparkContext.defaultParallelism
    return max(1, min(-(-rows // ROWS_PER_FIT_PARTITION), cores), -(-rows // MOST_ROWS_PER_FIT_PARTITION))


def train_model(corpus: DataFrame, seed: int = DEFAULT_SEED,
                test_fraction: float = DEFAULT_TEST_FRACTION, **params):
    """Split the cleaned corpus, weight the training rows, fit, and evaluate.

    Returns ``(model, metrics)``.  The weighted training split is fitted in as
    many partitions as :func:`fit_partitions` says. The class counts are
    computed once, for the row count and the weights.
    """
    split = split_train_test(corpus, test_fraction, seed)
    train = split.where(F.col("split") == "train").select("text", "label")
    test = split.where(F.col("split") == "test").select("text", "label")
    work_dir(train.sparkSession)
    weights = class_weights(train).checkpoint()
    model = fit_classifier(attach_weights(train, weights).repartition(fit_partitions(weights)), **params)
    return model, evaluation_metrics(model, test)
