"""Corpus jobs over the stored ``headline_corpus`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import corpus as C
from newslens.operators import feed as FD
from newslens.schemas import CORPUS
from newslens.session import fresh_dir, work_dir
from newslens.sinks.topic import publish_news_files
from newslens.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus, read with its declared two-string schema."""
    return spark.read.schema(CORPUS).parquet(table_path(data_dir, "headline_corpus"))


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_corpus(corpus_table(spark, data_dir))


def clean_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both sentence and sentiment, renamed to ``text, label``."""
    return cleaned_corpus(spark, data_dir)


def extract_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayable headlines: every non-null, non-empty sentence, repeats kept."""
    return C.extract_headlines(corpus_table(spark, data_dir))


def split_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of the cleaned corpus, keyed on the text."""
    return C.split_train_test(cleaned_corpus(spark, data_dir)).select("text", "label", "split")


def split_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the cleaned corpus and in its training and test splits."""
    return C.split_sizes(C.split_train_test(cleaned_corpus(spark, data_dir)))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label of the cleaned corpus, to check class balance before training."""
    return C.label_distribution(cleaned_corpus(spark, data_dir))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights N / (K * count) over the cleaned corpus."""
    return C.class_weights(cleaned_corpus(spark, data_dir))


def attach_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned corpus row with its class weight, ready for weighted training."""
    corpus = cleaned_corpus(spark, data_dir)
    return C.attach_weights(corpus, C.class_weights(corpus)).select("text", "label", "weight")


def index_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model index of every label: most frequent first, ties alphabetical."""
    return C.index_labels(cleaned_corpus(spark, data_dir))


def shuffle_rows_job(spark: SparkSession, data_dir: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """A repeatable random replay order of the replayable headlines."""
    return C.shuffle_rows(C.extract_headlines(corpus_table(spark, data_dir)), seed)


def replay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One replay cycle: the headlines stamped with the send time and source
    'synthetic'.  The messages carry no order, so none is made."""
    return FD.stamp_news(C.extract_headlines(corpus_table(spark, data_dir)))


def replay_corpus_job(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """One replay cycle of the corpus as news records, published as messages in
    ``topic_dir``, by default a new folder of the work folder."""
    work_dir(spark)
    records = replay_records(spark, data_dir).checkpoint()
    publish_news_files(FD.encode_news(records), topic_dir or fresh_dir(spark, "topic"))
    return records


# The same results stated in plain SQL over the stored tables, for tests.
CLEAN_CORPUS_SQL = """
SELECT sentence AS text, sentiment AS label
FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
"""

EXTRACT_HEADLINES_SQL = """
SELECT sentence AS headline FROM headline_corpus
WHERE sentence IS NOT NULL AND length(sentence) > 0
"""

LABEL_DISTRIBUTION_SQL = """
SELECT sentiment AS label, count(*) AS count
FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
GROUP BY sentiment ORDER BY sentiment
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (
  SELECT sentiment AS label, count(*) AS count
  FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
  GROUP BY sentiment)
SELECT label, count,
       CAST(sum(count) OVER () AS DOUBLE) / (count(*) OVER () * count) AS weight
FROM c
"""

ATTACH_WEIGHTS_SQL = """
WITH t AS (
  SELECT sentence AS text, sentiment AS label
  FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL),
c AS (SELECT label, count(*) AS n FROM t GROUP BY label),
w AS (SELECT label, CAST(sum(n) OVER () AS DOUBLE) / (count(*) OVER () * n) AS weight FROM c)
SELECT t.text, t.label, coalesce(w.weight, 1.0) AS weight FROM t LEFT JOIN w USING (label)
"""

INDEX_LABELS_SQL = """
WITH c AS (
  SELECT sentiment AS label, count(*) AS count
  FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
  GROUP BY sentiment)
SELECT label, CAST(row_number() OVER (ORDER BY count DESC, label) - 1 AS INTEGER) AS label_index, count
FROM c
"""

# The split is the first 32 bits of md5('42:' || text) over 2^32, below 0.2 = test.
SPLIT_TRAIN_TEST_SQL = """
SELECT sentence AS text, sentiment AS label,
       CASE WHEN CAST(('0x' || substr(md5('42:' || sentence), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
"""

SPLIT_SIZES_SQL = """
WITH s AS (""" + SPLIT_TRAIN_TEST_SQL + """)
SELECT count(*) AS total,
       count(*) FILTER (WHERE split = 'train') AS train,
       count(*) FILTER (WHERE split = 'test') AS test
FROM s
"""
