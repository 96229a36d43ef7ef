"""Feature jobs: the classifier's view of every cleaned corpus row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import features as FX
from newslens.operators import phrases
from newslens.plans.corpus import cleaned_corpus
from newslens.session import fresh_dir


def select_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that tell the sentiments apart, saved under the work folder as features for training."""
    folder = fresh_dir(spark, "phrases")
    phrases.select_phrases(cleaned_corpus(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.tokenize(cleaned_corpus(spark, data_dir))


def filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.remove_stop_words(tokenized(spark, data_dir))


def tokenize_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every cleaned corpus row, as the classifier sees them."""
    return tokenized(spark, data_dir).select("text", "tokens")


def remove_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens without English stop words, order and repeats kept."""
    return filtered(spark, data_dir).select("text", "filtered_tokens")


def term_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every term after tokenising and stop-word removal."""
    return FX.term_document_frequency(filtered(spark, data_dir))


def hash_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus row, term counts in the classifier's 10,000 hashed buckets."""
    return FX.hash_terms(filtered(spark, data_dir))


def tf_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus row, the non-zero TF-IDF weights of the hashed buckets."""
    return FX.tf_idf(filtered(spark, data_dir))


# Tokens: lower-case, cut at runs of characters other than [A-Za-z0-9_], keep 2+ characters.
TOKENIZE_CORPUS_SQL = """
SELECT sentence AS text,
       list_filter(regexp_split_to_array(lower(sentence), '[^a-zA-Z0-9_]+'), lambda x: length(x) >= 2) AS tokens
FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IS NOT NULL
"""

SELECT_PHRASES_SQL = """
WITH t AS (
  SELECT row_number() OVER () AS row, sentiment,
         list_filter(regexp_split_to_array(lower(sentence), '[^a-zA-Z0-9_]+'), lambda x: length(x) >= 2) AS w
  FROM headline_corpus WHERE sentence IS NOT NULL AND sentiment IN ('neutral', 'positive', 'negative')),
p AS (SELECT DISTINCT row, sentiment, w[i] || ' ' || w[i + 1] AS phrase FROM t, range(1, 10000) AS r(i) WHERE i < len(w)),
c AS (SELECT phrase, s.sentiment, count(*) FILTER (p.sentiment = s.sentiment) AS held, count(*) AS rows
      FROM p, (VALUES ('neutral'), ('positive'), ('negative')) AS s(sentiment) GROUP BY ALL HAVING count(*) >= 2),
n AS (SELECT s.sentiment, count(*) FILTER (t.sentiment = s.sentiment) AS class, count(*) AS total
      FROM t, (VALUES ('neutral'), ('positive'), ('negative')) AS s(sentiment) GROUP BY ALL),
x AS (
  SELECT phrase, sentiment, held, class * (rows / total) AS one, class * (1 - rows / total) AS none, class - held AS rest
  FROM c JOIN n USING (sentiment))
SELECT phrase, max(held) FILTER (sentiment = 'neutral') AS neutral, max(held) FILTER (sentiment = 'positive') AS positive,
       max(held) FILTER (sentiment = 'negative') AS negative,
       sum(CASE WHEN one > 0 THEN (held - one) ** 2 / one ELSE 0 END
           + CASE WHEN none > 0 THEN (rest - none) ** 2 / none ELSE 0 END) AS chi_squared
FROM x GROUP BY phrase HAVING chi_squared > 13.8155
"""
