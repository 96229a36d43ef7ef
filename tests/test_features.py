"""Text features against brute-force Python versions of their definitions."""

import math
import re
from collections import Counter

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from newslens.operators import features as FX
from newslens.operators.corpus import clean_corpus

# Texts made up for the test, with non-ASCII letters, numbers and stop words.
TEXTS = ["Über profit up 5.25% in Q3_x", "profit DOWN, loss widens", "a", "", "   ",
         "Profit profit PROFIT earnings", "naïve café résumé", "Earnings beat; loss narrows"]


def texts_df(spark, texts=TEXTS):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def brute_tokens(text):
    return [t for t in re.split(r"[^a-zA-Z0-9_]+", text.lower()) if len(t) >= 2]


def test_tokenize_matches_definition(spark):
    got = {r.text: r.tokens for r in FX.tokenize(texts_df(spark)).collect()}
    for t in TEXTS:
        assert got[t] == brute_tokens(t)
    assert got["Über profit up 5.25% in Q3_x"] == ["ber", "profit", "up", "25", "in", "q3_x"]


def test_tokenize_on_corpus(spark, sf001):
    df = clean_corpus(spark.read.parquet(f"{sf001}/headline_corpus.parquet"))
    for r in FX.tokenize(df).collect():
        assert r.tokens == brute_tokens(r.text)


def test_stop_words_keep_order_and_repeats(spark):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(stop) == 181 and {"not", "no", "up", "down", "above", "below"} <= stop
    got = FX.remove_stop_words(FX.tokenize(texts_df(spark))).collect()
    for r in got:
        assert r.filtered_tokens == [t for t in r.tokens if t not in stop]
    by_text = {r.text: r.filtered_tokens for r in got}
    assert by_text["Profit profit PROFIT earnings"] == ["profit", "profit", "profit", "earnings"]


def test_term_document_frequency(spark):
    filtered = FX.remove_stop_words(FX.tokenize(texts_df(spark)))
    docs = [set(r.filtered_tokens) for r in filtered.collect()]
    n = len(docs)
    got = {r.term: (r.doc_count, r.idf) for r in FX.term_document_frequency(filtered).collect()}
    expected = Counter(t for d in docs for t in d)
    assert set(got) == set(expected)
    for term, count in expected.items():
        assert got[term][0] == count
        assert abs(got[term][1] - math.log((n + 1) / (count + 1))) < 1e-12


def test_hash_buckets_are_pinned(spark):
    df = spark.createDataFrame([(["profit"],), (["loss"],), (["earnings"],)], "filtered_tokens array<string>")
    got = [r.bucket for r in FX.hash_terms(df.withColumn("text", F.lit("x"))).collect()]
    assert sorted(got) == sorted([5096, 5329, 532])


def test_hash_terms_counts_every_token(spark):
    filtered = FX.remove_stop_words(FX.tokenize(texts_df(spark)))
    sums = {r.text: r.s for r in FX.hash_terms(filtered).groupBy("text").agg(F.sum("tf").alias("s")).collect()}
    for r in filtered.collect():
        if r.filtered_tokens:
            assert sums[r.text] == len(r.filtered_tokens)
        else:
            assert r.text not in sums


def test_tf_idf_matches_formula(spark, tiny):
    filtered = FX.remove_stop_words(FX.tokenize(clean_corpus(
        spark.read.parquet(f"{tiny}/headline_corpus.parquet"))))
    filtered = filtered.withColumn("row", F.monotonically_increasing_id()).cache()
    n = filtered.count()
    terms = FX.hash_terms(filtered, keep=["row"]).collect()
    df = Counter(r.bucket for r in terms)
    expected = {}
    for r in terms:
        d = df[r.bucket]
        w = r.tf * math.log((n + 1) / (d + 1)) if d >= 2 else 0.0
        if w != 0.0:
            expected[(r.row, r.bucket)] = w
    got = {(r.row, r.bucket): r.weight for r in FX.tf_idf(filtered, keep=["row"]).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
