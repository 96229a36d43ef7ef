"""Whole jobs without an SQL statement, checked against brute force or their laws."""

import math
import time

from pyspark.sql import functions as F
from newslens.operators.scoring import score_to_results
from newslens.operators.topic import parse_news_topic
from newslens.plans import corpus, feed, topic, training
from tests.helpers import rows_of


def test_ingest_lag_quantiles_against_exact_ranks(spark, sf001):
    got = {r.source: r for r in topic.ingest_lag_quantiles_job(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/news_topic.parquet")
    parsed = parse_news_topic(raw, keep=["broker_ts"]).where(F.col("ingested_at").isNotNull())
    lags = (parsed.select("source", (F.unix_millis("broker_ts") - F.col("ingested_at")).alias("lag"))
            .groupBy("source").agg(F.sort_array(F.collect_list("lag")).alias("v")).collect())
    assert len(got) == len(lags)
    for source, vals in lags:
        r = got[source]
        n = len(vals)
        assert r.records == n and r.late == sum(1 for v in vals if v > 600000)
        for q, v in ((0.5, r.p50_lag_ms), (0.99, r.p99_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_replay_is_one_shuffled_cycle_sent_now(spark, sf001):
    started = int(time.time() * 1000)
    rows = corpus.replay_corpus_job(spark, sf001).collect()
    finished = int(time.time() * 1000)
    headlines = [r.headline for r in corpus.extract_headlines_job(spark, sf001).collect()]
    assert sorted(r.headline for r in rows) == sorted(headlines)
    assert {r.source for r in rows} == {"synthetic"}
    assert all(started <= r.timestamp <= finished for r in rows)


def test_merge_keeps_every_row_of_both_feeds(spark, sf001):
    merged = feed.merge_live_and_replay_job(spark, sf001)
    live = feed.ingest_news_feed_job(spark, sf001).count()
    replay = corpus.extract_headlines_job(spark, sf001).count()
    assert merged.count() == live + replay
    assert merged.where(F.col("source") == "synthetic").count() >= replay


def test_encoded_feed_records_parse_back(spark, sf001):
    records = feed.ingest_news_feed_job(spark, sf001)
    encoded = feed.encode_news_records_job(spark, sf001)
    assert encoded.count() == records.count()
    assert all(r.value.startswith('{"headline":') and ", " not in r.value[:12] for r in encoded.collect())
    back = parse_news_topic(encoded.select("id", F.encode("value", "UTF-8").alias("value")), keep=["id"])
    expected = {(r.id, r.headline, r.timestamp, r.source) for r in records.collect() if r.headline}
    assert {(r.id, r.text, r.ingested_at, r.source) for r in back.collect()} == expected


def test_rejected_records_are_stored_with_their_reason(spark, tiny, scratch):
    verdicts = topic.quarantine_bad_records_job(spark, tiny, f"{scratch}/rejects")
    rejected = verdicts.where("reason is not null").collect()
    assert rejected and rows_of(spark.read.parquet(f"{scratch}/rejects").collect()) == rows_of(rejected)


def test_batch_scoring_gives_every_row_and_mostly_its_label(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/holdout_predictions.parquet")
    scored = training.score_headlines_batch_job(spark, sf001)
    assert sorted(r.row_id for r in scored.collect()) == sorted(r.row_id for r in stored.collect())
    labelled = stored.where(F.col("label").isin("neutral", "positive", "negative")).join(scored, "row_id")
    agreed, n = labelled.agg(F.count_if(F.col("label") == F.col("sentiment")), F.count("*")).first()
    assert n > 0 and agreed >= 0.8 * n


def test_rescore_changes_cover_every_stored_row(spark, tiny):
    got = training.rescore_changes_job(spark, tiny).collect()
    assert sum(r.rows for r in got) == spark.read.parquet(f"{tiny}/sentiment_results.parquet").count()
    shares = {}
    for r in got:
        shares[r.old_sentiment] = shares.get(r.old_sentiment, 0.0) + r.share_of_old
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
