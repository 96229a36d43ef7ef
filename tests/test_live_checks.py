"""Losses between topic and results, rising terms and known vocabulary, against plain Python. Texts are made up."""

import datetime
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.ml.feature import StopWordsRemover

from newslens.operators.reconciliation import reconcile
from newslens.operators.terms import trending_terms, vocabulary_coverage
from newslens.plans import reconciliation, training

DAY_MS = 86_400_000


def tokens(text):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    return [t for t in re.split(r"\W+", text.lower(), flags=re.A) if len(t) >= 2 and t not in stop]


def test_reconciliation_pairs_rows_one_to_one(spark):
    kept = [("a", 5, None), ("a", 5, "unknown"), ("a", 5, "x"), ("b", None, "x"), ("c", DAY_MS, "s" * 51),
            ("d", DAY_MS, "x"), ("e", 2 ** 62, "x")]
    stored = [("a", "neutral", 0.5, 5, "unknown"), ("d", "neutral", 0.5, DAY_MS, "x"), ("d", "positive", 0.5, DAY_MS, "x")]
    found = reconcile(spark.createDataFrame(kept, "text string, ingested_at long, source string"),
                      spark.createDataFrame(stored, "headline string, sentiment string, confidence double, "
                                                    "ingested_at long, source string"))
    assert {r.day: tuple(r)[1:] for r in found.collect()} == {
        datetime.date(1970, 1, 1): (3, 0, 1, 2, 0), datetime.date(1970, 1, 2): (2, 1, 2, 0, 1), None: (2, 1, 0, 1, 0)}


def test_repair_appends_what_is_lost_once(spark, tiny, scratch, small_model, monkeypatch):
    monkeypatch.setattr(reconciliation, "trained_model", lambda *_: small_model[:2])
    lost = sum(r.lost for r in reconciliation.topic_to_results_reconciliation_job(spark, tiny).collect())
    rows = reconciliation.repair_missing_results_job(spark, tiny, f"{scratch}/repairs").collect()
    assert len(rows) == lost > 0
    assert all(r.confidence >= 1 / len(small_model[1]) and r.source and r.ingested_at is not None for r in rows)
    assert reconciliation.repair_missing_results_job(spark, tiny, f"{scratch}/repairs").count() == 0


def test_trending_terms(spark, tiny):
    results = spark.read.parquet(f"{tiny}/sentiment_results.parquet")
    counts, total = defaultdict(Counter), Counter()
    for r in {tuple(r) for r in results.select("headline", "sentiment", "confidence", "ingested_at", "source").collect()}:
        day = r[3] // DAY_MS
        total[day] += 1
        counts[day].update(set(tokens(r[0])))
    expected = set()
    for day in total:
        before = sum(total[day - k] for k in range(1, 8))
        if before:
            rise = {t: Fraction(n, total[day]) - Fraction(sum(counts[day - k][t] for k in range(1, 8) if day - k in counts), before)
                    for t, n in counts[day].items()}
            best = sorted((t for t in rise if rise[t] > 0), key=lambda t: (-rise[t], t))[:20]
            expected |= {(datetime.date(1970, 1, 1) + datetime.timedelta(day), k + 1, t, counts[day][t])
                         for k, t in enumerate(best)}
    found = trending_terms(results).collect()
    assert {(r.day, r["rank"], r.term, r.headlines) for r in found} == expected and len(found) == len(expected)


def test_vocabulary_coverage(spark):
    day = datetime.date(2026, 2, 2)
    live = [(day, "Profit rises, profit falls"), (day, "Profit rises, profit falls"), (day, "unheard"), (day, "the !")]
    found = vocabulary_coverage(spark.createDataFrame(live, "day date, text string"),
                                spark.createDataFrame([("profit", 2), ("rises", 1)], "term string, doc_count long"))
    assert [tuple(r) for r in found.collect()] == [(day, 4, 9, 4, 2, 4 / 9)]
    # The tokens meet the vocabulary where they are cut: no shuffle holds terms or texts.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all("text#" not in line and "term#" not in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_challenge_counts_agree(spark, tiny, small_model, monkeypatch):
    monkeypatch.setattr(training, "trained_model", lambda *_: small_model[:2])
    rows = training.challenge_stored_models_job(spark, tiny).collect()
    assert rows and all(r.new_right - r.old_right == r.only_new - r.only_old for r in rows)
    assert sum(r.new_right for r in rows) >= 0.8 * sum(r["rows"] for r in rows)
