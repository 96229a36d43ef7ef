"""Dashboard and data-quality reports on built rows with edge cases."""

import decimal
import math

from pyspark.sql import functions as F

from newslens.operators import reports as R

SCHEMA = "headline string, sentiment string, confidence double, ingested_at long, source string"


def results_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_totals_on_empty_table(spark):
    got = R.sentiment_totals(results_df(spark, [])).first()
    assert (got.positive, got.negative, got.neutral) == (0, 0, 0)
    assert got.positive_share is None


def test_totals_ignore_other_values(spark):
    rows = [("a", "positive", 0.9, 1, "s"), ("a", "positive", 0.9, 1, "s"), ("b", "Positive", 0.5, 1, "s"),
            ("c", "unknown", 0.5, 1, "s"), ("d", "neutral", 0.5, 1, "s")]
    got = R.sentiment_totals(results_df(spark, rows)).first()
    assert (got.positive, got.negative, got.neutral) == (2, 0, 1)
    assert math.isclose(got.positive_share, 2 / 3)


def test_minute_edges(spark):
    rows = [("a", "positive", 0.5, 60000 * 5, "s"), ("b", "negative", 0.5, 60000 * 5 - 1, "s"),
            ("c", "unknown", 0.5, 60000 * 7 + 59999, "s"), ("d", "neutral", 0.5, -1, "s")]
    got = [(r.time.timestamp() * 1000, r.positive, r.negative, r.neutral)
           for r in R.sentiment_per_minute(results_df(spark, rows)).collect()]
    assert got == [(-60000, 0, 0, 1), (240000, 0, 1, 0), (300000, 1, 0, 0), (420000, 0, 0, 0)]


def test_latest_rounding_and_ties(spark):
    rows = [(f"h{i:02d}", "neutral", 0.5005, 1000, "s") for i in range(60)]
    rows += [("new", "positive", 1 / 3, 2000, "s"), ("new", "positive", 1 / 3, 2000, "s")]
    got = R.latest_headlines(results_df(spark, rows)).collect()
    assert len(got) == 50
    assert [r.headline for r in got[:3]] == ["new", "new", "h00"]
    assert got[0].confidence == decimal.Decimal("0.333")
    assert got[2].confidence == decimal.Decimal("0.501")
    assert got[-1].headline == "h47"
    assert got[0].time.timestamp() == 2.0


def test_duplicates_and_distinct(spark):
    rows = [("a", "positive", 0.5, 1, "s")] * 3 + [("a", "positive", 0.5, 2, "s"), ("A", "positive", 0.5, 1, "s")]
    dups = R.duplicate_rows(results_df(spark, rows)).collect()
    assert [(r.headline, r.ingested_at, r.copies) for r in dups] == [("a", 1, 3)]
    assert R.distinct_rows(results_df(spark, rows)).count() == 3


def test_quantiles_within_rank_tolerance(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sentiment_results.parquet")
    got = {r.sentiment: r for r in R.confidence_quantiles(df).collect()}
    for sentiment, vals in df.groupBy("sentiment").agg(F.sort_array(F.collect_list("confidence")).alias("v")).collect():
        r = got[sentiment]
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
        assert r.p50 <= r.p90 <= r.p99


def test_distinct_headlines_within_five_percent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sentiment_results.parquet")
    exact = {r.source: r.n for r in df.groupBy("source").agg(F.countDistinct("headline").alias("n")).collect()}
    for r in R.distinct_headlines_by_source(df).collect():
        assert abs(r.distinct_headlines - exact[r.source]) <= 0.05 * exact[r.source]
        assert r.distinct_headlines <= r.rows


def test_days_and_minutes_ignore_the_session_zone(spark):
    rows = [("a", "positive", 0.5, 86400000 - 1, "s"), ("b", "negative", 0.5, 86400000, "s")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = [(str(r.day), r.positive, r.negative) for r in R.sentiment_share_by_day(results_df(spark, rows)).collect()]
        minutes = [r.time.timestamp() for r in R.sentiment_per_minute(results_df(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [("1970-01-01", 1, 0), ("1970-01-02", 0, 1)]
    assert minutes == [86340.0, 86400.0]


def test_out_of_range_times_do_not_fail_the_job(spark):
    rows = [("a", "positive", 0.5, 9_000_000_000_000_000_000, "s"), ("b", "neutral", 0.5, 60_000, "s")]
    got = R.sentiment_per_minute(results_df(spark, rows)).collect()
    assert len(got) == 2 and sum(r.positive + r.neutral for r in got) == 2


def test_source_confidence_profile_against_exact(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sentiment_results.parquet")
    got = {(r.source, r.sentiment): r for r in R.source_confidence_profile(df).collect()}
    exact = (df.groupBy("source", "sentiment")
             .agg(F.sort_array(F.collect_list("confidence")).alias("v")).collect())
    assert len(got) == len(exact)
    for source, sentiment, vals in exact:
        r = got[(source, sentiment)]
        n = len(vals)
        assert r.rows == n and math.isclose(r.mean_confidence, sum(vals) / n)
        ranks = [i + 1 for i, x in enumerate(vals) if x == r.median_confidence]
        assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= 0.01 * n + 1


def test_volume_anomalies_flag_silence_and_bursts(spark):
    # Made-up traffic: 10 rows an hour for 40 hours, hour 30 silent, hour 35 with 80 rows.
    hour = 3_600_000
    rows = []
    for h in range(40):
        n = 0 if h == 30 else (80 if h == 35 else 10)
        rows += [(f"h{h}-{i}", "neutral", 0.5, h * hour + i, "wire") for i in range(n)]
    got = {int(r.hour.timestamp()) // 3600: (r.rows, r.flag)
           for r in R.volume_anomalies(results_df(spark, rows)).collect()}
    assert len(got) == 40 and got[30] == (0, "drop") and got[35] == (80, "burst")
    assert all(flag is None for h, (_, flag) in got.items() if h not in (30, 35))


def test_volume_anomalies_survive_an_absurd_timestamp(spark):
    # Made-up rows: one publisher with a single timestamp far in the future.
    rows = [("a", "neutral", 0.5, 1_770_000_000_000, "wire"), ("b", "neutral", 0.5, 220_000_000_000_000, "wire")]
    got = R.volume_anomalies(results_df(spark, rows)).collect()
    assert len(got) <= 2 * 25 and sum(r.rows for r in got) == 2


def test_days_of_out_of_range_times_are_null(spark):
    rows = [("a", "positive", 0.5, 9_000_000_000_000_000_000, "s"), ("b", "neutral", 0.5, 0, "s")]
    got = sorted((str(r.day), r.positive, r.neutral)
                 for r in R.sentiment_share_by_day(results_df(spark, rows)).collect())
    assert got == [("1970-01-01", 0, 1), ("None", 1, 0)]
