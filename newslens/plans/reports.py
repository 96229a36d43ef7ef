"""Report jobs over the stored ``sentiment_results`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import reports as R
from newslens.operators import stories
from newslens.sources.tables import read_table


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_results")


def sentiment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard totals: positive, negative and neutral counts and their shares."""
    return R.sentiment_totals(results(spark, data_dir))


def sentiment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three counts alone, as the live totals stream keeps them."""
    return R.sentiment_totals(results(spark, data_dir)).select(*R.SENTIMENTS)


def sentiment_share_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment mix and its day-over-day change, to spot shifts in tone."""
    return R.sentiment_share_by_day(results(spark, data_dir))


def sentiment_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard trend: sentiment counts per UTC minute of ingestion time."""
    return R.sentiment_per_minute(results(spark, data_dir))


def latest_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's 50 newest scored headlines, confidence rounded to three places."""
    return R.latest_headlines(results(spark, data_dir))


def sentiment_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral result counts and the total per publisher."""
    return R.sentiment_by_source(results(spark, data_dir))


def sentiment_by_source_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's daily tone, to compare publishers over time."""
    return R.sentiment_by_source_per_day(results(spark, data_dir))


def source_confidence_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the model is, per publisher and predicted sentiment."""
    return R.source_confidence_profile(results(spark, data_dir))


def sentiment_volume_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly result volume per publisher against its trailing day, flagging bursts and drops."""
    return R.volume_anomalies(results(spark, data_dir))


def story_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of reports of one headline without an hour's gap, and how many publishers carried each."""
    return stories.story_bursts(results(spark, data_dir))


def headline_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each headline spread: publishers carrying it and its time span."""
    return R.headline_reach(results(spark, data_dir))


def duplicate_results_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results rows written more than once, with their number of copies."""
    return R.duplicate_rows(results(spark, data_dir))


def dedupe_results_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows; :func:`newslens.sinks.tables.replace_table` swaps
    them in for the stored table in one catalog update."""
    return R.distinct_rows(results(spark, data_dir))


def approx_confidence_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confidence per predicted sentiment."""
    return R.confidence_quantiles(results(spark, data_dir))


def approx_distinct_headlines_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct headlines each source contributed (exact up to 64-bit hash collisions)."""
    return R.distinct_headlines_by_source(results(spark, data_dir))


_COUNTS = """
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral"""

SENTIMENT_TOTALS_SQL = """
WITH c AS (SELECT""" + _COUNTS + """ FROM sentiment_results)
SELECT positive, negative, neutral,
       CAST(positive AS DOUBLE) / nullif(positive + negative + neutral, 0) AS positive_share,
       CAST(negative AS DOUBLE) / nullif(positive + negative + neutral, 0) AS negative_share,
       CAST(neutral AS DOUBLE) / nullif(positive + negative + neutral, 0) AS neutral_share
FROM c
"""

# Minute start = epoch ms floored to a multiple of 60000, as a UTC timestamp.
SENTIMENT_PER_MINUTE_SQL = """
SELECT make_timestamp(CAST((ingested_at - ((ingested_at % 60000) + 60000) % 60000) AS BIGINT) * 1000) AS time,""" + _COUNTS + """
FROM sentiment_results GROUP BY 1 ORDER BY 1
"""

SENTIMENT_BY_SOURCE_SQL = """
SELECT source,""" + _COUNTS + """, count(*) AS total
FROM sentiment_results GROUP BY source
"""

# Ties on time break on source, headline, sentiment, confidence; confidence is
# rounded through decimal(18,15) so 0.5005 gives 0.501.
LATEST_HEADLINES_SQL = """
SELECT make_timestamp(ingested_at * 1000) AS time, source, headline, sentiment,
       CAST(round(CAST(confidence AS DECIMAL(18, 15)), 3) AS DECIMAL(18, 3)) AS confidence
FROM sentiment_results
ORDER BY ingested_at DESC, source, headline, sentiment, confidence
LIMIT 50
"""

DUPLICATE_RESULTS_REPORT_SQL = """
SELECT headline, sentiment, confidence, ingested_at, source, count(*) AS copies
FROM sentiment_results GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_RESULTS_TABLE_SQL = """
SELECT DISTINCT headline, sentiment, confidence, ingested_at, source FROM sentiment_results
"""

SENTIMENT_COUNTS_SQL = """
SELECT""" + _COUNTS + """
FROM sentiment_results
"""

SENTIMENT_SHARE_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(make_timestamp(ingested_at * 1000) AS DATE) AS day,""" + _COUNTS + """
  FROM sentiment_results GROUP BY 1),
s AS (
  SELECT day, positive, negative, neutral,
         CAST(positive AS DOUBLE) / nullif(positive + negative + neutral, 0) AS positive_share,
         CAST(negative AS DOUBLE) / nullif(positive + negative + neutral, 0) AS negative_share,
         CAST(neutral AS DOUBLE) / nullif(positive + negative + neutral, 0) AS neutral_share
  FROM d)
SELECT *, positive_share - lag(positive_share) OVER (ORDER BY day) AS positive_share_change,
          negative_share - lag(negative_share) OVER (ORDER BY day) AS negative_share_change,
          neutral_share - lag(neutral_share) OVER (ORDER BY day) AS neutral_share_change
FROM s ORDER BY day
"""

SENTIMENT_BY_SOURCE_PER_DAY_SQL = """
SELECT source, CAST(make_timestamp(ingested_at * 1000) AS DATE) AS day,""" + _COUNTS + """, count(*) AS total
FROM sentiment_results GROUP BY 1, 2
"""

HEADLINE_REACH_SQL = """
SELECT headline, count(*) AS rows, count(DISTINCT source) AS sources,
       make_timestamp(min(ingested_at) * 1000) AS first_seen,
       make_timestamp(max(ingested_at) * 1000) AS last_seen
FROM sentiment_results GROUP BY headline
"""

# Active hours of each publisher and the silent hours up to a day after one
# (up to its last active hour), silent hours as 0; the mean of the 24 hours
# before; once a day of history exists, 'burst' above 4x mean + 5, 'drop'
# under mean / 4 when the mean is at least 5.
SENTIMENT_VOLUME_ANOMALIES_SQL = """
WITH h AS (
  SELECT source, ingested_at - (((ingested_at % 3600000) + 3600000) % 3600000) AS hour_ms, count(*) AS rows
  FROM sentiment_results GROUP BY 1, 2),
span AS (SELECT source, min(hour_ms) AS first_ms, max(hour_ms) AS last_ms FROM h GROUP BY source),
cal AS (
  SELECT DISTINCT h.source, h.hour_ms + 3600000 * k AS hour_ms
  FROM h, range(25) AS r(k)),
d AS (
  SELECT cal.source, cal.hour_ms, coalesce(h.rows, 0) AS rows, span.first_ms
  FROM cal JOIN span ON span.source = cal.source AND cal.hour_ms <= span.last_ms
  LEFT JOIN h ON h.source = cal.source AND h.hour_ms = cal.hour_ms),
m AS (
  SELECT *, coalesce(sum(rows) OVER (PARTITION BY source ORDER BY hour_ms
                                     RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS mean24
  FROM d)
SELECT source, make_timestamp(hour_ms * 1000) AS hour, rows, mean24 AS trailing_mean,
       CASE WHEN hour_ms - first_ms >= 86400000 AND rows > mean24 * 4.0 + 5.0 THEN 'burst'
            WHEN hour_ms - first_ms >= 86400000 AND mean24 >= 5.0 AND rows < mean24 / 4.0 THEN 'drop' END AS flag
FROM m
"""

STORY_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT headline, sentiment, confidence, ingested_at, source FROM sentiment_results),
g AS (SELECT *, coalesce(ingested_at - lag(ingested_at) OVER w >= 3600000, true) AS begins FROM r
      WINDOW w AS (PARTITION BY headline ORDER BY ingested_at)),
b AS (SELECT *, sum(begins::INT) OVER (PARTITION BY headline ORDER BY ingested_at) AS burst FROM g)
SELECT headline, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS reports,
       count(DISTINCT source) AS sources
FROM b GROUP BY headline, burst
"""
