"""Jobs over the stored ``news_topic`` table (records of the news topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import reports as R
from newslens.operators import topic as TP
from newslens.session import fresh_dir, work_dir
from newslens.sources.tables import read_table


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_topic")


def parse_news_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with a non-empty headline, as ``text, ingested_at, source``."""
    return TP.parse_news_topic(topic(spark, data_dir))


def quarantine_bad_records_job(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Every record with its validation verdict; null ``reason`` means valid.

    Rejected records are appended with their reason to the Parquet table
    ``reject_dir``, by default a new folder of the work folder.
    """
    work_dir(spark)
    verdicts = TP.quarantine(topic(spark, data_dir)).checkpoint()
    verdicts.where("reason is not null").write.mode("append").parquet(reject_dir or fresh_dir(spark, "rejects"))
    return verdicts


def dedupe_topic_redeliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news topic without producer redeliveries: the earliest record of each distinct value."""
    return TP.dedupe_redeliveries(topic(spark, data_dir))


def partition_ingest_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and the longest silence per topic partition and hour, to spot stalled producers."""
    return TP.partition_ingest_gaps(topic(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early records per publisher and arrival day, to tune stream watermarks."""
    parsed = TP.parse_news_topic(topic(spark, data_dir), keep=["broker_ts"])
    return R.late_arrivals(parsed)


def source_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: how many topic records were valid and why the rest were rejected."""
    return TP.source_quality(TP.quarantine(topic(spark, data_dir)))


def ingest_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a record's own time to the broker, per source, for watermarks."""
    parsed = TP.parse_news_topic(topic(spark, data_dir), keep=["broker_ts"])
    return R.ingest_lag_quantiles(parsed)


DEDUPE_TOPIC_REDELIVERIES_SQL = """
SELECT topic_partition, msg_offset, broker_ts, value FROM news_topic
QUALIFY row_number() OVER (PARTITION BY value ORDER BY broker_ts, topic_partition, msg_offset) = 1
"""

PARTITION_INGEST_GAPS_SQL = """
WITH g AS (
  SELECT topic_partition, msg_offset, broker_ts,
         lag(broker_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev_ts,
         lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev_offset
  FROM news_topic)
SELECT topic_partition, date_trunc('hour', broker_ts) AS hour, count(*) AS records,
       max(CASE WHEN prev_offset = msg_offset - 1
                THEN epoch_us(broker_ts) // 1000 - epoch_us(prev_ts) // 1000 END) AS max_gap_ms
FROM g GROUP BY 1, 2
"""
