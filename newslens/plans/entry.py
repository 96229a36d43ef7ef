"""The end-to-end slice: score the news topic and chart it per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.functions.partitioning import spread
from newslens.operators.reports import sentiment_per_minute
from newslens.plans.training import trained_model
from newslens.sources.tables import read_table
from newslens.streaming.scoring import score_stream
from newslens.streaming.sinks import validate_results


def topic_sentiment_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus, score every topic record, keep the rows the results
    table accepts, and count sentiments per UTC minute of ingestion time."""
    model, labels = trained_model(spark, data_dir)
    scored = score_stream(spread(read_table(spark, data_dir, "news_topic")), model, labels)
    valid = validate_results(scored, labels).where(F.col("reason").isNull())
    return sentiment_per_minute(valid)
