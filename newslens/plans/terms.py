"""Jobs over the terms of live headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.functions.timefmt import utc_date
from newslens.operators import terms as T
from newslens.operators.topic import parse_news_topic
from newslens.plans.features import term_document_frequency_job
from newslens.sources.tables import read_table


def trending_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's 20 terms that rose most against the week before, with their tone."""
    return T.trending_terms(read_table(spark, data_dir, "sentiment_results"))


def live_vocabulary_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of live words that the training corpus knows, per day of arrival, to see when to retrain."""
    live = parse_news_topic(read_table(spark, data_dir, "news_topic"), keep=["broker_ts"])
    return T.vocabulary_coverage(live.select(utc_date(F.unix_millis("broker_ts")).alias("day"), "text"),
                                 term_document_frequency_job(spark, data_dir))
