"""Schemas of the records the jobs read and write."""

from pyspark.sql import types as T

# Labelled corpus, as landed: the CSV's Sentence and Sentiment columns.
CORPUS = T.StructType([
    T.StructField("sentence", T.StringType(), True),
    T.StructField("sentiment", T.StringType(), True),
])

# One landed response of the news REST endpoint.
FEED_POLL = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("polled_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), True),
])

# A record of the news topic (the shape of a Kafka source row we use).
TOPIC_RECORD = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_ts", T.TimestampType(), False),
    T.StructField("value", T.BinaryType(), True),
])

# The JSON payload of a news record: epoch-millisecond timestamp.
NEWS_JSON = T.StructType([
    T.StructField("headline", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
])

# The scored results table; every column is NOT NULL in the relational store.
RESULTS = T.StructType([
    T.StructField("headline", T.StringType(), True),
    T.StructField("sentiment", T.StringType(), True),
    T.StructField("confidence", T.DoubleType(), True),
    T.StructField("ingested_at", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]

# Stored predictions of a model on held-out labelled rows.
HOLDOUT = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("model_version", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
    T.StructField("label", T.StringType(), True),
    T.StructField("prediction", T.DoubleType(), False),
    T.StructField("probability", T.ArrayType(T.DoubleType()), False),
])

MODEL_LABELS = T.StructType([
    T.StructField("model_version", T.StringType(), False),
    T.StructField("label_index", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
])

# Results table limits, from its DDL: VARCHAR(20) sentiment, VARCHAR(50) source.
SENTIMENT_MAX_CHARS = 20
SOURCE_MAX_CHARS = 50
SOURCE_DEFAULT = "unknown"
