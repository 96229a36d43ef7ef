"""The news topic: Kafka when a broker is configured, landed files otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.schemas import TOPIC_RECORD


def read_news_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; rows shaped like the stored ``news_topic`` table.

    Starts from the latest offsets and tolerates lost offsets by default, as
    the scoring job always has; ``max_offsets_per_trigger`` bounds a batch.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("partition").alias("topic_partition"),
                                F.col("offset").alias("msg_offset"),
                                F.col("timestamp").alias("broker_ts"), "value")


def read_topic_files_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Topic records landed as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_message_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published as text files in ``folder`` and its subfolders: ``value`` alone."""
    return (spark.readStream.option("recursiveFileLookup", "true").text(folder)
            .select(F.encode("value", "UTF-8").alias("value")))


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published as text files in ``folder``: ``value`` and its three fields."""
    messages = spark.read.option("recursiveFileLookup", "true").text(folder)
    fields = F.from_json("value", "headline string, timestamp bigint, source string")
    return messages.select("value", fields.alias("fields")).select("value", "fields.*")
