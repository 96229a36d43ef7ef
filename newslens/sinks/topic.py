"""Publishing news records to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_news(encoded: DataFrame, bootstrap_servers: str, topic: str, acks: str = "1") -> None:
    """Write the ``value`` column to Kafka with no key (batch).

    Needs the Kafka connector on the classpath.  A failed send fails the task,
    which Spark retries, so delivery is at-least-once.
    """
    (encoded.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", acks)
     .option("topic", topic)
     .save())


def publish_news_files(encoded: DataFrame, folder: str) -> None:
    """Land keyless messages as text files, one JSON message per line, for
    replay through the file-stream reader when no broker is available."""
    encoded.select("value").write.mode("append").text(folder)
