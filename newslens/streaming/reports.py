"""Dashboard reports kept current over a results stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from newslens.functions.timefmt import millis_to_timestamp, minute_start
from newslens.operators.reports import LATEST_LIMIT, SENTIMENTS, latest_headlines, latest_order
from newslens.streaming.sinks import SnapshotWriter, read_latest_snapshot


def _counts():
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def totals_stream(results: DataFrame) -> DataFrame:
    """Running totals; run in complete mode (one row of state)."""
    return results.agg(*_counts())


def per_minute_stream(results: DataFrame) -> DataFrame:
    """Counts per UTC minute, late rows included; run in complete mode.

    State holds one row per minute ever seen, so it grows with the time span
    covered, not with the row count.
    """
    return results.groupBy(minute_start("ingested_at").alias("time")).agg(*_counts())


def watermarked_minute_counts(results: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Counts per minute emitted once, when the watermark closes the minute.

    Rows later than the watermark are dropped and state for closed minutes is
    freed; run in append mode.
    """
    ts = millis_to_timestamp("ingested_at").alias("event_time")
    return (results.select("*", ts).withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 minute").alias("w")).agg(*_counts())
            .select(F.col("w.start").alias("time"), *SENTIMENTS))


LATEST_STATE = "ingested_at bigint, source string, headline string, sentiment string, confidence double"


class LatestHeadlinesWriter(SnapshotWriter):
    """Keep the newest ``n`` rows across micro-batches.

    A batch merges its own top ``n`` (a per-partition top-n, never a sort of
    the batch) with the version before it, so state stays at ``n`` rows
    however long the stream runs, and a replayed batch rewrites its version.
    """

    def __init__(self, path: str, n: int = LATEST_LIMIT):
        super().__init__(path)
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cols = ["ingested_at", "source", "headline", "sentiment", "confidence"]
        top = batch.select(*cols).orderBy(*latest_order()).limit(self.n)
        try:
            before = read_latest_snapshot(batch.sparkSession, self.path, LATEST_STATE, before=batch_id)
            top = top.unionByName(before).orderBy(*latest_order()).limit(self.n)
        except AnalysisException:  # the first version
            pass
        super().__call__(top.coalesce(1), batch_id)


def read_latest_headlines(spark, path: str, n: int = LATEST_LIMIT) -> DataFrame:
    """The current top ``n`` in the report's shape."""
    return latest_headlines(read_latest_snapshot(spark, path, LATEST_STATE), n)
