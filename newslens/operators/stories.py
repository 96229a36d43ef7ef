"""Stories: when a headline ran, and who carried it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from newslens.operators.reports import distinct_rows

HOUR_MS = 3_600_000


def story_bursts(results: DataFrame) -> DataFrame:
    """One row per headline and burst: a run of reports without a gap of an hour or more.

    Exactly repeated rows count once. Reports of one clock hour always share a
    burst, so they are added up first; a headline with very many reports is then
    a row for each hour and source.
    """
    hours = (distinct_rows(results)
             .groupBy("headline", "source", (F.col("ingested_at") - F.pmod("ingested_at", F.lit(HOUR_MS))).alias("hour"))
             .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count("*").alias("reports")))
    story = Window.partitionBy("headline").orderBy("hour")
    before = F.max("last").over(story.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(Window.partitionBy("headline", "hour"))
    return (hours.withColumn("begins", begins)
            .withColumn("begins", F.when(before.isNull() | (F.col("begins") - before >= HOUR_MS), F.col("begins")))
            .withColumn("first_at", F.max("begins").over(story))
            .groupBy("headline", "first_at")
            .agg(F.max("last").alias("last_at"), F.sum("reports").alias("reports"), F.count_distinct("source").alias("sources")))
