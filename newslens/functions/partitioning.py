"""Keeping every core busy on inputs stored in a few large row groups."""

from __future__ import annotations

from pyspark.sql import DataFrame


# With this many splits a core, uneven and empty ones even out as tasks follow each other.
SPLITS_PER_CORE = 4


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal ``df`` evenly over at least ``min_partitions`` partitions (default:
    the cluster's parallelism) before CPU-heavy row work.

    Parquet splits no finer than a row group, but Spark cuts files by bytes:
    a file of a few large row groups gives a partition for every core, most
    of them without rows, and a few tasks would score everything.  Only inputs
    with several splits for each core pass through unchanged, without a shuffle.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < n:
        return df.repartition(n)
    return df.repartition(n * SPLITS_PER_CORE) if splits < n * SPLITS_PER_CORE else df
