"""Dense 0..n-1 positions over a total order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from newslens.session import work_dir

# monotonically_increasing_id() puts the partition id above bit 33.
_LOCAL_BITS = 33


def dense_positions(df: DataFrame, order: list[Column], position_col: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``position`` = rank 0..n-1 of each row under ``order``.

    A ``row_number()`` over an unpartitioned window sorts every row in one task.
    Here the rows are range-partitioned (into ``partitions``, by default
    ``spark.sql.shuffle.partitions``, which AQE may coalesce into fewer
    contiguous ranges) and sorted in parallel; each row gets
    its partition id and local index, per-partition counts (one row per
    partition) are turned into start offsets, and a broadcast join of that
    small table adds them.  The sorted, indexed rows are checkpointed so both
    uses see the same partitioning even if an executor is lost in between.
    Rows equal in every ordering column are interchangeable.
    """
    work_dir(df.sparkSession)  # makes sure the session has a reliable checkpoint folder
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    sorted_df = (ranged
                 .sortWithinPartitions(*order)
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    indexed = (sorted_df
               .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
               .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    offsets = offsets.fillna(0, subset=["_start"])
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_mid", "_part", "_local", "_start"))
