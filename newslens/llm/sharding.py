"""Contiguous shards of near-equal bytes from one global prefix sum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from newslens.session import work_dir


def byte_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                whole_group_share: float = 0.05) -> DataFrame:
    """Cut the corpus, in text-digest order, into ``shards`` runs of equal bytes.

    Returns id, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot`` (dense from 0 in each shard). Partitions are range-sorted, their
    totals (one row each) become start offsets, and a document's shard follows
    from the bytes before it. Equal texts lie side by side; a group that a cut
    would split moves whole to the shard that holds its middle, unless it is
    larger than ``whole_group_share`` of a shard: then it stays split, so a text
    with very many copies cannot unbalance the shards. Null texts have size 1
    and CRC 0. Repeated and null ids are ordinary rows. An empty table gives an
    empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("crc"), F.md5(text).alias("digest"))
            .repartitionByRange("digest", "id")
            .sortWithinPartitions("digest", "id")
            .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
            .checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("bytes_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .withColumn("rows_inside", F.row_number().over(Window.partitionBy("part").orderBy("at")) - 1)
              .join(F.broadcast(starts), "part")
              .select("id", "size", "crc", "digest", "total",
                      (F.col("bytes_before") + F.col("bytes_inside")).alias("start"),
                      (F.col("rows_before") + F.col("rows_inside")).alias("place"))
              .withColumn("shard", _shard(F.col("start") + F.col("size") / 2, shards))
              .checkpoint())
    cut = (placed.groupBy("digest").agg(F.min("shard").alias("low"), F.max("shard").alias("high"),
                                        F.min("start").alias("from"), F.sum("size").alias("bytes"),
                                        F.first("total").alias("total"))
           .where((F.col("low") < F.col("high"))
                  & (F.col("bytes") <= F.col("total") / shards * whole_group_share))
           .select("digest", _shard(F.col("from") + F.col("bytes") / 2, shards).alias("whole")))
    # At most shards - 1 groups lie across a cut.
    placed = placed.join(F.broadcast(cut), "digest", "left").withColumn("shard", F.coalesce("whole", "shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("place") - F.col("first")).alias("slot"))


def _shard(middle, shards: int):
    return F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
