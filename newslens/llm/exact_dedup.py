"""Exact de-duplication: sorted runs of text digests merged as a tree.

Every text becomes a digest of fixed size. Documents are dealt into runs; each
run keeps one row per digest (group size and best identifier), sorted by the
aggregation. Neighbouring runs then merge, a few at a time, until one level
holds one row per distinct text. A text with a billion copies is at most
``fan_in`` rows per merge, so no task ever meets a whole group. The winners go
back down to the runs, and each document reads its winner from its own run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newslens.session import work_dir


def text_digest(text: str = "text"):
    """Lowercase hex SHA-256 of the UTF-8 text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                 fan_in: int = 4, levels: int = 3) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` names which id of equal texts stays, ``largest`` or ``smallest``.
    Texts are equal when SHA-256 and byte length both are. A null id stays only
    in a group without other ids; of rows that repeat the kept id, one stays.
    An empty table gives an empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    empty, best = (F.col("id").isNotNull(), F.max) if keep == "largest" else (F.col("id").isNull(), F.min)
    rows = (docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(fan_in ** levels)).cast("int"))
            .checkpoint())
    text = ["digest", "bytes"]
    runs = rows.groupBy("run", *text).agg(best(F.struct(empty.alias("rank"), "id", "row")).alias("best"),
                                          F.count("*").alias("n"))
    merged = runs
    for _ in range(levels):
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *text).agg(best("best").alias("best"), F.sum("n").alias("n")))
    winners = runs.select("run", *text).join(merged.drop("run"), text)
    return rows.join(winners, ["run", *text]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))
