"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.llm import exact_dedup, near_dedup, packing, quality, secrets
from newslens.llm.texts import free_name
from newslens.session import fresh_dir
from newslens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    name = free_name(docs, "quality")
    return quality.judge(docs).where(F.col(f"{name}.kept")).select(*docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text, that with the smallest id; rows that repeat both count as one."""
    digest, key = free_name(docs, "digest"), free_name(docs, "key")
    kept = exact_dedup.exact_groups(docs, keep="smallest").where("kept")
    # One column of both, so that texts are shuffled once for the match and for the rows that repeat it.
    both = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.col(digest))
    kept = kept.select("doc_id", F.col("text_sha256").alias(digest)).select(both.alias(key))
    return (docs.withColumn(digest, exact_dedup.text_digest()).withColumn(key, both)
            .join(kept, key, "leftsemi").dropDuplicates([key]).select(*docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, at 80% similarity; rows that share an id stay or go together."""
    dropped, gone = near_dedup.near_groups(docs, percent=80), free_name(docs, "gone")
    dropped = (dropped.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
               .select(F.col("doc_id").alias(gone)).checkpoint())
    return docs.join(broadcast_if_small(dropped, 1_000_000), F.col("doc_id") == F.col(gone), "leftanti")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked unless they are widely copied examples.

    Owners are counted in the documents table as it was, because de-duplication
    leaves one copy of a page that many owners hold.
    """
    scanned = secrets.scan_secrets(read_table(spark, sf_dir, "documents"))
    return secrets.mask_live(docs, scanned).withColumn("n_chars", F.length("text")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(packing.tokenised_pieces(docs, packing.read_ranks()))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_duplicates),
    ("near dedup", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
