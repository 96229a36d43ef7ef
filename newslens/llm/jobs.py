"""Jobs over the ``documents`` table of a data folder, one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from newslens.llm import exact_dedup, licenses, near_dedup, packing, pii, quality, secrets, sharding, subword, toxicity
from newslens.sources.tables import read_table


def _counted(spans: str, value, name: str, field: str = "kind") -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("bigint").alias(name)


def _joined(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as kind:start:end, joined by commas; ``kinds`` names numbered kinds."""
    names = F.array(*map(F.lit, kinds)) if kinds else None
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]) if kinds else s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with how many of its values look live or copied."""
    scanned = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    bare = secrets.KINDS.index("bare")
    return scanned.select(
        "doc_id", *[_counted("spans", k, f"n_{kind}") for k, kind in enumerate(secrets.KINDS[:3])],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != bare), secrets.KINDS), 256).alias("base_sha256"),
        _joined(F.col("spans"), secrets.KINDS).alias("spans"),
        *[_counted("spans", verdict, f"n_{verdict}", "verdict") for verdict in ("live", "example")])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with the highest span score."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[_counted("personal", kind, f"n_{kind}") for kind in pii.KINDS[:4]],
        F.sha2(_joined(F.filter("personal", lambda s: s["kind"].isin(pii.KINDS[:4]))), 256).alias("base_sha256"),
        _joined(F.col("personal")).alias("spans"), F.array_max(F.col("personal.score")).alias("top_score"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to sentencepiece ids and decoded again."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return subword.piece_digests(docs, model).select("doc_id", "pieces.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the adaptive quality rules."""
    judged = quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *[f"quality.{c}" for c in quality.COUNTS[:5]], "quality.base_failed", "quality.kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles at 85% similarity."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenised and packed into sequences of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.tokenised_pieces(docs, packing.read_ranks(tokenizer_dir)))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the largest id stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"), keep="largest")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal bytes."""
    return sharding.byte_shards(read_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("names.places").alias("n_base"), "names.first_word", "names.last_word",
        F.array_join("names.labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("names.labels", "notices")), ",").alias("labels"), "score")
