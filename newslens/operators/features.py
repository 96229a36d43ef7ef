"""Text features exactly as the classifier sees them.

Each step is the MLlib stage the model pipeline uses, so a feature table built
here matches what the trained model computes.  Vectors are read through their
stored entries and never densified.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, functions as F

from newslens.functions.vectors import vector_entries

# Tokens are maximal runs of ASCII letters, digits and underscore ("\W" is
# ASCII-only in Java regex), of at least two characters, after lower-casing.
TOKEN_GAP_PATTERN = r"\W+"
MIN_TOKEN_LENGTH = 2
NUM_FEATURES = 10_000
MIN_DOC_FREQ = 2


def tokenizer(input_col: str = "text", output_col: str = "tokens",
              pattern: str = TOKEN_GAP_PATTERN, min_length: int = MIN_TOKEN_LENGTH) -> RegexTokenizer:
    """The tokenising stage: lower-case, split at runs of non-word characters, keep 2+ characters."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern,
                          minTokenLength=min_length, gaps=True, toLowercase=True)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered_tokens",
                       stop_words: list[str] | None = None) -> StopWordsRemover:
    """Spark's default English list (181 words, including 'not', 'no', 'up',
    'down', 'above' and 'below'); matching ignores case."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(stop_words)
    return remover


def hashing_tf(input_col: str = "filtered_tokens", output_col: str = "raw_features",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Term counts in hashed buckets: MurmurHash3 (x86 32-bit, seed 42) of the
    term's UTF-8 bytes, non-negative modulo ``num_features``."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "raw_features", output_col: str = "features",
        min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """The IDF stage: ``ln((N + 1) / (df + 1))``, zero below ``min_doc_freq`` documents."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    """Lower-case ASCII word tokens of two or more characters; null text gives null."""
    safe = df.withColumn("_tok_in", F.coalesce(F.col(input_col), F.lit("")))
    out = tokenizer("_tok_in", output_col).transform(safe)
    return (out.withColumn(output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col)))
            .drop("_tok_in"))


def remove_stop_words(df: DataFrame, input_col: str = "tokens",
                      output_col: str = "filtered_tokens") -> DataFrame:
    """Tokens minus the default English stop words, order and repeats kept."""
    return stop_words_remover(input_col, output_col).transform(df)


def term_document_frequency(filtered: DataFrame, col: str = "filtered_tokens") -> DataFrame:
    """``doc_count`` and ``idf = ln((N + 1) / (doc_count + 1))`` for every term.

    N (all rows, including those without tokens) is a scalar subquery, so the
    plan stays one aggregation with map-side combine per term.
    """
    n_docs = filtered.select(F.count(F.lit(1))).scalar()
    df_counts = (filtered.select(F.explode(F.array_distinct(F.col(col))).alias("term"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("doc_count")))
    return df_counts.select(
        "term", "doc_count",
        F.log((n_docs + F.lit(1)).cast("double") / (F.col("doc_count") + 1)).alias("idf"))


def hash_terms(filtered: DataFrame, keep: list[str] | None = None,
               col: str = "filtered_tokens", num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per input row and non-empty bucket: ``bucket``, ``tf`` (term count)."""
    keep = keep if keep is not None else ["text"]
    hashed = hashing_tf(col, "_raw", num_features).transform(filtered)
    return (hashed.select(*keep, F.explode(vector_entries("_raw")).alias("_e"))
            .select(*keep, F.col("_e.index").alias("bucket"), F.col("_e.value").alias("tf")))


def tf_idf(filtered: DataFrame, keep: list[str] | None = None, col: str = "filtered_tokens",
           num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Non-zero TF-IDF weights per row and bucket, as MLlib's ``IDF`` computes them.

    ``weight = tf * ln((N + 1) / (df + 1))``, zero (and left out) for buckets
    seen in fewer than ``min_doc_freq`` rows or in every row.  The bucket
    document frequencies are one row per bucket, at most ``num_features``
    rows, so they are broadcast to the exploded term rows.
    """
    keep = keep if keep is not None else ["text"]
    n_docs = filtered.select(F.count(F.lit(1))).scalar()
    terms = hash_terms(filtered, keep, col, num_features)
    doc_freq = terms.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    weights = doc_freq.select(
        "bucket",
        F.when(F.col("_df") >= min_doc_freq,
               F.log((n_docs + F.lit(1)).cast("double") / (F.col("_df") + 1))).otherwise(0.0).alias("_idf"))
    joined = terms.join(F.broadcast(weights), "bucket")
    return (joined.select(*keep, "bucket", (F.col("tf") * F.col("_idf")).alias("weight"))
            .where(F.col("weight") != 0.0))
