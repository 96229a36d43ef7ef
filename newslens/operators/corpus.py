"""Labelled-corpus preparation: cleaning, splitting, profiling and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from newslens.functions.hashing import seeded_unit
from newslens.functions.ordering import dense_positions

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2


def clean_corpus(df: DataFrame, text_col: str = "sentence", label_col: str = "sentiment") -> DataFrame:
    """Rename to ``text``/``label`` and drop rows where either is null.

    Empty and blank strings stay; nothing is trimmed, case-folded or de-duplicated,
    so every distinct label string is its own class.
    """
    return (df.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
            .where(F.col("text").isNotNull() & F.col("label").isNotNull()))


def extract_headlines(df: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Sentences that can be replayed as headlines: non-null and non-empty, repeats kept."""
    return (df.select(F.col(text_col).alias("headline"))
            .where(F.col("headline").isNotNull() & (F.length("headline") > 0)))


def split_train_test(df: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION,
                     seed: int = DEFAULT_SEED, key: str = "text") -> DataFrame:
    """Add ``split`` = 'train' or 'test', a pure function of the seed and the key text.

    Unlike ``randomSplit``, membership does not depend on partitioning or row
    order, and exact copies of a text fall on the same side, so a repeated
    headline cannot leak from training into evaluation.
    """
    return df.withColumn(
        "split", F.when(seeded_unit(seed, F.col(key)) < F.lit(test_fraction), "test").otherwise("train"))


def split_sizes(split: DataFrame) -> DataFrame:
    """One row: total rows and the sizes of the two splits, in one pass."""
    return split.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("split") == "train").alias("train"),
                     F.count_if(F.col("split") == "test").alias("test"))


def label_distribution(df: DataFrame) -> DataFrame:
    """Rows per label, ascending by label (code-point order)."""
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy("label")


def class_weights(df: DataFrame) -> DataFrame:
    """``weight = N / (K * count)`` per label, N rows and K distinct labels.

    The per-label counts are one row per class, so the totals are taken over
    that small table rather than the corpus.
    """
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    return counts.select(
        "label", "count",
        (F.sum("count").over(everything).cast("double")
         / (F.count(F.lit(1)).over(everything) * F.col("count"))).alias("weight"))


def attach_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Each row's class weight, 1.0 for a label absent from ``weights``.

    The weights table has one row per class, the same classes that a fitted
    model holds in memory, so it is broadcast.
    """
    weights = weights.where(F.col("label").isNotNull())
    return (df.join(F.broadcast(weights.select("label", "weight")), "label", "left")
            .select(*df.columns, F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight")))


def index_labels(df: DataFrame) -> DataFrame:
    """Label indices as the classifier assigns them: most frequent first, ties by label."""
    counts = (df.where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("count")))
    order = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.select("label", (F.row_number().over(order) - 1).cast("int").alias("label_index"), "count")


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, col: str = "headline") -> DataFrame:
    """A seeded permutation: ``position`` 0..n-1, then the column.

    Rows are ordered by ``md5(seed:text)`` (then the text itself), which
    depends only on the seed and the rows, never on partitioning; a row hash
    spreads the copies of a frequent text over tasks.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(col)))
    keyed = df.select(F.col(col), key.alias("_key"))
    return (dense_positions(keyed.withColumn("_row", F.xxhash64(F.monotonically_increasing_id())),
                            [F.col("_key"), F.col(col), F.col("_row")])
            .select("position", col))
