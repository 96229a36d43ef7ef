"""Licence scan by diagonal voting over word pairs.

Every pair of neighbouring words of a text is joined with the same pair in the
licence wording. A match votes for the diagonal it lies on: its place in the
text less its place in the wording. Where a licence stands, its pairs vote for one
diagonal, or for neighbouring ones if words were put in or left out. The wording
is small and fixed, so it is broadcast and no text leaves its task; only votes do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from newslens.llm.license_texts import COMMON_WORDS, NAMES, NOTICES
from newslens.session import work_dir

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in lower case: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAPS), "")


def _pairs() -> Column:
    """Each of ``words`` with the next one; the last word's partner is null."""
    return F.arrays_zip(F.col("words").alias("one"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("two"))


def _wording(spark: SparkSession) -> DataFrame:
    """Word pairs of all names and notices with their place; ``parts`` has a bit for the part of the wording they are in."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(named).alias("named"), F.lit(text).alias("wording"))
            for named, texts in ((True, [(label, name) for name, label in NAMES.items()]), (False, NOTICES.items()))
            for label, text in texts]
    part = F.floor(F.col("at") * 64 / F.greatest(F.col("length"), F.lit(64))).cast("int")
    return (spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("wording")))
            .select("label", "named", F.md5("wording").alias("wording"), F.size("words").alias("length"),
                    F.posexplode(_pairs()).alias("at", "pair"))
            .where(F.col("pair.two").isNotNull()
                   & ~(F.col("pair.one").isin(COMMON_WORDS) & F.col("pair.two").isin(COMMON_WORDS)))
            .withColumn("part", part)
            .select("label", "named", "wording", "at", "pair.*", F.expr("shiftleft(1L, part)").alias("parts")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_share: float = 0.6,
                  slack: int = 8) -> DataFrame:
    """One row per document: id, ``n_words``, ``names``, ``notices`` and ``score``.

    ``names`` holds the number of places where a licence's name stands, the
    first word of the first and the last of them, and the labels. ``notices``
    are labels of notices of which at least ``least_share`` stands in one place,
    where up to ``slack`` words may be put in or left out at once. ``score`` is
    the largest share of a notice found so, and 0.5 at least with a name. Null
    and empty texts have no words and no places. Repeated rows and ids each have
    their own row; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    wording = _wording(spark)
    whole = wording.groupBy("label", "named", "wording").agg(F.bit_or("parts").alias("all_parts"))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        _words(F.col(text_col)).alias("words"))
    votes = (words.select("row", "id", F.size("words").alias("n_words"), F.posexplode_outer(_pairs()).alias("place", "pair"))
             .select("row", "id", "n_words", "place", "pair.*")
             .join(F.broadcast(wording), ["one", "two"], "left")
             .groupBy("row", "id", "n_words", "wording", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or("parts").alias("parts"))
             .join(F.broadcast(whole), "wording", "left").checkpoint())
    # A name has to stand whole; the votes for a notice may lie on neighbouring diagonals.
    along = Window.partitionBy("row", "wording").orderBy("diagonal")
    jump = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(False)).cast("int")
    notices = (votes.where("not named").withColumn("jump", jump).withColumn("stretch", F.sum("jump").over(along))
               .groupBy("row", "label", "wording", "stretch")
               .agg((F.bit_count(F.bit_or("parts")) / F.bit_count(F.first("all_parts"))).alias("share"))
               .groupBy("row").agg(F.collect_set(F.when(F.col("share") >= least_share, F.col("label"))).alias("notices"),
                                   F.max("share").alias("share")))
    name = F.col("named") & (F.col("parts") == F.col("all_parts"))
    start = F.when(name, F.col("diagonal")).cast("long")
    return (votes.groupBy("row", "id", "n_words")
            .agg(F.struct(F.count(start).alias("places"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
                          F.array_sort(F.collect_set(F.when(name, F.col("label")))).alias("labels")).alias("names"))
            .join(notices, "row", "left")
            .select(F.col("id").alias(id_col), F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), "names",
                    F.array_sort(F.coalesce("notices", F.array().cast("array<string>"))).alias("notices"),
                    F.greatest(F.coalesce("share", F.lit(0.0)),
                               F.when(F.col("names.places") > 0, 0.5).otherwise(0.0)).alias("score")))
