"""Terms of live headlines: what is rising, and what the classifier knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.functions.timefmt import utc_date
from newslens.operators.features import MIN_DOC_FREQ, remove_stop_words, tokenize
from newslens.operators.reports import distinct_rows
from newslens.session import work_dir

# Terms that go to every task at most: some 50 MB.
BROADCAST_TERMS = 500_000


def trending_terms(results: DataFrame, top: int = 20, days_before: int = 7) -> DataFrame:
    """Per UTC day the ``top`` terms whose share of headlines rose most against the days before.

    Exactly repeated rows count once, and a term once per headline.  Every
    headline also counts for a null term, which gives the day's total in the
    same aggregation.  Shares are compared as exact fractions; ties go by term.
    """
    rows = distinct_rows(results).withColumn("day", utc_date("ingested_at")).where("day is not null")
    rows = remove_stop_words(tokenize(rows, "headline"))
    every = F.array(F.lit(None).cast("string"))
    counts = (rows.select("day", "sentiment", F.explode(F.concat(F.array_distinct("filtered_tokens"), every)).alias("term"))
              .groupBy("day", "term")
              .agg(F.count(F.lit(1)).alias("headlines"), F.count_if(F.col("sentiment") == "positive").alias("positive"),
                   F.count_if(F.col("sentiment") == "negative").alias("negative")))
    # A term has one row a day here.
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("headlines").over(week), F.lit(0)))
    totals = counts.where("term is null and before > 0").select(
        "day", F.col("headlines").alias("all"), F.col("before").alias("all_before"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("headlines", "before", "all", "all_before")}
    rise = exact["headlines"] * exact["all_before"] - exact["before"] * exact["all"]
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "term"))
    return (counts.where("term is not null").join(totals, "day").withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("day", "rank", "term", "headlines", "positive", "negative",
                    (F.col("headlines") / F.col("all")).alias("share"),
                    (F.col("before") / F.col("all_before")).alias("share_before")))


def vocabulary_coverage(headlines: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Per day, how many tokens of the live ``headlines`` (``day, text``) the classifier knows.

    Known terms occur in at least two texts of the training corpus, whose
    ``term, doc_count`` are given.  ``blind_headlines`` hold no known term.
    A vocabulary of ordinary size goes to every task, so the tokens of a headline are
    counted where they are cut, and only its number and counts are shuffled.
    """
    work_dir(headlines.sparkSession)
    known = term_counts.where(F.col("doc_count") >= MIN_DOC_FREQ).select("term", F.lit(1).alias("known")).checkpoint()
    texts = headlines.select("day", "text", F.monotonically_increasing_id().alias("id"))
    terms = remove_stop_words(tokenize(texts)).select("day", "id", F.explode_outer("filtered_tokens").alias("term"))
    found = (terms.join(broadcast_if_small(known, BROADCAST_TERMS), "term", "left").groupBy("day", "id")
             .agg(F.count("term").alias("tokens"), F.count("known").alias("known")))
    return (found.groupBy("day")
            .agg(F.count(F.lit(1)).alias("headlines"), F.sum("tokens").alias("tokens"), F.sum("known").alias("known_tokens"),
                 F.count_if(F.col("known") == 0).alias("blind_headlines"))
            .withColumn("known_share", F.try_divide("known_tokens", "tokens")))
