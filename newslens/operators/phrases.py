"""Word pairs that tell the sentiments apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newslens.operators.features import tokenize
from newslens.operators.reports import SENTIMENTS

#: Chi-squared above which a pair is chance once in a thousand times, for three classes.
LEAST_CHI_SQUARED = 13.8155


def select_phrases(corpus: DataFrame, least_rows: int = 2, least_chi_squared: float = LEAST_CHI_SQUARED) -> DataFrame:
    """Pairs of neighbouring words whose rows are spread unevenly over the three sentiments.

    ``corpus`` has ``text`` and ``label``; other labels are left out. Stop words
    stay, so 'profit up' and 'profit down' are two phrases. A row counts once for a
    phrase. ``chi_squared`` is Pearson's statistic of rows with and without
    the phrase by sentiment.
    """
    rows = corpus.where(F.col("label").isin(*SENTIMENTS))
    totals = rows.agg(*[F.count_if(F.col("label") == s).alias(f"all_{s}") for s in SENTIMENTS])
    pairs = F.zip_with(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                       F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    counts = (tokenize(rows).select("label", F.explode(F.array_distinct(pairs)).alias("phrase"))
              .groupBy("phrase").agg(*[F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS])
              .withColumn("held", sum((F.col(s) for s in SENTIMENTS[1:]), F.col(SENTIMENTS[0])))
              .where(F.col("held") >= least_rows).join(F.broadcast(totals)))  # one row of totals
    n = sum((F.col(f"all_{s}") for s in SENTIMENTS[1:]), F.col(f"all_{SENTIMENTS[0]}"))
    cells = []
    for s in SENTIMENTS:
        for found, share in ((F.col(s), F.col("held") / n), (F.col(f"all_{s}") - F.col(s), 1 - F.col("held") / n)):
            expected = F.col(f"all_{s}") * share
            cells.append(F.when(expected > 0, (found - expected) ** 2 / expected).otherwise(0.0))
    return (counts.withColumn("chi_squared", sum(cells[1:], cells[0])).where(F.col("chi_squared") > least_chi_squared)
            .select("phrase", "neutral", "positive", "negative", "chi_squared"))
