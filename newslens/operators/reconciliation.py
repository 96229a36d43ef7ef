"""Topic records against the rows the scoring stream stored from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newslens.functions.timefmt import utc_date
from newslens.schemas import SOURCE_DEFAULT, SOURCE_MAX_CHARS

_KEY = ["headline", "ingested_at", "source"]
# Epoch milliseconds of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def pair_off(kept: DataFrame, results: DataFrame) -> DataFrame:
    """Counts per exact headline, time and source: ``kept, unfit, stored, lost, extra``.

    ``kept`` holds parsed records (``text, ingested_at, source``).  Those without
    a time or with too long a source are unfit for the results table; each
    other one is due one stored row, whatever its sentiment.  Both sides are
    added up in one aggregation, so repeats are combined before the shuffle.
    """
    unfit = F.col("ingested_at").isNull() | F.coalesce(F.char_length("source") > SOURCE_MAX_CHARS, F.lit(False))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    due = kept.select(F.col("text").alias("headline"), "ingested_at",
                      F.coalesce("source", F.lit(SOURCE_DEFAULT)).alias("source"),
                      one.alias("kept"), unfit.cast("long").alias("unfit"), zero.alias("stored"))
    stored = results.select(*_KEY, zero.alias("kept"), zero.alias("unfit"), one.alias("stored"))
    counts = due.union(stored).groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in ("kept", "unfit", "stored")])
    surplus = F.col("stored") - (F.col("kept") - F.col("unfit"))
    return counts.select("*", F.greatest(-surplus, F.lit(0)).alias("lost"), F.greatest(surplus, F.lit(0)).alias("extra"))


def reconcile(kept: DataFrame, results: DataFrame) -> DataFrame:
    """The counts of :func:`pair_off` per UTC day; times outside years 1 to 9999 share a null day."""
    day = F.when(F.col("ingested_at").between(_FIRST_MS, _LAST_MS), utc_date("ingested_at"))
    return (pair_off(kept, results).groupBy(day.alias("day"))
            .agg(*[F.sum(c).alias(c) for c in ("kept", "unfit", "stored", "lost", "extra")]))
