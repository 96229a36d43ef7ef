"""Reports over the scored results table: the dashboard queries and data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from newslens.functions.timefmt import millis_to_timestamp, minute_start, utc_date
from newslens.schemas import RESULT_COLUMNS

SENTIMENTS = ("positive", "negative", "neutral")
LATEST_LIMIT = 50
# Relative rank error 1/10,000 for the approximate percentiles.
PERCENTILE_ACCURACY = 10_000


def _sentiment_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def sentiment_totals(results: DataFrame) -> DataFrame:
    """One row: counts of exactly 'positive', 'negative', 'neutral', and their shares.

    Other sentiments are ignored; an empty table gives zeros and null shares.
    """
    counts = results.agg(*_sentiment_counts())
    total = sum((F.col(s) for s in SENTIMENTS[1:]), F.col(SENTIMENTS[0]))
    return counts.select(*SENTIMENTS, *[
        F.try_divide(F.col(s).cast("double"), total).alias(f"{s}_share") for s in SENTIMENTS])


def sentiment_per_minute(results: DataFrame) -> DataFrame:
    """Counts per UTC minute of ``ingested_at``, ascending; empty minutes are absent."""
    return (results.groupBy(minute_start("ingested_at").alias("time"))
            .agg(*_sentiment_counts()).orderBy("time"))


def sentiment_by_source_per_day(results: DataFrame) -> DataFrame:
    """Counts per publisher and UTC day of ingestion, plus the row total."""
    return (results.groupBy("source", utc_date("ingested_at").alias("day"))
            .agg(*_sentiment_counts(), F.count(F.lit(1)).alias("total")))


def sentiment_by_source(results: DataFrame) -> DataFrame:
    """Counts per publisher (exact source string) and its total of all rows."""
    return results.groupBy("source").agg(*_sentiment_counts(), F.count(F.lit(1)).alias("total"))


def round_confidence(col: str = "confidence") -> Column:
    """Confidence written to 15 decimals, then rounded to 3, halves away from zero."""
    return F.round(F.col(col).cast("decimal(18,15)"), 3).cast("decimal(18,3)")


def latest_order() -> list[Column]:
    """Newest first; ties by source, headline, sentiment, confidence ascending."""
    return [F.col("ingested_at").desc(), F.col("source").asc(), F.col("headline").asc(),
            F.col("sentiment").asc(), F.col("confidence").asc()]


def latest_headlines(results: DataFrame, n: int = LATEST_LIMIT) -> DataFrame:
    """The ``n`` newest rows, newest first, ties broken on the other columns.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of n rows per partition, never a full sort.
    """
    top = results.orderBy(*latest_order()).limit(n)
    return top.select(millis_to_timestamp("ingested_at").alias("time"), "source", "headline",
                      "sentiment", round_confidence().alias("confidence"))


def source_confidence_profile(results: DataFrame) -> DataFrame:
    """Per publisher and predicted sentiment: rows, mean confidence and an
    approximate median (rank error 1/10,000) -- where the model is unsure.

    Partial sums and percentile digests merge per group, so a publisher with
    a third of all rows is combined map-side.
    """
    return (results.groupBy("source", "sentiment")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"),
                 F.percentile_approx("confidence", 0.5, PERCENTILE_ACCURACY).alias("median_confidence")))


def volume_anomalies(results: DataFrame, factor: float = 4.0, min_mean: float = 5.0) -> DataFrame:
    """Per publisher and UTC hour, result rows against the mean of the 24
    hours before (silent hours count as 0), with ``flag`` 'burst' (more than
    ``factor`` times the mean plus ``min_mean``) or 'drop' (under the mean
    over ``factor`` when the mean is at least ``min_mean``) once a full day
    of history exists -- to catch feed outages and bursts.

    Rows cover every active hour and the silent hours up to a day after one
    (up to the publisher's last active hour): after a silent day the mean
    is 0 and nothing can be flagged.  The calendar is therefore at most 25
    rows per active hour, whatever the time span -- an absurd timestamp
    cannot blow it up -- and the trailing window is a 24-hour range over it.
    """
    day = 24 * 3_600_000
    hour_ms = F.try_subtract(F.col("ingested_at"), F.pmod(F.col("ingested_at"), F.lit(3_600_000)))
    hourly = results.groupBy("source", hour_ms.alias("hour_ms")).agg(F.count(F.lit(1)).alias("rows"))
    last = F.coalesce(F.try_add(F.col("hour_ms"), F.lit(day).cast("long")), F.col("hour_ms"))
    following = F.sequence(F.col("hour_ms"), last, F.lit(3_600_000).cast("long"))
    calendar = hourly.select("source", F.explode(following).alias("hour_ms")).distinct()
    dense = (calendar.join(hourly, ["source", "hour_ms"], "left")
             .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")))
    per_source = Window.partitionBy("source")
    dense = (dense.withColumn("_first", F.min(F.when(F.col("rows") > 0, F.col("hour_ms"))).over(per_source))
             .withColumn("_last", F.max(F.when(F.col("rows") > 0, F.col("hour_ms"))).over(per_source))
             .where(F.col("hour_ms") <= F.col("_last")))
    before = Window.partitionBy("source").orderBy("hour_ms").rangeBetween(-day, -1)
    with_mean = dense.withColumn("trailing_mean", F.coalesce(F.sum("rows").over(before), F.lit(0)) / F.lit(24.0))
    full_day = F.col("hour_ms") - F.col("_first") >= day
    flag = (F.when(full_day & (F.col("rows") > F.col("trailing_mean") * factor + min_mean), "burst")
            .when(full_day & (F.col("trailing_mean") >= min_mean)
                  & (F.col("rows") < F.col("trailing_mean") / factor), "drop"))
    return with_mean.select("source", millis_to_timestamp("hour_ms").alias("hour"), "rows", "trailing_mean",
                            flag.alias("flag"))


def headline_reach(results: DataFrame) -> DataFrame:
    """Per headline: rows, distinct publishers, first and last ingestion time.

    Aggregated per (headline, source) first, then per headline, so the
    distinct-publisher count needs no per-group set and a headline carried
    by a third of all rows is still combined map-side.
    """
    per_source = (results.groupBy("headline", "source")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first"),
                       F.max("ingested_at").alias("_last")))
    return (per_source.groupBy("headline")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("sources"),
                 F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .select("headline", "rows", "sources", millis_to_timestamp("_first").alias("first_seen"),
                    millis_to_timestamp("_last").alias("last_seen")))


def duplicate_rows(results: DataFrame) -> DataFrame:
    """Every distinct row written more than once, with ``copies``."""
    return (results.groupBy(*RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def distinct_rows(results: DataFrame) -> DataFrame:
    """One copy of every distinct row (all five columns compared exactly)."""
    return results.select(*RESULT_COLUMNS).dropDuplicates()


def confidence_quantiles(results: DataFrame) -> DataFrame:
    """Exact row count and approximate p50/p90/p99 of confidence per sentiment."""
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (results.groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("sentiment", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_headlines_by_source(results: DataFrame) -> DataFrame:
    """Exact rows and the number of distinct headline hashes per source.

    Headlines are reduced to 64-bit ``xxhash64`` values, de-duplicated per
    (source, hash) with a map-side partial aggregate, then counted per
    source.  The shuffle carries 8-byte keys rather than whole headlines and
    a hot source is spread over many tasks by its hashes; the only error is
    a 64-bit collision.  A HyperLogLog sketch is cheaper but can miss by one
    in a group of ten, which is 10% there.
    """
    pairs = (results.select("source", F.xxhash64("headline").alias("_h"))
             .groupBy("source", "_h").agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("source")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_headlines")))


def ingest_lag_quantiles(parsed: DataFrame, late_ms: int = 600_000) -> DataFrame:
    """Per source: records, records later than ``late_ms``, approximate p50/p99 lag.

    ``lag_ms`` is the broker append time minus the record's own timestamp.
    """
    lag = F.try_subtract(F.unix_millis("broker_ts"), F.col("ingested_at")).alias("lag_ms")
    rows = parsed.where(F.col("ingested_at").isNotNull()).select("source", lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (rows.groupBy("source")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag_ms") > late_ms).alias("late"),
                 q.alias("_q"))
            .select("source", "records", "late", F.col("_q")[0].cast("long").alias("p50_lag_ms"),
                    F.col("_q")[1].cast("long").alias("p99_lag_ms")))


def sentiment_share_by_day(results: DataFrame) -> DataFrame:
    """Per UTC day of ingestion: the three counts, each one's share of the
    three, and the change of each share against the previous day with rows.

    The daily table has one row per day, so the day-over-day ``lag`` runs over
    that small table, never over the results rows.
    """
    daily = (results.groupBy(utc_date("ingested_at").alias("day"))
             .agg(*_sentiment_counts()))
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    shares = daily.select("day", *SENTIMENTS, *[
        F.try_divide(F.col(s).cast("double"), total).alias(f"{s}_share") for s in SENTIMENTS])
    by_day = Window.orderBy("day")
    return shares.select("*", *[
        (F.col(f"{s}_share") - F.lag(f"{s}_share").over(by_day)).alias(f"{s}_share_change")
        for s in SENTIMENTS]).orderBy("day")


def late_arrivals(parsed: DataFrame, late_ms: int = 600_000) -> DataFrame:
    """Per source and UTC day of arrival at the broker: records with a
    timestamp, records later than ``late_ms``, records stamped ahead of their
    arrival, the late share and the largest lag -- to see which feeds need a
    longer event-time watermark, and since when."""
    lag = F.try_subtract(F.unix_millis("broker_ts"), F.col("ingested_at"))
    rows = (parsed.where(F.col("ingested_at").isNotNull())
            .select("source", utc_date(F.unix_millis("broker_ts")).alias("day"), lag.alias("lag_ms")))
    return (rows.groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag_ms") > late_ms).alias("late"),
                 F.count_if(F.col("lag_ms") < 0).alias("ahead"), F.max("lag_ms").alias("max_lag_ms"))
            .withColumn("late_share", F.col("late") / F.col("records")))
