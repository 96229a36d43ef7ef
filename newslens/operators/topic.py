"""News-topic records: parsing, validation against the results table, redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newslens.functions.timefmt import hour_start
from newslens.schemas import NEWS_JSON, SOURCE_DEFAULT, SOURCE_MAX_CHARS


_END = "~end~"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _framed(records: DataFrame) -> Column:
    """The value bytes read as an array of the news JSON object and a marker.

    The parser stops after the first value it needs.  Inside an array with a
    marker behind it, the object must end where the bytes do.
    """
    text = F.expr("make_valid_utf8(CAST(value AS STRING))")
    framed = F.concat(F.lit("["), text, F.lit(f',{{"source":"{_END}"}}]'))
    return F.from_json(framed, "array<struct<headline:variant,timestamp:bigint,source:variant>>", _STRICT)


def _is_whole(items: Column) -> Column:
    """Whether exactly one object stands before the marker."""
    return (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1))["source"], "$", "string") == _END)


def _typed(items: Column) -> Column:
    """The news fields of the first object, a mistyped one null."""
    headline, source = (F.get(items, F.lit(0))[name] for name in ("headline", "source"))
    kind = F.schema_of_variant(headline)
    plain = (kind == "STRING") | (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.struct(F.when(plain, F.try_variant_get(headline, "$", "string")).alias("headline"),
                    F.get(items, F.lit(0))["timestamp"].alias("timestamp"),
                    F.when(F.schema_of_variant(source) == "STRING", F.try_variant_get(source, "$", "string")).alias("source"))


def _payload(records: DataFrame) -> Column:
    """The value bytes read as one complete news JSON object (a struct column), else null."""
    whole = F.filter(F.array(_framed(records)), _is_whole)
    return F.get(F.transform(whole, _typed), F.lit(0)).cast(NEWS_JSON)


def parse_news(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``value`` bytes -> ``text``, ``ingested_at``, ``source`` (nothing filtered).

    Bytes are decoded as UTF-8 with invalid sequences replaced by U+FFFD, then
    read as a JSON object with the news schema.  Names match case-sensitively,
    extra fields and order do not matter, a mistyped or missing field is null
    (a numeric headline becomes its text) and anything but one JSON object
    gives all nulls.
    """
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    return records.select(*keep, _payload(records).alias("_d")).select(
        *keep, F.col("_d.headline").alias("text"), F.col("_d.timestamp").alias("ingested_at"),
        F.col("_d.source").alias("source"))


def drop_empty_text(parsed: DataFrame, col: str = "text") -> DataFrame:
    """Keep rows with a non-null, non-empty text; blank text is kept."""
    return parsed.where(F.col(col).isNotNull() & (F.length(col) > 0))


def parse_news_topic(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`parse_news` keeping only records with a non-empty headline.

    A plain ``where`` on the parsed column would be pushed below the parse by
    the optimiser and parse every value three times (twice for the filter,
    once for the output).  No filter is pushed below ``explode``, so over
    one-element arrays each value is parsed once and its fields are read once,
    both in generated code, which a filter inside the array would not be.
    """
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    items = records.select(*keep, F.explode(F.array(_framed(records))).alias("_items")).where(_is_whole(F.col("_items")))
    return (items.select(*keep, F.explode(F.array(_typed(F.col("_items")).cast(NEWS_JSON))).alias("_d"))
            .where(F.length("_d.headline") > 0)
            .select(*keep, F.col("_d.headline").alias("text"), F.col("_d.timestamp").alias("ingested_at"),
                    F.col("_d.source").alias("source")))


def check_results(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Apply the results table's rules; add ``reason`` (null when the row is valid).

    A null source becomes 'unknown' (the column default) before the length
    check.  The first failing rule wins: no_text, no_timestamp, source_too_long.
    """
    source = F.coalesce(F.col("source"), F.lit(SOURCE_DEFAULT))
    reason = (F.when(F.col(text_col).isNull() | (F.length(text_col) == 0), "no_text")
              .when(F.col("ingested_at").isNull(), "no_timestamp")
              .when(F.char_length(source) > SOURCE_MAX_CHARS, "source_too_long"))
    return df.withColumn("source", source).withColumn("reason", reason)


def quarantine(records: DataFrame) -> DataFrame:
    """Every topic record with its verdict: ``headline, ingested_at, source, reason``."""
    parsed = parse_news(records)
    return (check_results(parsed)
            .select("topic_partition", "msg_offset", F.col("text").alias("headline"),
                    "ingested_at", "source", "reason"))


def dedupe_redeliveries(records: DataFrame) -> DataFrame:
    """One record per distinct value (byte for byte), the earliest by
    ``(broker_ts, topic_partition, msg_offset)``; null values form one group.

    ``min_by`` reduces copies map-side before the shuffle on the value.
    """
    first = F.min_by(F.struct("topic_partition", "msg_offset", "broker_ts"),
                     F.struct("broker_ts", "topic_partition", "msg_offset"))
    return (records.groupBy("value").agg(first.alias("_f"))
            .select("_f.topic_partition", "_f.msg_offset", "_f.broker_ts", "value"))


QUARANTINE_REASONS = ("no_text", "no_timestamp", "source_too_long")


def source_quality(checked: DataFrame) -> DataFrame:
    """Per source (null already 'unknown'): records, valid records, rejects by
    reason and the rejected share, to find feeds that send bad records."""
    reasons = [F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]
    return (checked.groupBy("source")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("valid"),
                 *reasons)
            .withColumn("rejected_share", (F.col("records") - F.col("valid")) / F.col("records")))


def partition_ingest_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition and UTC hour of broker time: records, and the largest
    gap in milliseconds from a record to the next offset's record, credited to
    the hour of the later one -- long gaps point at stalled producers.

    Offsets are dense within a partition, so every record finds its
    successor by an equi-join on ``(topic_partition, msg_offset + 1)``.  The
    join key is unique, so no partition or hour, however busy, lands in one
    task, as it would in a window over the partition.
    """
    hour = hour_start("broker_ts")
    nxt = records.select("topic_partition", (F.col("msg_offset") - 1).alias("msg_offset"),
                         F.col("broker_ts").alias("_next_ts"))
    gaps = (records.select("topic_partition", "msg_offset", "broker_ts")
            .join(nxt, ["topic_partition", "msg_offset"])
            .select("topic_partition", hour_start("_next_ts").alias("hour"),
                    (F.unix_millis("_next_ts") - F.unix_millis("broker_ts")).alias("gap_ms")))
    counts = records.groupBy("topic_partition", hour.alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    largest = gaps.groupBy("topic_partition", "hour").agg(F.max("gap_ms").alias("max_gap_ms"))
    return counts.join(largest, ["topic_partition", "hour"], "left")
