"""Feed jobs over the stored ``feed_polls`` table (landed REST responses)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import feed as FD
from newslens.plans.corpus import replay_records
from newslens.session import fresh_dir, work_dir
from newslens.sinks.topic import publish_news_files
from newslens.sources.tables import read_table


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_polls")


def decode_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of every body that decodes strictly, all-or-nothing per body."""
    return FD.decode_feed(polls(spark, data_dir), strict=True)


def decode_feed_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed article of every complete JSON array body."""
    return FD.decode_feed(polls(spark, data_dir), strict=False)


def feed_poll_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll classified by what its response body gave, to monitor lost responses."""
    return FD.feed_poll_health(polls(spark, data_dir))


def ingest_news_feed_job(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """News records: first arrival of each accepted article id, time in ms.

    They are published as messages in ``topic_dir``, by default a new folder
    of the work folder.
    """
    work_dir(spark)
    records = FD.ingest_feed(polls(spark, data_dir)).checkpoint()
    publish_news_files(FD.encode_news(records), topic_dir or fresh_dir(spark, "topic"))
    return records


def encode_news_records_job(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """The topic messages for the ingested records, with the article id beside each.

    The messages are published without it in ``topic_dir``, by default a new
    folder of the work folder.
    """
    work_dir(spark)
    messages = FD.encode_news(FD.ingest_feed(polls(spark, data_dir)), keep=["id"]).checkpoint()
    publish_news_files(messages, topic_dir or fresh_dir(spark, "topic"))
    return messages


def article_revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wordings of each article's headline; ingestion itself keeps only the first."""
    return FD.revision_history(FD.decode_feed(polls(spark, data_dir), keep=["poll_id", "polled_at"]))


def merge_live_and_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live feed records and one replay cycle of the corpus, as one topic feed."""
    live = FD.ingest_feed(polls(spark, data_dir))
    return FD.merge_feeds(live, replay_records(spark, data_dir))


# The same results in plain SQL.  A body counts when it is valid JSON; an item when it is an
# object with integer id and datetime and string headline and source.
_FEED_ITEMS_SQL = """
WITH p AS (
  SELECT poll_id, polled_at, http_status, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM feed_polls),
arr AS (
  SELECT poll_id, polled_at, j, CAST(json_array_length(j) AS BIGINT) AS n
  FROM p WHERE json_type(j) = 'ARRAY'),
items AS (
  SELECT poll_id, polled_at, n, pos, json_extract(j, '$[' || pos || ']') AS e
  FROM arr, range(n) AS r(pos)),
checked AS (
  SELECT poll_id, polled_at, n, pos, e,
         coalesce(json_type(e) = 'OBJECT'
           AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
           AND try_cast(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL
           AND json_type(e, '$.datetime') IN ('BIGINT', 'UBIGINT')
           AND try_cast(json_extract_string(e, '$.datetime') AS BIGINT) IS NOT NULL
           AND json_type(e, '$.headline') = 'VARCHAR'
           AND json_type(e, '$.source') = 'VARCHAR', false) AS ok
  FROM items),
good AS (
  SELECT poll_id FROM checked GROUP BY poll_id HAVING bool_and(ok))
"""

_ITEM_COLUMNS = """
  CAST(pos AS INTEGER) AS item_pos,
  CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
  json_extract_string(e, '$.headline') AS headline,
  CAST(json_extract_string(e, '$.datetime') AS BIGINT) AS datetime,
  json_extract_string(e, '$.source') AS source
"""

DECODE_FEED_SQL = _FEED_ITEMS_SQL + """
SELECT poll_id, """ + _ITEM_COLUMNS + """
FROM checked WHERE poll_id IN (SELECT poll_id FROM good)
"""

DECODE_FEED_LENIENT_SQL = _FEED_ITEMS_SQL + """
SELECT poll_id, """ + _ITEM_COLUMNS + """
FROM checked WHERE ok
"""

INGEST_NEWS_FEED_SQL = _FEED_ITEMS_SQL + """,
accepted AS (
  SELECT polled_at, poll_id, """ + _ITEM_COLUMNS + """
  FROM checked WHERE poll_id IN (SELECT poll_id FROM good))
SELECT id, headline, datetime * 1000 AS timestamp, source FROM accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, item_pos) = 1
"""

ARTICLE_REVISION_HISTORY_SQL = _FEED_ITEMS_SQL + """,
accepted AS (
  SELECT polled_at, poll_id, """ + _ITEM_COLUMNS + """
  FROM checked WHERE poll_id IN (SELECT poll_id FROM good)),
turns AS (
  SELECT *, lag(headline) OVER (PARTITION BY id ORDER BY polled_at, poll_id, item_pos) AS before FROM accepted)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, headline, source,
       polled_at AS valid_from, lead(polled_at) OVER w AS valid_to
FROM turns WHERE before IS NULL OR before <> headline
WINDOW w AS (PARTITION BY id ORDER BY polled_at, poll_id, item_pos)
"""

FEED_POLL_HEALTH_SQL = """
WITH p AS (
  SELECT poll_id, polled_at, http_status, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM feed_polls),
arr AS (
  SELECT poll_id, j, CAST(json_array_length(j) AS BIGINT) AS n
  FROM p WHERE json_type(j) = 'ARRAY'),
items AS (
  SELECT poll_id, json_extract(j, '$[' || pos || ']') AS e FROM arr, range(n) AS r(pos)),
bad AS (
  SELECT DISTINCT poll_id FROM items
  WHERE NOT coalesce(json_type(e) = 'OBJECT'
           AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
           AND try_cast(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL
           AND json_type(e, '$.datetime') IN ('BIGINT', 'UBIGINT')
           AND try_cast(json_extract_string(e, '$.datetime') AS BIGINT) IS NOT NULL
           AND json_type(e, '$.headline') = 'VARCHAR'
           AND json_type(e, '$.source') = 'VARCHAR', false))
SELECT p.poll_id, p.polled_at, p.http_status,
       CASE WHEN p.body IS NULL THEN 'no_body'
            WHEN p.j IS NULL THEN 'not_json'
            WHEN arr.poll_id IS NULL THEN 'not_array'
            WHEN arr.n = 0 THEN 'empty'
            WHEN bad.poll_id IS NOT NULL THEN 'bad_item'
            ELSE 'accepted' END AS outcome,
       CAST(arr.n AS INTEGER) AS items,
       CAST(CASE WHEN arr.n > 0 AND bad.poll_id IS NULL THEN arr.n ELSE 0 END AS INTEGER) AS accepted_items
FROM p LEFT JOIN arr USING (poll_id) LEFT JOIN bad USING (poll_id)
"""
