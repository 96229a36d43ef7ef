"""Topic parsing, validation and redelivery removal.

The payloads are made up for the test, including the broken ones.
"""

import datetime
import json

from newslens.operators import topic as TP

T0 = datetime.datetime(2026, 2, 2, 0, 0, 0)
VALUES = [
    b'{"headline":"Copper climbs","timestamp":1704067200000,"source":"WireA"}',
    b'{"headline":null,"timestamp":1,"source":"WireA"}',
    b'{"headline":"","timestamp":1,"source":"WireA"}',
    b"nope",
    b'{"headline":" "}',
    b'{"headline":"a","timestamp":"12","source":"s"}',
    b'{"headline":12,"timestamp":1}',
    b'{"Headline":"a"}',
    b'[{"headline":"a"}]',
    b'{"source":"x","headline":"order","extra":[1,2]}',
    b'{"headline":"caf\xc3\xa9 \xff bad","timestamp":5,"source":"' + b"s" * 51 + b'"}',
    b'{"headline":"trunc',
    None,
]


def topic_df(spark, values=VALUES):
    rows = [(i % 3, i, T0 + datetime.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_ts timestamp, value binary")


def test_parse_cases(spark):
    got = {r.msg_offset: (r.text, r.ingested_at, r.source)
           for r in TP.parse_news_topic(topic_df(spark)).collect()}
    assert got == {
        0: ("Copper climbs", 1704067200000, "WireA"),
        4: (" ", None, None),
        5: ("a", None, "s"),
        6: ("12", 1, None),
        9: ("order", None, "x"),
        10: ("café � bad", 5, "s" * 51),
    }


def brute_parse(value):
    """The parsing rules written out in plain Python."""
    if value is None:
        return None, None, None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None
    h = obj.get("headline")
    if isinstance(h, bool) or not isinstance(h, (str, int)):
        h = None if not isinstance(h, str) else h
    elif isinstance(h, int):
        h = str(h)
    ts = obj.get("timestamp")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63 else None
    s = obj.get("source")
    s = s if isinstance(s, str) else (str(s) if isinstance(s, int) and not isinstance(s, bool) else None)
    return h, ts, s


def test_parse_matches_brute_force_on_odd_rows(spark, odd):
    df = spark.read.parquet(f"{odd}/news_topic.parquet")
    got = {(r.topic_partition, r.msg_offset): (r.text, r.ingested_at, r.source)
           for r in TP.parse_news_topic(df).collect()}
    expected = {}
    for r in df.collect():
        h, ts, s = brute_parse(r.value)
        if h is not None and len(h) > 0:
            expected[(r.topic_partition, r.msg_offset)] = (h, ts, s)
    assert got == expected


def test_quarantine_reasons(spark):
    got = {r.msg_offset: (r.reason, r.source) for r in TP.quarantine(topic_df(spark)).collect()}
    assert got[0] == (None, "WireA")
    assert got[1][0] == "no_text" and got[3][0] == "no_text" and got[12][0] == "no_text"
    assert got[4] == ("no_timestamp", "unknown")
    assert got[6] == (None, "unknown")
    assert got[10][0] == "source_too_long"
    assert len(got) == len(VALUES)


def test_redeliveries_keep_the_earliest_copy(spark):
    values = [b"a", b"b", b"a", None, None, b"a "]
    df = topic_df(spark, values)
    got = sorted((r.msg_offset, r.value) for r in TP.dedupe_redeliveries(df).collect())
    assert got == [(0, b"a"), (1, b"b"), (3, None), (5, b"a ")]


def test_source_quality_adds_up(spark, odd):
    df = spark.read.parquet(f"{odd}/news_topic.parquet")
    checked = TP.quarantine(df)
    rows = TP.source_quality(checked).collect()
    assert sum(r.records for r in rows) == df.count()
    for r in rows:
        assert r.records == r.valid + r.no_text + r.no_timestamp + r.source_too_long
        assert 0.0 <= r.rejected_share <= 1.0
    assert all(r.source is not None for r in rows)


def test_drop_empty_text_on_parsed_rows(spark):
    parsed = TP.parse_news(topic_df(spark))
    kept = {r.msg_offset for r in TP.drop_empty_text(parsed).collect()}
    assert kept == {r.msg_offset for r in TP.parse_news_topic(topic_df(spark)).collect()}


def test_late_arrivals_match_brute_force(spark, odd):
    import datetime as dt
    from newslens.operators.reports import late_arrivals
    df = spark.read.parquet(f"{odd}/news_topic.parquet")
    got = {(r.source, r.day): (r.records, r.late, r.ahead, r.max_lag_ms)
           for r in late_arrivals(TP.parse_news_topic(df, keep=["broker_ts"])).collect()}
    expected = {}
    for r in df.collect():
        h, ts, s = brute_parse(r.value)
        if h is None or len(h) == 0 or ts is None:
            continue
        broker_ms = int(r.broker_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) \
            if r.broker_ts.tzinfo is None else int(r.broker_ts.timestamp() * 1000)
        lag = broker_ms - ts
        key = (s, dt.date(1970, 1, 1) + dt.timedelta(days=broker_ms // 86_400_000))
        n, late, ahead, mx = expected.get(key, (0, 0, 0, None))
        expected[key] = (n + 1, late + (lag > 600000), ahead + (lag < 0), lag if mx is None else max(mx, lag))
    assert got == expected


def test_ingest_gaps_use_utc_hours_and_successors(spark):
    base = datetime.datetime(2026, 2, 2, 9, 59, 0, tzinfo=datetime.timezone.utc)
    rows = [(0, 0, base, b"a"), (0, 1, base + datetime.timedelta(minutes=2), b"b"),
            (0, 2, base + datetime.timedelta(minutes=3), b"c"), (1, 0, base, b"d")]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_ts timestamp, value binary")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = {(r.topic_partition, r.hour.replace(tzinfo=None) if r.hour.tzinfo is None else r.hour,
                r.records, r.max_gap_ms) for r in TP.partition_ingest_gaps(df).collect()}
        hours = sorted({int(r.hour.timestamp()) // 3600 for r in TP.partition_ingest_gaps(df).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == [int(base.timestamp()) // 3600, int(base.timestamp()) // 3600 + 1]
    assert sorted((p, n, g) for p, _, n, g in got) == [(0, 1, None), (0, 2, 120000), (1, 1, None)]


def test_kept_records_are_read_in_generated_code(spark):
    plan = TP.parse_news_topic(topic_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
    assert plan.count("~end~}") + plan.count('"~end~"}') == 1  # each value is parsed once
