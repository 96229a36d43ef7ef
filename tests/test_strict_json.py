"""Topic values and feed bodies count only when they hold exactly one complete JSON value."""

import pytest

from newslens.functions.timefmt import millis_to_timestamp
from newslens.operators.topic import parse_news
from newslens.operators.training import fit_partitions
from newslens.sources.corpus import read_corpus_csv

ITEM = '{"id":1,"headline":"a","datetime":2,"source":"s"}'


@pytest.mark.parametrize("value, headline", [  # invented records
    ('{"headline":"a"}', "a"), (' {"headline":"a","x":[1]} ', "a"), ('{"headline":12}', "12"),
    ('{"headline":"a"} junk', None), ('{"headline":"a"}{"headline":"b"}', None), ("{'headline':'a'}", None),
    ('{"headline":"a"},{"headline":"b"}', None), ('{"headline":true}', None), ('{"headline":["x"]}', None),
    ('{"headline":{"x":1}}', None), ('[{"headline":"a"}]', None), ('{"headline":"a"', None), ("", None)])
def test_topic_value(spark, value, headline):
    row = parse_news(spark.createDataFrame([(bytearray(value.encode()),)], "value binary"), keep=[]).first()
    assert row.text == headline


@pytest.mark.parametrize("source, kept", [('"s"', "s"), ("3", None), ("true", None), ("null", None), ('["s"]', None)])
def test_mistyped_source_is_null(spark, source, kept):
    value = bytearray(f'{{"headline":"a","source":{source}}}'.encode())
    row = parse_news(spark.createDataFrame([(value,)], "value binary"), keep=[]).first()
    assert (row.text, row.source) == ("a", kept)


def test_csv_keeps_private_characters(spark, scratch):
    with open(f"{scratch}/corpus.csv", "w", encoding="utf-8") as file:
        file.write('Sentence,Sentiment\n\ue000,neutral\n,"\ue000"\n"",x\n')
    assert [tuple(r) for r in read_corpus_csv(spark, f"{scratch}/corpus.csv").collect()] == [
        ("\ue000", "neutral"), (None, "\ue000"), ("", "x")]


def test_time_beyond_the_range_is_null(spark):
    df = spark.createDataFrame([(-2 ** 63,), (0,)], "ms long").select(millis_to_timestamp("ms").alias("t"))
    assert [r.t is None for r in df.collect()] == [True, False]


def test_fit_partitions_grow_with_the_rows(spark):
    weights = spark.createDataFrame([("a", 10 ** 9), ("b", 1)], "label string, count long")
    assert fit_partitions(weights, 50_000) == 20_001


def test_fit_partitions_fill_the_cores_before_they_multiply(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [0, 50_001, cores * 400_000, cores * 500_000 + 1]
    found = [fit_partitions(spark.createDataFrame([("a", n)], "label string, count long")) for n in sizes]
    assert found == [1, min(2, cores), cores, cores + 1]
