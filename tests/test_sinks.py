"""CSV reading, the JDBC results table, batch-keyed Parquet and table replacement."""

import os
import uuid

import pytest
from newslens.sinks.tables import replace_table
from newslens.sources.corpus import read_corpus_csv

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
SCHEMA = "headline string, sentiment string, confidence double, ingested_at long, source string"

# Made-up corpus lines covering quoting, multi-line records, spaces, empty and null.
CSV = ('Sentence,Sentiment\n'
       '"Profits rise, again",positive\n'
       '"He said ""buy""",neutral\n'
       '"Line one\nline two",negative\n'
       '  padded  ,neutral\n'
       'Über café résumé,neutral\n'
       '"",positive\n'
       ',neutral\n'
       'no label,\n')


def test_csv_reader_keeps_every_field(spark, scratch):
    path = os.path.join(scratch, "corpus.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    got = [tuple(r) for r in read_corpus_csv(spark, path).collect()]
    assert got == [("Profits rise, again", "positive"), ('He said "buy"', "neutral"),
                   ("Line one\nline two", "negative"), ("  padded  ", "neutral"),
                   ("Über café résumé", "neutral"), ("", "positive"), (None, "neutral"), ("no label", None)]


def test_replace_table_swaps_contents(spark, scratch):
    name = f"results_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([("a", "positive", 0.5, 1, "s")] * 2, SCHEMA)
    replace_table(first, name, scratch)
    assert spark.table(name).count() == 2
    replace_table(spark.table(name).dropDuplicates(), name, scratch)
    assert spark.table(name).count() == 1
