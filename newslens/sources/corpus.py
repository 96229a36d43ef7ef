"""The labelled corpus as landed CSV: header ``Sentence,Sentiment``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from newslens.schemas import CORPUS


def read_corpus_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read UTF-8 CSV with a header and double-quoted fields, inner quotes doubled.

    The two string columns are declared, never inferred.  ``multiline`` reads
    a quoted field with line breaks as part of one record; such files cannot
    be split inside, so store a large corpus as many files.  An empty unquoted
    field reads as null and ``""`` as the empty string.
    """
    # Spark's CSV reader maps a field equal to its null marker to null.  With the
    # default marker "" a quoted "" would read as null too, so each read has a new
    # marker that no field can hold: the parser hands it over only for an
    # empty unquoted field.
    marker = uuid.uuid4().hex
    return (spark.read.schema(CORPUS)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("multiLine", multiline)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", marker)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path))
