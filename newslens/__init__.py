"""newslens: news-headline sentiment analytics on Spark.

The package trains a class-weighted TF-IDF + logistic-regression classifier on a
labelled headline corpus, decodes and de-duplicates landed news-feed responses,
parses and scores the news topic in batch or with Structured Streaming, writes
results to Parquet or JDBC, and reports on them.

Layout:

* ``functions``  - reusable column expressions and small DataFrame helpers
* ``sources``    - readers (Parquet tables, CSV corpus, topic and feed streams, JDBC)
* ``sinks``      - writers (results Parquet/JDBC, topic, model store)
* ``operators``  - DataFrame -> DataFrame building blocks, batch and stream alike
* ``plans``      - whole jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming``  - Structured Streaming jobs: scoring, feed ingestion, live reports
"""

__version__ = "0.1.0"
