"""Each job against the same result stated in plain SQL, run by DuckDB over the same tables."""

import pytest

from newslens.plans import corpus, reports
from tests.helpers import duck, rows_of


def test_ordered_reports_keep_their_order(spark, sf001):
    minutes = [r["time"] for r in reports.sentiment_per_minute_job(spark, sf001).collect()]
    assert minutes == sorted(minutes)
    labels = [r["label"] for r in corpus.label_distribution_job(spark, sf001).collect()]
    assert labels == sorted(labels)
    latest = reports.latest_headlines_job(spark, sf001).collect()
    expected = duck(sf001).execute(reports.LATEST_HEADLINES_SQL).fetchall()
    assert [tuple(r) for r in rows_of([latest[0]])] == rows_of([expected[0]])
    assert [r["headline"] for r in latest] == [r[2] for r in expected]
