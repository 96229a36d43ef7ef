"""Compaction of a results folder, also after a crash between merging and swapping."""

import datetime
import os

import pytest

from newslens.sinks.compaction import ResultsFolder
from tests.helpers import rows_of

DAY = 86_400_000


@pytest.fixture()
def folder(spark):
    folder = ResultsFolder(spark, rows_per_file=25)
    for batch in range(4):
        rows = [(f"headline {i % 7}", "neutral", 0.5, day * DAY + i, "s") for day in range(3) for i in range(10 + day)]
        folder.write(spark.createDataFrame(rows, "headline string, sentiment string, confidence double, ingested_at long, source string"), batch)
    return folder


def files(folder):
    found = {}
    for r in folder.read().select("day", "data_file").distinct().collect():
        found.setdefault(r.day, set()).add(r.data_file)
    return found


def test_closed_days_are_merged_once(folder):
    rows, before = rows_of(folder.read().drop("data_file").collect()), files(folder)
    folder.compact()
    after = files(folder)
    assert rows_of(folder.read().drop("data_file").collect()) == rows
    newest = datetime.date(1970, 1, 3)
    assert after[newest] == before[newest]
    assert all(len(after[day]) <= 2 < len(before[day]) for day in before if day != newest)
    folder.compact()
    assert files(folder) == after
    assert not [name for name in os.listdir(folder.path) if name in ("_merged", "_replaced")]


@pytest.mark.parametrize("moves", range(4))
def test_a_crash_loses_no_row(folder, monkeypatch, moves):
    rows, done = rows_of(folder.read().drop("data_file").collect()), []
    rename = ResultsFolder._rename

    def failing(self, source, target):
        if len(done) == moves:
            raise OSError("made up for the test")
        done.append(source)
        rename(self, source, target)

    monkeypatch.setattr(ResultsFolder, "_rename", failing)
    with pytest.raises(OSError):
        folder.compact()
    monkeypatch.undo()
    folder.compact()
    assert rows_of(folder.read().drop("data_file").collect()) == rows
    assert max(len(f) for day, f in files(folder).items() if day < datetime.date(1970, 1, 3)) <= 2
