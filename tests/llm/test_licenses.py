"""Licence names against a plain search, and notices with changed words. All documents are made up."""

import os

from newslens.llm import jobs, licenses
from newslens.llm.license_texts import NOTICES
from tests.llm import plain

FILLER = "some words of prose that say nothing " * 30
MIT = NOTICES["mit"].split()
TEXTS = [None, "", " \x00 ", "one", "MIT License", "mit license mit license, MIT\nLicense!", "cc by cc by-sa",
         "the GNU General Public License and the gnu general license", FILLER + NOTICES["mit"] + FILLER,
         FILLER + " ".join(MIT[:30] + ["(or", "parts", "of", "it)"] + MIT[30:50] + MIT[55:]),  # words put in and left out
         " ".join(MIT[:25]), FILLER + NOTICES["bsd"].upper() + " apache license " + NOTICES["gpl"], "é" * 30_000, "mİt license",
         "copy of the software and of the license in any form " * 50]


def test_names_and_notices(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 1), (None, "mit license", None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, label string, row int")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    notices = {}
    for r in found:
        n_words, places = plain.license_names(TEXTS[r.doc_id] or "" if r.doc_id is not None else "mit license")
        starts = [start for start, _ in places]
        assert (r.n_words, r.names.places) == (n_words, len(places))
        assert (r.names.first_word, r.names.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.names.labels == sorted({label for _, label in places})
        assert 0 <= r.score <= 1 and (r.score >= 0.5 or not (places or r.notices))
        if r.notices:
            notices[r.doc_id] = r.notices
    assert notices == {8: ["mit"], 9: ["mit"], 11: ["bsd", "gpl"]}


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.license_labels(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, places = plain.license_names(texts[r.doc_id] or "")
        assert (r.n_words, r.n_base, r.base_labels) == (n_words, len(places), ",".join(sorted({x for _, x in places})))


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0
