"""Mined negatives against all pairs. Vectors are random."""

import random

import numpy as np
from pyspark.sql import functions as F

from newslens.llm import negatives
from tests.llm import plain

COLUMNS = "vec_id long, embedding array<float>, label int, id string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)


def test_against_all_pairs(spark, monkeypatch):
    chance = random.Random(3)
    rows = []
    for i in range(900):
        v = [float(np.float32(chance.gauss(0, 0.4))) for _ in range(6)]
        if i % 3 == 0 and rows:  # near and exact copies
            v = [float(np.float32(x + (i % 2) * chance.gauss(0, 0.01))) for x in rows[i // 2][1]]
        rows.append((i, v, chance.randrange(4)))
    rows += [(2000, None, 1), (2001, [0.5] * 5 + [float("nan")], 1), (2002, [0.5] * 6, None), (2003, [None] * 6, 2),
             (2010, [0.5, float("inf")] * 3, 1), (2020, [0.5], 1), (2030, [], 1), (-10, [0.25] * 6, 77)]
    found = negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, block=40).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain.hard_negatives(rows, 10)


def test_boxes_are_skipped():
    # Two far apart groups: an anchor in one never reads the other.
    vectors = np.concatenate((np.random.default_rng(1).normal(10, 0.1, (5000, 3)), np.random.default_rng(2).normal(-10, 0.1, (5000, 3))))
    tree = negatives.pack(negatives.Rows(np.arange(10_000), np.zeros(10_000, dtype=np.int64), vectors))
    read = []

    def allowed(page):
        read.append(page)
        return np.ones(len(tree.rows.ids[page]), dtype=bool)

    (found,) = negatives.best(tree, vectors[0], allowed, np.array([[-np.inf, np.inf]]), 4)
    scores = vectors @ vectors[0]
    assert [i for _, i in found] == np.argsort(-scores)[:4].tolist()
    assert len(read) < 20


def test_empty_table(spark):
    assert negatives.mine_hard_negatives(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0
