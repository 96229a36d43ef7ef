"""Toxicity by a string-kernel support vector machine over sentences.

Texts are read as their letters alone, so marks and spaces between the letters of
an insult do not hide it. Two strings are alike when they share subsequences of
four letters, contiguous or with up to two other letters between them; the edge of
a word counts as a letter. The machine is trained on labelled sentences through
Nyström landmarks, the words that speak most for either side. A sentence is as toxic
as its most toxic place, which is found again as the machine learns. Its weights
are then folded into one table over all subsequences, and scoring a corpus is a few
table look-ups per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newslens.llm import texts
from newslens.session import work_dir

DECAY = 0.6
#: Places of the second to fourth letter after the first, within a span of six letters.
_STEPS = [(a, b, c) for a, b, c in combinations(range(1, 6), 3)]
_TABLE = 1 << 20
_CODES = np.zeros(256, dtype=np.int32)
_CODES[97:123] = np.arange(1, 27)
# The last bytes of letters beyond a-z share four codes; digits, marks and spaces have none.
_CODES[128:192] = 27 + np.arange(64) % 4
_EDGE = 31
#: Subsequences are added up over so many first letters, about a word.
_REACH = 4
_SENTENCE = r"(?<=[.!?])[\x20\x09-\x0D]+|\n+"


@dataclass
class ToxicityModel:
    """Weight of every subsequence, the offset, and the curve from a text's scores to a probability."""

    weights: np.ndarray
    offset: float
    curve: np.ndarray


class Letters(NamedTuple):
    """Letter codes of some texts without what is between them, where each text begins, and which letters begin or end a word."""

    codes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _letters(text: texts.Texts) -> Letters:
    data = texts.lowered(text).data
    at = np.flatnonzero(_CODES[data])
    bounds = np.searchsorted(at, text.bounds)
    edge = np.zeros(len(at) + 1, dtype=bool)
    edge[1:-1] = np.diff(np.cumsum((data == 32) | (data >= 9) & (data <= 13))[at]) > 0
    edge[bounds] = True
    return Letters(_CODES[data[at]], bounds, edge[:-1], edge[1:])


def _subsequences(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each form of gap: places of first letters, subsequence numbers, and the form's decay."""
    codes = letters.codes
    room = np.repeat(letters.bounds[1:], np.diff(letters.bounds)) - np.arange(len(codes))
    at = np.flatnonzero(room > 2)
    at = at[letters.last[at + 2]]
    yield at, (codes[at] << 15) | (codes[at + 1] << 10) | (codes[at + 2] << 5) | _EDGE, 1.0
    first = np.flatnonzero(letters.first)
    for last in range(3, 6):
        at, begin = np.flatnonzero(room > last), first[room[first] >= last]
        ends = (codes[at] << 15) | codes[at + last]
        for a, b, c in _STEPS:
            if c == last:
                yield at, ends | (codes[at + a] << 10) | (codes[at + b] << 5), DECAY ** (last - 3)
                yield (begin, (_EDGE << 15) | (codes[begin + a - 1] << 10) | (codes[begin + b - 1] << 5)
                       | codes[begin + c - 1], DECAY ** (last - 3))


def _places(letters: Letters, weights: np.ndarray) -> np.ndarray:
    """Score of every letter's place: the weights of all subsequences that begin within ``_REACH`` letters."""
    total = np.zeros(len(letters.codes) + 1)
    for at, number, decay in _subsequences(letters):
        total[at + 1] += decay * weights[number]
    total, here = np.cumsum(total), np.arange(len(letters.codes))
    return total[np.minimum(here + _REACH, np.repeat(letters.bounds[1:], np.diff(letters.bounds)))] - total[here]


def _features(column: pa.Array, weights: np.ndarray, offset: float) -> Iterator[np.ndarray]:
    """Per text: the highest score of a place, and how much score above zero there is, in all and per letter."""
    for text in texts.slices(column):
        letters = _letters(text)
        some = np.diff(letters.bounds) > 0
        best, above = np.full(len(some), -2.0), np.zeros(len(some))
        if some.any():
            score, starts = _places(letters, weights) + offset, letters.bounds[:-1][some]
            best[some] = np.maximum.reduceat(score, starts)
            above[some] = np.add.reduceat(np.maximum(score, 0), starts)
        share = above / (np.diff(letters.bounds) + 100)
        yield np.column_stack((np.ones(len(some)), np.clip(best, -2, 2), np.log1p(above), np.log1p(100 * share)))


def _separate(x: np.ndarray, weight: np.ndarray, label: np.ndarray, shrink: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = label * (x @ w) < 1
        a, c = x[active], weight[active]
        new = np.linalg.solve(a.T @ (a * c[:, None]) + shrink * np.eye(len(w)), a.T @ (c * label[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class Landmarks(NamedTuple):
    """Profiles of the landmark strings: a row number for each subsequence they hold, and its weight in each of them."""

    rows: np.ndarray
    weights: np.ndarray


def _landmarks(words: list[str]) -> Landmarks:
    text = next(texts.slices(pa.array(words), limit=1 << 40))
    letters = _letters(text)
    owner, number, value = [], [], []
    for at, found, decay in _subsequences(letters):
        owner.append(np.searchsorted(letters.bounds, at, side="right") - 1)
        number.append(found)
        value.append(np.full(len(at), decay))
    owner, number, value = map(np.concatenate, (owner, number, value))
    known, place = np.unique(number, return_inverse=True)
    weights = np.zeros((len(known) + 1, len(words)))
    np.add.at(weights, (place + 1, owner), value)
    rows = np.zeros(_TABLE, dtype=np.int32)
    rows[known] = np.arange(len(known)) + 1
    length = np.sqrt((weights ** 2).sum(axis=0))
    return Landmarks(rows, weights / np.maximum(length, 1e-9))


def _kernel(column: pa.Array, landmarks: Landmarks, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Per text: the score of its most toxic place, and that place's kernel with each landmark."""
    for text in texts.slices(column):
        letters = _letters(text)
        n, size = len(letters.bounds) - 1, len(letters.codes)
        owner = np.repeat(np.arange(n), np.diff(letters.bounds))
        score = _places(letters, weights)
        order = np.lexsort((-score, owner))
        best = np.full(n, -1)
        best[owner[order][::-1]] = order[::-1]
        inside = (np.arange(size) >= best[owner]) & (np.arange(size) < best[owner] + _REACH)
        kernel = np.zeros((n, landmarks.weights.shape[1]))
        for at, number, decay in _subsequences(letters):
            row = landmarks.rows[number] * inside[at]
            hit = np.flatnonzero(row)
            np.add.at(kernel, owner[at[hit]], decay * landmarks.weights[row[hit]])
        yield np.column_stack((np.where(best < 0, -np.inf, np.append(score, 0.0)[best]), kernel))


def _witnesses(score: np.ndarray, toxic: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sentences to learn from: the clean ones, each toxic text's worst one, and others that look toxic, unlike nearly all clean ones."""
    order = np.lexsort((-score, text))
    worst = np.zeros(len(text), dtype=bool)
    worst[order[np.flatnonzero(np.diff(text[order], prepend=text[order[0]] - 1))]] = True
    return ~toxic | worst | (score > max(0.0, np.quantile(score[~toxic], 0.99)))


def _fit_places(kernel: np.ndarray, toxic: np.ndarray, landmarks: Landmarks) -> tuple[np.ndarray, float]:
    """Subsequence weights and offset from the kernels of sentences with the landmarks, and the labels."""
    size, axes = np.linalg.eigh(landmarks.weights.T @ landmarks.weights)
    keep = size > 1e-4 * size.max()
    root = axes[:, keep] / np.sqrt(size[keep])
    # Doubt speaks for clean.
    weight = np.where(toxic, 1 / max(toxic.sum(), 1), 3 / max((~toxic).sum(), 1)) * len(toxic) / 4
    w = _separate(np.column_stack((kernel @ root, np.ones(len(kernel)))), weight, np.where(toxic, 1.0, -1.0), shrink=1.0)
    return (landmarks.weights @ (root @ w[:-1]))[landmarks.rows].astype(np.float32), float(w[-1])


def _fit_curve(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly shrunk."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (label - p) - 0.05 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows: int = 4000, sentences: int = 20_000, landmarks: int = 150, rounds: int = 4) -> ToxicityModel | None:
    """Fit on at most ``rows`` labelled texts and ``sentences`` of their sentences of each class, taken by hash.

    Sentences have the label of their text. Null labels are left out; without
    texts of both classes, or without letters in them, there is no model (None).
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts.small_batches(spark)
    labels = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label"))
    sample = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(F.xxhash64("of"), "of").limit(rows)
        sample = part if sample is None else sample.union(part)
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(sample), F.col("id") == F.col("of")).select(F.xxhash64("id").alias("of"), "text", "label").checkpoint())
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    words = (sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+"))).alias("word"))
             .where(F.length("word") > 2).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    # How far the word's shares of toxic and of clean texts lie apart, in standard deviations.
    share = F.col("n") / (sizes[0] + sizes[1])
    lean = ((F.col("toxic") / sizes[1] - (F.col("n") - F.col("toxic")) / sizes[0])
            / F.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12))
    words = words.select("word", lean.alias("lean"))
    chosen = {r["word"]: max(r["lean"], 0.0) for order, n in ((F.desc("lean"), landmarks * 2 // 3), (F.asc("lean"), landmarks // 3))
              for r in words.orderBy(order, "word").limit(n).collect()}
    if not chosen:
        return None
    known = _landmarks(sorted(chosen))
    told = sample.select("of", "label", F.explode(F.split("text", _SENTENCE)).alias("sentence"))
    told = [told.where(F.col("label") == label).orderBy(F.xxhash64("sentence"), "sentence").limit(sentences) for label in (0, 1)]
    told = told[0].union(told[1]).repartition(spark.sparkContext.defaultParallelism).checkpoint()
    # At first, the most toxic place of a sentence is that most like the words of toxic texts.
    weights, offset = (known.weights @ [chosen[word] for word in sorted(chosen)])[known.rows], 0.0
    for _ in range(rounds):
        def compare(column: pa.Array) -> pa.Array:
            return pa.array([row for part in _kernel(column, known, weights) for row in part.astype(np.float32)],
                            pa.list_(pa.float32()))

        found = told.select("label", "of", F.arrow_udf(compare, "array<float>")("sentence").alias("kernel")).toArrow()
        kernel = found["kernel"].combine_chunks().flatten().to_numpy().reshape(len(found), -1).astype(float)
        toxic = found["label"].to_numpy() == 1
        use = _witnesses(kernel[:, 0] + offset, toxic, found["of"].to_numpy())
        weights, offset = _fit_places(kernel[use, 1:], toxic[use], known)

    def run(column: pa.Array) -> pa.Array:
        return pa.array([row.tolist() for part in _features(column, weights, offset) for row in part],
                        pa.list_(pa.float64()))

    seen = sample.select("label", F.arrow_udf(run, "array<double>")("text").alias("x")).collect()
    curve = _fit_curve(np.array([r["x"] for r in seen]), np.array([r["label"] for r in seen], dtype=float))
    return ToxicityModel(weights, offset, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, of each whole text alone.

    Null and empty texts are scored like texts without insults; without a model
    every score is 0. An empty table gives an empty result. All columns of ``docs`` stay; should it have a column
    ``toxicity``, the new one is named ``toxicity_``.
    """
    spark = docs.sparkSession
    texts.small_batches(spark)
    name = texts.free_name(docs, "toxicity")
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = spark.sparkContext.broadcast(model)  # a table of fixed size

    def run(column: pa.Array) -> pa.Array:
        known = shared.value
        parts = [x @ known.curve for x in _features(column, known.weights, known.offset)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts or [np.zeros(0)]), -30, 30))), pa.float64())

    return docs.withColumn(name, F.arrow_udf(run, "double")(F.col(text_col)))
