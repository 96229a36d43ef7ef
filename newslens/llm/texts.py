"""Words of whole texts as numpy arrays, for operators that run in Arrow batches.

A batch's texts lie end to end in one byte buffer, so splitting and hashing
are a few array passes over all of them instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Text bytes handled at once; a longer single text is handled alone, whole.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                          0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class Texts(NamedTuple):
    """The UTF-8 bytes of some texts, and where each begins (one more entry: the end)."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range and text number of each word, in order."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column into runs of whole texts of about ``limit`` bytes; null texts are empty."""
    if column.type != pa.string():
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def struct_array(parts: list[dict[str, np.ndarray]], kind: pa.StructType) -> pa.StructArray:
    """The slices' results, put together again as one struct column of type ``kind``."""
    columns = [pa.concat_arrays([pa.array(part[field.name], type=field.type) for part in parts])
               if parts else pa.array([], type=field.type) for field in kind]
    return pa.StructArray.from_arrays(columns, fields=list(kind))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most ``rows`` texts at once, so a batch of very long texts fits in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or that with underscores after it where ``docs`` has such a column."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def lowered(texts: Texts) -> Texts:
    """A-Z as a-z; other letters stay."""
    return texts._replace(data=_LOWER[texts.data])


def words(texts: Texts) -> Words:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    inside = ~_SPACE[texts.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(texts.bounds, starts, side="right") - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span; the same on every machine."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    values = (data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive words of one text, and the place of each window's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + n] * _WORD_FACTORS[k]
    at = np.flatnonzero(text[:n] == text[width - 1:])
    return mixed(total[at]), at


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` by text number, as 64-bit integers."""
    return np.bincount(text, weights=values, minlength=n).astype(np.int64)
