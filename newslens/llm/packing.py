"""Packing tokenised documents into full training sequences.

How many pieces there are of each length decides everything, and that table has
at most one row per length. So the plan is made on counts alone: pieces whose
lengths exactly fill the gap beside a long piece (one, two or three of them)
are used up first, by availability, and best fit places the rest. Each piece
then finds its place from its length and its number within that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from newslens.llm import texts
from newslens.session import work_dir

#: How the vocabulary splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are encoded apart, as the pattern above cannot cross them.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")

_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                              ("ids_crc32", pa.int64())]))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=split, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(text: str, ranks: bytes) -> list[int]:
    """Ids of a whole text."""
    ids, at = [], 0
    for gap in _LONG_GAP.finditer(text):
        # The last space of a gap belongs to the word after it.
        end = gap.end() - (gap.end() < len(text))
        ids += _encoding(ranks).encode_ordinary(text[at:gap.start()])
        ids += _encoding(ranks, r"[\s\S]+").encode_ordinary(text[gap.start():end])
        at = end
    return ids + _encoding(ranks).encode_ordinary(text[at:])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenised_pieces(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each whole text is encoded and ``end_id`` appended; strings that name
    special tokens are ordinary text. Only documents longer than ``capacity``
    are cut, so that all pieces but the first are full. The checksum is of the
    ids as little-endian unsigned 32-bit integers. Null texts count as empty
    and give one piece, the end id.
    """
    texts.small_batches(docs.sparkSession, 500)

    def run(column: pa.Array) -> pa.Array:
        found = []
        for text in column.to_pylist():
            ids = np.array([*encode(text or "", ranks), end_id], dtype="<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
            found.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                          for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(found, _PIECES)

    kind = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
    # The outer form keeps Spark from testing the array first, which would encode every text twice.
    return (docs.select(F.col(id_col).alias("id"), F.arrow_udf(run, kind)(F.col(text_col)).alias("pieces"))
            .select(F.col("id").alias(id_col), F.inline_outer("pieces")))


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths, largest first, that add up to ``gap``."""
    if left[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        long = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        fits = (left[long] > 0) & (left[total - long] > 0) & ((2 * long != total) | (left[long] > 1))
        return [int(long[fits.argmax()]), int(total - long[fits.argmax()])] if fits.any() else None

    if found := pair(gap, gap):
        return found
    for long in range(gap - 2, (gap - 1) // 3, -1):
        if left[long]:
            left[long] -= 1
            found = pair(gap - long, long)
            left[long] += 1
            if found:
                return [long, *found]
    return None


def plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Sequences as (lengths, how many alike) that use every piece of ``counts`` once.

    The lengths of one sequence come as (length, copies) pairs when a short
    length repeats, so the plan stays small whatever the counts are.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    if left[capacity]:
        yield [(capacity, 1)], int(left[capacity])
        left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            filling = _exact_fill(left, capacity - length)
            left[length] += 1
            if not filling:
                break
            lengths, copies = np.unique([length, *filling], return_counts=True)
            times = int((left[lengths] // copies).min())
            left[lengths] -= copies * times
            yield list(zip(lengths.tolist(), copies.tolist())), times
    # Best fit, longest first; sequences of one content are handled together.
    gaps: list[int] = []
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}

    def put(gap: int, content: list[tuple[int, int]], count: int) -> None:
        if gap not in open_:
            insort(gaps, gap)
        open_.setdefault(gap, []).append((content, count))

    for length in range(capacity - 1, 0, -1):
        need = int(left[length])
        while need:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                copies = min(capacity // length, need)
                put(capacity - copies * length, [(length, copies)], need // copies)
                need %= copies
                continue
            gap = gaps[at]
            content, count = open_[gap].pop()
            copies = min(gap // length, need)
            used = min(count, need // copies)
            put(gap - copies * length, [*content, (length, copies)], used)
            if count > used:
                open_[gap].append((content, count - used))
            if not open_[gap]:
                del open_[gap], gaps[gaps.index(gap)]
            need -= copies * used
    for group in open_.values():
        yield from group


def pack(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of at most ``capacity`` tokens.

    ``pieces`` needs ``piece`` and ``length`` (1 to ``capacity``). Places in a sequence are
    gapless from 0. Repeated rows are packed each for itself; an empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    work_dir(spark)
    # The salt splits a length that very many pieces have into groups that one task can number.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt, number, before = (texts.free_name(pieces, name) for name in ("salt", "number", "before"))
    columns = pieces.columns
    pieces = pieces.withColumn(salt, F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups))).checkpoint()
    sizes = pieces.groupBy("length", salt).agg(F.count("*").alias("count")).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for content, times in plan(counts, capacity):
        offset = 0
        for length, copies in content:
            rows.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    # At most a few rows for each of the lengths.
    places = spark.createDataFrame(rows, "length bigint, low bigint, high bigint, copies bigint, first bigint, at bigint")
    earlier = Window.partitionBy("length").orderBy(salt).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", salt, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy("length", salt).orderBy(id_col, "piece")) - 1
    numbered = (pieces.withColumn(number, place).join(starts, ["length", salt])
                .withColumn(number, F.col(number) + F.col(before)))
    inside = F.col(f"p.{number}") - F.col("q.low")
    return (numbered.alias("p").join(F.broadcast(places.alias("q")), F.expr(
        f"p.length = q.length and p.{number} >= q.low and p.{number} < q.high"))
        .select(*[f"p.{c}" for c in columns],
                (F.col("q.first") + F.floor(inside / F.col("q.copies"))).alias("sequence_id"),
                (F.col("q.at") + inside % F.col("q.copies") * F.col("p.length")).alias("offset")))
