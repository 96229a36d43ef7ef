"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn. Each turn becomes a symbol of role and fault, and equal symbols in a
row are one run. What a turn can cost from each role before it to each role after it
is a small min-plus matrix; its binary powers carry the costs over a whole run. The
cheapest edits are then unrolled run by run. Turns pass through a task in order and
are never held together, only one symbol and one edit of each.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: What an edit costs, and what a cut-off turn costs besides if it stays.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: Last role so far: none, system, user, assistant. A conversation may end after none or assistant.
_ROLES = " sua"
_NEXT = (2, 2, 3, 2)
_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[float, float, float, float]


def _edits(symbol: str, last: int) -> Iterator[tuple[str, float, int]]:
    """Edits of a turn after role ``last``, but for insertions: initial, cost, role after it."""
    role, fault = symbol
    yield "D", DELETE, last
    if fault not in "bd":
        stays = CUT_OFF * (fault == "t")
        if role == _ROLES[_NEXT[last]]:
            yield "K", stays, _NEXT[last]
        elif role == "s" and last == 0:
            yield "K", stays, 1
        yield "R", REROLE + stays, _NEXT[last]


def _product(a: list[Costs], b: list[Costs]) -> list[Costs]:
    return [tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a]


@lru_cache(maxsize=4096)
def _power(symbol: str, bit: int) -> list[Costs]:
    """Cheapest way over 2**bit equal turns, from each role before them to each role after."""
    if bit:
        half = _power(symbol, bit - 1)
        return _product(half, half)
    one, insert = ([[inf] * 4 for _ in range(4)] for _ in range(2))
    for last in range(4):
        insert[last][last] = 0
        insert[last][_NEXT[last]] = INSERT
        for _, cost, role in _edits(symbol, last):
            one[last][role] = min(one[last][role], cost)
    return _product(_product(insert, insert), one)


@lru_cache(maxsize=65536)
def _before(symbol: str, bit: int, after: Costs) -> tuple[Costs, int]:
    """Costs to the end from before 2**bit equal turns, given those from after them, less the lowest; and that."""
    costs = [min(x + y for x, y in zip(row, after)) for row in _power(symbol, bit)]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=65536)
def _unrolled(symbol: str, bit: int, after: Costs, last: int) -> tuple[str, int]:
    """The cheapest edits of 2**bit equal turns, the least in ASCII order, and the role after them."""
    if bit:
        one, last = _unrolled(symbol, bit - 1, _before(symbol, bit - 1, after)[0], last)
        two, last = _unrolled(symbol, bit - 1, after, last)
        return one + two, last
    left, least = _before(symbol, 0, after)
    inserted = ""
    while True:
        choices = {edit: role for edit, cost, role in _edits(symbol, last) if cost + after[role] == left[last] + least}
        if left[_NEXT[last]] + INSERT == left[last]:
            choices["I"] = _NEXT[last]
        edit = min(choices)
        inserted, last = inserted + edit, choices[edit]
        if edit != "I":
            return inserted, last


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the edits that repair a conversation.

    A symbol is a role's initial (s, u, a or another character) and a fault:
    b blank, d duplicate, t truncated, or a space. Among equally cheap edits those
    least in ASCII order are taken.
    """
    blocks, known = [], {}
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        for bit in range(length.bit_length()):
            if length >> bit & 1:
                blocks.append(known.setdefault((symbol, bit), (symbol, bit)))
    costs, total, ends = _END, 0, []
    for symbol, bit in reversed(blocks):
        ends.append(costs)
        costs, least = _before(symbol, bit, costs)
        total += least
    audit, last = [], 0
    for symbol, bit in blocks:
        edits, last = _unrolled(symbol, bit, ends.pop(), last)
        audit.append(edits)
    return int(total + costs[0]), "".join(audit) + "I" * (_END[last] // INSERT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _ordered(turns: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in one partition each, their rows side by side and in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _symbols(turns: Iterable[tuple], found: Counter) -> Iterator[str]:
    """Symbols of one conversation's ordered turns, whose faults are added to ``found``."""
    before = None
    for _, turn, role, digest, fault, again in turns:
        # Copies of one turn stand side by side.
        if fault != "b" and (again or before == (turn, role, digest)):
            fault = "d"
        found[fault] += 1
        if before:
            found["illegal"] += before[1][:1] + role[:1] not in ("su", "ua", "au")
            if before[0] is not None and turn > before[0]:
                found["gaps"] += turn - before[0] - 1
        before = turn, role, digest
        yield (role[0] if role[:1] in ("s", "u", "a") else "-") + fault


_JUDGED = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            found = Counter()
            cost, audit = cheapest_edits(_symbols(turns, found))
            yield conv_id, *[found[name] for name in ("gaps", "b", "d", "t", "illegal")], cost, audit

    return _in_batches(conversations(), _JUDGED)


def judge_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the ``cost`` and ``audit`` of its cheapest repair.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Turns
    are taken in the order of ``turn``, nulls first, then by role and text. A turn's
    first fault counts: ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (its last character is no full stop, question or exclamation
    mark). ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other. ``audit`` has an initial for each edit: Delete, Insert, Keep or
    Rerole. Null roles and texts count as one space; turns with a null
    ``conv_id`` are one conversation. An empty table gives an empty result;
    other columns are ignored.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(text == "", "b").when(~F.right(text, F.lit(1)).isin(".", "?", "!"), "t").otherwise(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.md5(F.coalesce("text", F.lit(" "))).alias("digest"), fault.alias("fault"))
    known = (rows.groupBy("conv_id", "role", "digest")
             .agg(F.min(F.struct(F.col("turn").isNotNull().alias("told"), "turn")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("of"), "role", "digest", "first"))
    again = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    rows = rows.alias("r").join(known.alias("k"), F.expr("r.conv_id <=> k.of and r.role = k.role and r.digest = k.digest"), "left")
    return (_ordered(rows.select("conv_id", "turn", "r.role", "r.digest", "fault", again.alias("again")), "turn", "role", "digest")
            .mapInArrow(_judge, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                "illegal bigint, cost bigint, audit string"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; a conversation's first row holds its edits."""
    names = {"u": "assistant"}

    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            place, last = 0, ""
            for edit in next(rows)[-1]:
                role, text = (names.get(last, "user"), "") if edit == "I" else next(rows)[-2:]
                if edit == "D":
                    continue
                if edit == "R":
                    role = names.get(last, "user")
                yield conv_id, place, role, text
                place, last = place + 1, role[:1]

    return _in_batches(turns(), pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                                           ("text", pa.string())]))


def repair_conversations(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that remain or are new after the edits of ``judge_conversations``: conv_id, place, role, text.

    ``place`` counts from 0. Turns that were put in have an empty text.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    edits = judged.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("digest"), F.col("audit").alias("text"))
    rows = turns.select("conv_id", F.lit(1), "turn", role, F.md5(text), text)
    return (_ordered(edits.union(rows), "kind", "turn", "role", "digest").select("conv_id", "role", "text")
            .mapInArrow(_repair, "conv_id bigint, place bigint, role string, text string"))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in rows:
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _in_batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``sha256`` (lowercase hex) of each conversation's lines ``role:text`` in the order of ``place``."""
    return _ordered(turns.select("conv_id", "place", "role", "text"), "place").mapInArrow(_hash, "conv_id bigint, sha256 string")
