"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut where a space follows another character, because no piece of
such a vocabulary reaches across. Each distinct part of an Arrow batch is encoded
once, by an agenda of adjacent symbol pairs in order of score, and checked against
the sentencepiece library in the same batch. Arrow cuts the texts, numbers the
distinct parts and joins their ids again, so there is no Python step per word.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from newslens.llm import texts

SPACE = "▁"
#: Encoded parts that a worker remembers, and the most characters of one; with more parts it starts afresh.
REMEMBERED, LONGEST = 1_000_000, 40


class MergeVocabulary:
    """Pieces, scores and byte pieces of a sentencepiece BPE model, given as bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.library.is_byte(i) or self.library.is_control(i)
                                                or self.library.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.order = {self.pieces[i]: -self.library.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or len(self.bytes) != 256:
            raise ValueError("the vocabulary needs byte pieces and no space after another character")
        self.known: dict[str, tuple[int, str, str]] = {}

    def encode_part(self, part: str) -> list[int]:
        """Ids of one part: join the best-scored adjacent pair, leftmost first, until none is a piece."""
        symbols, order, last = list(part), self.order, len(part)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda = [(order[pair], left, pair) for left, pair in enumerate(map(add, symbols, symbols[1:])) if pair in order]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # An entry is stale once either of its symbols has joined another.
            if right == last or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < last:
                before[right] = left
                joined = pair + symbols[right]
                if joined in order:
                    heapq.heappush(agenda, (order[joined], left, joined))
            if (left := before[left]) >= 0:
                joined = symbols[left] + pair
                if joined in order:
                    heapq.heappush(agenda, (order[joined], left, joined))
        ids = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids.extend([known] if known is not None else [self.bytes[b] for b in symbol.encode()])
        return ids

    def decode_ids(self, ids: list[int]) -> str:
        """Text of one part's ids, with spaces as they stand."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        raw = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids)
        return raw.decode().replace(SPACE, " ")

    def coded(self, parts: list[str]) -> list[tuple[int, str, str]]:
        """Number of ids, ids joined by commas and decoded text of distinct parts; each begins with a space."""
        known = self.known
        new = [part for part in parts if part not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = parts
        # The library puts one space before a text itself.
        expected = self.library.encode([part[1:] for part in new], num_threads=1)
        for part, told in zip(new, expected):
            ids = self.encode_part(part.replace(" ", SPACE))
            if ids != told and len(part) > 1:
                raise ValueError(f"the library encodes {part!r} otherwise")
            text = self.decode_ids(ids)
            known[part] = len(ids), ",".join(map(str, ids)), part if text == part else text
        found = [known[part] for part in parts]
        for part in new:
            if len(part) > LONGEST:
                del known[part]
        return found


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> MergeVocabulary:
    return MergeVocabulary(model)


def _parts(text: texts.Texts) -> tuple[pa.Array, np.ndarray]:
    """All parts of texts that begin with a space, and the number of parts before each text."""
    space = text.data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[text.bounds[:-1][np.diff(text.bounds) > 0]] = True
    starts = np.flatnonzero(first)
    cuts = pa.py_buffer(np.append(starts, len(text.data)).astype(np.int32))
    return (pa.StringArray.from_buffers(len(starts), cuts, pa.py_buffer(text.data)),
            np.searchsorted(starts, text.bounds).astype(np.int32))


def round_trip(column: pa.Array, vocabulary: MergeVocabulary) -> Iterator[tuple[int, bytes, bytes]]:
    """Per text: number of ids, decimal ids joined by commas, decoded text in UTF-8."""
    column = pc.replace_substring(column.cast(pa.string()).fill_null(""), SPACE, " ")
    spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(" ", column, ""))
    for text in texts.slices(spaced):
        parts, bounds = _parts(text)
        parts = parts.dictionary_encode()
        n_ids, ids, decoded = zip(*vocabulary.coded(parts.dictionary.to_pylist())) if len(parts) else ((), (), ())
        before = np.concatenate(([0], np.cumsum(np.array(n_ids, dtype=np.int64)[parts.indices.to_numpy()])))

        def joined(values: tuple, mark: bytes) -> pa.Array:
            each = pa.array(values, pa.string()).cast(pa.binary()).take(parts.indices)
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), each), mark)

        yield from zip(np.diff(before[bounds]).tolist(), joined(ids, b",").to_pylist(),
                       # The space before the first part is not the text's own.
                       (value[1:] for value in joined(decoded, b"").to_pylist()))


def piece_digests(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``pieces``: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``model`` is the content of a sentencepiece BPE model with byte fallback;
    ids are the library's without begin and end ids. The digests are lowercase
    hex, of decimal ids joined by commas and of the decoded text. Null and
    empty texts have no ids and decode to nothing; an empty table gives an empty
    result. All columns of ``docs``
    stay; should it have a column ``pieces``, the new one is named ``pieces_``.
    """
    texts.small_batches(docs.sparkSession)
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digest(column: pa.Array) -> pa.Array:
        return pa.array([{"n_tokens": n, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                          "decoded_sha256": hashlib.sha256(text).hexdigest()}
                         for n, ids, text in round_trip(column, _vocabulary(model))], kind)

    run = F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return docs.withColumn(texts.free_name(docs, "pieces"), run(F.col(text_col)))
