"""Hard negatives for contrastive training, mined exactly through packed R-trees.

The vectors are dealt out along their first component, so each task holds a slab
of them, packs it into pages by sort-tile-recursive order and bounds every page, and
every group of pages, with a box. A box gives the lowest and highest inner product
that an anchor can have with anything inside it. An anchor opens boxes best first
and skips those outside its score windows or below what it has found. Anchors
come in blocks of bounded size, each broadcast to all slabs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from newslens.session import fresh_dir

PAGE, FAN = 256, 16
#: Rows of one tree; a task with more builds several, one after another.
TREE_ROWS = 1 << 16


class Rows(NamedTuple):
    """Identifiers, label hashes and component vectors, one row each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Tree(NamedTuple):
    """Rows in page order, and the boxes' lowest and highest corners by level, pages first."""

    rows: Rows
    levels: list[tuple[np.ndarray, np.ndarray]]


def _tiled(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """``rows`` in sort-tile-recursive order: slabs of whole pages along one axis, each tiled along the next."""
    pages = -(-len(rows) // PAGE)
    if pages < 2 or not axes:
        return rows
    slabs = max(2, int(np.ceil(pages ** (1 / len(axes)))))
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    size = -(-pages // slabs) * PAGE
    return np.concatenate([_tiled(vectors, rows[at:at + size], axes[1:]) for at in range(0, len(rows), size)])


def pack(rows: Rows) -> Tree:
    """An R-tree over ``rows``; the axes with the widest spread are cut first."""
    axes = np.argsort(-rows.vectors.var(axis=0), kind="stable").tolist() if len(rows.ids) else []
    order = _tiled(rows.vectors, np.arange(len(rows.ids)), axes)
    rows = Rows(*(part[order] for part in rows))
    low = high = rows.vectors
    levels, size = [], PAGE
    while len(low) > 1 or not levels:
        starts = np.arange(0, len(low), size)
        low, high, size = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), FAN
        levels.append((low, high))
    return Tree(rows, levels)


def best(tree: Tree, anchor: np.ndarray, allowed, windows: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each score window (low, high): the first ``k`` allowed rows in it as (-score, id), best first.

    ``allowed`` tells for a slice of the tree's rows which of them count.
    """
    plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
    found: list[list[tuple[float, int]]] = [[] for _ in windows]
    bars, tops = windows[:, 0].copy(), windows[:, 1]
    queue = [(-np.inf, len(tree.levels), 0)]
    while queue:
        highest, level, box = heapq.heappop(queue)
        if -highest < bars.min():
            break
        if level:
            level -= 1
            inside = slice(box * FAN, (box + 1) * FAN)
            low, high = (corner[inside] for corner in tree.levels[level])
            upper, lower = high @ plus + low @ minus, low @ plus + high @ minus
            for at in np.flatnonzero(((upper[:, None] >= bars) & (lower[:, None] <= tops)).any(axis=1)).tolist():
                heapq.heappush(queue, (-upper[at], level, inside.start + at))
            continue
        page = slice(box * PAGE, (box + 1) * PAGE)
        scores = tree.rows.vectors[page] @ anchor
        near = np.flatnonzero((scores >= bars.min()) & (scores <= tops.max()) & allowed(page))
        for w in range(len(windows)) if len(near) else ():
            hits = near[(scores[near] >= bars[w]) & (scores[near] <= tops[w])]
            if len(hits):
                found[w] = sorted(found[w] + list(zip((-scores[hits]).tolist(), tree.rows.ids[page][hits].tolist())))[:k]
                if len(found[w]) == k:
                    bars[w] = -found[w][-1][0]
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _rows(table: pa.Table | pa.RecordBatch, width: int) -> Rows:
    vectors = table["vector"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return Rows(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(vectors, width))


def _trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Tree]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) + len(batch) > TREE_ROWS:
            yield pack(_rows(pa.Table.from_batches(held), width))
            held = []
        if len(batch):
            held.append(batch)
    if held:
        yield pack(_rows(pa.Table.from_batches(held), width))


_FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def _first(vectors: DataFrame, anchors: Rows, positives: dict[int, list[tuple[int, int]]] | None, k: int,
           window: tuple[int, int]) -> DataFrame:
    """The ``k`` first rows of each anchor's label, or with ``positives`` of other labels in each positive's window."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, positives))  # one block of anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        for tree in _trees(batches, anchors.vectors.shape[1]):
            rows = []
            for anchor_id, label, vector in zip(anchors.ids.tolist(), anchors.labels, anchors.vectors):
                if positives is None:
                    known, windows = [(None, None)], [(-np.inf, np.inf)]
                    allowed = lambda page: (tree.rows.labels[page] == label) & (tree.rows.ids[page] != anchor_id)
                else:
                    known = positives.get(anchor_id, [])
                    windows = [(-(-window[0] * score // 100), window[1] * score // 100) for _, score in known]
                    allowed = lambda page: tree.rows.labels[page] != label
                if known:
                    rows += [(anchor_id, *positive, row, int(-score)) for positive, found in zip(
                        known, best(tree, vector, allowed, np.array(windows, dtype=float), k)) for score, row in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_FOUND)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (vectors.mapInArrow(search, ", ".join(f"{name} bigint" for name in _FOUND.names))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256, block: int = 1 << 14) -> DataFrame:
    """Rows of another label that score close to an anchor's own: anchor_id, positive_id, rank, negative_id and both scores.

    Rows for which ``anchor`` holds are anchors. Components are multiplied by
    ``scale`` and rounded down, so scores are exact integers (up to 2**53). An
    anchor's positives are the ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels follow that score from ``window[0]``
    to ``window[1]`` per cent of the positive. Ties go to the smaller id. Rows with a
    null id or label, a null vector, or a component that is null or not finite take no
    part; shorter vectors count as ending in zeros; ids should not repeat. An
    empty table gives an empty result; other columns are ignored. ``block``
    bounds how many anchors are broadcast at once.
    """
    spark = vectors.sparkSession
    target = fresh_dir(spark, "hard-negatives")
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
            .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
                    F.coalesce(anchor, F.lit(False)).alias("anchor"))
            .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), F.get("vector", F.lit(0)), "id")
            .sortWithinPartitions(F.get("vector", F.lit(0)), "id").checkpoint())
    width, n_anchors = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("anchor")).first()
    blocks = max(1, -(-n_anchors // block))
    for number in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number))
        anchors = _rows(chosen.select("id", "label", "vector").toArrow(), width)
        known: dict[int, list[tuple[int, int]]] = {}
        for r in _first(rows.select("id", "label", "vector"), anchors, None, positives, window).orderBy("anchor_id", "rank").collect():
            known.setdefault(r["anchor_id"], []).append((r["id"], r["score"]))
        (_first(rows.select("id", "label", "vector"), anchors, known, negatives, window)
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(target))
    return spark.read.parquet(target)
