"""Near-duplicate groups from an inverted index over MinHash signatures.

Every document is posted under each (coordinate, value) of its signature. Two
documents that agree on at least ``least_matches`` of ``coordinates`` places
must meet in the rarest few postings of each, so only that prefix is joined and
the frequent rest is skipped. Inside a posting list each document is compared
with the list's hub alone, never with all others, which keeps a group of many
thousand near copies linear. Links are confirmed on full shingle sets. Those
that run past the hubs, between documents still apart, are then found exactly,
by the rarest shingles of all documents that share even ``least_shared`` places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.llm import texts
from newslens.llm.graph import components
from newslens.session import work_dir

WIDTH = 5
_SKETCH = pa.struct([("n", pa.int64()), ("key", pa.binary()), ("signature", pa.list_(pa.int32()))])
_FULL = pa.struct([("shingles", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])
PARITY = 1024


def _sets(text: texts.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and the number of the text, in order of both."""
    text = texts.lowered(text)
    word = texts.words(text)
    hashes = texts.span_hashes(text.data, word.starts, word.ends)
    shingle, at = texts.windows(hashes, word.text, WIDTH)
    count = np.bincount(word.text, minlength=len(text.bounds) - 1)
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < WIDTH))
    whole = np.array([texts.windows(hashes[first[t]:first[t] + count[t]], np.zeros(count[t]), int(count[t]))[0][0]
                      ^ np.uint64(count[t]) for t in short], dtype=np.uint64)
    shingle, owner = np.concatenate((shingle, whole)), np.concatenate((word.text[at], short))
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], owner[new]


def _sketch(coordinates: int):
    factors = texts.mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))

    def run(column: pa.Array) -> pa.Array:
        parts = []
        for text in texts.slices(column):
            shingle, owner = _sets(text)
            n = np.bincount(owner, minlength=len(text.bounds) - 1)
            full = np.flatnonzero(n)
            sketch = np.zeros((len(full), coordinates), dtype=np.int32)
            keys = np.zeros((len(full), 2), dtype=np.uint64)
            if len(full):
                first = (np.cumsum(n) - n)[full]
                keys[:, 0] = np.add.reduceat(shingle, first)
                keys[:, 1] = np.add.reduceat(texts.mixed(shingle), first)
                for k in range(coordinates):
                    ranks = ((shingle ^ factors[k]) * (factors[coordinates + k] | np.uint64(1))) >> np.uint64(32)
                    sketch[:, k] = np.minimum.reduceat(ranks, first).astype(np.uint32).view(np.int32)
            key, places = np.full(len(n), None, dtype=object), np.zeros(len(n) + 1, dtype=np.int32)
            key[full] = [k.tobytes() for k in keys]
            places[1:] = np.cumsum(np.where(n > 0, coordinates, 0))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(key, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(places), pa.array(sketch.ravel()))], fields=list(_SKETCH)))
        return pa.concat_arrays(parts) if parts else pa.array([], _SKETCH)

    return F.arrow_udf(run, "n bigint, key binary, signature array<int>")


def _shingles(column: pa.Array) -> pa.Array:
    """Each text's distinct shingles, and for each of ``PARITY`` classes of them whether it has an odd number."""
    parts = []
    for text in texts.slices(column):
        shingle, owner = _sets(text)
        n = len(text.bounds) - 1
        places = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n))))
        odd = np.bincount(owner * PARITY + (shingle % np.uint64(PARITY)).astype(np.int64), minlength=n * PARITY) & 1
        parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
        parts.append(pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(shingle.view(np.int64))),
             pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (PARITY // 64)), pa.array(parity))],
            fields=list(_FULL)))
    return pa.concat_arrays(parts) if parts else pa.array([], _FULL)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, least_matches: int = 0) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets are similar enough."""
    one, two = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"set_{k}"),
                            F.col("signature").alias(f"sign_{k}")) for k in "ab")
    matches = F.size(F.filter(F.zip_with("sign_a", "sign_b", lambda x, y: x == y), lambda same: same))
    similar = ((100 + percent) * F.size(F.array_intersect("set_a", "set_b"))
               >= percent * (F.size("set_a") + F.size("set_b")))
    if least_matches:
        similar = (matches >= least_matches) & similar
    return pairs.join(one, "a").join(two, "b").where(similar).select("a", "b")


def _bridges(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs in different groups that share one of their rarest shingles.

    Two sets as similar as ``percent`` have a shingle in common that comes early
    in both when the rarest come first; how early follows from their sizes.
    ``label`` names a set's group, larger groups higher; pairs inside the
    largest group of a shingle are never formed.
    """
    sizes = groups.groupBy("component").count()
    label = F.shiftleft(F.least(F.log2("count").cast("bigint"), F.lit(60)), 57).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("component"), 7))
    labels = groups.join(sizes, "component").select(F.col("node").alias("key"), label.alias("label"))
    alone = F.shiftrightunsigned(F.xxhash64("key"), 7)
    each = (sets.select("key", "shingles").join(labels, "key", "left")
            .select("key", F.coalesce("label", alone).alias("label"), F.size("shingles").alias("n"),
                    F.explode("shingles").alias("shingle")))
    known = (each.groupBy("shingle").agg(F.count("*").alias("df"), F.min("label").alias("low"),
                                         F.max("label").alias("main")).where("df > 1"))
    own = (each.join(known, "shingle").groupBy("key", "label", "n")
           .agg(F.array_sort(F.collect_list(F.struct("df", "shingle", "low", "main"))).alias("posts")))
    unique = F.col("n") - F.size("posts")
    probe = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    posts = (own.join(sets.select("key", "parity"), "key").select("key", "label", "n", "parity", unique.alias("unique"),
                        F.posexplode(F.slice("posts", 1, F.greatest(probe - unique, F.lit(0)).cast("int"))))
             .where("col.low < col.main")
             .select("key", "label", "n", "parity", (F.col("unique") + F.col("pos")).alias("place"), "col.shingle", "col.main")
             .checkpoint())
    one, two = posts.where("label < main").alias("one"), posts.alias("two")
    # So many shingles must two sets of these sizes share; the first of them comes early in both.
    least = f"ceil({percent} * (one.n + two.n) / {100 + percent})"
    # Parities differ at no more places than the sets do, so this drops no link.
    apart = " + ".join(f"bit_count(one.parity[{k}] ^ two.parity[{k}])" for k in range(PARITY // 64))
    return (one.join(two, "shingle").where(
        f"one.label != two.label and one.place <= one.n - {least} and two.place <= two.n - {least} "
        f"and {apart} <= one.n + two.n - 2 * {least}")
        .select(F.least("one.key", "two.key").alias("a"), F.greatest("one.key", "two.key").alias("b")).distinct())


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                coordinates: int = 32, least_matches: int = 20, least_shared: int = 8) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of distinct five-word shingles (A-Z
    lower-cased) have a Jaccard similarity of ``percent`` or more; a text of one
    to four words is one shingle, and a text without words is linked with
    nothing. ``component_id`` is the smallest id reachable over links; ``kept``
    marks the document that has it. Null texts count as empty; null ids are
    never the smallest unless alone. An empty table gives an empty result;
    other columns are ignored. ``least_matches`` only decides which links the
    signatures find; the exact step finds the others between documents that
    share ``least_shared`` coordinates with any. At the default settings a pair
    of exactly 80% has fewer about three times in a trillion.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts.small_batches(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = (docs.select("id", _sketch(coordinates)("text").alias("sketch"))
                .select("id", "sketch.n", F.col("sketch.key").alias("digest"), "sketch.signature").checkpoint())
    # Each distinct set gets a short key; hashing a number of eight bytes keeps it unique and puts keys in random order.
    classes = (sketches.where("digest is not null").groupBy("digest")
               .agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
               .withColumn("key", F.xxhash64(F.monotonically_increasing_id())).checkpoint())

    posts = (classes.select("key", F.posexplode("signature").alias("coordinate", "value"))
             .select("key", F.expr("shiftleft(bigint(coordinate), 32) | (bigint(value) & 4294967295)").alias("post")))
    shared = posts.groupBy("post").agg(F.count("*").alias("df")).where("df > 1")
    # Coordinates that a document shares with no other come first in its prefix.
    alone = coordinates - F.size("posts")
    prefix = F.slice("posts", 1, F.greatest(coordinates - least_matches + 1 - alone, F.lit(0)))
    rare = (posts.join(shared, "post").groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("df", "post"))).alias("posts"),
                 F.sum("df").alias("pull"))
            .where(F.size("posts") >= least_shared)
            .select("key", "pull", F.explode_outer(prefix).alias("rare")).select("key", "pull", "rare.*").checkpoint())
    # Documents with an empty prefix have no post here, but the exact step asks for them too.
    near = rare.where("df is not null")
    hubs = near.groupBy("post").agg(F.max(F.struct("pull", "key")).alias("hub"))
    stars = (near.join(hubs, "post").where("key != hub.key")
             .select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b")).distinct())

    asked = (classes.join(rare.select("key").distinct(), "key")
             .select("key", "digest", F.col("id").alias("asked")).checkpoint())
    # Another text may have the same id, but not the same digest.
    sets = (docs.join(broadcast_if_small(asked, 1_000_000), F.col("id").eqNullSafe(F.col("asked")))
            .select("key", "digest", _sketch(coordinates)("text").alias("sketch"), F.arrow_udf(
                _shingles, "shingles array<bigint>, parity array<bigint>")("text").alias("full"))
            .where(F.col("sketch.key") == F.col("digest"))
            .select("key", "sketch.signature", "full.*").checkpoint())
    links = _confirmed(stars, sets, percent, least_matches).checkpoint()
    bridges = _confirmed(_bridges(sets, components(links), percent), sets, percent).checkpoint()
    groups = components(links.union(bridges))

    named = classes.join(groups, F.col("key") == F.col("node"), "left").select(
        "digest", "id", F.coalesce("component", "key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("digest", "component_id")
    result = (sketches.where("digest is not null").join(named, "digest").select("id", "n", "component_id")
              .union(sketches.where("digest is null").select("id", "n", F.col("id").alias("component_id"))))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
