"""Secret scan with corpus-wide ownership of every candidate value.

A credential that many owners hold is an example copied from a manual; one that
a single owner holds looks live. Patterns find the candidates in each text, the
hashes of their values are counted by distinct repository and owner over the
whole corpus, and the counts return to the spans. All of it is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.llm.texts import free_name
from newslens.session import work_dir

#: Kind: pattern, group that holds the secret, least characters of it. Kinds are listed in this order.
PATTERNS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]++", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    # Not a secret by its form alone: it counts only if one owner alone holds it.
    "bare": (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])(?=[A-Za-z+/_=-]*+[0-9])"
             r"[A-Za-z0-9+/_=-]{20,}+", 0, 20),
}
KINDS = list(PATTERNS)
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind: matches and the gaps between them, added up from the left."""
    pattern, group, least = PATTERNS[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.sha2(piece["value"], 256).alias("value"))
        good = F.coalesce(F.length(piece["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).cast(_SPANS).alias("found"))

    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])).otherwise(none)


def _candidates(text: Column) -> Column:
    """All spans by start, then kind; a bare value inside another span is no span of its own."""
    base = F.concat(*[_spans(text, kind) for kind in KINDS if kind != "bare"])
    return F.array_sort(F.concat(base, _spans(text, "bare")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_cols: tuple[str, ...] = ("source", "lang"), example_owners: int = 3) -> DataFrame:
    """One row per document: id, ``text_key`` (digest of the text) and ``spans``.

    Each span has start, end (code points, end exclusive), kind (place in
    ``KINDS``), SHA-256 of the value, the number of ``repositories`` and
    ``owners`` that hold the value, and a ``verdict``: ``example`` from
    ``example_owners`` owners on, ``live`` with one, else ``shared``. Bare
    values stay only if live and outside other spans. A null owner counts as
    one owner. Null and empty texts have no spans; an empty table gives an
    empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"), F.md5(text).alias("text_key"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(*repository_cols).alias("repository"), _candidates(text).alias("found")).checkpoint()
    holders = (found.where(F.size("found") > 0)
               .select("owner", "repository", F.explode(F.array_distinct(F.col("found.value"))).alias("value"))
               .groupBy("value", "owner", "repository").count()
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    verdict = (F.when(F.col("owners") >= example_owners, "example").when(F.col("owners") == 1, "live")
               .otherwise("shared"))
    # Equal texts have equal spans: one of them asks for all.
    asked = found.where(F.size("found") > 0).groupBy("text_key").agg(F.first("found").alias("found"))
    judged = (asked.select("text_key", F.explode("found").alias("span"))
              .select("text_key", "span.*").join(holders, "value")
              .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind", "end", "value", "repositories", "owners", verdict.alias("verdict")))).alias("spans")))
    bare = KINDS.index("bare")
    outside = F.filter("spans", lambda s: (s["kind"] != bare) | ((s["verdict"] == "live") & ~F.exists(
        "spans", lambda o: (o["kind"] != bare) & (o["start"] < s["end"]) & (s["start"] < o["end"]))))
    judged = judged.select("text_key", outside.alias("spans"))
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("id", "text_key").join(judged, "text_key", "left").select(
        F.col("id").alias(id_col), "text_key", F.coalesce("spans", none).alias("spans"))


def mask_live(docs: DataFrame, scanned: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``scan_secrets`` replaced by ``mask``, but for examples.

    A value that a few owners share may be a leaked key that was posted again, still live.
    """
    live = F.filter("spans", lambda s: s["verdict"] != "example")
    keys = free_name(docs, "text_key")
    marked = (scanned.where(F.exists("spans", lambda s: s["verdict"] != "example"))
              .groupBy("text_key").agg(F.first(live).alias("live")).checkpoint()
              .select(F.col("text_key").alias(keys), F.col("live").alias(f"{keys}_live")))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text_col), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(f"{keys}_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col))))
    return (docs.withColumn(keys, F.md5(F.coalesce(text_col, F.lit(""))))
            .join(broadcast_if_small(marked), keys, "left")
            .withColumn(text_col, F.when(F.col(f"{keys}_live").isNotNull(), masked).otherwise(F.col(text_col)))
            .select(*docs.columns))
