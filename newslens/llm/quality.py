"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits English news drops half of a German forum. Here every
measure of a text is summarised in a mergeable KLL quantile sketch per
language and source; the sketches give each group its own thresholds, which are
joined back to its documents. Small groups use the sketch of their language,
merged from those of its sources. Merged sketches also bound how far a group's
own junk can stretch its thresholds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newslens.functions.sizing import broadcast_if_small
from newslens.llm import texts
from newslens.session import work_dir

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
_KIND = pa.struct([(name, pa.int64()) for name in COUNTS])

#: Measure: its numerator, its denominator, and the least distance from the
#: group's median at which a text can be an outlier.
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.10),
    "marks": ("n_marks", "n_words", 0.40),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "dup_lines": ("n_dup_lines", "n_lines", 0.50),
    "repeats": ("n_repeat_words", "n_words", 0.45),
}


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters)] = True
    return flags


_SYMBOLS = _flags(b"#*$%&|<>")
_MARKS = _flags(b"!?;:=_~^@/\\+{}[]()")
_CAPITALS = _flags(bytes(range(65, 91)))


def _line_counts(text: texts.Texts, word: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and those of them equal to an earlier line."""
    n = len(text.bounds) - 1
    ends = np.union1d(np.flatnonzero(text.data == 10), text.bounds[1:])
    # A line begins after the line break before it.
    starts = np.concatenate(([0], ends[:-1]))
    inside = starts < len(text.data)
    broken = np.zeros(len(starts), dtype=bool)
    broken[inside] = text.data[starts[inside]] == 10
    starts = starts + broken
    with_word = np.unique(np.searchsorted(ends, word.starts, side="right"))
    starts, ends = starts[with_word], ends[with_word]
    owner = np.searchsorted(text.bounds, starts, side="right") - 1
    hashes = texts.span_hashes(text.data, starts, ends)
    order = np.lexsort((hashes, owner))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return (np.bincount(owner, minlength=n),
            np.bincount(owner[order][1:][again], minlength=n))


def _repeat_words(text: texts.Texts, word: texts.Words) -> np.ndarray:
    """Per text: words that lie in a window of three words found at least twice in it."""
    hashes = texts.span_hashes(text.data, word.starts, word.ends)
    window, at = texts.windows(hashes, word.text, 3)
    owner = word.text[at]
    order = np.lexsort((window, owner))
    same = (window[order][1:] == window[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    found = np.zeros(len(order) + 1, dtype=bool)
    found[1:-1] |= same
    found[:-2] |= same
    repeated = at[order[found[:-1]]]
    covered = np.zeros(len(word.text), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True
    return np.bincount(word.text[covered], minlength=len(text.bounds) - 1)


def count_text(column: pa.Array) -> pa.Array:
    """The ``COUNTS`` of every whole text of a column."""
    parts = []
    for text in texts.slices(column):
        n, word = len(text.bounds) - 1, texts.words(text)

        def tally(flags, bounds=text.bounds):
            total = np.concatenate(([0], np.cumsum(flags)))
            return total[bounds[1:]] - total[bounds[:-1]]

        points = np.concatenate(([0], np.cumsum((text.data & 0xC0) != 0x80)))
        n_lines, n_dup_lines = _line_counts(text, word) if len(word.text) else (np.zeros(n), np.zeros(n))
        parts.append({
            "n_words": np.bincount(word.text, minlength=n),
            "word_chars": texts.per_text(points[word.ends] - points[word.starts], word.text, n),
            "n_symbols": tally(_SYMBOLS[text.data]), "n_dup_lines": n_dup_lines.astype(np.int64),
            "n_repeat_words": _repeat_words(text, word) if len(word.text) else np.zeros(n, dtype=np.int64),
            "n_lines": n_lines.astype(np.int64), "n_marks": tally(_MARKS[text.data]),
            "n_capitals": tally(_CAPITALS[text.data])})
    return texts.struct_array(parts, _KIND)


def judge(docs: DataFrame, text_col: str = "text", group: tuple[str, str] = ("lang", "source"),
          spread: float = 6.0, least_group: int = 200) -> DataFrame:
    """``docs`` with one struct column ``quality``: the counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when over half of
    its words lie in repeated three-word windows. Others are kept unless a
    measure exceeds the median of their language and source by ``spread``
    times the distance from the median to the upper quartile, and by the least
    distance in ``MEASURES``. The upper quartile counts only as far from the
    median as the lower one, or as that of the language or of all texts, the
    nearer of the two: a source with much junk keeps the threshold of its
    clean texts. Groups under ``least_group`` texts use their
    language's thresholds. Null texts count as empty and fail; null languages
    and sources are groups of their own. An empty table gives an empty result. All columns of ``docs`` stay; should
    it have a column ``quality``, the new one is named ``quality_``.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts.small_batches(spark)
    name = texts.free_name(docs, "quality")
    counted = F.arrow_udf(count_text, ", ".join(f"{c} bigint" for c in COUNTS))
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in group)
    rows = docs.withColumn(name, counted(F.col(text_col)))
    key = texts.free_name(rows, "group")
    rows = rows.withColumn(key, F.struct(lang.alias("lang"), source.alias("source")))
    words = F.col(f"{name}.n_words")
    failed = (words < 50) | (100 * F.col(f"{name}.n_repeat_words") > 50 * words)
    shares = {m: F.col(f"{name}.{a}") / F.greatest(F.col(f"{name}.{b}"), F.lit(1)) for m, (a, b, _) in MEASURES.items()}
    # Sketches skip nulls; a filter here would make Spark count every text once more.
    sketches = (rows.groupBy(key)
                .agg(F.count_if(~failed).alias("n"),
                     *[F.kll_sketch_agg_double(F.when(~failed, v)).alias(m) for m, v in shares.items()]))
    # Without a text that passes the base rules, a group needs no thresholds.
    sketches = sketches.checkpoint().where("n > 0")
    by_lang = sketches.groupBy(F.col(f"{key}.lang").alias("of")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    overall = sketches.agg(*[F.kll_merge_agg_double(m).alias(f"every_{m}") for m in MEASURES])
    own = sketches.join(by_lang, F.col(f"{key}.lang") == F.col("of")).crossJoin(F.broadcast(overall))

    def limit(measure: str):
        def quartiles(sketch):
            return [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75)]

        low, middle, high = quartiles(F.when(F.col("n") >= least_group, F.col(measure)).otherwise(F.col(f"all_{measure}")))
        usual = F.least(*[upper - median for _, median, upper in map(quartiles, (f"all_{measure}", f"every_{measure}"))])
        distance = F.least(high - middle, F.greatest(middle - low, usual))
        return middle + F.greatest(spread * distance, F.lit(MEASURES[measure][2]))

    limits, of = texts.free_name(rows, "limits"), texts.free_name(rows, "of")
    own = own.select(F.col(key).alias(of), F.struct(*[limit(m).alias(m) for m in MEASURES]).alias(limits)).checkpoint()
    outlier = F.lit(False)
    for m, v in shares.items():
        outlier |= F.coalesce(v > F.col(f"{limits}.{m}"), F.lit(False))
    return rows.join(broadcast_if_small(own), F.col(key) == F.col(of), "left").withColumn(name, F.struct(
        f"{name}.*", failed.alias("base_failed"), (~failed & ~outlier).alias("kept"))).drop(key, limits, of)
