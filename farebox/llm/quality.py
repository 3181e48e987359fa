"""Cleaning documents line by line, then judging what is left.

Each line is tested on its own: too many symbols, shouted punctuation,
navigation bars, boilerplate phrases and stray fragments.  Failing lines are
removed; a document that loses too much of its text that way is rejected, as
are very short and very repetitive ones.  Everything is a column expression
over one row, so no document leaves its scan task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import WORD, bind, shifted, word_count, words

SYMBOLS = r"[#*$%&|<>]"
# Phrases of page furniture; a line holding one is removed.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
               r"accept (?:all )?cookies|enable javascript|click here|sign up for our newsletter|"
               r"skip to (?:main )?content|back to top|lorem ipsum)\b")


def line_passes(line: Column) -> Column:
    """True for a line worth keeping; blank lines pass."""
    def judged(n: Column) -> Column:
        symbols = F.regexp_count(line, F.lit(SYMBOLS))
        shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
        bars = F.regexp_count(line, F.lit(r"\s[|»›•·>]\s"))
        fragment = (n < 3) & ~line.rlike(r"[\p{L}\p{N}][\p{P}\p{S}]*\s*\z")
        return ((symbols * 4 <= n) & (shouts * 4 <= n + 4) & ((bars < 2) | (bars * 6 < n))
                & ~line.rlike(BOILERPLATE) & ~fragment)
    return bind(word_count(line), lambda n: (n == 0) | judged(n))


def _window_hashes(word_list: Column, width: int) -> Column:
    """A hash per window of ``width`` (a power of two) words, built by doubling."""
    def doubled(hashes: Column, by: int) -> Column:
        return bind(hashes, lambda h: F.zip_with(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - by, F.lit(0))), shifted(h, by),
            lambda a, b: F.xxhash64(a, b)))

    hashes, reach = F.transform(word_list, lambda w: F.xxhash64(w)), 1
    while reach < width:
        hashes, reach = doubled(hashes, reach), reach * 2
    return hashes


def _covered(hashes: Column, width: int) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    def pairs(s: Column) -> Column:
        return F.flatten(F.zip_with(s, shifted(s, 1), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))

    def total(at: Column) -> Column:
        return F.aggregate(F.zip_with(at, shifted(at, 1), lambda p, q: F.least(
            F.coalesce(q - p, F.lit(width)), F.lit(width))), F.lit(0), lambda acc, x: acc + x)

    placed = F.zip_with(hashes, F.sequence(F.lit(1), F.size(hashes)),
                        lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    positions = bind(F.sort_array(placed), lambda s: F.sort_array(F.array_distinct(pairs(s))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                  bind(positions, total)).otherwise(0)


def repeated_words(word_list: Column, width: int = 8) -> Column:
    """Words in ``width``-word windows found twice or more in the text, the first included."""
    return bind(_window_hashes(word_list, width), lambda h: _covered(h, width))


def clean_lines(documents: DataFrame, text: str = "text", min_words: int = 20,
                max_repeated: float = 0.3, min_left: float = 0.6) -> DataFrame:
    """``documents`` with ``quality``, a struct of clean_text, measures and verdict.

    clean_text has the lines that pass, in order.  ``base_failed``: fewer than
    ``min_words`` words, or more than ``max_repeated`` of them in repeated
    8-word windows.  ``kept``: not base_failed, and the passing lines hold at
    least ``min_left`` of the text's word characters.  A NULL text counts as
    empty and is not kept.  All other columns, repeated rows included, stay.
    """
    t = F.coalesce(F.col(text), F.lit(""))

    def measures(w: Column, lines: Column) -> Column:
        spoken = F.filter(lines, lambda x: x.rlike(WORD))
        clean = F.filter(lines, line_passes)
        return F.struct(
            F.array_join(clean, "\n").alias("clean_text"),
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long")
            .alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(F.array_join(clean, ""), r"[\x20\x09-\x0D]+", ""))
            .cast("long").alias("clean_chars"))

    q = F.col("quality")
    failed = (q["n_words"] < min_words) | (
        q["n_repeat_words"] * 100 > q["n_words"] * round(max_repeated * 100))
    measured = documents.withColumn("quality", bind(words(t), lambda w: bind(
        F.split(t, "\n"), lambda lines: measures(w, lines))))
    return measured.withColumn("quality", q.withField("base_failed", failed).withField(
        "kept", ~failed & (q["clean_chars"] >= min_left * q["word_chars"])))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(documents).select(
        "doc_id", *(F.col(f"quality.{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "kept", "clean_chars")))
