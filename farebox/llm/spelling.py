"""Grouping spelling variants: rare words that are one letter away from a common one.

Only words that agree outside one third of their letters can be one edit apart, so
words are dealt into blocks by the other two thirds.  Inside a block the words are
columns of bitsets, one per position and letter.  Reading a word letter by letter
updates the sets of all words that match it so far without an error and with one
(a replaced, an extra or a missing letter, the last two at shifted positions), each
by a few operations on whole bitsets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.expressions import ascii_lower
from farebox.session import checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 3
BLOCK = 8192  # words of one hot block that are compared with as many others in one step


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, A-Z in lower case; none for NULL."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def near_words(queries: list[str], words: list[str]) -> Iterator[tuple[int, int]]:
    """For each query, the set of ``words`` one edit away, and of these the ones that only go on or end sooner.

    Sets are integers with bit i for word i.
    """
    letters: list[dict] = [defaultdict(int) for _ in range(max(map(len, queries + words), default=0) + 2)]
    lengths: dict = defaultdict(int)
    for i, word in enumerate(words):
        lengths[len(word)] |= 1 << i
        for at, letter in enumerate(word):
            letters[at][letter] |= 1 << i
    for query in queries:
        exact, replaced, extra, missing = (1 << len(words)) - 1, 0, 0, 0
        before, exact_before = {}, 0
        for at, letter in enumerate(query):
            here = letters[at].get(letter, 0)
            replaced = replaced & here | exact & ~here
            extra = extra & before.get(letter, 0) | exact
            missing = (missing | exact) & letters[at + 1].get(letter, 0)
            before, exact_before, exact = letters[at], exact, exact & here
        same, shorter, longer = (lengths.get(len(query) + by, 0) for by in (0, -1, 1))
        yield (replaced & same | extra & shorter | (missing | exact) & longer,
               exact & longer | exact_before & shorter)


def _blocks(word: Column) -> Column:
    """The blocks of a word: for its own and the next smaller length, each third left out in turn.

    Two words one edit apart share the blocks of the shorter one's length whose left-out part holds the edit.
    """
    def block(shorter: int, part: int) -> Column:
        size = F.length(word) - shorter
        start, end = F.floor(size * part / PARTS).cast("int"), F.floor(size * (part + 1) / PARTS).cast("int")
        rest = size - end
        return F.struct(size.alias("size"), F.lit(part).alias("part"),
                        F.substring(word, F.lit(1), start).alias("head"), F.right(word, rest).alias("tail"),
                        F.substring(word, start + 1, F.length(word) - start - rest).alias("middle"))
    return F.array(*(block(shorter, part) for shorter in (0, 1) for part in range(PARTS)))


def near_counts(words: DataFrame) -> DataFrame:
    """word, n_near, form and form_n for ``words`` (word, n) that have others one edit away.

    ``form`` is the most frequent of these, the first in code-point order among
    equals.  Every pair is met once: in the block whose part holds the first
    letter that differs.
    """
    keys = ["size", "part", "head", "tail"]
    placed = words.select("word", "n", F.inline(_blocks(F.col("word")))).where("size > 0")
    # A block of very many words is cut into slices, and each pair of slices is compared on its own.
    hot = placed.groupBy(*keys).agg(F.count("*").alias("members")).where(F.col("members") > BLOCK).select(
        *keys, F.ceil(F.col("members") / BLOCK).cast("int").alias("slices"))
    sliced = (placed.join(hot, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("word"), "slices").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))

    def in_pair(x: str, y: str, asks: bool, known: bool) -> Column:
        return F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.lit(asks).alias("asks"), F.lit(known).alias("known"))
    roles = F.when(F.col("own") == F.col("other"), F.array(in_pair("own", "own", True, True))).otherwise(
        F.array(in_pair("own", "other", True, False), in_pair("other", "own", False, True)))
    blocks = (sliced.select("word", "n", "middle", *keys, F.inline(roles)).groupBy(*keys, "x", "y")
              .agg(F.collect_list(F.struct("word", "n", "middle", "asks", "known")).alias("members"))
              .where(F.size("members") > 1).select("size", "part", "members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for size, part, members in zip(batch["size"], batch["part"], batch["members"]):
                # The most frequent word comes first, so it is the lowest bit of any set.
                known = sorted((m for m in members if m["known"]), key=lambda m: (-m["n"], m["word"]))
                asked = [m for m in members if m["asks"]]
                inside = sum(1 << i for i, m in enumerate(known) if len(m["word"]) == size)
                for m, (near, whole) in zip(asked, near_words(
                        [m["middle"] for m in asked], [m["middle"] for m in known])):
                    if part < PARTS - 1:
                        near &= ~whole  # the first letter that differs lies in a later part
                    if len(m["word"]) > size:  # two words of the greater length meet in blocks of their own
                        near &= inside
                    if near:
                        best = known[(near & -near).bit_length() - 1]
                        out.append((m["word"], near.bit_count(), best["word"], best["n"]))
            yield pd.DataFrame(out, columns=["word", "near", "form", "form_n"])

    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (blocks.mapInPandas(compare, "word string, near long, form string, form_n long")
            .groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def group_spellings(words: DataFrame, word: str = "word", min_letters: int = 7, min_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """word, n, n_near, form, form_n and root of each different word in ``words``, one row per occurrence.

    Words of fewer than ``min_letters`` code points or ``min_count`` occurrences are
    left out, as are NULLs.  ``form`` is the most frequent word one edit away if it
    occurs at least ``ratio`` times as often (ties: the first in code-point order),
    else NULL; ``root`` is where following forms ends, the word itself without one.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    checkpoint_dir(words.sparkSession)
    counted = (words.where(F.length(word) >= min_letters).groupBy(F.col(word).alias("word"))
               .agg(F.count("*").alias("n")).where(F.col("n") >= min_count)).checkpoint()
    found = counted.join(near_counts(counted), "word", "left")
    leads = F.col("form_n") >= F.col("n") * ratio
    judged = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"),
                          F.when(leads, F.col("form_n")).alias("form_n")).checkpoint()
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step up multiplies the count, so chains are short; each round doubles the steps taken.
    steps = math.log(counted.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0], ratio)
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
