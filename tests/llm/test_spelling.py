"""Spelling variants on made-up words, against a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from farebox.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: sorted((x for x in counts if one_edit(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: xs[0] if xs and counts[xs[0]] >= ratio * counts[w] else None for w, xs in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


@pytest.mark.parametrize("block, min_letters", [(8192, 7), (8192, 1), (3, 5)])
def test_groups_match_all_pairs(spark, monkeypatch, block, min_letters):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(block + min_letters)
    # Few letters and many repeats of one, so that an edit can be placed in several ways.
    words = {"".join(rng.choices("aab", k=rng.randrange(1, 10))) for _ in range(250)} | {"aaaaaaa", "aaaaaaaa", "élan vital"}
    counts = {w: rng.choice((2, 3, 20, 30, 300)) for w in words}
    table = spark.createDataFrame([(w, "x", n) for w, n in counts.items()], "said string, word string, n int")
    rows = table.selectExpr("said", "word", "explode(sequence(1, n)) n").unionByName(
        spark.createDataFrame([(None, "x", 1), ("onlyonce", "x", 1)], "said string, word string, n int"))
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"])
             for r in spelling.group_spellings(rows, "said", min_letters=min_letters).collect()}
    assert found == plain({w: n for w, n in counts.items() if len(w) >= min_letters})


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("ÉTÉ Été, don't 1st",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs("text")).collect()] == [["ÉtÉ", "Été", "don", "t", "st"], [], []]
    assert spelling.group_spellings(texts.selectExpr("text word").limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(texts, "text", ratio=1)
