"""Tokens of two vocabularies line up as a plain comparison of byte ranges says."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from farebox.llm import alignment

TEXTS = ["the cat sat  on the mat", "the cat sat\n on\tthe mat ", "é ñandú 🙂 ½", "<|endoftext|> <s> x", "a▁b", " ", "",
         None, "the cat sat  on the mat", "xyzzyplugh" * 3_000, "the " * 20_000]


@pytest.fixture(scope="module")
def files():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def ranges(ids, spelled):
    at, found = 0, []
    for i in ids:
        found.append((at, at := at + len(spelled[i]), i))
    return found


def plain(text, both, byte_level):
    """Groups and linked pairs of a whole text; nothing if its bytes don't come back."""
    if not text:
        return "", []
    a = ranges(byte_level.encode(" " + text, add_special_tokens=False).ids, both.bytes_a)
    b = ranges(both.b.encode(text), both.bytes_b)
    for tokens, spelled in ((a, both.bytes_a), (b, both.bytes_b)):
        if b"".join(spelled[i] for _, _, i in tokens) != (" " + text).encode():
            return "", []
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b))
                      if len(a) < 1000 else "")
        start = end
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e] if len(a) < 1000 else None
    return ";".join(groups), links


def test_groups_and_links_match_byte_ranges(spark, files):
    # The extra columns clash with names used inside.
    docs = spark.createDataFrame([(i if i else None, t, "x", "y") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs string, n string")
    aligned = alignment.align_documents(docs, *files)
    whole = {r["doc_id"] or 0: r for r in aligned.collect()}
    weighed = {r["doc_id"] or 0: r for r in alignment.weigh_links(aligned).collect()}
    both = alignment.tokenizers(*files)
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    expected = {i: plain(t, both, byte_level) for i, t in enumerate(TEXTS)}
    assert len(whole) == len(weighed) == len(TEXTS) and expected[4] == ("", []) and expected[1][0]
    for i, (groups, links) in expected.items():
        if links is not None:
            pairs = {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(whole[i]["pairs"], whole[i]["times"])}
            assert (whole[i]["groups"], pairs, whole[i]["n_links"]) == (groups, Counter(links), len(links))
    held = Counter((p >> 32, p & 0xFFFFFFFF) for r in whole.values() for p in r["pairs"])
    highest = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    for i, (_, links) in expected.items():
        if links is not None:
            assert weighed[i]["count_sum"] == sum(held[p] for p in links)
            assert weighed[i]["n_best"] == sum(held[p] == highest[p[0]] for p in links)


def test_rare_pairs_count_like_common_ones(spark, files, monkeypatch):
    aligned = alignment.align_documents(spark.createDataFrame(
        [(i, t) for i, t in enumerate(TEXTS[:4] * 2)], "doc_id long, text string"), *files)
    everything = sorted(alignment.weigh_links(aligned).collect())
    for common in (0, 20):
        monkeypatch.setattr(alignment, "COMMON", common)
        assert sorted(alignment.weigh_links(aligned).collect()) == everything
    assert alignment.weigh_links(aligned.limit(0)).count() == 0


def test_common_stretches_are_aligned_once_while_rare_ones_make_room(files, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 10)
    both, aligned = alignment.Tokenizers(*files), []
    align = both.align
    monkeypatch.setattr(both, "align", lambda new: aligned.extend(new) or align(new))
    found = [[s.groups for s in some] for k in range(20) for some in both.stretches([f"the cat a{k} b{k}"])]
    assert all(len(groups) == 4 and groups[:2] == found[0][:2] for groups in found)
    assert sorted(aligned) == sorted(["the", "cat", *(f"{c}{k}" for c in "ab" for k in range(20))])
    assert len(both.known) < 20
