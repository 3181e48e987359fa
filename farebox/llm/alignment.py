"""Aligning the tokens of two tokenizers over the same texts.

Both token lists cover the same bytes, so each token ends at a byte offset.
Offsets where tokens of both lists end cut the lists into groups that cover the
same bytes; within a group, tokens whose bytes overlap are linked.  How many
documents link two tokens tells which token of one vocabulary stands for which of
the other.

Texts are cut at single spaces between words where both tokenizers start a new
token anyway, and each task aligns a stretch once however often it occurs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir
from farebox.sources.store import publish

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"        # how pieces write a space
# How byte-level vocabularies cut a text into words before they look for tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000    # aligned stretches a task keeps, some 100 MB
TOGETHER = 200          # documents aligned at once
COMMON = 200_000        # pairs that make up at least one in so many of all links are looked up without a shuffle


class Tokenizers:
    """A byte-level BPE file and a SentencePiece model with byte fallback.

    The first encodes a space and the text, the second adds that space itself.
    Strings of special tokens are plain text.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        named = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
        # Byte-level vocabularies write the bytes without a visible character as code points from 256 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.bytes_a = {i: bytes(byte[c] for c in t) for t, i in named.items()}
        merged = [named["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_level}: ids don't follow the order of the merges")
        # The same vocabulary in a library that is several times as fast.
        self.a = Encoding("byte level", pat_str=WORDS, mergeable_ranks={t: i for i, t in self.bytes_a.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(names)]
        self.sizes_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.sizes_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.sizes_b = np.array(list(map(len, self.bytes_b)), np.int64)
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in names)  # no piece goes on after a space
        self.known: dict[str, Stretch | None] = {}
        self.again: set[str] = set()  # those of them that came up again later

    def align(self, stretches: list[str]) -> Iterator[Stretch | None]:
        """Each stretch, with a space before it, aligned; None where the tokens don't give its bytes back."""
        spaced = [" " + s for s in stretches]
        a, b = list(map(self.a.encode_ordinary, spaced)), self.b.encode(stretches, num_threads=1)
        # Only the pieces may differ: byte-level tokens are the text's own bytes, merged.
        spell = self.bytes_b.__getitem__
        fits = [b"".join(map(spell, ids)) == text.encode() for ids, text in zip(b, spaced)]
        aligned = align_tokens(list(compress(a, fits)), list(compress(b, fits)), self.sizes_a, self.sizes_b)
        return (next(aligned) if fit else None for fit in fits)

    def stretches(self, texts: list[str]) -> Iterator[list[Stretch]]:
        """The aligned stretches of each text in order; none where the tokens don't give its bytes back."""
        cut = [(BETWEEN_WORDS.split(t) if self.by_word else [t]) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:  # stretches met only once make room
            self.known = {s: self.known[s] for s in self.again} if 2 * len(self.again) < REMEMBERED else {}
            self.again = set()
        met = set(chain.from_iterable(cut))
        new = met.difference(self.known)
        self.again |= met - new
        new = list(new)
        self.known.update(zip(new, self.align(new)))
        for some in cut:
            found = list(map(self.known.__getitem__, some))
            yield found if all(found) else []


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Loaded once per Python worker."""
    return Tokenizers(byte_level, pieces)


class Stretch(NamedTuple):
    n_a: int
    n_b: int
    n_groups: int
    groups: str     # ids of each group, as "a1,a2|b1;a3|b2,b3"
    links: bytes    # every overlapping pair as a 64-bit integer: the id of a times 2**32 and that of b


def align_tokens(a: list[list[int]], b: list[list[int]], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Iterator[Stretch]:
    """Groups and links of many stretches at once, given the ids that spell each in both vocabularies.

    ``sizes_a`` and ``sizes_b`` hold the number of bytes of each id.
    """
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
    ends_a, ends_b = sizes_a[a].cumsum(), sizes_b[b].cumsum()  # as if all stretches were one text
    ends = ends_a[n_a.cumsum() - 1]
    either = np.sort(np.concatenate([ends_a, ends_b]))
    twice = np.diff(either, append=-1) == 0
    shared, either = either[twice], either[~twice]
    n_groups = np.diff(np.searchsorted(shared, ends, "right"), prepend=0)

    # From one end of a token to the next, exactly one token of a and one of b overlap.
    links = (a[np.searchsorted(ends_a, either)] << 32 | b[np.searchsorted(ends_b, either)]).tobytes()
    cuts = [0, *(8 * np.searchsorted(either, ends, "right")).tolist()]

    # The ids of a group's tokens of a, then those of b, each with the mark that follows it.
    part = np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1])
    order = np.argsort(part, kind="stable")
    part = part[order]
    marks = np.where(np.diff(part, append=-1) == 0, 0, 1 + part % 2)
    marks[(n_a + n_b).cumsum() - 1] = 3
    marks = np.array([",", "|", ";", "\n"], object)[marks].tolist()
    groups = "".join(chain.from_iterable(zip(map(str, np.concatenate([a, b])[order].tolist()), marks))).split("\n")
    return map(Stretch, n_a.tolist(), n_b.tolist(), n_groups.tolist(), groups,
               (links[start:end] for start, end in pairwise(cuts)))


def align_documents(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """key, n_a, n_b, n_groups, n_links, groups, pairs and times, one row per row of ``documents``.

    ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the different
    linked pairs, a's id times 2**32 plus b's, and ``times`` how often each is linked.
    Texts that are NULL or empty, and those whose tokens don't give their bytes
    back, have no tokens: zeros, '' and no pairs.  ``byte_level`` and ``pieces`` are
    the tokenizers' files, at the same path on every executor.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = tokenizers(byte_level, pieces)
        for batch in batches:
            for top in range(0, len(batch), TOGETHER):
                some, out = batch.iloc[top:top + TOGETHER], []
                for found in both.stretches(some["text"].tolist()):
                    n_a, n_b, n_groups, groups, links = zip(*found) if found else [()] * 5
                    links = np.frombuffer(b"".join(links), np.int64)
                    out.append((sum(n_a), sum(n_b), sum(n_groups), len(links), ";".join(groups),
                                *np.unique(links, return_counts=True)))
                made = pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                made.insert(0, "key", some["key"].to_numpy())
                yield made

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                              "pairs array<long>, times array<long>")
            .withColumnRenamed("key", key))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of pairs and times.

    A pair counts the rows that hold it.  ``count_sum`` adds that up over a row's
    links; ``n_best`` counts the links whose pair no other pair of its a beats.
    Common pairs, at most ``COMMON`` of them because each makes up so large a part
    of all, are looked up where the row lies; only rare ones are shuffled.
    """
    spark = aligned.sparkSession
    # Written once, so that rows keep their number and texts aren't aligned again.
    table = spark.read.parquet(publish(aligned.withColumn("_row", F.monotonically_increasing_id()),
                                       checkpoint_dir(spark), "aligned_tokens"))
    counts = table.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).checkpoint()
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") * COMMON >= total).orderBy("pair").toPandas()
    known = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n, best = known.value
        for batch in batches:
            out = []
            for row, pairs, times in zip(batch["_row"], batch["pairs"], batch["times"]):
                at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
                found = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
                at, often = at[found], times[found]
                out.append((row, int(often[best[at]].sum()), int((often * n[at]).sum()), pairs[~found], times[~found]))
            yield pd.DataFrame(out, columns=["_row", "n_best", "count_sum", "pairs", "times"])

    looked_up = table.select("_row", "pairs", "times").mapInPandas(
        look_up, "_row long, n_best long, count_sum long, pairs array<long>, times array<long>")
    rare = (looked_up.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
            .join(counts, "pair").select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                                         (F.col("times") * F.col("n")).alias("count_sum")))
    summed = looked_up.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return table.drop("pairs", "times").join(summed, "_row").drop("_row")


def document_alignments(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    Their files are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_documents(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
