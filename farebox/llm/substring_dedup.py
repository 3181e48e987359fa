"""Removing passages that an earlier document already has.

A window is ``width`` consecutive words.  Its minimiser is the smallest hash
among the 8-word sequences in it, so equal windows have equal minimisers, and
neighbouring windows mostly share one.  Such a run of windows (a super-k-mer)
travels as one string of words to the bucket of its minimiser, where sorting
tells exactly which windows are equal.

Minimisers seen in a single document cannot hold a shared window; a first pass
finds the others, and only their runs travel.  A minimiser whose runs have more
than ``HOT`` bytes is no bucket: its windows are reduced to 128-bit digests, of
which Spark finds the first document by aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.membership import bitmap_of, filter_bits, may_hold
from farebox.session import checkpoint_dir

HOT = 16_000_000  # bytes; of one-letter words, eight million
GRAM = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * MIX) ^ (b + (a >> np.uint64(31)))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def runs(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that share one."""
    windows = len(words) - width + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none
    grams, reach = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), 1
    while reach < GRAM:
        grams, reach = _pair(grams[:-reach], grams[reach:]), 2 * reach
    # Smallest of each `span` neighbours: the end of one block and the start of the next.
    span = width - GRAM + 1
    padded = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(grams)] = grams
    blocks = padded.reshape(-1, span)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_end[:windows], from_start[span - 1:span - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, windows))


def run_bytes(words: list[bytes], first: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """The length of each run's words with a space after each."""
    ends = np.cumsum([0] + [len(w) + 1 for w in words])
    return ends[first + count + width - 1] - ends[first]


def digests(words: list[bytes], first: int, count: int, width: int) -> Iterator[tuple[int, int, bytes]]:
    """First word, end and digest of each stretch that equal windows of a run cover.

    A word or line repeated many times gives a few stretches, not one per window.
    """
    covered: dict[bytes, tuple[int, int]] = {}
    for i in range(first, first + count):
        digest = xxhash.xxh128_digest(b" ".join(words[i:i + width]))
        begin, end = covered.get(digest, (i, i))
        if i > end:
            yield begin, end, digest
            begin = i
        covered[digest] = begin, i + width
    for digest, (begin, end) in covered.items():
        yield begin, end, digest


def repeated_windows(passages: list[bytes], owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(passage, offset) of every window that a passage with a smaller owner has too.

    Sorting ranks all sequences of 1, 2, 4, ... words, so equal ranks mean equal
    words.  Equal passages are sorted once.
    """
    text, distinct = pd.factorize(np.array(passages, object))
    split = [p.split() for p in distinct]
    sizes = np.array([len(s) for s in split])
    rank = pd.factorize(np.array([w for s in split for w in s], object))[0].astype(np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        _, rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)
        rank, reach = rank.astype(np.uint64), reach + step
    begin, windows = np.cumsum(sizes) - sizes, sizes - width + 1
    # Every window of every passage, the equal ones included.
    passage = np.repeat(np.arange(len(text)), windows[text])
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows[text]) - windows[text], windows[text])
    rank, owner = rank[begin[text[passage]] + offset].astype(np.int64), owners[passage]
    smallest = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, rank, owner)
    late = smallest[rank] < owner
    return passage[late], offset[late]


def _remainder(text: bytes | None, ranges) -> tuple[str, int, int]:
    words = (text or b"").split()
    if ranges is None:
        return b" ".join(words).decode(), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    for r in ranges:
        change[r["first"]] += 1
        change[r["end"]] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join(compress(words, kept)).decode(), len(words), int((~kept).sum())


def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_remainder(t, r) for t, r in zip(texts, ranges)], columns=["text", "n_words", "n_removed"])


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """key, first, end: word ranges covered by windows that a document with a smaller key has too.

    ``key`` is an integer; rows without one take no part.  Ranges may overlap.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")).where(
        "doc is not null and text is not null")

    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for said in batch["text"]:
                words = said.split()
                least, first, count = runs(words, width)
                distinct, which = np.unique(least, return_inverse=True)
                found.append((distinct, np.bincount(which, run_bytes(words, first, count, width), len(distinct))))
            if found:
                yield pd.DataFrame({"least": np.concatenate([f for f, _ in found]).view(np.int64),
                                    "doc": np.repeat(batch["doc"].to_numpy(), [len(f) for f, _ in found]),
                                    "bytes": np.concatenate([sizes for _, sizes in found]).astype(np.int64)})

    shared = (texts.mapInPandas(minimisers, "least long, doc long, bytes long").groupBy("least")
              .agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.sum("bytes").alias("bytes")).where("a < b")
              .select("least", "bytes")).checkpoint()
    wanted = bitmap_of(shared, "least", filter_bits(shared.count()))
    frequent = shared.where(F.col("bytes") > HOT)
    hot = bitmap_of(frequent, "least", filter_bits(frequent.count()))

    def travelling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, said in zip(batch["doc"], batch["text"]):
                words = said.split()
                least, first, count = runs(words, width)
                keep = np.flatnonzero(may_hold(wanted, least))
                for m, at, n, many in zip(least[keep].view(np.int64).tolist(), first[keep].tolist(),
                                          count[keep].tolist(), may_hold(hot, least[keep]).tolist()):
                    if many:
                        out += [(m, doc, begin, end, None, digest) for begin, end, digest in digests(words, at, n, width)]
                    else:
                        out.append((m, doc, at, at + n + width - 1, b" ".join(words[at:at + n + width - 1]), None))
            yield pd.DataFrame(out, columns=["least", "doc", "at", "end", "passage", "digest"])

    sent = texts.mapInPandas(travelling, "least long, doc long, at long, end long, passage binary, digest binary")

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, at, passage = batch.column(0).flatten().flatten()
            doc, at = doc.to_numpy(), at.to_numpy()
            row, offset = repeated_windows(passage.to_pylist(), doc, width)
            if len(row):
                start = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(offset) != 1)]))
                stop = np.append(start[1:], len(row)) - 1
                yield pa.RecordBatch.from_pydict({"doc": doc[row[start]], "first": at[row[start]] + offset[start],
                                                  "end": at[row[start]] + offset[stop] + width})

    buckets = (sent.where("digest is null").groupBy("least").agg(
        F.collect_list(F.struct("doc", "at", "passage")).alias("runs")).where(F.size("runs") > 1).select("runs"))
    found = buckets.mapInArrow(sort_bucket, "doc long, first long, end long")
    if frequent.isEmpty():  # no window travels as a digest, so the texts needn't be read for them
        return found.withColumnRenamed("doc", key)
    windows = sent.where("digest is not null").select("doc", "at", "end", "digest")
    earliest = windows.groupBy("digest").agg(F.min("doc").alias("earliest"))
    late = windows.join(earliest, "digest").where("earliest < doc").select(
        "doc", F.col("at").alias("first"), "end")
    return found.unionByName(late).withColumnRenamed("doc", key)


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """``documents`` with ``deduplicated``: text, n_words, n_removed (a column of that name is replaced).

    Its text has the remaining words joined by one space.  Of a passage in
    several documents the one with the smallest key keeps it; repeated rows of one
    key don't take words from each other.  A NULL text counts as empty.
    """
    ranges = (repeated_passages(documents, key, text, width).groupBy(F.col(key).alias("_doc"))
              .agg(F.collect_set(F.struct("first", "end")).alias("_ranges")))
    without = pandas_udf(_without, "text string, n_words long, n_removed long")
    joined = documents.join(ranges, documents[key].cast("long") == ranges["_doc"], "left")
    return joined.select(*(documents[c] for c in documents.columns if c != "deduplicated"),
                         without(documents[text].cast("binary"), F.col("_ranges")).alias("deduplicated"))


def document_remainders(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left, and a digest of it."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id", "deduplicated.n_words", "deduplicated.n_removed",
        F.sha2(F.col("deduplicated.text"), 256).alias("kept_sha256"))
